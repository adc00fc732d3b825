"""Token counts by finite-state transducers compiled from a BPE tokenizer.

The merge transducer reads a piece byte by byte; each transition carries how
many tokens the encoding gains (it may lose some, when a byte completes a
longer token).  The number of tokens is the sum of what the transitions emit,
so no token is ever built.  Transitions are compiled when a text first needs
them.

A slice of texts is cut into chunks that run side by side.  A chunk in which a
piece starts leaves a state that doesn't depend on the state it was entered
with, so chunk maps compose by a scan for the last such chunk.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.byte_bpe import read_file
from tillstream.llm.text import slices

CHUNK = 512
SLICE_BYTES = 2 << 20
MOST_TRANSITIONS = 3_000_000
LETTER, NUMBER, BLANK, OTHER = range(4)


def byte_letters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes:
    printable Latin-1 stands for itself, other bytes follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTransducer:
    """States and transitions of one vocabulary, compiled on demand.

    A state is what later bytes can depend on: the longest end of the piece so
    far that some longer token starts with, and, for every place where such a
    token may start, the last token before it and the token count there.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.made = {bytes([b]): (-1, b"", b"") for b in range(256)} | {a + b: (i, a, b) for i, (a, b) in enumerate(merges)}
        # A token whose halves don't meet in its own encoding never comes up.
        self.tokens = {token for token, (rank, a, b) in self.made.items() if rank < 0 or self._apart(a, b, rank)}
        self.starts = {t[:i] for t in self.tokens for i in range(len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, int] = {}
        self.details: list[tuple[bytes, tuple]] = []
        self.size, self.used = 1 << 18, 0
        self.keys, self.next, self.gain = np.full(self.size, -1, np.int64), np.zeros(self.size, np.int32), np.zeros(self.size, np.int16)
        self._state(b"", ((b"", 0),))

    def _apart(self, left: bytes, right: bytes, limit: int | None = None) -> bool:
        """Whether two tokens side by side stay as they are until merge number
        ``limit``.

        Looks back from the end: the later made of the two is taken apart, and
        the parts that then met must not have had a merge of their own before
        it.  Among equal merges the one further left comes first."""
        limit = len(self.ranks) if limit is None else limit
        while True:
            if self.ranks.get((left, right), limit) < limit:
                return False
            (made_left, _, inner_left), (made_right, inner_right, _) = self.made[left], self.made[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_right >= made_left:
                right, limit = inner_right, made_right + 1
            else:
                left, limit = inner_left, made_left

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when encoded together."""
        if not left:
            return True
        if (found := self.fits.get((left, right))) is None:
            found = self.fits[left, right] = self._apart(left, right)
        return found

    def _state(self, end: bytes, places: tuple) -> int:
        number = self.states.setdefault((end, places), len(self.details))
        if number == len(self.details):
            self.details.append((end, places))
        return number

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """``places[i]`` holds (last token, count) i bytes before the end, the
        count relative to the end, or None where no token can start."""
        end, places = self.details[state]
        end += bytes([byte])
        for size in range(len(end), 0, -1):
            token = end[-size:]
            if token in self.tokens and places[size - 1] and self._fits(places[size - 1][0], token):
                break
        gain = places[size - 1][1] + 1
        while end not in self.starts:
            end = end[1:]
        kept = [(token, 0), *[p and (p[0], p[1] - gain) for p in places[: len(end)]]]
        kept = tuple(p if end[len(end) - i :] in self.starts else None for i, p in enumerate(kept))
        return self._state(end, kept), gain

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the table, or the free place where it would go."""
        at = (keys * 0x9E3779B97F4A7C1 >> 20) & (self.size - 1)
        held = self.keys[at]
        wrong = np.flatnonzero((held != keys) & (held >= 0))
        while len(wrong):
            at[wrong] = following = (at[wrong] + 1) & (self.size - 1)
            held = self.keys[following]
            wrong = wrong[(held != keys[wrong]) & (held >= 0)]
        return at

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states * 256 + data
        at = self._slots(keys)
        if len(missing := np.flatnonzero(self.keys[at] < 0)):
            new = np.unique(keys[missing])
            reached = np.array([self.compile(*divmod(key, 256)) for key in new.tolist()])
            self._grow(len(new))
            self._place(new, reached[:, 0], reached[:, 1])
            at = self._slots(keys)
        return self.next[at].astype(np.int64), self.gain[at]

    def _grow(self, more: int) -> None:
        self.used += more
        if 2 * self.used > self.size:
            old = np.flatnonzero(self.keys >= 0)
            held = self.keys[old], self.next[old], self.gain[old]
            while 2 * self.used > self.size:
                self.size *= 2
            self.keys, self.next, self.gain = np.full(self.size, -1, np.int64), np.zeros(self.size, np.int32), np.zeros(self.size, np.int16)
            self._place(*held)

    def _place(self, keys: np.ndarray, states: np.ndarray, gains: np.ndarray) -> None:
        while len(keys):
            at = self._slots(keys)
            one = np.unique(at, return_index=True)[1]
            self.keys[at[one]], self.next[at[one]], self.gain[at[one]] = keys[one], states[one], gains[one]
            rest = np.ones(len(keys), bool)
            rest[one] = False
            keys, states, gains = keys[rest], states[rest], gains[rest]

    def run(self, data: np.ndarray, piece_starts: np.ndarray) -> np.ndarray:
        """What each byte's transition emits, over pieces that begin where
        ``piece_starts`` is true."""
        lanes = -(-len(data) // CHUNK)
        shape = (CHUNK, lanes)
        padded = np.zeros(CHUNK * lanes, np.int64)
        padded[: len(data)] = data
        begins = np.ones(CHUNK * lanes, bool)
        begins[: len(data)] = piece_starts
        bytes_at, begins = np.ascontiguousarray(padded.reshape(lanes, CHUNK).T), np.ascontiguousarray(begins.reshape(lanes, CHUNK).T)
        emitted, known = np.zeros(shape, np.int16), begins.any(0)
        first, state = np.where(known, begins.argmax(0), CHUNK), np.zeros(lanes, np.int64)
        for i in range(CHUNK):
            lane = np.flatnonzero(first <= i) if i < first.max(initial=0) else slice(None)
            state[lane], emitted[i, lane] = self.step(np.where(begins[i, lane], 0, state[lane]), bytes_at[i, lane])
        # The head of each chunk is entered with the state that its predecessor leaves.
        left, head = state, np.flatnonzero(first > 0)
        before = np.concatenate(([True], known[:-1]))
        while len(head):
            ready = head[before[head]]
            state = left[ready - 1]
            for i in range(int(first[ready].max())):
                on = first[ready] > i
                state[on], emitted[i, ready[on]] = self.step(state[on], bytes_at[i, ready[on]])
            whole = first[ready] == CHUNK
            left[ready[whole]] = state[whole]
            before[np.minimum(ready[whole] + 1, lanes - 1)] = True
            head = np.setdiff1d(head, ready, assume_unique=True)
        return emitted.T.reshape(-1)[: len(data)]


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """For every code point: letter, number, white space or another."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            kinds[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of byte-level BPE start: runs of letters, numbers,
    white space or other characters, each but white space with one space
    before it; a white-space run leaves its last character to what follows;
    and the English endings 's 't 're 've 'm 'll 'd.

    These rules look at neighbouring characters only, so their transducer
    runs on all characters at once."""
    text = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    if len(lead) != len(text):
        raise ValueError("the text is not valid UTF-8")
    kind, n = character_kinds()[text], len(text)
    new_text = np.zeros(n + 1, bool)
    new_text[np.searchsorted(lead, offsets)] = True
    new_text[n] = True
    edge = new_text.copy()
    edge[1:n] |= kind[1:] != kind[:-1]
    start = edge[:n].copy()
    # The last of a run of white space, where a text goes on behind it.
    last = np.flatnonzero(edge[1:] & ~new_text[1:] & (kind == BLANK))
    start[last] = True
    start[last[text[last] == 32] + 1] = False
    quote = np.flatnonzero(start & (text == 39))
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        fits = quote[quote + len(ending) < n]
        for i, letter in enumerate(ending, 1):
            fits = fits[(text[fits + i] == ord(letter)) & ~new_text[fits + i]]
        start[fits + 1] = False
        after = fits + len(ending) + 1
        after = after[after < n]
        start[after] |= kind[after] == LETTER
    out = np.zeros(len(data), bool)
    out[lead[start]] = True
    return out


@lru_cache(2)
def _compiled(definition: bytes) -> tuple[MergeTransducer, list[bytes]]:
    tokenizer, of = json.loads(definition), byte_letters()
    merges = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
    as_bytes = lambda token: bytes(of[c] for c in token)
    return MergeTransducer([(as_bytes(a), as_bytes(b)) for a, b in merges]), [t["content"].encode() for t in tokenizer["added_tokens"]]


def count_tokens(data: np.ndarray, offsets: np.ndarray, definition: bytes) -> np.ndarray:
    """Tokens of each text; a special token's text counts as one token."""
    transducer, special = _compiled(definition)
    if transducer.used > MOST_TRANSITIONS:
        transducer.forget()
    raw, cuts, single = data.tobytes(), set(), []
    for found in regex.finditer(b"|".join(map(regex.escape, special)), raw) if special else ():
        # Not across the end of a text.
        if np.searchsorted(offsets, found.start(), "right") == np.searchsorted(offsets, found.end() - 1, "right"):
            cuts |= {found.start(), found.end()}
            single.append(found.span())
    bounds = np.union1d(offsets, np.array(sorted(cuts), np.int64)) if cuts else offsets
    emitted = transducer.run(data, piece_starts(data, bounds)).astype(np.int64) if len(data) else np.zeros(0, np.int64)
    for a, b in single:
        emitted[a:b] = 0
        emitted[a] = 1
    return np.diff(np.concatenate(([0], np.cumsum(emitted)))[offsets])


def token_counts(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, by a byte-level BPE
    tokenizer's JSON file.  A null or empty text has no tokens; repeated rows
    each give a row; other columns are not read."""
    definition = docs.sparkSession.sparkContext.broadcast(read_file(docs, tokenizer_file))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, limit=SLICE_BYTES):
            counts = count_tokens(data, offsets, definition.value)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(of_batches, f"doc_id {kind}, n_bytes long, n_tokens long")
