"""Byte-level BPE: texts to token ids by a rank file, and back.

A piece is encoded by merging, again and again, the leftmost adjacent pair of
lowest rank.  A segment tree over the piece's byte positions keeps that pair
at its root; a merge changes at most three positions, each updated along one
path to the root.  The trees of many pieces are held as rows of one array and
advance together.
"""

from __future__ import annotations

import base64
import urllib.parse
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.text import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(2**62)
CACHED_PIECES = 300_000
SLICE_BYTES = 1 << 20


class Vocabulary:
    """Ranks of a byte-level BPE vocabulary; a token's rank is its id."""

    def __init__(self, rank_lines: bytes):
        pairs = [line.split() for line in rank_lines.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(self.tokens) + 1
        merges = {
            self.ranks[token[:i]] * self.width + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.pair_ranks = np.array([merges[p] for p in sorted(merges)], np.int64)

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens put together, NONE if it is no token."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's token ids as little-endian unsigned 32-bit integers."""
        out = [self.ranks[p].to_bytes(4, "little") if p in self.ranks else b"" for p in pieces]
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece and not out[i]:
                by_size.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for bits, rows in by_size.items():
            step = max(1, (1 << 17) >> bits)
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                for i, ids in zip(some, self._merge([pieces[i] for i in some], 1 << bits)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        # One more place on each side stands for "no neighbour".
        token = np.full((n, size + 2), -1, np.int64)
        token[:, 1:-1] = np.where(np.arange(size) < lengths[:, None], self.of_byte[raw], -1)
        after = np.tile(np.minimum(np.arange(size + 2) + 1, size + 1), (n, 1))
        before = np.tile(np.maximum(np.arange(size + 2) - 1, 0), (n, 1))
        # A node holds rank * 2 * size + position, so the least is the leftmost pair of the lowest rank.
        tree = np.full((n, 2 * size), NONE, np.int64)

        def node(rank: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.where(rank < NONE, rank * (2 * size) + place, NONE)

        tree[:, size:] = node(self.merge_rank(token[:, 1:-1], token[:, 2:]), np.arange(1, size + 1))
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def update(row: np.ndarray, place: np.ndarray, value: np.ndarray) -> None:
            inside = (place >= 1) & (place <= size)
            row, at = row[inside], place[inside] - 1 + size
            tree[row, at] = value[inside] if isinstance(value, np.ndarray) else value
            for _ in range(size.bit_length() - 1):
                at = at >> 1
                tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])

        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            rank, place = np.divmod(tree[row, 1], 2 * size)
            gone = after[row, place]
            right, left = after[row, gone], before[row, place]
            token[row, place], token[row, gone] = rank, -1
            after[row, place], before[row, right] = right, place
            update(row, gone, NONE)
            update(row, place, node(self.merge_rank(rank, token[row, right]), place))
            update(row, left, node(self.merge_rank(token[row, left], rank), left))
            row = row[tree[row, 1] < NONE]
        kept = token[:, 1:-1]
        ids, ends = kept[kept >= 0].astype("<u4").tobytes(), 4 * np.cumsum((kept >= 0).sum(1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


@lru_cache(2)
def _vocabulary(rank_lines: bytes) -> Vocabulary:
    """A worker process builds the vocabulary once."""
    return Vocabulary(rank_lines)


def read_file(docs: DataFrame, path: str) -> bytes:
    """A vocabulary file's bytes, read by Spark so that any store it knows will do."""
    shown = path if urllib.parse.urlparse(path).scheme else f"file://{path}"
    return bytes(docs.sparkSession.read.format("binaryFile").load(shown).select("content").first()[0])


Batches = Iterator[pa.RecordBatch]


def _encoder(rank_lines: Broadcast, pattern: str) -> Callable[[Batches], Batches]:
    def encode_batches(batches: Batches) -> Batches:
        vocabulary, known = _vocabulary(rank_lines.value), {}
        find = regex.compile(pattern).findall
        for rows, data, offsets in slices(batches, limit=SLICE_BYTES):
            raw = data.tobytes()
            split = [find(raw[a:b].decode("utf-8", "replace")) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            new = list(set().union(*split).difference(known))
            if len(known) + len(new) > CACHED_PIECES:
                known.clear()
                new = list(set().union(*split))
            known.update(zip(new, vocabulary.encode([p.encode() for p in new])))
            ids = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return encode_batches


def _decoder(rank_lines: Broadcast) -> Callable[[Batches], Batches]:
    def decode_batches(batches: Batches) -> Batches:
        token = _vocabulary(rank_lines.value).tokens.__getitem__
        for rows, data, offsets in slices(batches, "ids"):
            ids, ends = data.view("<u4") if len(data) else np.zeros(0, "<u4"), (offsets // 4).tolist()
            texts = [b"".join(map(token, ids[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])]
            texts = pa.array(texts, pa.binary(), mask=rows.column("ids").is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), texts], ["doc_id", "ids", "bytes"])

    return decode_batches


def _texts(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, str]:
    """The two columns that are read, and the type of the id."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), docs.schema[doc_id].dataType.simpleString()


def encode(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text.

    Returns ``doc_id`` and ``ids``, a binary of little-endian unsigned 32-bit
    integers.  A null or empty text has no ids; repeated rows each give a row;
    other columns are not read.  ``rank_file`` has a base64 token and its rank
    per line; its size is that of one vocabulary, and each task holds it.
    """
    rank_lines = docs.sparkSession.sparkContext.broadcast(read_file(docs, rank_file))
    texts, kind = _texts(docs, doc_id, text)
    return texts.mapInArrow(_encoder(rank_lines, pattern), f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The output of ``encode`` with ``bytes``, the UTF-8 text that the ids
    stand for.  Null ids give null."""
    rank_lines = encoded.sparkSession.sparkContext.broadcast(read_file(encoded, rank_file))
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(rank_lines), f"doc_id {kind}, ids binary, bytes binary")


def encode_and_decode(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """What ``decode`` gives for the output of ``encode``, in one pass of one
    worker, which holds one vocabulary and a slice of the ids at a time."""
    rank_lines = docs.sparkSession.sparkContext.broadcast(read_file(docs, rank_file))
    encode_batches, decode_batches = _encoder(rank_lines, pattern), _decoder(rank_lines)
    texts, kind = _texts(docs, doc_id, text)
    return texts.mapInArrow(lambda batches: decode_batches(encode_batches(batches)), f"doc_id {kind}, ids binary, bytes binary")
