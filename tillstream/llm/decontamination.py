"""Benchmark passages inside documents, reworded ones included.

Passages are runs of a few words.  Their TF-IDF vectors are projected into a
latent space found by a randomised singular value decomposition; passages near
one of a benchmark item's become candidates, and those are compared with the
item word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.text import range_hashes, slices, word_bounds, word_hashes
from tillstream.session import materialize

WINDOW = 8
FEATURE_BITS = 18
RANK = 128
PASSAGES_AT_ONCE = 32000
BLOCK = 1 << 12
PAIRS_AT_ONCE = 1 << 22
COMPARED_AT_ONCE = 256
# Capitals become small letters and ASCII punctuation becomes white space, so neither tells words apart.
PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256)], np.uint8)


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and each text's first word."""
    # Accented capitals of Latin-1 are C3 80 to C3 9E, their small letters 20 higher.
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data = PLAIN[data]
    data[accented] += 32
    starts, ends, first = word_bounds(data, offsets)
    return word_hashes(data, starts, ends, 21), first


def feature_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def passage_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the whole passages that lie end to end in each text, and
    their texts."""
    count = np.diff(first) // WINDOW
    doc = np.repeat(np.arange(len(count)), count)
    return first[doc] + WINDOW * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)), doc


PARTS = "block long, counts binary"


def added_up(parts: DataFrame, kind: type) -> Iterator[tuple[int, np.ndarray]]:
    """Sums of the arrays that tasks hold for each block, added up by the
    executors."""

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(counts.as_buffer(), kind) for batch in batches for counts in batch.column("counts"))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    for row in parts.groupBy("block").applyInArrow(merge, PARTS).collect():
        yield row["block"], np.frombuffer(row["counts"], kind)


def term_counts(docs: DataFrame) -> np.ndarray:
    """How often each hashed term occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FEATURE_BITS, np.int64)
        for _, data, offsets in slices(batches):
            total += np.bincount(feature_of(plain_words(data, offsets)[0]), minlength=len(total))
        parts = total.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "counts"])

    total = np.zeros((1 << FEATURE_BITS) // BLOCK * BLOCK, np.int64).reshape(-1, BLOCK)
    for block, counts in added_up(docs.select("text").mapInArrow(count, PARTS), np.int64):
        total[block] = counts
    return total.reshape(-1)


def project(words: np.ndarray, starts: np.ndarray, weight: np.ndarray, column: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The TF-IDF vectors of passages times a matrix with a row per term."""
    out = np.zeros((len(starts), basis.shape[1]), np.float32)
    for i in range(WINDOW):
        term = feature_of(words[starts + i])
        known = np.flatnonzero(column[term] >= 0)
        out[known] += weight[term[known], None] * basis[column[term[known]]]
    return out


def term_pairs(texts: DataFrame, column: np.ndarray) -> DataFrame:
    """How often every two known terms stand in one passage, over all passages:
    ``term``, ``other`` and ``n``, in both orders, each term's rows together.  A
    term pairs with itself too."""
    terms = int(column.max()) + 1
    held = texts.sparkSession.sparkContext.broadcast(column)

    def counted(pairs: list[np.ndarray]) -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(pairs), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pair // terms), pa.array(pair % terms), pa.array(n)], ["term", "other", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column, waiting = held.value, []
        for _, data, offsets in slices(batches, limit=1 << 20):
            words, first = plain_words(data, offsets)
            starts, _ = passage_starts(first)
            found = column[feature_of(words[starts[:, None] + np.arange(WINDOW)])]
            term, other = found[:, :, None], found[:, None, :]
            waiting.append((term * terms + other)[(term >= 0) & (term <= other)])
            if sum(map(len, waiting)) >= PAIRS_AT_ONCE:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    pairs = texts.mapInArrow(count, "term long, other long, n long").groupBy("term", "other").agg(F.sum("n").alias("n"))
    orders = F.array(F.struct("term", "other"), F.struct(F.col("other").alias("term"), F.col("term").alias("other")))
    return pairs.select("n", F.inline(F.array_distinct(orders))).repartition("term").sortWithinPartitions("term", "other")


def latent_basis(texts: DataFrame, weight: np.ndarray, column: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF passages of all texts, by
    subspace iteration from a random start.  The texts are read once, to count
    pairs of terms; tasks then multiply the pairs they hold."""
    terms = int(column.max()) + 1
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((terms, min(rank, terms))))[0].astype(np.float32)
    pairs = materialize(term_pairs(texts, column))
    scale = np.zeros((terms, 1), np.float32)
    scale[column[column >= 0], 0] = weight[column >= 0]

    def times(basis: np.ndarray) -> np.ndarray:
        held = texts.sparkSession.sparkContext.broadcast(scale * basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            basis = held.value
            total = np.zeros(basis.shape, np.float32)
            for batch in batches:
                term, other, n = (batch.column(name).to_numpy() for name in ("term", "other", "n"))
                starts = np.flatnonzero(np.diff(term, prepend=-1))
                if len(starts):
                    total[term[starts]] += np.add.reduceat(n.astype(np.float32)[:, None] * basis[other], starts)
            held_terms = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (held_terms, total[held_terms])], ["terms", "sums"])

        product = np.zeros(basis.shape, np.float32)
        for row in pairs.mapInArrow(multiply, "terms binary, sums binary").collect():
            product[np.frombuffer(row["terms"], np.int64)] += np.frombuffer(row["sums"], np.float32).reshape(-1, basis.shape[1])
        return scale * product

    for _ in range(2):
        basis = np.linalg.qr(times(basis))[0].astype(np.float32)
    values, turn = np.linalg.eigh(basis.T @ times(basis))
    return basis @ turn[:, values > 1e-6 * values.max()].astype(np.float32)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    at: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        at[word] = at.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    free = every
    for word in text.tolist():
        if hit := free & at.get(word, 0):
            free = (free + hit | free - hit) & every
    return len(item) - free.bit_count()


@dataclass(frozen=True)
class Probe:
    """What a task needs to search: the items' words, the start of each one's
    answer, their passages in the latent space with each one's item, offset and
    item length, a table that tells which words an item may hold, and the hashes
    of short items by their number of words, with the items of each."""

    ids: pa.Array
    words: list[np.ndarray]
    answers: list[int]
    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    holds: np.ndarray
    vectors: np.ndarray
    short: dict[int, tuple[np.ndarray, list[list[int]]]]


def _pair(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    """A place in a table of the words that each item holds."""
    return ((words + items.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64)


def search_texts(
    words: np.ndarray, first: np.ndarray, probe: Probe, weight: np.ndarray, column: np.ndarray, basis: np.ndarray, squares: np.ndarray, shared: np.ndarray, cosine: float, common: float, answer: float
) -> dict[tuple[int, int], tuple[float, float]]:
    """The shares found for each (text, item) that reaches both limits."""
    starts, doc = passage_starts(first)
    term = feature_of(words)
    whole, known = (np.concatenate(([0], np.cumsum(x[term], dtype=np.float64))) for x in (squares, shared))
    near = np.flatnonzero(known[starts + WINDOW] - known[starts] >= cosine**2 * (whole[starts + WINDOW] - whole[starts]))
    best: dict[tuple[int, int], tuple[float, float]] = {}
    for at in range(0, len(near), COMPARED_AT_ONCE):
        some = near[at : at + COMPARED_AT_ONCE]
        vectors = project(words, starts[some], weight, column, basis)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
        tried = set()
        passage, entry = np.nonzero(vectors @ probe.vectors.T >= cosine)
        # The latent space blurs terms. Where an item stands, enough of its words do; count them before comparing their order.
        # A word that only repeats the one before it is not counted, or texts of one word would pass.
        item, text_end = probe.item[entry], first[doc[some[passage]] + 1]
        begin = starts[some[passage]] - probe.offset[entry] - probe.length[entry] // 8
        close = np.zeros(len(item), np.int64)
        for i in range(int((probe.length[entry] * 5 // 4 + 1).max(initial=0))):
            at = np.clip(begin + i, 0, len(words) - 1)
            close += probe.holds[_pair(words[at], item)] & (words[at] != words[at - 1]) & (begin + i < text_end) & (i <= probe.length[entry] * 5 // 4)
        close = close >= common * probe.length[entry]
        for passage, entry in zip(passage[close].tolist(), entry[close].tolist()):
            number, where = int(probe.item[entry]), int(doc[some[passage]])
            begin, n = int(starts[some[passage]] - probe.offset[entry]), len(probe.words[number])
            if (number, begin) in tried:
                continue
            tried.add((number, begin))
            text = words[max(first[where], begin - n // 8) : min(first[where + 1], begin + n + n // 8 + 1)]
            share = common_words(probe.words[number], text) / n
            if share >= common:
                end = probe.words[number][probe.answers[number] :]
                answered = common_words(end, text[-(len(end) + n // 4 + 2) :]) / len(end)
                if answered >= answer:
                    best[where, number] = max(best.get((where, number), (0.0, 0.0)), (share, answered))
    return best


def short_items(words: np.ndarray, first: np.ndarray, probe: Probe) -> dict[tuple[int, int], tuple[float, float]]:
    """Items too short to hold a whole passage wherever they stand, looked up by
    all their words at every position."""
    best = {}
    for n, (hashes, numbers) in probe.short.items():
        starts = np.arange(max(len(words) - n + 1, 0))
        found = range_hashes(words, starts, starts + n)
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        hit = np.flatnonzero(hashes[at] == found)
        doc = np.searchsorted(first, hit, "right") - 1
        inside = hit + n <= first[doc + 1]
        for where, entry in zip(doc[inside].tolist(), at[hit][inside].tolist()):
            best.update({(where, number): (1.0, 1.0) for number in numbers[entry]})
    return best


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", cosine: float = 0.8, common: float = 0.6, answer: float = 0.5
) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds, word for
    word or with some words changed, added or left out.

    Returns ``doc_id``, ``item_id``, ``common`` (the share of the item's words
    found in order) and ``answer`` (that share for its answer), one row a pair
    with the best place.  An item's answer is its last quarter, what a model is
    to continue with.  Both shares must reach their limits.  Null and empty
    texts and items match nothing, and repeated rows count once.  Items of under
    ``2 * WINDOW - 1`` words are always found word for word; reworded ones may
    be missed, as those of under ``WINDOW`` words are.

    Every text is searched whole, in passages of ``WINDOW`` words end to end;
    each item is entered with its passages at every offset, so any of them that
    stands in a text can lead to the item, not only its opening.  A passage is projected only
    if enough of its TF-IDF weight lies on terms of the benchmark for the cosine
    limit to be in reach at all.  The latent space is fitted on
    all documents and items, and term counts cover all documents.  Items are read in
    groups of about ``PASSAGES_AT_ONCE`` words, so what is sent to the tasks is
    bounded.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, common double, answer double"
    groups = -(-(items.agg(F.sum(F.size(F.split("text", r"[\s\p{Punct}]+")))).first()[0] or 0) // PASSAGES_AT_ONCE)
    if not groups:
        return docs.sparkSession.createDataFrame([], schema)
    counts = term_counts(docs)
    weight = np.log((counts.sum() / WINDOW + 1) / (counts + 1)).clip(0.01).astype(np.float32)
    found = [_search(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g), weight, schema, cosine, common, answer) for g in range(groups)]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("common").alias("common"), F.max("answer").alias("answer"))


def _search(docs: DataFrame, items: DataFrame, weight: np.ndarray, schema: str, cosine: float, common: float, answer: float) -> DataFrame:
    table = items.toArrow()
    texts = [t.encode() for t in table.column("text").to_pylist()]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    words, first = plain_words(np.frombuffer(b"".join(texts), np.uint8), offsets)
    column = np.full(1 << FEATURE_BITS, -1, np.int64)
    terms = np.unique(feature_of(words))
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)
    column[terms] = np.arange(len(terms))
    basis = latent_basis(docs.select("text").union(items.select("text")), weight, column, RANK)

    places = [(i, o) for i, n in enumerate(np.diff(first).tolist()) for o in range(n - WINDOW + 1)]
    item, offset = np.array(places, np.int64).reshape(-1, 2).T
    vectors = project(words, first[item] + offset, weight, column, basis)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    each = [words[a:b] for a, b in zip(first[:-1], first[1:])]
    holds = np.zeros(1 << 24, bool)
    holds[_pair(words, np.repeat(np.arange(len(each)), np.diff(first)))] = True
    short: dict[int, dict[int, list[int]]] = {}
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if 0 < b - a < 2 * WINDOW - 1:
            short.setdefault(b - a, {}).setdefault(int(range_hashes(words, np.array([a]), np.array([b]))[0]), []).append(i)
    by_size = {n: (np.array(sorted(of_hash), np.uint64), [of_hash[h] for h in sorted(of_hash)]) for n, of_hash in short.items()}
    probe = Probe(table.column("item_id").combine_chunks(), each, [len(w) - -(-len(w) // 4) for w in each], item, offset, np.diff(first)[item], holds, vectors, by_size)
    held = docs.sparkSession.sparkContext.broadcast((probe, weight, column, basis))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe, weight, column, basis = held.value
        squares, shared = weight**2, np.where(column >= 0, weight**2, 0)
        for rows, data, offsets in slices(batches):
            words, first = plain_words(data, offsets)
            best = search_texts(words, first, probe, weight, column, basis, squares, shared, cosine, common, answer) | short_items(words, first, probe)
            if best:
                out = pa.array([where for where, _ in best]), probe.ids.take(pa.array([number for _, number in best]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(out[0]), out[1], *map(pa.array, zip(*best.values()))], ["doc_id", "item_id", "common", "answer"])

    return docs.mapInArrow(search, schema)
