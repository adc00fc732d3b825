"""Removal of lines that many documents share, kept up to date as documents
come and go.

An exact table counts the documents that hold each line.  Lines that reach
the limit are also entered in cuckoo filters, one per shard of the lines.
Adding documents raises counts, deleting them lowers counts again, and a line
that crosses the limit either way enters or leaves its filter, so any batch
can be taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillstream.llm.text import slices
from tillstream.session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLANKS = b" \t\n\r\x0b\x0c"
BUCKETS = 1 << 10
SLOTS = 4
SHARD_KEYS = int(0.7 * BUCKETS * SLOTS)
COPIES = 16


def line_keys(text: bytes) -> list[bytes]:
    """A 128-bit key for each line: the line without outer white space, A-Z
    lower-cased.  Blank lines have the empty key."""
    return [xxhash.xxh3_128_digest(key) if (key := line.strip(BLANKS)) else b"" for line in text.translate(LOWER).split(b"\n")]


class CuckooFilter:
    """A set of 128-bit keys that may hold a few it wasn't given, and forgets
    on request.  Each key has a 16-bit mark and two buckets of four places;
    marks that find no place are kept aside."""

    def __init__(self, data: bytes = b""):
        size = BUCKETS * SLOTS * 2
        self.places = np.frombuffer(data[:size].ljust(size, b"\0"), np.uint16).reshape(BUCKETS, SLOTS).copy()
        self.aside = np.frombuffer(data[size:], np.uint32).copy()

    def to_bytes(self) -> bytes:
        return self.places.tobytes() + self.aside.tobytes()

    @staticmethod
    def _marks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``keys``: rows of two 64-bit integers."""
        return (keys[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.int64), (keys[:, 1] >> np.uint64(48)).astype(np.int64) % BUCKETS

    @staticmethod
    def _other(mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark * 0x5BD1E995) % BUCKETS)

    def _put(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Fill free places; returns which marks still wait."""
        waits = np.ones(len(mark), bool)
        for slot in range(SLOTS):
            free = np.flatnonzero(waits & (self.places[bucket, slot] == 0))
            free = free[np.unique(bucket[free], return_index=True)[1]]
            self.places[bucket[free], slot] = mark[free]
            waits[free] = False
        return waits

    def add(self, keys: np.ndarray) -> None:
        """Enter keys, each of which is not yet there."""
        mark, bucket = self._marks(keys)
        for turn in range(200):
            for _ in range(2):
                waits = self._put(mark, bucket)
                mark, bucket = mark[waits], self._other(mark, bucket)[waits]
            if not len(mark):
                return
            # The rest each push out a mark, which then looks for its other bucket.
            one = np.unique(bucket, return_index=True)[1]
            pushed, slot = self.places[bucket[one], turn % SLOTS].astype(np.int64), turn % SLOTS
            self.places[bucket[one], slot] = mark[one]
            mark[one], bucket[one] = pushed, self._other(pushed, bucket[one])
        self.aside = np.concatenate((self.aside, (mark + (np.minimum(bucket, self._other(mark, bucket)) << 16)).astype(np.uint32)))

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were entered."""
        for mark, bucket in zip(*(x.tolist() for x in self._marks(keys))):
            other = int(self._other(np.int64(mark), np.int64(bucket)))
            for b in (bucket, other):
                if len(at := np.flatnonzero(self.places[b] == mark)):
                    self.places[b, at[0]] = 0
                    break
            else:
                at = np.flatnonzero(self.aside == mark + (min(bucket, other) << 16))
                self.aside = np.delete(self.aside, at[:1])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mark, bucket = self._marks(keys)
        other = self._other(mark, bucket)
        found = (self.places[bucket] == mark[:, None]).any(1) | (self.places[other] == mark[:, None]).any(1)
        return found | np.isin(mark + (np.minimum(bucket, other) << 16), self.aside) if len(self.aside) else found


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys[:, 0] % np.uint64(shards)).astype(np.int64)


def _pairs(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


@dataclass(frozen=True)
class LineIndex:
    """``counts``: (key, n_docs) for every line of the documents entered;
    ``filters``: (shard, filter) over the lines in ``min_docs`` of them."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int

    def add(self, docs: DataFrame, text: str = "text") -> LineIndex:
        return self._changed(document_counts(docs, text))

    def remove(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """Take back documents that were added, given with the same texts."""
        return self._changed(document_counts(docs, text).withColumn("n_docs", -F.col("n_docs")))

    def _changed(self, change: DataFrame) -> LineIndex:
        both = self.counts.withColumn("old", F.col("n_docs")).unionByName(change.withColumn("old", F.lit(0).cast("long")))
        merged = materialize(both.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.sum("old").alias("old")).where("n_docs > 0 or old > 0"))
        was, now = F.col("old") >= self.min_docs, F.col("n_docs") >= self.min_docs
        shards = -(-merged.where(now).count() // SHARD_KEYS)
        index = replace(self, counts=merged.where("n_docs > 0").select("key", "n_docs"))
        if shards > self.shards:
            # The filters are full: fill new ones from the exact counts, with room for as many lines again.
            shards *= 2
            crossed, filters = merged.where(now).select("key", F.lit(True).alias("enters")), self.filters.limit(0)
        else:
            shards, crossed, filters = self.shards, merged.where(was != now).select("key", now.alias("enters")), self.filters
        return replace(index, filters=materialize(_updated(filters, crossed, shards)), shards=shards)


def _updated(filters: DataFrame, crossed: DataFrame, shards: int) -> DataFrame:
    def with_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = shard_of(_pairs(batch.column("key").to_pylist()), shards)
            yield pa.RecordBatch.from_arrays([pa.array(shard), batch.column("key"), batch.column("enters")], ["shard", "key", "enters"])

    def update(old: pa.Table, new: pa.Table) -> pa.Table:
        shard = (old if len(old) else new).column("shard")[0].as_py()
        found = CuckooFilter(old.column("filter")[0].as_py() if len(old) else b"")
        keys, enters = _pairs(new.column("key").to_pylist()), new.column("enters").to_numpy().astype(bool)
        found.remove(keys[~enters])
        found.add(keys[enters])
        return pa.table({"shard": pa.array([shard], pa.int64()), "filter": pa.array([found.to_bytes()], pa.binary())})

    sharded = crossed.mapInArrow(with_shard, "shard long, key binary, enters boolean")
    return filters.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInArrow(update, "shard long, filter binary")


def empty_index(spark: SparkSession, min_docs: int = 10) -> LineIndex:
    return LineIndex(spark.createDataFrame([], "key binary, n_docs long"), spark.createDataFrame([], "shard long, filter binary"), 1, min_docs)


def document_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, n_docs): in how many documents each line that isn't blank stands."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches):
            raw, ends = data.tobytes(), offsets.tolist()
            found = [key for a, b in zip(ends[:-1], ends[1:]) for key in set(line_keys(raw[a:b])) if key]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["key"])

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(keys, "key binary").groupBy("key").agg(F.count("*").alias("n_docs"))


def _suspects(docs: DataFrame, index: LineIndex) -> DataFrame:
    """(id, key) for the lines of ``docs`` (id, text) that the filter of their
    shard holds: every common line and perhaps a few others.

    The lines travel to the filters, whose number grows with the common lines.
    Each filter has ``COPIES`` copies, so that a line of very many documents is
    looked up in several tasks.
    """
    shards = index.shards

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, data, offsets in slices(batches):
            raw, ends = data.tobytes(), offsets.tolist()
            keys = [[key for key in set(line_keys(raw[a:b])) if key] for a, b in zip(ends[:-1], ends[1:])]
            row, flat = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), [key for some_keys in keys for key in some_keys]
            yield pa.RecordBatch.from_arrays([some.column("id").take(pa.array(row)), pa.array(flat, pa.binary()), pa.array(shard_of(_pairs(flat), shards))], ["id", "key", "shard"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, last = None, (-1, -1)
        for batch in batches:
            shard, copy = batch.column("shard").to_numpy(), batch.column("copy").to_numpy()
            held, new = np.zeros(len(batch), bool), (np.diff(shard, prepend=-1) != 0) | (np.diff(copy, prepend=-1) != 0)
            for a, b in pairwise([*np.flatnonzero(new).tolist(), len(batch)]):
                if last != (shard[a], copy[a]):
                    found, last = None, (shard[a], copy[a])
                if (data := batch.column("filter")[a].as_py()) is not None:
                    found, a = CuckooFilter(data), a + 1
                if found and a < b:
                    held[a:b] = found.holds(_pairs(batch.column("key").slice(a, b - a).to_pylist()))
            yield batch.select(["id", "key"]).filter(pa.array(held))

    kind = docs.schema["id"].dataType.simpleString()
    lines = docs.mapInArrow(keys, f"id {kind}, key binary, shard long").withColumn("copy", F.pmod(F.xxhash64("id"), F.lit(COPIES)).cast("int"))
    filters = index.filters.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    together = lines.unionByName(filters, allowMissingColumns=True).repartition("shard", "copy")
    return together.sortWithinPartitions("shard", "copy", F.col("filter").isNull()).mapInArrow(look_up, f"id {kind}, key binary")


def remove_common_lines(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text", keep_first: bool = False) -> DataFrame:
    """Drop, in every document, all lines that the index counts in ``min_docs``
    documents or more; the other lines stay as they are.

    Returns the rows with their text replaced and ``n_lines`` (before
    dropping) and ``n_dropped`` appended; columns of these two names are
    replaced.  A null or empty text is one empty line and gives an empty text.
    Blank lines always stay.  Rows may repeat an id or have none.

    With ``keep_first`` a common line stays in the document of smallest id
    that holds it, so no line is lost from the whole.  Rows that share an id
    are one document here, and those without one come last.

    The filters tell which lines can't be common; only the others take the
    exact check, a join with the counts.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.coalesce(F.xxhash64(doc_id), F.lit(0)).alias("id"), F.col(text).cast("string").alias("text"), F.struct(*[c for c in names if c != text], F.lit(0).alias("_")).alias("rest"))

    common = index.counts.where(F.col("n_docs") >= index.min_docs).select("key")
    if keep_first:
        named = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
        first = _suspects(named, index).groupBy("key").agg(F.min("id").alias("first"))
        common = materialize(common.join(first, "key").select("key", F.coalesce(F.xxhash64("first"), F.lit(0)).alias("first")))
    held = _suspects(rows.select("id", "text"), index).join(common, "key")
    drops = (held.where("id != first") if keep_first else held).groupBy("id").agg(F.collect_set("key").alias("keys"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, data, offsets in slices(batches):
            raw, ends, texts, counts = data.tobytes(), offsets.tolist(), [], []
            for a, b, keys in zip(ends[:-1], ends[1:], some.column("keys").to_pylist()):
                whole = raw[a:b]
                lines = whole.split(b"\n")
                drop = set(keys or ())
                kept = [line for line, key in zip(lines, line_keys(whole)) if key not in drop] if drop else lines
                texts.append(b"\n".join(kept) if drop else whole)
                counts.append((len(lines), len(lines) - len(kept)))
            n_lines, n_dropped = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([some.column("rest"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines), pa.array(n_dropped)], ["rest", "text", "n_lines", "n_dropped"])

    joined = rows.join(drops, "id", "left").select("rest", "text", "keys")
    schema = StructType([joined.schema["rest"], joined.schema["text"]]).add("n_lines", LongType()).add("n_dropped", LongType())
    done = joined.mapInArrow(cut, schema)
    return done.select(*[F.col("text").alias(text) if c == text else F.col("rest")[c].alias(c) for c in names], "n_lines", "n_dropped")
