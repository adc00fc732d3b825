"""SimHash fingerprints of texts, and groups of texts whose fingerprints are
a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.components import connected_components, local_roots
from tillstream.llm.text import slices
from tillstream.session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, np.uint64)
CHUNK = 1 << 16
MOST_IN_BUCKET = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """Each bit that more than half of the text's shingle hashes have set."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))
    total, count, h = np.zeros(64, np.int64), len(words) - size + 1, xxhash.xxh64_intdigest
    for at in range(0, count, CHUNK):
        end = min(at + CHUNK, count)
        hashes = [h(joined[a:b], 42) for a, b in zip(starts[at:end].tolist(), (starts[at + size : end + size] - 1).tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * total > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every whole text, the fingerprint as a signed
    64-bit integer; zero for a text without words or a null one."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            raw, ends = data.tobytes(), offsets.tolist()
            found = [fingerprint(raw[a:b], shingle) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(of_batches, "doc_id long, fingerprint long")


def near_links(values: np.ndarray, bucket: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of one bucket that differ in at most ``bits``
    bits, reduced to one link from each value to the least of its group.
    Rows come ordered by bucket.

    A table of distances to the pivots is made first.  By the triangle
    inequality two values can't be nearer than the largest difference between
    their rows of it; pairs beyond ``bits`` there are discarded, and the rest
    compared bit by bit.
    """
    distance = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    left, right, row, lag = np.zeros(0, np.int64), np.zeros(0, np.int64), np.arange(len(values)), 1
    while len(row):
        row = row[row + lag < len(values)]
        row = row[bucket[row] == bucket[row + lag]]
        near = row
        for pivot in range(len(PIVOTS)):
            near = near[np.abs(distance[near, pivot] - distance[near + lag, pivot]) <= bits]
        near = near[np.bitwise_count(values[near] ^ values[near + lag]) <= bits]
        left, right, lag = np.concatenate((left, near)), np.concatenate((right, near + lag)), lag + 1
        if len(left) > 4 * len(values) or not len(row):
            root = local_roots(len(values), left, right)
            left = np.flatnonzero(root != np.arange(len(values)))
            right = root[left]
    return left, right


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup ordered batches so that no bucket is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        bucket = table.column("bucket").to_numpy()
        cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3, blocks: int | None = None) -> DataFrame:
    """Groups of documents whose fingerprints are linked, each link at most
    ``bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the least
    doc_id that the document reaches through links, itself included.  Texts
    without words share fingerprint zero and link like any other.  Rows with a
    null id get a component but never name one unless all of it are null;
    repeated rows each give a row; other columns are not read.

    Equal fingerprints become one value first.  The 64 bits are cut into
    ``blocks`` blocks (default ``bits + 2``); two values within ``bits`` bits
    agree on ``blocks - bits`` whole blocks at least, so they share a bucket
    for one choice of blocks.  Within a bucket, pivot distances discard pairs
    before any comparison.  A bucket of many values is dealt out as pairs of
    chunks, so that no task holds more than two chunks of it, and each task
    returns one link per value, not all pairs.  Take more blocks where there
    are so many documents that unrelated ones crowd the buckets.
    """
    blocks = blocks or bits + 2
    prints = materialize(fingerprints(docs, doc_id, text, shingle))
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))

    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - 2**64 if mask >= 2**63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])
    rows = values.select("fingerprint", F.explode(keys).alias("key"))
    shared = rows.groupBy("key").count().where("count > 1")
    chunks = F.ceil(F.col("count") / MOST_IN_BUCKET).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.greatest(F.col("chunks") - 1, F.lit(0))), lambda c: F.struct(F.least(c, F.col("own")).alias("i"), F.greatest(c, F.col("own")).alias("j")))
    # With several chunks, the pair (i, i) adds nothing to the pairs (i, j).
    others = F.when(F.col("chunks") == 1, others).otherwise(F.filter(others, lambda p: p["i"] != p["j"]))
    rows = rows.join(shared, "key").withColumn("chunks", chunks).withColumn("own", own).select("fingerprint", "key", F.explode(others).alias("pair")).select(F.xxhash64("key", "pair").alias("bucket"), "fingerprint")

    def of_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            found = table.column("fingerprint").to_numpy()
            left, right = near_links(found.view(np.uint64), table.column("bucket").to_numpy(), bits)
            yield pa.RecordBatch.from_arrays([pa.array(found[left]), pa.array(found[right])], ["a", "b"])

    links = materialize(rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(of_buckets, "a long, b long").distinct())
    of_value = connected_components(links)
    # A component found by least fingerprint is renamed to its least doc_id.
    named = values.join(of_value.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("low").alias("component_id"))
    moved = named.join(least, "component").where(~F.col("component_id").eqNullSafe(F.col("low"))).select("fingerprint", "component_id")
    low = values.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "low").alias("component_id"))
    return prints.join(low, "fingerprint").select("doc_id", "fingerprint", "component_id")
