"""Hard negatives: rows of another label that lie almost as near to an anchor
as its own kind does."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.session import materialize

ANCHOR_ROWS = 2048
CANDIDATE_ROWS = 8192
AT_ONCE = 1 << 21


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, a row per anchor.

    A double holds whole numbers up to 2**53.  The components of several
    candidates, made positive by a bias, are set side by side in fields of one
    such number (Kronecker substitution), so one multiplication with an anchor's
    component serves all of them.  A field is wide enough for any sum, and the
    bias is taken off after the fields are cut apart.
    """
    bias = int(np.abs(candidates).max(initial=0))
    most = int(np.abs(anchors).sum(1, dtype=np.int64).max(initial=0)) * 2 * bias
    width = (2 * most + 1).bit_length()
    fields = 53 // width
    if not fields:
        if most >= 2**62:
            raise ValueError("scores do not fit into 64 bits")
        return anchors.astype(np.int64) @ candidates.T.astype(np.int64)
    n = -(-len(candidates) // fields) * fields
    biased = np.zeros((n, candidates.shape[1]), np.int64)
    biased[: len(candidates)] = candidates + bias
    shifts = width * np.arange(fields)
    packed = (biased.reshape(-1, fields, candidates.shape[1]) << shifts[:, None]).sum(1)
    # Sums of signed anchor components may be negative; an offset in each field keeps it from borrowing from the next.
    total = (anchors.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64) + (most << shifts).sum()
    scores = (total[:, :, None] >> shifts) & ((1 << width) - 1)
    return scores.reshape(len(anchors), n)[:, : len(candidates)] - most - bias * anchors.sum(1, dtype=np.int64)[:, None]


def _first(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores that fit, per row; of equal
    ones the first columns."""
    order = np.where(fits, scores, np.iinfo(np.int64).min)
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _ in range(k):
        best = order.argmax(1)
        row = np.flatnonzero(fits[np.arange(len(fits)), best])
        if not len(row):
            break
        rows.append(row)
        columns.append(best[row])
        order[row, best[row]] = np.iinfo(np.int64).min
        fits[row, best[row]] = False
    return np.concatenate(rows), np.concatenate(columns)


def _vectors(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks()
    values = values.flatten() if isinstance(values, pa.ListArray) else pa.concat_arrays([c.flatten() for c in values.chunks])
    return values.to_numpy().reshape(len(table), -1)


def _blocks(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of some anchors at a time with all candidates of the block."""
    asked, found = _vectors(anchors), _vectors(candidates)
    step = max(1, AT_ONCE // len(found))
    for at in range(0, len(asked), step):
        yield slice(at, at + step), packed_products(asked[at : at + step], found)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "vector", label: str = "label",
    positives: int = 5, negatives: int = 3, nearest: int = 95, farthest: int = 50,
    anchor_rows: int = ANCHOR_ROWS, candidate_rows: int = CANDIDATE_ROWS,
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels whose score is between
    ``farthest`` and ``nearest`` percent of the positive's.

    Scores are inner products of whole-number vectors; equal ones rank by id.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or label, and
    vectors that are null, hold a null or differ in length from most, take no
    part; rows that repeat an id count once (the least label and vector).
    Anchors without a positive or a fitting negative give no row, nor does an
    empty table.  Sums beyond 64 bits raise an error.

    Anchors and candidates are dealt into blocks, and a task compares one block
    of each, so memory is bounded at any size; the work grows as anchors times
    rows.  It is done twice: for the positives, then for rows between their
    limits.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor")).select("id", "row.label", "row.vector", "anchor")
    rows = materialize(rows)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, n, asked = most or (0, 0, 0)
    rows = rows.where(F.size("vector") == size)
    blocks, anchor_blocks = max(1, -(-n // candidate_rows)), max(1, -(-asked // anchor_rows))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    pair = ("anchor_block", "block")
    candidates = rows.select("id", "label", "vector", dealt(blocks).alias("block"), every(anchor_blocks).alias("anchor_block")).groupBy(*pair)
    anchors = rows.where("anchor").select("id", "label", "vector", dealt(anchor_blocks).alias("anchor_block"), every(blocks).alias("block"))

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(left) and len(right):
            right = right.sort_by("id")
            ids, found = left.column("id").to_numpy(), right.column("id").to_numpy()
            _, codes = np.unique(np.concatenate([t.column("label").to_numpy(zero_copy_only=False) for t in (left, right)]), return_inverse=True)
            for some, scores in _blocks(left, right):
                fits = (codes[: len(left)][some, None] == codes[len(left) :]) & (ids[some, None] != found)
                row, column = _first(scores, fits, positives)
                out.append((ids[some][row], found[column], scores[row, column]))
        return pa.table(dict(zip(("id", "positive_id", "positive_score"), map(np.concatenate, zip(*out)))))

    best = anchors.groupBy(*pair).cogroup(candidates).applyInArrow(same_label, "id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    best = best.withColumn("place", place).where(F.col("place") <= positives)
    chosen = materialize(best.groupBy("id").agg(F.collect_list("positive_id").alias("positive_id"), F.collect_list("positive_score").alias("positive_score")))

    def other_label(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 5]
        if len(left) and len(right):
            right = right.sort_by("id")
            ids, found = left.column("id").to_numpy(), right.column("id").to_numpy()
            _, codes = np.unique(np.concatenate([t.column("label").to_numpy(zero_copy_only=False) for t in (left, right)]), return_inverse=True)
            has = np.array([len(p) for p in left.column("positive_id").to_pylist()])
            positive, score = (np.zeros((len(left), positives), np.int64) for _ in range(2))
            for name, table in (("positive_id", positive), ("positive_score", score)):
                table[np.arange(positives) < has[:, None]] = np.concatenate(left.column(name).to_pylist())
            for some, scores in _blocks(left, right):
                other = codes[: len(left)][some, None] != codes[len(left) :]
                for i in range(int(has[some].max())):
                    limit = score[some, i, None]
                    fits = other & (100 * scores >= farthest * limit) & (100 * scores <= nearest * limit) & (i < has[some, None])
                    row, column = _first(scores, fits, negatives)
                    out.append((ids[some][row], positive[some, i][row], found[column], score[some, i][row], scores[row, column]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), map(np.concatenate, zip(*out)))))

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    with_positives = anchors.join(chosen, "id")
    with_positives = with_positives.select([F.col(c).alias(c) for c in with_positives.columns])
    near = with_positives.groupBy(*pair).cogroup(candidates).applyInArrow(other_label, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    near = near.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return near.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
