"""Nearest vectors by inner product, for a set of query rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
LEAF = 128
BLOCK_ROWS = 8192


def chi_square(x: np.ndarray, freedom: int = PROJECTED) -> np.ndarray:
    """The chi-square distribution function, for an even degree of freedom."""
    half = np.minimum(x, 2000) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Split points at the median of their widest dimension until at most
    ``leaf`` are left; returns the rows of each leaf."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            done.append(rows)
            continue
        inside = points[rows]
        rows = rows[np.argsort(inside[:, np.argmax(np.ptp(inside, axis=0))], kind="stable")]
        todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return done


def search_block(queries: np.ndarray, vectors: np.ndarray, k: int, longest: float, sure: float) -> tuple[np.ndarray, np.ndarray]:
    """For each query the rows and inner products of the ``k`` best vectors of a
    block (row -1 where there are fewer); of equal products the smaller row.

    An extra coordinate gives all vectors the same length, so the largest inner
    product is the least distance.  Gaussian (2-stable) projections keep
    distances up to a chi-square factor.  Leaves of a kd-tree over the
    projected vectors are taken in order of their distance to the projected
    query, and their vectors verified in full, until a vector nearer than the
    k-th found would, with probability ``sure``, have come up already.

    All vectors share the same few projections, so where they differ from a
    query in much the same direction, as with uneven lengths or a common mean,
    the test errs for all of them at once.  Every leaf left out is therefore
    checked afterwards: a leaf is passed over only if the ball around its vectors
    holds no product as large as the k-th found.
    """
    rng = np.random.default_rng(1)
    directions = rng.standard_normal((vectors.shape[1] + 1, PROJECTED))
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    points, wanted = vectors @ directions[:-1] + rest[:, None] * directions[-1], queries @ directions[:-1]
    leaves = kd_leaves(points)
    low, high = np.array([points[rows].min(0) for rows in leaves]), np.array([points[rows].max(0) for rows in leaves])
    away = sum(np.maximum(np.maximum(low[:, i] - wanted[:, i, None], wanted[:, i, None] - high[:, i]), 0) ** 2 for i in range(PROJECTED))
    order = np.argsort(away, axis=1)
    best, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    seen = np.zeros(away.shape, bool)

    def verify(some: np.ndarray, number: int) -> None:
        seen[some, number] = True
        found = leaves[number]
        score = queries[some] @ vectors[found].T
        better = (score >= best[some, -1:]).any(1)
        some, score = some[better], score[better]
        score = np.hstack([best[some], score])
        row = np.hstack([rows[some], np.tile(found, (len(some), 1))])
        top = np.argpartition(-score, k - 1, axis=1)[:, :k]
        tied = (score >= np.take_along_axis(score, top, 1).min(1, keepdims=True)).sum(1) > k
        top[tied] = np.lexsort((row[tied], -score[tied]), axis=1)[:, :k]
        score, row = np.take_along_axis(score, top, 1), np.take_along_axis(row, top, 1)
        top = np.argsort(-score, axis=1)
        best[some], rows[some] = np.take_along_axis(score, top, 1), np.take_along_axis(row, top, 1)

    lengths = (queries**2).sum(1) + longest**2
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = order[active, turn]
        farthest = np.maximum(lengths[active] - 2 * best[active, -1], 1e-12 * lengths[active])
        go_on = chi_square(away[active, leaf] / farthest) < sure
        active, leaf = active[go_on], leaf[go_on]
        for number in np.unique(leaf):
            verify(active[leaf == number], number)

    size = np.sqrt((queries**2).sum(1))
    for number, found in enumerate(leaves):
        center = vectors[found].mean(0)
        radius = np.sqrt(((vectors[found] - center) ** 2).sum(1).max())
        most = queries @ center + size * (radius + 1e-9 * longest)
        left = np.flatnonzero(~seen[:, number] & ~(most < best[:, -1]))
        if len(left):
            verify(left, number)
    return rows, best


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, values = table.column("id").to_numpy(), table.column("vector").combine_chunks()
    values = values.flatten() if isinstance(values, pa.ListArray) else pa.concat_arrays([c.flatten() for c in values.chunks])
    return ids, values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def nearest(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20, sure: float = 0.97) -> DataFrame:
    """For every row that ``is_query`` names, the ``k`` rows of largest inner
    product but itself: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``
    (the inner product in double precision).  Equal scores rank by id.

    Null and zero vectors, those with a null or non-finite component and those
    of another length than most take no part, nor do rows without an id; rows
    that repeat an id count once.  With fewer than ``k`` candidates all are
    returned; an empty table gives an empty result.

    Vectors and queries are dealt into blocks of about ``BLOCK_ROWS`` rows, and
    each pair of blocks is searched by one task.  Equal vectors of a block are
    searched as one, so copies cost nothing.  The result is exact; ``sure`` is the
    share of true neighbours that the first, approximate pass should find.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(vec_id).isNotNull() & usable).withColumn("_query", is_query)
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce("_query", F.lit(False)).alias("query"))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("query").alias("queries"), F.sqrt(F.max(square)).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, n, queries, longest = most or (0, 0, 0, 0.0)
    rows = rows.where(F.size("vector") == size)
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-queries // BLOCK_ROWS))

    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    query_block = F.pmod(F.xxhash64("id"), F.lit(query_blocks))
    candidates = rows.select("id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    wanted = rows.where("query").select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), query_block.alias("query_block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)}
        if len(left) and len(right):
            (ids, found), (query_ids, asked) = _matrix(left), _matrix(right)
            order = np.argsort(ids)
            ids, found = ids[order], found[order]
            _, first, group = np.unique(found.view(f"V{8 * size}").ravel(), return_index=True, return_inverse=True)
            # Distinct vectors in the order of their smallest ids, which decides between equal scores.
            by_id = np.argsort(first)
            first, group = first[by_id], np.argsort(by_id)[group]
            # Of equal vectors, the k + 1 smallest ids can be among the nearest.
            members = np.argsort(group, kind="stable")
            starts = np.concatenate(([0], np.cumsum(np.bincount(group))))
            row, score = search_block(asked, found[first], k + 1, longest, sure)
            asked_row, at = np.nonzero(row >= 0)
            row, score = row[asked_row, at], score[asked_row, at]
            copies = np.minimum(np.diff(starts)[row], k + 1)
            place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            vec = ids[members[np.repeat(starts[row], copies) + place]]
            query, score = np.repeat(asked_row, copies), np.repeat(score, copies)
            order = np.lexsort((vec, -score, query))
            order = order[vec[order] != query_ids[query[order]]]
            query, vec, score = query[order], vec[order], score[order]
            begin = np.searchsorted(query, query)
            near = np.arange(len(query)) - begin < k
            out = {"query_id": query_ids[query[near]], "vec_id": vec[near], "score": score[near]}
        return pa.table(out)

    pairs = candidates.groupBy("block", "query_block").cogroup(wanted.groupBy("block", "query_block"))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
