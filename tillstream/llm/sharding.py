"""A uniform shuffle of rows into shards of exact size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shard_counts(block_sizes: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """How many rows each block sends to each shard, drawn as a uniform
    shuffle of all rows would deal them: each block draws without replacement
    from the places still free (a multivariate hypergeometric draw).  Shard
    sizes differ by one row at most."""
    total, rng = sum(block_sizes), np.random.default_rng(seed)
    free = np.array([total // n_shards + (i < total % n_shards) for i in range(n_shards)], np.int64)
    drawn = []
    for size in block_sizes:
        row, left, places = [], size, int(free.sum())
        for places_here in free.tolist():
            row.append(hypergeometric(rng, places_here, places - places_here, left))
            left, places = left - row[-1], places - places_here
        free -= row
        drawn.append(row)
    return drawn


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` places drawn from ``good + bad`` are good ones, for
    any number of places.

    The chances are built outward from the likeliest count by the ratio of
    neighbouring ones.  Counts more than twelve standard deviations away are
    left out; together they are less likely than a double can tell from zero.
    """
    places = good + bad
    share = good / max(places, 1)
    spread = (sample * share * (1 - share) * (places - sample) / max(places - 1, 1)) ** 0.5
    likeliest, reach = (sample + 1) * (good + 1) // (places + 2), int(12 * spread) + 50
    low, high = max(0, sample - bad, likeliest - reach), min(good, sample, likeliest + reach)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - x) * (sample - x)) - np.log((x + 1) * (bad - sample + x + 1))
    chance = np.concatenate(([0.0], np.cumsum(steps)))
    total = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(total, rng.random() * total[-1], "right"))


def shuffle_into_shards(rows: DataFrame, key: str, n_shards: int, seed: int = 0, blocks: int | None = None) -> DataFrame:
    """Deal all rows into ``n_shards`` shards in uniformly random order.

    Returns the rows with ``shard`` (0 to n_shards - 1) and ``slot`` (the
    place in the shard, from 0 without gaps); columns of these names are
    replaced.  Shard sizes differ by one row at most.

    Rows are first dealt into ``blocks`` (default: the session's shuffle
    partitions) by a hash of the whole row, so a repeated key does not crowd
    one block.  One small matrix says how many rows each block gives each
    shard; within a block a random order decides which.  Inside a shard, rows
    are ordered at random again, in sub-blocks whose starts follow from their
    counts, so no task sorts a whole shard.  All random values are hashes of
    the row and the seed: a task that runs again deals the same.

    Null keys are keys like any other, repeated rows each get a slot of their
    own, and an empty table gives an empty result.
    """
    spark = rows.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*names).alias("row"), F.xxhash64(F.lit(seed), *[F.col(c) for c in ([key] if key in names else names)]).alias("r"))
    # Rows that share the key draw apart by their whole content.
    keyed = keyed.select("row", F.xxhash64("r", "row").alias("r")).withColumn("block", F.pmod(F.xxhash64("r", F.lit(1)), F.lit(blocks)))

    sizes = {r["block"]: r["count"] for r in keyed.groupBy("block").count().collect()}
    drawn = shard_counts([sizes[b] for b in sorted(sizes)], n_shards, seed)
    ends = spark.createDataFrame([(b, np.cumsum(row).tolist()) for b, row in zip(sorted(sizes), drawn)], "block long, ends array<long>")
    in_block = Window.partitionBy("block").orderBy("r")
    dealt = (
        keyed.withColumn("n", F.row_number().over(in_block))
        .join(F.broadcast(ends), "block")
        .select("row", F.size(F.filter("ends", lambda end: end < F.col("n"))).alias("shard"), F.xxhash64("r", F.lit(2)).alias("r"))
        .withColumn("part", F.pmod(F.xxhash64("r", F.lit(3)), F.lit(max(1, blocks // n_shards))))
    )
    in_shard = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(in_shard), F.lit(0)).alias("before"))
    return dealt.withColumn("n", F.row_number().over(Window.partitionBy("shard", "part").orderBy("r"))).join(F.broadcast(before), ["shard", "part"]).select("row.*", "shard", (F.col("before") + F.col("n") - 1).alias("slot"))
