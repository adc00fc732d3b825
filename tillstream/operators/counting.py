"""Counting words and keys, exactly and with bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import split_words
from tillstream.operators._columns import as_column


def explode_tokens(
    df: DataFrame,
    column: Column | str = "value",
    alias: str = "word",
    separator: str = " ",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per token of each line, ``keep`` columns repeated; a null
    line gives no row."""
    return df.select(*keep, F.explode(split_words(as_column(column), separator)).alias(alias))


def group_count(df: DataFrame, keys: Sequence[str] | str, alias: str = "count") -> DataFrame:
    """Rows per key as a non-null bigint.

    Spark aggregates partially on the map side before the shuffle, so a hot
    key (one word making up a third of the text) reaches the exchange as one
    row per map task, not as a third of the data.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    out = df.groupBy(*keys).count()
    return out if alias == "count" else out.withColumnRenamed("count", alias)


def approx_distinct(df: DataFrame, column: str, alias: str, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct values of ``column``, as one bigint row.

    HyperLogLog++ (``approx_count_distinct``): each task keeps a fixed-size
    register array and the arrays merge by maximum, so the estimate does not
    depend on partitioning, batching or repeated values, and a streaming
    aggregation keeps state of constant size.
    """
    return df.agg(F.approx_count_distinct(column, relative_sd).cast("bigint").alias(alias))


def heavy_hitters(
    df: DataFrame,
    column: str = "value",
    share: float = 0.001,
    separator: str = " ",
    word_alias: str = "word",
    count_alias: str = "count_estimate",
) -> DataFrame:
    """Tokens that make up at least ``share`` of all tokens, with counts.

    Two passes with bounded state.  First, every task keeps a frequent-items
    sketch of ``8/share`` counters; sketches merge within groups of tasks and
    then all together.  Its error stays under half of ``share``, so the
    ``2/share`` highest estimates hold every token at or above ``share`` of
    the total.  Second, the tokens are matched against these candidates (a
    broadcast of at most ``2/share`` words) and counted exactly, all other
    tokens collapsing into one group that yields the total.  The reported
    counts are exact.
    """
    if not 8e-6 <= share < 1:
        raise ValueError("share must lie between 0.000008 and 1")
    tokens = explode_tokens(df, column, "__token", separator)
    tracked, most = math.ceil(8 / share), math.ceil(2 / share)
    sketches = tokens.groupBy((F.spark_partition_id() % 64).alias("__group")).agg(
        F.expr(f"approx_top_k_accumulate(__token, {tracked})").alias("__sketch")
    )
    top = F.expr(f"approx_top_k_estimate(approx_top_k_combine(__sketch, {tracked}), {most})")
    candidates = sketches.agg(top.alias("__top")).select(F.inline("__top")).toDF("__token", "__estimate").select(
        "__token", F.lit(True).alias("__candidate")
    )
    grouped = (
        tokens.join(F.broadcast(candidates), "__token", "left")
        .groupBy(F.when(F.col("__candidate"), F.col("__token")).alias("__word"))
        .agg(F.count(F.lit(1)).alias("__count"))
    )
    # At most 2/share + 1 rows remain, so a window over all of them is small.
    with_total = grouped.withColumn("__total", F.sum("__count").over(Window.partitionBy()))
    return with_total.filter(
        F.col("__word").isNotNull() & (F.col("__count") >= F.lit(share) * F.col("__total"))
    ).select(F.col("__word").alias(word_alias), F.col("__count").cast("bigint").alias(count_alias))
