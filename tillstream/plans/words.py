"""Word counting over text lines, exact and approximate.

A word is what lies between single spaces (U+0020) and nothing else: tabs,
no-break spaces and carriage returns stay inside words; leading, trailing
or doubled spaces give empty words; an empty line is one empty word and a
null line has none.  Case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.text import split_words
from tillstream.operators.counting import approx_distinct, explode_tokens, group_count, heavy_hitters


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """(word, count) over all lines; count is a non-null bigint.

    On a stream this is a stateful aggregation: run it in complete mode to
    re-emit the whole table after each batch, with state kept in the
    checkpoint across restarts.
    """
    return group_count(explode_tokens(lines, column, "word"), "word", "count")


def approx_distinct_words(lines: DataFrame, column: str = "value", relative_sd: float = 0.007) -> DataFrame:
    """One row, distinct_words: the estimated number of distinct words, from
    a HyperLogLog++ sketch of fixed size (2^15 registers, about 0.7%
    standard error, so a 3% error bound holds with a margin of over four
    standard errors).  Each task pays a fixed cost that grows with the
    register count, so finer sketches are slower on many small tasks."""
    return approx_distinct(explode_tokens(lines, column, "word"), "word", "distinct_words", relative_sd)


def line_and_word_estimate(lines: DataFrame, column: str = "value", sketch_bits: int = 15) -> DataFrame:
    """One row: ``lines``, their exact number, null ones included, and
    ``distinct_words``, an estimate with a standard error of about 0.6%.

    For streams: the state is this one row, whose HyperLogLog sketch has
    ``2 ** sketch_bits`` registers however many words arrive, kept as one
    binary value (``approx_count_distinct`` keeps thousands of columns, which
    every micro-batch compiles and saves anew)."""
    tokens = lines.select(F.posexplode_outer(split_words(column)).alias("place", "word"))
    # Words enter as hashes, since the sketch passes over empty strings.
    word = F.when(F.col("word").isNotNull(), F.xxhash64("word"))
    return tokens.agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(word, sketch_bits)), F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def heavy_hitter_words(lines: DataFrame, column: str = "value", share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all words, with their counts,
    found with state bounded by ``2/share`` counters per task."""
    return heavy_hitters(lines, column, share=share, word_alias="word", count_alias="count_estimate")


def audit_word_counts(spark: SparkSession, checkpoint: str, published: DataFrame) -> DataFrame:
    """(word, state_count, published_count) for every word that the running word
    count of ``checkpoint`` has stored or that its last complete table holds; a
    count is null where the word is missing.  The stored state itself is read, so
    the two differ if a restart lost, repeated or failed to publish something."""
    state = spark.read.format("statestore").load(checkpoint)
    stored = state.select(F.col("key.word").alias("word"), F.col("value")[state.schema["value"].dataType.names[0]].alias("state_count"))
    return stored.join(published.select("word", F.col("count").alias("published_count")), "word", "full")
