"""A training corpus from raw documents: drop poor texts, lines that many
documents share, near copies and benchmark passages, then encode the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from tillstream.plans.table_jobs import read_table
from tillstream.session import materialize, new_work_folder


MOST_SENT = 500_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids`` (doc_id); those without an id
    stay, and where an id repeats, all its rows go.  Up to ``MOST_SENT`` ids are
    sent to every task, which saves moving the texts; more are joined by id."""
    ids = materialize(ids.where("doc_id is not null").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_SENT else ids, "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts, by all labels there are.  Each
    row is judged by its own text, whatever its id."""
    model = quality.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.ACCEPTED)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, each of
    which stays only in the document of smallest id that holds it; those left
    without a word go.  So one whole copy of a text with many copies remains.
    A column ``n_chars``, if there is one, follows the text."""
    index = line_dedup.empty_index(spark, min_docs=10).add(docs)
    kept = line_dedup.remove_common_lines(docs, index, keep_first=True).select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each near-duplicate group, and all without
    an id.  An id that repeats stays if any of its texts does."""
    found = simhash.near_duplicates(docs, shingle=3, bits=3)
    first = F.bool_or(F.col("doc_id") == F.col("component_id"))
    return without(docs, found.groupBy("doc_id").agg(first.alias("first")).where("not first").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks.select("doc_id"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and whether decoding
    them gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("bytes", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_common_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table.  Each stage's result is written to
    the session's shared folder and read again, so none is computed twice."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
