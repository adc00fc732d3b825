"""The operators of this package over a folder of tables, each with the
settings of a production run."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import byte_bpe, decontamination, html_text, line_dedup, near_neighbours, personal_data, quality, sharding, simhash, substring_dedup, token_counts
from tillstream.plans.table_jobs import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of 20-word windows that stand earlier,
    as counts and a digest of the kept text."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them,
    for every document."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.encode_and_decode(read_table(spark, folder, "documents"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt at random into 40 shards whose counts differ by one
    at most, with each one's size in a shard file and the text's checksum."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = sharding.shuffle_into_shards(docs, "doc_id", 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more share, as
    counts and a digest of the kept text."""
    docs = read_table(spark, folder, "documents")
    index = line_dedup.empty_index(spark, min_docs=10).add(docs)
    kept = line_dedup.remove_common_lines(docs, index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return near_neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels
    of the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.train(docs, labels.where(~held_out))
    scores = quality.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512
    tokens."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = html_text.extract(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each kind is known by its
    form, a digest of these places, and all places found."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number_of(kind: int) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["known"])
    counts = [number_of(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
