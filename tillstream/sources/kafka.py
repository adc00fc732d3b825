"""Topic sources and the bounded topic writer.

These need Spark's Kafka connector on the classpath
(``org.apache.spark:spark-sql-kafka-0-10_2.13`` matching the Spark version)
and a broker reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(
    bootstrap_servers: str,
    topic: str | None = None,
    subscribe: str | None = None,
    starting_offsets: str | None = None,
    ending_offsets: str | None = None,
    **extra: str,
) -> dict[str, str]:
    """Connector options; ``subscribe`` for reading, ``topic`` for writing."""
    if not bootstrap_servers:
        raise ValueError("bootstrap servers are required")
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if subscribe:
        opts["subscribe"] = subscribe
    if topic:
        opts["topic"] = topic
    if starting_offsets:
        opts["startingOffsets"] = starting_offsets
    if ending_offsets:
        opts["endingOffsets"] = ending_offsets
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Every record of ``topic`` as a stream, from the earliest offset.

    Rows: key, value (binary), topic, partition, offset, timestamp,
    timestampType.  Consumed offsets live in the query's checkpoint, so a
    restart resumes after the last committed batch.
    """
    extra = {}
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        extra["minPartitions"] = str(min_partitions)
    opts = kafka_options(bootstrap_servers, subscribe=topic, starting_offsets=starting_offsets, **extra)
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_table(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The records of ``topic`` from the earliest to the latest offset, as a
    bounded table, neither decoded nor deduplicated."""
    opts = kafka_options(bootstrap_servers, subscribe=topic, starting_offsets="earliest", ending_offsets="latest")
    return spark.read.format("kafka").options(**opts).load()


def as_topic_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Key and value columns as the connector writes them: strings become
    UTF-8 bytes and a null key makes a keyless record."""
    return df.select(F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))


def write_kafka_table(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish every row of a bounded table to ``topic`` in one run; a rerun
    publishes every row again."""
    as_topic_records(df).write.format("kafka").options(**kafka_options(bootstrap_servers, topic=topic)).save()
