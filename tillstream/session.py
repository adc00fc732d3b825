"""Where jobs keep their working files.

Checkpoints, staged copies and sink folders must live on storage that every
executor and a restarted driver can reach.  The cluster names that place in
``spark.checkpoint.dir``; jobs that need a folder of their own take a fresh
one below it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.  Where none is set, a session
    that runs on one machine takes a temporary one; on a cluster, whose
    executors could not reach it, that is an error."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to shared storage")
        root = tempfile.mkdtemp(prefix="tillstream-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """The rows computed once and written to the checkpoint folder, so that
    every later read sees the same ones, lost executors or not."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Resolve column names case-sensitively inside the block, so that JSON
    keys differing only in case stay separate fields.  A streaming query
    keeps the setting it was started with."""
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_settings(total_cores: int, input_bytes: int | None = None, large_state: bool = True) -> dict[str, str]:
    """Session settings for running the jobs on a cluster.

    Adaptive execution re-plans at run time: it coalesces small shuffle
    partitions, splits skewed join partitions and picks broadcast joins from
    measured sizes.  The initial shuffle partition count is sized so that a
    partition holds about 256 MiB of input (at least three per core), and
    file splits are 256 MiB.  With ``large_state`` the streaming state
    store (running word counts keep one entry per distinct word) lives in
    RocksDB off the JVM heap, with changelog checkpoints.  Pass the result
    to ``SparkSession.builder.config(map=...)``; a stateful query keeps the
    state store it was first started with.
    """
    target = 256 * 1024 * 1024
    partitions = max(3 * total_cores, (input_bytes or 0) // target)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    if large_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
        settings["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    return settings
