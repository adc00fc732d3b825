"""Starting, running and fanning out checkpointed streaming queries.

Every query gets its own checkpoint folder; the library never deletes one.
File sinks are exactly once: each batch's files are committed to the sink's
``_spark_metadata`` log, and reading the folder back goes through that log.
Topic sinks are at least once: a restart may resend the last batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstream.streaming import paths

# Triggers: a batch every minute, a batch as soon as data arrives, or every
# available input in as many batches as the source's rate limits allow and
# then stop (for bounded runs and backfills).
EVERY_MINUTE: Mapping[str, object] = {"processingTime": "1 minute"}
ASAP: Mapping[str, object] = {}
AVAILABLE_NOW: Mapping[str, object] = {"availableNow": True}

_FILE_SINKS = {"json", "parquet", "csv", "text", "orc"}


@dataclass(frozen=True)
class Sink:
    """Where and how a query writes.

    ``format`` is a Spark sink: json, parquet, csv, text, orc (files, with
    ``path``), kafka (``options`` hold the servers and topic), console, or
    memory (the query's name names the in-memory table).
    """

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    output_mode: str = "append"
    trigger: Mapping[str, object] = field(default_factory=dict)

    def with_trigger(self, trigger: Mapping[str, object]) -> "Sink":
        return Sink(self.format, self.path, self.options, self.output_mode, dict(trigger))

    @property
    def is_files(self) -> bool:
        return self.format in _FILE_SINKS


def check_checkpoint(spark: SparkSession, sink: Sink, checkpoint: str) -> None:
    """Refuse a fresh checkpoint on a file sink that already holds batches.

    Batch ids restart at 0 with a new checkpoint and the sink's log skips
    ids it already holds, so the new query's output would be dropped.
    """
    if not sink.is_files or not sink.path:
        return
    sink_has_log = paths.has_entries(spark, f"{sink.path}/_spark_metadata")
    checkpoint_has_offsets = paths.has_entries(spark, f"{checkpoint}/offsets")
    if sink_has_log and not checkpoint_has_offsets:
        raise RuntimeError(
            f"sink {sink.path} already holds committed batches but checkpoint {checkpoint} is empty; "
            "a checkpoint and its output folder belong together"
        )


def start(df: DataFrame, name: str, sink: Sink, checkpoint: str | None) -> StreamingQuery:
    """Start ``df`` as a named query writing to ``sink``."""
    spark = df.sparkSession
    writer = df.writeStream.queryName(name).format(sink.format).outputMode(sink.output_mode)
    if checkpoint:
        check_checkpoint(spark, sink, checkpoint)
        writer = writer.option("checkpointLocation", checkpoint)
    if sink.options:
        writer = writer.options(**sink.options)
    if sink.path:
        writer = writer.option("path", sink.path)
    if sink.trigger:
        writer = writer.trigger(**sink.trigger)
    return writer.start()


def start_batches(
    df: DataFrame,
    name: str,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Mapping[str, object] = ASAP,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``df`` with a per-batch handler ``handle(batch_df, batch_id)``.

    The handler should be idempotent per batch id (for example, overwrite a
    folder named by the id): after a failure the last batch is replayed.
    """
    writer = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_snapshots(
    df: DataFrame,
    name: str,
    folder: str,
    checkpoint: str,
    trigger: Mapping[str, object] = ASAP,
    output_mode: str = "complete",
    fmt: str = "parquet",
    summarize: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    keys: Sequence[str] = (),
    merge_every: int = 8,
) -> StreamingQuery:
    """Write each batch's result whole to ``<folder>/batch_id=<id>``.

    For aggregations in complete mode, whose every batch re-emits the whole
    table, or in update mode, which emits the changed rows: the executors
    write them (nothing is gathered on the driver, unlike the console and
    memory sinks), and a replayed batch overwrites its own folder.  Read them
    with ``latest_snapshot`` or ``latest_changes``.  ``summarize`` is applied
    to each batch's result before it is written.

    With ``keys``, for update mode, every ``merge_every`` batches are merged into
    one that holds the newest row of each key, as many of these into a larger
    one, and so on.  A reader then opens a few folders per size, however many
    batches were ever written, and a row is rewritten once per size.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")
        size = merge_every
        while keys and (batch_id + 1) % size == 0:
            spark, first = batch.sparkSession, batch_id + 1 - size
            parts = _cover(spark, folder, first, batch_id, size // merge_every)
            _newest(spark, folder, parts, keys, fmt).write.mode("overwrite").format(fmt).save(f"{folder}/merged={first}-{batch_id}")
            size *= merge_every

    return start_batches(df, name, write, checkpoint, trigger, output_mode)


def _complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches that ``start_snapshots`` has written completely."""
    ids = sorted(int(n.split("=", 1)[1]) for n in paths.list_names(spark, folder) if n.startswith("batch_id="))
    complete = [i for i in ids if paths.exists(spark, f"{folder}/batch_id={i}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no snapshot under {folder}")
    return complete


def latest_snapshot(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The newest batch that ``start_snapshots`` has written completely."""
    return spark.read.format(fmt).load(f"{folder}/batch_id={_complete_batches(spark, folder)[-1]}")


def _cover(spark: SparkSession, folder: str, first: int, last: int, largest: int | None = None) -> list[tuple[str, int]]:
    """Folders, each with its last batch, that together hold the batches from
    ``first`` to ``last``: complete merged ones of at most ``largest`` batches
    where there are any, the largest first, and single batches elsewhere."""
    names = paths.list_names(spark, folder)
    spans = [tuple(map(int, n.split("=", 1)[1].split("-"))) for n in names if n.startswith("merged=")]
    spans += [(i, i) for i in (int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))]
    found, at = [], first
    while at <= last:
        starting = sorted((b for a, b in spans if a == at and b <= last and (largest is None or b - a < largest)), reverse=True)
        for end in starting:
            name = f"merged={at}-{end}" if end > at else f"batch_id={at}"
            if paths.exists(spark, f"{folder}/{name}/_SUCCESS"):
                found.append((f"{folder}/{name}", end))
                at = end
                break
        at += 1
    return found


def _newest(spark: SparkSession, folder: str, parts: list[tuple[str, int]], keys: Sequence[str], fmt: str) -> DataFrame:
    """The newest row of each key in ``parts``."""
    rows = reduce(DataFrame.union, [spark.read.format(fmt).load(path).withColumn("_batch", F.lit(last)) for path, last in parts])
    names = [c for c in rows.columns if c != "_batch"]
    values = F.struct(*[c for c in names if c not in keys])
    newest = rows.groupBy(*keys).agg(F.max_by(values, "_batch").alias("newest"))
    return newest.select(*[c if c in keys else F.col("newest")[c].alias(c) for c in names])


def latest_changes(spark: SparkSession, folder: str, keys: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """The whole table behind ``start_snapshots`` in update mode, whose
    batches hold only the rows that changed: the newest row of each key.
    Merged batches are read in place of those that they hold."""
    complete = _complete_batches(spark, folder)
    return _newest(spark, folder, _cover(spark, folder, complete[0], complete[-1]), keys, fmt)


def start_together(
    df: DataFrame,
    name: str,
    outputs: Mapping[str, tuple[Callable[[DataFrame], DataFrame], str]],
    folder: str,
    checkpoint: str,
    trigger: Mapping[str, object] = ASAP,
) -> StreamingQuery:
    """Feed one source to several outputs from a single read.

    ``outputs`` maps a name to a transform and a file format.  A batch is read
    once and written to ``<folder>/<name>/batch_id=<id>`` for each; its record in
    ``<folder>/committed`` follows when all are complete.  ``read_together`` gives
    committed batches only, so the outputs never disagree: a failure between two
    of them leaves a batch that no reader sees and that a restart overwrites.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for output, (transform, fmt) in outputs.items():
                transform(batch).write.mode("overwrite").format(fmt).save(f"{folder}/{output}/batch_id={batch_id}")
        finally:
            batch.unpersist()
        paths.create(batch.sparkSession, f"{folder}/committed/{batch_id}")

    return start_batches(df, name, write, checkpoint, trigger)


def read_together(spark: SparkSession, folder: str, output: str, schema: T.StructType | str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """All committed batches of one output of ``start_together``."""
    batches = [f"{folder}/{output}/batch_id={i}" for i in paths.list_names(spark, f"{folder}/committed")]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(batches)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish;
    re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"query {query.name} failed: {query.exception()}")
    return query


def stop_all(queries: Mapping[str, StreamingQuery] | list[StreamingQuery]) -> None:
    for q in queries.values() if isinstance(queries, Mapping) else queries:
        if q.isActive:
            q.stop()


def await_any(spark: SparkSession, queries: Mapping[str, StreamingQuery]) -> StreamingQuery:
    """Block until any of ``queries`` ends.  If one failed, stop the others
    and raise; a stopped or finished branch is returned."""
    while True:
        ended = [q for q in queries.values() if not q.isActive]
        if ended:
            break
        try:
            spark.streams.awaitAnyTermination(timeout=5)
        except StreamingQueryException:
            pass  # a failed query is found inactive and reported below
        spark.streams.resetTerminated()
    failed = [(name, q) for name, q in queries.items() if not q.isActive and q.exception() is not None]
    if failed:
        stop_all(queries)
        name, query = failed[0]
        raise RuntimeError(f"query {name} failed: {query.exception()}")
    return ended[0]


def fan_out(
    source: DataFrame,
    branches: Mapping[str, tuple[Callable[[DataFrame], DataFrame], Sink]],
    checkpoint_root: str,
) -> dict[str, StreamingQuery]:
    """Feed one source to several (transform, sink) branches.

    Each branch is its own named query with its own checkpoint at
    ``<checkpoint_root>/<name>``, so branches advance, fail and restart
    independently, and each reads the source itself.  If a branch fails to
    start, the ones already started are stopped.
    """
    started: dict[str, StreamingQuery] = {}
    try:
        for name, (transform, sink) in branches.items():
            started[name] = start(transform(source), name, sink, f"{checkpoint_root}/{name}")
    except Exception:
        stop_all(started)
        raise
    return started
