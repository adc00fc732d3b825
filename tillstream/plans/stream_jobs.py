"""The streaming jobs: files, Parquet and topic records to flat line items,
loyalty notifications, raw archives, running word counts, and the
two-output invoice job with and without a staged copy of its source.

Every job takes its source as a DataFrame (or a folder) and its outputs as
``Sink`` values, so the same job runs against a topic or a landing folder.
Each query has its own checkpoint; a restart continues where it stopped.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.schema_drift import file_types, schema_changes
from tillstream.operators.validation import quarantined_records, usable_records
from tillstream.plans.alarms import unanswered_notifications
from tillstream.plans.archive import without_resends
from tillstream.plans.invoices import (
    FLAT_DECODE_SCHEMA,
    LOYALTY_RATE,
    flatten_invoice_records,
    flatten_invoices,
    loyalty_points,
    notification_records,
    notifications_of_records,
)
from tillstream.plans.ledger import card_balances, ledger_entries
from tillstream.plans.versions import latest_versions, timely_invoices
from tillstream.plans.words import line_and_word_estimate, word_count
from tillstream.schemas import INVOICE_SCHEMA, RECORD_SCHEMA
from tillstream.session import materialize
from tillstream.sources.files import LINE_SCHEMA, file_stream, json_stream, parquet_stream
from tillstream.sources.kafka import kafka_options
from tillstream.streaming import paths
from tillstream.streaming.queries import (
    ASAP,
    AVAILABLE_NOW,
    EVERY_MINUTE,
    Sink,
    fan_out,
    latest_changes,
    run_to_end,
    start,
    start_batches,
    start_snapshots,
    start_together,
)


def json_files_sink(path: str, trigger: Mapping[str, object] = EVERY_MINUTE) -> Sink:
    """JSON-lines files, exactly once; timestamps keep microseconds."""
    return Sink("json", path, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}, trigger=dict(trigger))


def parquet_files_sink(path: str, trigger: Mapping[str, object] = EVERY_MINUTE) -> Sink:
    return Sink("parquet", path, trigger=dict(trigger))


def topic_sink(bootstrap_servers: str, topic: str, trigger: Mapping[str, object] = ASAP) -> Sink:
    """Key and value rows published to ``topic``, at least once."""
    return Sink("kafka", None, kafka_options(bootstrap_servers, topic=topic), trigger=dict(trigger))


def flatten_invoice_files_job(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    trigger: Mapping[str, object] = EVERY_MINUTE,
    max_files_per_trigger: int | None = 1,
    clean_source: str | None = None,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """JSON-lines invoice files landing in ``landing`` to flat line items as
    JSON-lines files in ``output``; one file per micro-batch by default;
    consumed files are deleted or archived only when asked.  Only the fields
    of the flat line are parsed."""
    invoices = json_stream(
        spark,
        landing,
        FLAT_DECODE_SCHEMA,
        max_files_per_trigger=max_files_per_trigger,
        clean_source=clean_source,
        archive_dir=archive_dir,
    )
    flat = flatten_invoices(invoices, decoded=True)
    return start(flat, "flatten_invoice_files", json_files_sink(output, trigger), checkpoint)


def flatten_invoices_parquet_job(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    trigger: Mapping[str, object] = EVERY_MINUTE,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """New Parquet files of nested invoices to flat line items as Parquet."""
    invoices = parquet_stream(spark, landing, INVOICE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return start(flatten_invoices(invoices), "flatten_invoices_parquet", parquet_files_sink(output, trigger), checkpoint)


def flatten_invoice_topic_job(
    records: DataFrame, output: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE
) -> StreamingQuery:
    """Topic records to flat line items as JSON-lines files."""
    return start(flatten_invoice_records(records), "flatten_invoice_topic", json_files_sink(output, trigger), checkpoint)


def notify_loyalty_job(records: DataFrame, sink: Sink, checkpoint: str, include_invoice: bool = False) -> StreamingQuery:
    """Publish one notification per record to ``sink`` (a topic, triggered
    as soon as data arrives, in production)."""
    return start(notifications_of_records(records, include_invoice), "notify_loyalty", sink, checkpoint)


def archive_records_job(
    records: DataFrame, output: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE
) -> StreamingQuery:
    """Copy raw records, undecoded, to Parquet files for replay and audit.
    The file sink's commit log and the checkpoint make every record land
    exactly once across restarts."""
    raw = records.select(*RECORD_SCHEMA.fieldNames())
    return start(raw, "archive_records", parquet_files_sink(output, trigger), checkpoint)


def archive_once_job(
    records: DataFrame, output: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE, delay_hours: int = 24
) -> StreamingQuery:
    """The archive without resends: a payload that a producer sends again
    within ``delay_hours`` is stored once."""
    return start(without_resends(records, delay_hours), "archive_once", parquet_files_sink(output, trigger), checkpoint)


def missing_lines_job(
    notifications: DataFrame, lines: DataFrame, output: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE, delay_minutes: int = 60
) -> StreamingQuery:
    """Notifications that no invoice line followed in time, as Parquet files."""
    missing = unanswered_notifications(notifications, lines, delay_minutes)
    return start(missing, "missing_lines", parquet_files_sink(output, trigger), checkpoint)


def invoice_branches(
    notify_sink: Sink, flat_sink: Sink, carry: tuple[str, ...] = ()
) -> dict[str, tuple]:
    """The two outputs of the invoice job as (transform, sink) branches,
    named ``notifications`` and ``flat_lines``.  Each decodes only the fields
    it needs.  ``carry`` keeps record columns in both outputs (for auditing
    file outputs; not for topics)."""
    return {
        "notifications": (lambda df: notifications_of_records(df, True, carry=carry), notify_sink),
        "flat_lines": (lambda df: flatten_invoice_records(df, carry=carry), flat_sink),
    }


def invoice_multi_query(
    records: DataFrame,
    notify_sink: Sink,
    flat_sink: Sink,
    checkpoint_root: str,
    carry: tuple[str, ...] = (),
    only: tuple[str, ...] | None = None,
) -> dict[str, StreamingQuery]:
    """One record stream to two independent outputs: four-field loyalty
    notifications and flat line items.

    Two named queries, ``notifications`` and ``flat_lines``, each with its
    own checkpoint at ``<checkpoint_root>/<name>`` and each reading the
    source itself, so either can stop and restart alone: pass ``only`` to
    (re)start just the named branches.
    """
    branches = invoice_branches(notify_sink, flat_sink, carry)
    if only is not None:
        branches = {name: branches[name] for name in only}
    return fan_out(records, branches, checkpoint_root)


def invoice_outputs_together_job(
    records: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] = ASAP, carry: tuple[str, ...] = ()
) -> StreamingQuery:
    """The two outputs from one read of the records, as JSON-lines files.  A
    batch shows in both or in neither; read them with ``read_together`` as
    ``notifications`` and ``flat_lines``."""
    sink = json_files_sink("")
    outputs = {name: (transform, "json") for name, (transform, _) in invoice_branches(sink, sink, carry).items()}
    return start_together(records, "invoice_outputs", outputs, folder, checkpoint, trigger)


def lines_per_record(notifications: DataFrame, flat_lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Audit of the two-output job: each notification with the number of
    flat lines written for the same record (0 when none), matched on the
    record columns ``keys`` carried into both outputs."""
    counts = flat_lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("flat_lines"))
    return notifications.join(counts, list(keys), "left").select(
        *keys, "key", "value", F.coalesce("flat_lines", F.lit(0)).cast("bigint").alias("flat_lines")
    )


def file_batches_job(
    files: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE, counted: Column | None = None
) -> StreamingQuery:
    """Audit of a file stream's admission: for each micro-batch, the rows it
    read per input file (those for which ``counted`` holds, where given), written to ``<folder>/batch_id=<id>`` (a replayed
    batch overwrites its own folder).  Read back, the folder gives
    file_name, count and batch_id.  The stream's ``file_name`` column is
    used when it has one, else the file source's metadata."""
    if "file_name" in files.columns:
        name = F.col("file_name")
    else:
        name = F.col("_metadata.file_name")
    tagged = files.select(name.alias("file_name"), (F.lit(True) if counted is None else counted).alias("counted"))

    def record(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_name").agg(F.count_if("counted").alias("count")).coalesce(1)
        counts.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return start_batches(tagged, "file_batches", record, checkpoint, trigger)


def schema_drift_job(
    spark: SparkSession,
    landing: str,
    folder: str,
    checkpoint: str,
    trigger: Mapping[str, object] = EVERY_MINUTE,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The landed JSON-lines file in which each field first appeared or changed
    its type, written to ``<folder>/changes``.

    What is known of each field is written to ``<folder>/known`` after a batch
    and read by the next, so old files are never read again.  Both folders hold
    one folder per batch, which a replayed batch overwrites.
    """
    lines = file_stream(spark, "text", landing, LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger, options={"lineSep": "\n"})
    lines = lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("modified_at"), "value")

    def compare(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.createDataFrame([], "field string, types int")
        if batch_id:
            known = spark.read.schema(known.schema).parquet(f"{folder}/known/batch_id={batch_id - 1}")
        changes = materialize(schema_changes(file_types(batch), known))
        changed = changes.where(~F.col("old_type").eqNullSafe(F.col("new_type"))).drop("types")
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")
        together = known.union(changes.select("field", "types")).groupBy("field").agg(F.bit_or("types").alias("types"))
        together.write.mode("overwrite").parquet(f"{folder}/known/batch_id={batch_id}")

    return start_batches(lines, "schema_drift", compare, checkpoint, trigger)


def stage_records_job(
    records: DataFrame, stage: str, checkpoint: str, trigger: Mapping[str, object] = ASAP
) -> StreamingQuery:
    """Land raw records once in a Parquet staging folder."""
    raw = records.select(*RECORD_SCHEMA.fieldNames())
    return start(raw, "stage_records", parquet_files_sink(stage, trigger), checkpoint)


def _wait_for_commit_log(spark: SparkSession, query: StreamingQuery, folder: str, timeout_s: float = 300) -> None:
    """Block until the file sink writing ``folder`` has created its commit
    log, so that readers of the folder only ever see committed files."""
    deadline = time.monotonic() + timeout_s
    while not paths.exists(spark, f"{folder}/_spark_metadata"):
        if not query.isActive:
            raise RuntimeError(f"query {query.name} ended before its output was ready: {query.exception()}")
        if time.monotonic() > deadline:
            raise TimeoutError(f"no commit log under {folder} after {timeout_s} s")
        time.sleep(0.2)


def invoice_multi_query_staged(
    spark: SparkSession,
    records: DataFrame,
    stage: str,
    notify_sink: Sink,
    flat_sink: Sink,
    checkpoint_root: str,
    carry: tuple[str, ...] = (),
    stage_trigger: Mapping[str, object] = ASAP,
    only: tuple[str, ...] | None = None,
) -> dict[str, StreamingQuery]:
    """The two-output job reading its source once.

    A staging query copies the records to ``stage`` (Parquet, exactly once);
    both branches stream from the staged folder through its commit log.  On
    a bounded run (``availableNow``) the staging query is drained first.
    """
    staging = stage_records_job(records, stage, f"{checkpoint_root}/stage", stage_trigger)
    if dict(stage_trigger) == dict(AVAILABLE_NOW):
        run_to_end(staging)
    else:
        _wait_for_commit_log(spark, staging, stage)
    staged = parquet_stream(spark, stage, RECORD_SCHEMA)
    queries = {"stage": staging}
    try:
        queries.update(invoice_multi_query(staged, notify_sink, flat_sink, checkpoint_root, carry, only))
    except Exception:
        if staging.isActive:
            staging.stop()
        raise
    return queries


def word_count_stream_job(lines: DataFrame, sink: Sink, checkpoint: str, column: str = "value") -> StreamingQuery:
    """Running word count, re-emitted whole after each batch (complete mode)
    to a memory sink; counts live in the checkpoint's state store across
    restarts.  That sink gathers the table on the driver, so for a large
    vocabulary prefer ``word_count_snapshots_job``."""
    complete = Sink(sink.format, sink.path, sink.options, "complete", sink.trigger)
    return start(word_count(lines, column), "word_count", complete, checkpoint)


def word_count_snapshots_job(
    lines: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] = ASAP, column: str = "value"
) -> StreamingQuery:
    """Running word count whose complete table is written by the executors
    to ``<folder>/batch_id=<id>`` after each batch."""
    return start_snapshots(word_count(lines, column), "word_count", folder, checkpoint, trigger)


def word_count_console_job(
    lines: DataFrame, checkpoint: str, rows: int = 20, trigger: Mapping[str, object] = ASAP, column: str = "value"
) -> StreamingQuery:
    """Running word count with the most frequent ``rows`` words printed after
    each batch, for a person to watch.  Only these reach the driver; Spark's
    own console sink would gather the whole table there."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.orderBy(F.desc("count"), "word").limit(rows).show(rows, truncate=False)

    return start_batches(word_count(lines, column), "word_count", show, checkpoint, trigger, "complete")


def distinct_words_job(
    lines: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE, column: str = "value"
) -> StreamingQuery:
    """Lines read so far and their estimated number of distinct words, one row
    per batch; read it with ``latest_snapshot``."""
    return start_snapshots(line_and_word_estimate(lines, column), "distinct_words", folder, checkpoint, trigger)


def latest_versions_job(
    records: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE
) -> StreamingQuery:
    """The current version of every invoice.  Each batch writes only the
    invoices it touched; read the table with ``latest_changes`` by
    InvoiceNumber."""
    return start_snapshots(latest_versions(records), "latest_versions", folder, checkpoint, trigger, "update", keys=["InvoiceNumber"])


def loyalty_ledger_job(
    records: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE, rate: float = LOYALTY_RATE
) -> StreamingQuery:
    """Every change of a card's points, appended to Parquet files exactly once.
    The state holds each invoice's current time, card and points only."""
    return start(ledger_entries(records, rate), "loyalty_ledger", parquet_files_sink(folder, trigger), checkpoint)


def loyalty_balances_job(
    entries: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE
) -> StreamingQuery:
    """Balance of every customer card from a stream of ledger entries, such as
    the folder that ``loyalty_ledger_job`` fills.  A batch sums and writes only
    the cards it touched; read the table with ``loyalty_balances_table``."""
    return start_snapshots(card_balances(entries), "loyalty_balances", folder, checkpoint, trigger, "update", keys=["CustomerCardNo"])


def loyalty_balances_table(spark: SparkSession, folder: str) -> DataFrame:
    """The balances written by ``loyalty_balances_job``, of cards that have
    current invoices."""
    return latest_changes(spark, folder, ["CustomerCardNo"]).where("invoices > 0")


def timely_invoices_job(
    records: DataFrame, folder: str, checkpoint: str, trigger: Mapping[str, object] = EVERY_MINUTE, delay_hours: int = 48
) -> StreamingQuery:
    """Invoices that came in time, written as they come; hours still open are
    kept in the checkpoint, closed ones leave it.  Read them with
    ``latest_changes`` by InvoiceNumber, CreatedTime and record, and count them
    with ``invoices_per_store_hour``."""
    keys = ["InvoiceNumber", "CreatedTime", "record"]
    return start_snapshots(timely_invoices(records, delay_hours), "timely_invoices", folder, checkpoint, trigger, "update", keys=keys)


def publish_table(records: DataFrame, sink: Sink) -> None:
    """Write a bounded table of key/value records in one run: to a topic
    (every row again on a rerun) or appended to a file folder."""
    writer = records.write.format(sink.format).options(**sink.options)
    if sink.is_files:
        writer.mode("append").save(sink.path)
    else:
        writer.save()


def backfill_notifications(invoices: DataFrame, sink: Sink, rate: float = LOYALTY_RATE) -> None:
    """Publish one three-field notification per stored invoice row, repeated
    and corrected rows included, in one bounded run."""
    publish_table(notification_records(loyalty_points(invoices, rate)), sink)


def quarantine_job(
    records: DataFrame, quarantine: str, passed: Sink, checkpoint_root: str, trigger: Mapping[str, object] = EVERY_MINUTE
) -> dict[str, StreamingQuery]:
    """Route unusable records (with the reason) to their own Parquet folder
    and pass all other records on unchanged to ``passed``."""
    branches = {
        "quarantine": (lambda df: quarantined_records(df), parquet_files_sink(quarantine, trigger)),
        "passed": (lambda df: usable_records(df), passed),
    }
    return fan_out(records, branches, checkpoint_root)
