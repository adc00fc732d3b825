"""Merged sink files, the archive without resends and the alarm for missing
lines, over made-up rows."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.conftest import duck_views
from tests.helpers import bag
from tillstream.plans import archive, stream_jobs, table_jobs
from tillstream.plans.archive import first_deliveries
from tillstream.schemas import RECORD_SCHEMA
from tillstream.sources.files import parquet_stream
from tillstream.streaming.queries import AVAILABLE_NOW, Sink, run_to_end, start

START = datetime(2026, 3, 5)


def at(hours):
    return START + timedelta(hours=hours)


def test_a_payload_is_stored_again_after_the_delay():
    assert first_deliveries(np.array([0, 4, 10, 11, 15, 21, 22]), None, 10) == ([0, 3, 6], 22)
    assert first_deliveries(np.array([5, 10]), 0, 10) == ([], 0)


def test_archive_skips_resends_across_a_restart(spark, tmp_path):
    def record(offset, hours, value, partition=0, topic="t"):
        return (b"k", value, topic, partition, offset, at(hours), 0)

    parts = [
        [record(0, 0, b"a"), record(1, 1, b"a"), record(2, 1, None), record(3, 1, None), record(4, 2, b""), record(5, 2, b"a", topic="u")],
        [record(6, 24, b"a", 1), record(7, 25, b"a"), record(8, 26, b""), record(9, 80, b"b")],
        [record(10, 81, b"a"), record(11, 30, b"late"), record(12, 82, b"b")],
    ]
    for rows in parts:
        spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in")
        stream = parquet_stream(spark, f"{tmp_path}/in", RECORD_SCHEMA)
        run_to_end(stream_jobs.archive_once_job(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", AVAILABLE_NOW))
    stored = spark.read.parquet(f"{tmp_path}/out")
    assert [f.name for f in stored.schema] == RECORD_SCHEMA.fieldNames()
    assert bag(stored.collect()) == bag(r for rows in parts for r in rows if r[4] not in (1, 6, 12))


def test_one_call_serves_many_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "SHARES", 1)
    rows = [(None, b"%d" % (i % 60), "t", i % 3, i, at(i / 60), 0) for i in range(120)]
    for part in (rows[:40], rows[40:]):
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = parquet_stream(spark, f"{tmp_path}/in", RECORD_SCHEMA)
        query = run_to_end(stream_jobs.archive_once_job(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", AVAILABLE_NOW))
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert bag(spark.read.parquet(f"{tmp_path}/out").collect()) == bag(r[:5] + (at(r[4] / 60), 0) for r in rows[:60])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archive_matches_sql(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    table_jobs.read_table(spark, path, "invoice_messages").write.parquet(f"{tmp_path}/in")
    stream = parquet_stream(spark, f"{tmp_path}/in", RECORD_SCHEMA)
    run_to_end(stream_jobs.archive_once_job(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", AVAILABLE_NOW))
    found, rel = spark.read.parquet(f"{tmp_path}/out"), duck_views(path).sql(table_jobs.ARCHIVE_WITHOUT_RESENDS_SQL)
    assert rel.columns == found.columns and bag(found.collect()) == bag(rel.fetchall())


def test_alarm_for_notifications_without_lines(spark, tmp_path):
    sent = "topic string, partition int, offset bigint, InvoiceNumber string, notified_at timestamp"
    notified = [
        [("t", 0, 0, "in time", at(0)), ("t", 0, 1, "late", at(0)), ("t", 0, 2, "early", at(1)), ("t", 0, 3, None, at(1)), ("t", 0, 4, "last moment", at(1))],
        [("t", 0, 5, "never", at(3)), ("t", 0, 6, "in time", at(3)), (None, None, None, None, at(999))],
    ]
    arrived = [
        [("in time", at(0.5)), ("in time", at(0.5)), ("early", at(0.9)), (None, at(1)), ("late", at(1.1))],
        [("last moment", at(2)), (None, at(999))],
    ]
    for some, lines in zip(notified, arrived):
        spark.createDataFrame(some, sent).write.mode("append").parquet(f"{tmp_path}/notified")
        spark.createDataFrame(lines, "InvoiceNumber string, arrived_at timestamp").write.mode("append").parquet(f"{tmp_path}/lines")
        streams = parquet_stream(spark, f"{tmp_path}/notified", sent), parquet_stream(spark, f"{tmp_path}/lines", "InvoiceNumber string, arrived_at timestamp")
        run_to_end(stream_jobs.missing_lines_job(*streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint", AVAILABLE_NOW))
    assert sorted(r.offset for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [1, 2, 3, 5, 6]
