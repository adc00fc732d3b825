"""Corrections, redeliveries and late records, over made-up invoices."""

import json
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from tests.conftest import duck_views
from tests.helpers import bag
from tillstream.plans import stream_jobs, table_jobs
from tillstream.schemas import RECORD_SCHEMA
from tillstream.sources.files import parquet_stream
from tillstream.streaming.queries import AVAILABLE_NOW, latest_changes, run_to_end

START = datetime(2026, 3, 5, tzinfo=timezone.utc)
MS = int(START.timestamp() * 1000)
HOUR = 3_600_000


def record(offset, hours, number, created, card="c1", total=10.0, store="S1", **more):
    """A topic record sent ``hours`` after START, created ``created`` hours after it."""
    invoice = {"InvoiceNumber": number, "CreatedTime": created if created is None else MS + int(created * HOUR), "CustomerCardNo": card, "TotalAmount": total, "StoreID": store, **more}
    return (None, json.dumps(invoice).encode(), "t", 0, offset, START + timedelta(hours=hours), 0)


FIRST = [
    record(0, 10, "A", 9.5, total=100.0),
    record(1, 10, "B", 9.6, card="c2", total=50.0),
    record(2, 11, "C", None, card="c3"),
    record(3, 11, None, 10.5, card="c1", total=7.0),
    (None, b"{junk", "t", 0, 4, START + timedelta(hours=11), 0),
    (None, None, "t", 0, 5, START + timedelta(hours=11), 0),
]
SECOND = [
    record(6, 12, "A", 9.5, total=999.0),  # the same version again
    record(7, 12, "B", 11.5, card="c1", total=60.0),  # a correction that moves to another card
    record(8, 13, "A", 1.0, total=1.0),  # an older version that comes late
    record(9, 70, "D", 21.0, card="c4", total=None),  # 49 hours old
    record(10, 70, "D", 22.0, card="c4", total=None),  # 48 hours old
    record(11, 70, "E", 71.0, card=None),  # created after it was sent
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run a record job over both parts, stopping in between."""

    def run_job(job):
        root = tmp_path_factory.mktemp("job")
        for rows in (FIRST, SECOND):
            spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
            run_to_end(job(parquet_stream(spark, f"{root}/in", RECORD_SCHEMA), f"{root}/out", f"{root}/checkpoint", AVAILABLE_NOW))
        return f"{root}/out"

    return run_job


def test_the_latest_version_stays_whatever_comes_later(spark, run):
    current = latest_changes(spark, run(stream_jobs.latest_versions_job), ["InvoiceNumber"])
    assert {r.InvoiceNumber: (r.CustomerCardNo, r.TotalAmount) for r in current.collect()} == {
        "A": ("c1", 100.0), "B": ("c1", 60.0), "C": ("c3", 10.0), "D": ("c4", None), "E": (None, 10.0),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_matches_sql(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    records = table_jobs.read_table(spark, path, "invoice_messages").repartitionByRange(4, "timestamp", "topic", "partition", "offset")
    records.write.parquet(f"{tmp_path}/in")
    stream = parquet_stream(spark, f"{tmp_path}/in", RECORD_SCHEMA)
    run_to_end(stream_jobs.loyalty_ledger_job(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", AVAILABLE_NOW))
    found, rel = spark.read.parquet(f"{tmp_path}/out"), duck_views(path).sql(table_jobs.LOYALTY_LEDGER_SQL)
    assert rel.columns == found.columns and bag(found.collect()) == bag(rel.fetchall())
