import json
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tillstream.plans import stream_jobs as jobs
from tillstream.plans.words import audit_word_counts, word_count
from tillstream.schemas import FLAT_LINE_SCHEMA, RECORD_SCHEMA, TYPED_LINE_SCHEMA
from tillstream.sources.files import line_stream, parquet_stream
from tillstream.streaming.queries import AVAILABLE_NOW, latest_changes, latest_snapshot, read_together, run_to_end, start, start_snapshots, start_together


def land_parquet(spark, df, folder, name, mtime):
    """Write ``df`` as one Parquet file named ``name`` into ``folder``."""
    tmp = f"{folder}-tmp-{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))
    os.utime(os.path.join(folder, name), (mtime, mtime))


def typed_lines(spark, start_id, values):
    rows = [(start_id + i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TYPED_LINE_SCHEMA).withColumn("received_at", F.current_timestamp())


def test_word_count_stream_survives_restart(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path)
    first = ["a b a", "", None, " c"]
    second = ["a  d", "b\tb", "a b a"]
    land_parquet(spark, typed_lines(spark, 0, first), landing, "1.parquet", 1_000_000)

    def run():
        lines = line_stream(spark, landing, "parquet", TYPED_LINE_SCHEMA, max_files_per_trigger=1)
        return jobs.word_count_snapshots_job(lines, f"{root}/counts", f"{root}/ck", AVAILABLE_NOW)

    run_to_end(run())
    land_parquet(spark, typed_lines(spark, 10, second), landing, "2.parquet", 2_000_000)
    run_to_end(run())
    got = bag(latest_snapshot(spark, f"{root}/counts").collect())
    want = bag(word_count(spark.createDataFrame([(v,) for v in first + second], "value string")).collect())
    assert got == want
    audit = audit_word_counts(spark, f"{root}/ck", latest_snapshot(spark, f"{root}/counts"))
    assert bag(audit.select("word", "state_count").collect()) == bag(audit.select("word", "published_count").collect()) == want
    lost = audit_word_counts(spark, f"{root}/ck", latest_snapshot(spark, f"{root}/counts").where("word != 'a'"))
    assert [r.word for r in lost.where("published_count is null").collect()] == ["a"]


def test_file_sink_exactly_once_across_restart_and_guard(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    land_parquet(spark, typed_lines(spark, 0, ["x", None, "tab\there\r"]), landing, "1.parquet", 1_000_000)

    def run(checkpoint=ck):
        lines = parquet_stream(spark, landing, TYPED_LINE_SCHEMA, max_files_per_trigger=1)
        return start(lines, "json_sink", jobs.json_files_sink(out, AVAILABLE_NOW), checkpoint)

    run_to_end(run())
    land_parquet(spark, typed_lines(spark, 10, ["y", "é"]), landing, "2.parquet", 2_000_000)
    run_to_end(run())
    run_to_end(run())  # nothing new: no batch, nothing repeated
    back = spark.read.schema(TYPED_LINE_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    assert sorted((r.line_id, r.value) for r in back.collect()) == [
        (0, "x"), (1, None), (2, "tab\there\r"), (10, "y"), (11, "é")]
    with pytest.raises(RuntimeError):
        run(str(tmp_path / "fresh-checkpoint"))


def record_rows(spark, payloads, partition=0, start=0):
    rows = [(None, p.encode() if p is not None else None, "pos-invoices", partition, start + i, None, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())


def invoice_json(number, n_items):
    # A made-up invoice for the tests.
    items = [{"ItemCode": str(i), "ItemDescription": "x", "ItemPrice": 1.0, "ItemQty": 1, "TotalValue": 1.0}
             for i in range(n_items)]
    return json.dumps({"InvoiceNumber": number, "CustomerCardNo": "9", "TotalAmount": 10.0, "InvoiceLineItems": items})


def test_quarantine_job_routes_records(spark, tmp_path):
    root = str(tmp_path)
    payloads = [invoice_json("1", 1), None, "", "[]", '{"invoiceNumber":"x"}', "\n\t" + invoice_json("2", 0)]
    land_parquet(spark, record_rows(spark, payloads), f"{root}/landing", "1.parquet", 1_000_000)
    records = parquet_stream(spark, f"{root}/landing", RECORD_SCHEMA)
    queries = jobs.quarantine_job(records, f"{root}/bad", jobs.parquet_files_sink(f"{root}/good", AVAILABLE_NOW),
                                  f"{root}/ck", AVAILABLE_NOW)
    for q in queries.values():
        run_to_end(q)
    bad = {r.offset: r.reason for r in spark.read.parquet(f"{root}/bad").collect()}
    assert bad == {1: "null_payload", 2: "empty_payload", 3: "not_json", 4: "no_invoice_number"}
    assert sorted(r.offset for r in spark.read.parquet(f"{root}/good").collect()) == [0, 5]


def test_console_job_prints_the_most_frequent_words(spark, tmp_path, capsys):
    land_parquet(spark, typed_lines(spark, 0, ["a b", "b", "c b a"]), str(tmp_path / "landing"), "1.parquet", 1_000_000)
    lines = line_stream(spark, str(tmp_path / "landing"), "parquet", TYPED_LINE_SCHEMA)
    run_to_end(jobs.word_count_console_job(lines, str(tmp_path / "ck"), rows=2, trigger=AVAILABLE_NOW))
    printed = [line.strip("|").split("|") for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert [[cell.strip() for cell in row] for row in printed] == [["word", "count"], ["b", "3"], ["a", "2"]]


def test_a_half_written_snapshot_is_passed_over(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "batch_id=0"))
    (tmp_path / "batch_id=1").mkdir()
    assert latest_snapshot(spark, str(tmp_path)).count() == 3


def test_backfill_appends_every_row_again(spark, tmp_path):
    invoices = spark.createDataFrame([("A", "1", 10.0), ("A", "1", 10.0), (None, None, None)],
                                     "InvoiceNumber string, CustomerCardNo string, TotalAmount double")
    sink = jobs.json_files_sink(str(tmp_path / "out"))
    jobs.backfill_notifications(invoices, sink)
    jobs.backfill_notifications(invoices, sink)
    back = spark.read.schema("key string, value string").json(str(tmp_path / "out")).collect()
    assert len(back) == 6
    assert sum(1 for r in back if r.key is None and r.value == "{}") == 2


def test_distinct_word_sketch_streams_with_constant_state(spark, tmp_path):
    from tillstream.plans.words import approx_distinct_words
    from tillstream.streaming.queries import start_snapshots

    landing = str(tmp_path / "landing")
    values = [f"w{i} w{i % 97} the" for i in range(2000)]
    land_parquet(spark, typed_lines(spark, 0, values[:1000]), landing, "1.parquet", 1_000_000)
    land_parquet(spark, typed_lines(spark, 1000, values[1000:]), landing, "2.parquet", 2_000_000)
    lines = line_stream(spark, landing, "parquet", TYPED_LINE_SCHEMA, max_files_per_trigger=1)
    q = start_snapshots(approx_distinct_words(lines), "distinct_words", str(tmp_path / "est"), str(tmp_path / "ck"),
                        AVAILABLE_NOW)
    run_to_end(q)
    streamed = latest_snapshot(spark, str(tmp_path / "est")).first()[0]
    batch = approx_distinct_words(spark.createDataFrame([(v,) for v in values], "value string")).first()[0]
    assert streamed == batch
    assert abs(streamed - 2001) <= 0.03 * 2001


def test_await_any_stops_the_others_when_one_fails(spark, tmp_path):
    from pyspark.sql import functions as F

    from tillstream.streaming.queries import await_any

    ok = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    bad = ok.select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    queries = {
        "ok": ok.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start(),
        "bad": bad.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "b")).start(),
    }
    with pytest.raises(RuntimeError, match="bad"):
        await_any(spark, queries)
    assert not queries["ok"].isActive


def test_file_batches_audit_admits_one_file_per_batch(spark, tmp_path):
    from tillstream.schemas import INVOICE_SCHEMA
    from tillstream.sources.files import json_stream

    landing = tmp_path / "landing"
    landing.mkdir()
    for k, name in enumerate(["c.json", "a.json", "b.json"]):
        path = landing / name
        path.write_text('{"InvoiceNumber":"1"}\n' * (k + 1) + "\n")
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    stream = json_stream(spark, str(landing), INVOICE_SCHEMA, max_files_per_trigger=1)
    run_to_end(jobs.file_batches_job(stream, str(tmp_path / "batches"), str(tmp_path / "ck"), AVAILABLE_NOW))
    got = sorted((r.batch_id, r.file_name, r["count"]) for r in spark.read.parquet(str(tmp_path / "batches")).collect())
    assert got == [(0, "c.json", 1), (1, "a.json", 2), (2, "b.json", 3)]


def test_lines_per_record(spark):
    notes = spark.createDataFrame([("t", 0, 1, "A", "{}"), ("t", 0, 2, None, "{}")],
                                  "topic string, partition int, offset bigint, key string, value string")
    flat = spark.createDataFrame([("t", 0, 1, "x"), ("t", 0, 1, "y")], "topic string, partition int, offset bigint, ItemCode string")
    rows = {r.offset: r.flat_lines for r in jobs.lines_per_record(notes, flat, ("topic", "partition", "offset")).collect()}
    assert rows == {1: 2, 2: 0}


def test_running_count_on_rocksdb_state(spark, tmp_path):
    from tillstream.session import ROCKSDB_STATE_STORE, recommended_settings

    settings = recommended_settings(total_cores=8000, input_bytes=100 * 2**40)
    assert int(settings["spark.sql.shuffle.partitions"]) == 409600
    assert settings["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_STATE_STORE
    landing, root = str(tmp_path / "landing"), str(tmp_path)
    land_parquet(spark, typed_lines(spark, 0, ["a b a", "b"]), landing, "1.parquet", 1_000_000)
    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    try:
        lines = line_stream(spark, landing, "parquet", TYPED_LINE_SCHEMA)
        run_to_end(jobs.word_count_snapshots_job(lines, f"{root}/counts", f"{root}/ck", AVAILABLE_NOW))
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)
    assert {r.word: r["count"] for r in latest_snapshot(spark, f"{root}/counts").collect()} == {"a": 2, "b": 2}


def test_processing_time_trigger(spark, tmp_path):
    land_parquet(spark, typed_lines(spark, 0, ["x", "y"]), str(tmp_path / "landing"), "1.parquet", 1_000_000)
    lines = parquet_stream(spark, str(tmp_path / "landing"), TYPED_LINE_SCHEMA)
    sink = jobs.parquet_files_sink(str(tmp_path / "out"), {"processingTime": "1 second"})
    q = start(lines, "timed", sink, str(tmp_path / "ck"))
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_memory_sink_complete_mode_survives_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land_parquet(spark, typed_lines(spark, 0, ["a b", "a"]), landing, "1.parquet", 1_000_000)

    def run():
        lines = line_stream(spark, landing, "parquet", TYPED_LINE_SCHEMA, max_files_per_trigger=1)
        sink = jobs.Sink("memory", trigger=dict(AVAILABLE_NOW))
        return jobs.word_count_stream_job(lines, sink, str(tmp_path / "ck"))

    run_to_end(run())
    land_parquet(spark, typed_lines(spark, 5, ["b c"]), landing, "2.parquet", 2_000_000)
    run_to_end(run())
    got = {r.word: r["count"] for r in spark.sql("SELECT * FROM word_count").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_staged_multi_query_runs_continuously(spark, tmp_path):
    root = str(tmp_path)
    land_parquet(spark, record_rows(spark, [invoice_json("1", 2), "junk"]), f"{root}/landing", "1.parquet", 1_000_000)
    records = parquet_stream(spark, f"{root}/landing", RECORD_SCHEMA)
    notify = jobs.json_files_sink(f"{root}/notes", {})
    flat = jobs.json_files_sink(f"{root}/flat", {})
    queries = jobs.invoice_multi_query_staged(spark, records, f"{root}/stage", notify, flat, f"{root}/ck")
    try:
        for name in ("stage", "notifications", "flat_lines"):
            queries[name].processAllAvailable()
    finally:
        for q in queries.values():
            q.stop()
    assert spark.read.schema("key string, value string").json(f"{root}/notes").count() == 2
    assert spark.read.schema(FLAT_LINE_SCHEMA).json(f"{root}/flat").count() == 2


def test_merged_changes_are_read_in_place_of_many_batches(spark, tmp_path):
    out, rows = f"{tmp_path}/out", {}
    for i in range(11):
        changed = {f"k{i % 5}": i, f"n{i}": None, None: i}
        rows |= changed
        land_parquet(spark, spark.createDataFrame(list(changed.items()), "key string, n int"), f"{tmp_path}/in", f"{i:02d}.parquet", 1_000_000 + i)
    changes = parquet_stream(spark, f"{tmp_path}/in", spark.read.parquet(f"{tmp_path}/in").schema, max_files_per_trigger=1)
    run_to_end(start_snapshots(changes, "changes", out, f"{tmp_path}/ck", AVAILABLE_NOW, "append", keys=["key"], merge_every=3))
    opened = lambda: {f.split("/")[-2] for f in latest_changes(spark, out, ["key"]).inputFiles()}
    assert {r.key: r.n for r in latest_changes(spark, out, ["key"]).collect()} == rows
    assert opened() == {"merged=0-8", "batch_id=9", "batch_id=10"}
    # A merge that was cut off is left out.
    os.remove(f"{out}/merged=0-8/_SUCCESS")
    assert {r.key: r.n for r in latest_changes(spark, out, ["key"]).collect()} == rows
    assert opened() == {"merged=0-2", "merged=3-5", "merged=6-8", "batch_id=9", "batch_id=10"}


def test_outputs_of_one_read_agree_after_a_failure_between_them(spark, tmp_path):
    land_parquet(spark, typed_lines(spark, 0, ["a", "b"]), f"{tmp_path}/in", "1.parquet", 1_000_000)
    broken = []

    def run():
        def second(df):
            if broken:
                raise RuntimeError("stopped between the outputs")
            return df.select(F.upper("value").alias("value"))

        lines = parquet_stream(spark, f"{tmp_path}/in", TYPED_LINE_SCHEMA, max_files_per_trigger=1)
        return start_together(lines, "both", {"one": (lambda df: df.select("value"), "json"), "two": (second, "parquet")}, f"{tmp_path}/out", f"{tmp_path}/ck", AVAILABLE_NOW)

    def held():
        return [sorted(r.value for r in read_together(spark, f"{tmp_path}/out", name, "value string", fmt).collect()) for name, fmt in (("one", "json"), ("two", "parquet"))]

    assert held() == [[], []]
    run_to_end(run())
    land_parquet(spark, typed_lines(spark, 10, ["c"]), f"{tmp_path}/in", "2.parquet", 2_000_000)
    broken.append(True)
    with pytest.raises(Exception, match="between the outputs"):
        run_to_end(run())
    assert held() == [["a", "b"], ["A", "B"]]
    broken.clear()
    run_to_end(run())
    assert held() == [["a", "b", "c"], ["A", "B", "C"]]
