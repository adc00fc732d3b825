import os

import pytest
from pyspark.sql import functions as F

from tillstream.plans import table_jobs
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.catalog import Catalog, Dataset, normalize_catalog
from tillstream.sources.files import csv_stream, infer_json_schema, json_stream
from tillstream.sources.kafka import kafka_options
from tillstream.streaming.queries import AVAILABLE_NOW, Sink, run_to_end, start


def test_catalog_resolution(spark, sf001):
    rows = {r.name: r for r in table_jobs.resolve_dataset_links(spark, sf001).collect()}
    assert len(rows) == 10
    assert all(r.format == r.format.strip().lower() for r in rows.values())
    repeated = [r for r in rows.values() if r.options.get("maxFilesPerTrigger") == "1"]
    assert repeated
    assert rows["empty_entry"].options == {}


def test_catalog_last_option_wins_case_insensitively(spark):
    links = spark.createDataFrame(
        [("a", " JSON ", "/p", [("Header", "1"), ("header", "2"), ("x", "y")]), ("b", "csv", "/q", None)],
        "name string, format string, path string, options array<struct<key:string,value:string>>",
    )
    rows = {r.name: r for r in normalize_catalog(links).collect()}
    assert rows["a"].format == "json" and rows["a"].options == {"header": "2", "x": "y"}
    assert rows["b"].options == {}
    catalog = Catalog.from_links(links)
    assert catalog.entry("a").options == {"header": "2", "x": "y"}
    with pytest.raises(KeyError):
        catalog.entry("A")


def test_catalog_opens_table_and_stream(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "one.json").write_text('{"InvoiceNumber":"1"}\n{"InvoiceNumber":"2"}\n')
    catalog = Catalog([Dataset("inv", " Json", str(folder), {"maxFilesPerTrigger": "1"}, INVOICE_SCHEMA)])
    assert catalog.load(spark, "inv").count() == 2
    stream = catalog.load(spark, "inv", streaming=True)
    assert stream.isStreaming
    q = start(stream, "catalog_stream", Sink("parquet", str(tmp_path / "out"), trigger=dict(AVAILABLE_NOW)),
              str(tmp_path / "ck"))
    run_to_end(q)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_kafka_options():
    opts = kafka_options("b1:9092", subscribe="pos-invoices", starting_offsets="earliest")
    assert opts == {"kafka.bootstrap.servers": "b1:9092", "subscribe": "pos-invoices", "startingOffsets": "earliest"}
    assert kafka_options("b1:9092", topic="out")["topic"] == "out"
    with pytest.raises(ValueError):
        kafka_options("")


def write_lines(path, lines, mtime):
    with open(path, "w", newline="") as f:
        f.write("".join(lines))
    os.utime(path, (mtime, mtime))


def test_json_stream_one_file_per_batch_equals_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up invoice lines, CRLF endings, a blank line and junk.
    write_lines(landing / "b.json", ['{"InvoiceNumber":"2"}\r\n', "   \n", "junk\n"], 2_000_000)
    write_lines(landing / "a.json", ['{"InvoiceNumber":"1","NumberOfItems":2.0}\n'], 1_000_000)
    batches = []

    def record(df, batch_id):
        batches.append((batch_id, sorted((r.f, r.InvoiceNumber or "-") for r in df.collect())))

    stream = json_stream(spark, str(landing), INVOICE_SCHEMA, max_files_per_trigger=1)
    tagged = stream.select("InvoiceNumber", F.col("_metadata.file_name").alias("f"))
    q = tagged.writeStream.foreachBatch(record).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    run_to_end(q)
    assert batches == [(0, [("a.json", "1")]), (1, [("b.json", "-"), ("b.json", "2")])]
    batch = spark.read.schema(INVOICE_SCHEMA).json(str(landing))
    assert batch.count() == 3


def test_csv_stream_reads_strings(spark, tmp_path):
    landing = tmp_path / "csv"
    landing.mkdir()
    write_lines(landing / "c.csv", ["id,name,score\n", '1,"Smith, J",2.5\n', "2,,10\n"], 1_000_000)
    stream = csv_stream(spark, str(landing), ["id", "name", "score"])
    q = start(stream, "csv_stream", Sink("parquet", str(tmp_path / "out"), trigger=dict(AVAILABLE_NOW)), str(tmp_path / "ck"))
    run_to_end(q)
    rows = sorted(spark.read.parquet(str(tmp_path / "out")).collect())
    assert [tuple(r) for r in rows] == [("1", "Smith, J", "2.5"), ("2", None, "10")]


def test_schema_inference_rules(spark, tmp_path):
    folder = tmp_path / "inf"
    folder.mkdir()
    write_lines(folder / "x.json", ['{"b":1,"a":{"z":1.5,"y":"s"},"c":[{"q":1}],"Key":1,"key":null}\n',
                                    '{"b":2,"c":[],"t":true}\n', "\n", "junk\n"], 1_000_000)
    schema = infer_json_schema(spark, str(folder))
    assert [f.name for f in schema.fields] == sorted(f.name for f in schema.fields)
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types["b"] == "bigint" and types["t"] == "boolean" and types["key"] == "string"
    assert types["a"] == "struct<y:string,z:double>" and types["c"] == "array<struct<q:bigint>>"
    assert "_corrupt_record" in types and "Key" in types


def test_socket_source_is_a_line_stream_without_connecting(spark):
    from tillstream.sources.files import socket_line_stream

    df = socket_line_stream(spark, "localhost", 9999)  # not started, so nothing connects
    assert df.isStreaming and df.columns == ["value"]


def test_topic_source_needs_the_connector(spark):
    from pyspark.errors import AnalysisException

    from tillstream.sources.kafka import kafka_stream, kafka_table

    try:
        df = kafka_stream(spark, "broker.invalid:9092", "pos-invoices")
    except AnalysisException as exc:
        assert "kafka" in str(exc).lower()
    else:
        assert df.isStreaming and "value" in df.columns
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_table(spark, "broker.invalid:9092", "pos-invoices").count()


def test_schema_reports(spark):
    from pyspark.sql import types as T

    from tillstream.operators.schema_paths import compare_leaf_types, schema_paths_table

    found = T.StructType([T.StructField("a", T.LongType()), T.StructField("s", T.StructType([T.StructField("x", T.StringType())])),
                          T.StructField("l", T.ArrayType(T.StructType([T.StructField("q", T.DoubleType())]))),
                          T.StructField("extra", T.StringType())])
    declared = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("s", T.StructType([T.StructField("x", T.StringType())])),
                             T.StructField("l", T.ArrayType(T.StructType([T.StructField("q", T.DoubleType())])))])
    paths = {r.field: r.type for r in schema_paths_table(spark, found).collect()}
    assert paths["l.element.q"] == "double" and paths["s"] == "struct<x:string>" and paths["l"].startswith("array<")
    rows = {r.field: (r.inferred_type, r.declared_type, r.same) for r in compare_leaf_types(spark, found, declared).collect()}
    assert rows == {"a": ("bigint", "int", False), "s.x": ("string", "string", True),
                    "l.element.q": ("double", "double", True), "extra": ("string", None, False)}


def test_catalog_stream_infers_its_schema_once(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "one.json").write_text('{"InvoiceNumber":"1","NumberOfItems":2}\n')
    catalog = Catalog([Dataset("inv", "json", str(folder), {"maxFilesPerTrigger": "1", "cleanSource": "off"})])
    stream = catalog.load(spark, "inv", streaming=True)
    assert {f.name: f.dataType.simpleString() for f in stream.schema.fields} == {
        "InvoiceNumber": "string", "NumberOfItems": "bigint"}


def test_json_stream_checks_each_line(spark, tmp_path):
    from tillstream.sources.files import json_stream

    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up lines: CRLF, a blank line, a line cut off inside an item, junk.
    write_lines(landing / "a.json", [
        '{"InvoiceNumber":"1","NumberOfItems":"two"}\r\n', " \r\n",
        '{"InvoiceNumber":"2","CashierID":"OAS1","InvoiceLineItems":[{"ItemCode":"9","ItemQty":\n', "junk\n",
    ], 1_000_000)
    stream = json_stream(spark, str(landing), INVOICE_SCHEMA, with_file_name=True)
    q = start(stream, "lines", Sink("parquet", str(tmp_path / "out"), trigger=dict(AVAILABLE_NOW)), str(tmp_path / "ck"))
    run_to_end(q)
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(rows) == 3 and all(r.file_name == "a.json" for r in rows)
    assert sorted((r.InvoiceNumber or "-", r.CashierID or "-") for r in rows) == [("-", "-"), ("-", "-"), ("1", "-")]


def test_catalog_resolves_sinks(spark, sf001, tmp_path):
    catalog = Catalog.from_links(spark.read.parquet(f"{sf001}/dataset_links.parquet"))
    files = catalog.sink("flat_invoice_lines")
    assert (files.format, files.path, files.is_files) == ("json", "/warehouse/pos/flat-lines", True)
    topic = catalog.sink("loyalty_notifications_topic", trigger=dict(AVAILABLE_NOW))
    assert topic.format == "kafka" and topic.path is None and topic.options["topic"] == "loyalty-notifications"
    assert topic.trigger == {"availableNow": True}


def test_a_late_file_with_an_old_date_is_read(spark, tmp_path):
    from tillstream.sources.files import line_stream
    from tillstream.streaming.queries import AVAILABLE_NOW, Sink, run_to_end, start

    landing, now = tmp_path / "landing", 1_700_000_000
    landing.mkdir()

    def run():
        sink = Sink("parquet", str(tmp_path / "out"), trigger=AVAILABLE_NOW)
        run_to_end(start(line_stream(spark, str(landing)), "late_files", sink, str(tmp_path / "ck")))

    for name, text, age_days in (("new", "a\r\nb\rc\n", 0), ("old", "d\n", 30)):
        (landing / name).write_bytes(text.encode())
        os.utime(landing / name, (now - 86_400 * age_days,) * 2)
        run()
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["a\r", "b\rc", "d"]


def test_inference_marks_lines_that_are_no_object_and_keeps_integers(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"n":12345678901234567890}\n{"n":1}\n[1]\n')
    types = {f.name: f.dataType.simpleString() for f in infer_json_schema(spark, str(tmp_path / "a.json")).fields}
    assert types["n"] == "bigint" and types["_corrupt_record"] == "string"
