"""Physical plans: no Python in the hot path, no shuffle in per-row jobs,
and only the needed columns read from Parquet."""

from tillstream.plans import table_jobs


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python(text):
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in text, node


def test_per_row_jobs_do_not_shuffle(spark, sf001):
    for job in ("flatten_stored_invoices", "flatten_topic_records", "loyalty_points_of_topic",
                "notifications_of_topic", "full_notifications_of_topic", "encode_stored_invoices",
                "decode_topic_records", "quarantine_topic_records"):
        text = plan(getattr(table_jobs, job)(spark, sf001))
        assert "Exchange" not in text, job
        assert_no_python(text)


def test_aggregating_jobs_stay_in_the_jvm(spark, sf001):
    for job in ("count_words", "estimate_distinct_words", "find_heavy_hitter_words", "diff_line_reports",
                "check_invoice_json_roundtrip"):
        assert_no_python(plan(getattr(table_jobs, job)(spark, sf001)))


def test_flatten_prunes_nested_columns(spark, sf001):
    text = plan(table_jobs.flatten_stored_invoices(spark, sf001))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "CashierID" not in read_schema and "TaxableAmount" not in read_schema
    assert "ContactNumber" not in read_schema and "AddressLine" not in read_schema
    assert "City" in read_schema


def test_points_read_only_the_payload(spark, sf001):
    text = plan(table_jobs.loyalty_points_of_topic(spark, sf001))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "value" in read_schema and "topic" not in read_schema and "timestamp" not in read_schema


def test_word_count_aggregates_before_the_shuffle(spark, sf001):
    text = plan(table_jobs.count_words(spark, sf001))
    assert text.count("HashAggregate") >= 2


def test_each_payload_is_parsed_at_most_twice(spark, sf001):
    # One decode, plus the syntax check that runs only for flagged rows;
    # no filter or projection may repeat the decode.
    for job in ("flatten_topic_records", "decode_topic_records", "notifications_of_topic"):
        df = getattr(table_jobs, job)(spark, sf001)
        text = df._jdf.queryExecution().optimizedPlan().toString()
        assert text.count("from_json(") <= 2, job
