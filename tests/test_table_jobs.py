import pytest

from tests.conftest import duck_views
from tests.helpers import bag
from tillstream.plans import table_jobs
from tillstream.schemas import INVOICE_SCHEMA


@pytest.mark.parametrize(
    "job,statement",
    [
        ("notification_header", "NOTIFICATION_HEADER_SQL"),
        ("invoice_addresses", "INVOICE_ADDRESSES_SQL"),
        ("invoice_points", "INVOICE_POINTS_SQL"),
        ("text_line_tokens", "TEXT_LINE_TOKENS_SQL"),
        ("text_line_words", "TEXT_LINE_WORDS_SQL"),
        ("topic_payload_text", "TOPIC_PAYLOAD_TEXT_SQL"),
        ("invoices_per_store", "INVOICES_PER_STORE_SQL"),
        ("audit_invoice_totals", "INVOICE_TOTAL_AUDIT_SQL"),
        ("find_items_bought_together", "ITEMS_BOUGHT_TOGETHER_SQL"),
        ("find_copied_invoice_files", "COPIED_INVOICE_FILES_SQL"),
        ("nest_line_report", "NESTED_LINE_REPORT_SQL"),
        ("best_sellers_per_store", "BEST_SELLERS_PER_STORE_SQL"),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_operator_jobs_match_sql(spark, request, folder, job, statement):
    path = request.getfixturevalue(folder)
    df = getattr(table_jobs, job)(spark, path)
    rel = duck_views(path).sql(getattr(table_jobs, statement))
    assert rel.columns == df.columns
    assert bag(df.collect()) == bag(rel.fetchall())


def test_declared_invoices_keep_sixteen_fields(spark, odd):
    df = table_jobs.declared_invoices(spark, odd)
    assert df.schema == INVOICE_SCHEMA or [f.name for f in df.schema.fields] == INVOICE_SCHEMA.fieldNames()
    assert df.count() == spark.read.parquet(f"{odd}/invoices.parquet").count()


def test_line_items_count_equals_array_lengths(spark, odd):
    from pyspark.sql import functions as F

    invoices = spark.read.parquet(f"{odd}/invoices.parquet")
    want = invoices.select(F.sum(F.coalesce(F.size("InvoiceLineItems"), F.lit(0)) * (F.size("InvoiceLineItems") > 0).cast("int"))).first()[0]
    assert table_jobs.invoice_line_items(spark, odd).count() == want
