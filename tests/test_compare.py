import pytest
from pyspark.sql import types as T

from tests.conftest import duck_views
from tests.helpers import bag
from tillstream.plans import table_jobs


REPORT = "invoice string, item string, price double, qty int, city string"
LINES = [
    ("1001", "lamp", 12.5, 2, "Oslo"),
    ("1001", "cable", 3.0, 1, "Oslo"),
    ("1002", "lamp", 12.5, 1, None),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_report_jobs_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck_views(path)
    for job, statement in [
        ("diff_line_reports", "LINE_REPORT_DIFF_SQL"),
        ("sort_line_report", "SORTED_LINE_REPORT_SQL"),
        ("compare_line_report_schemas", "LINE_REPORT_SCHEMAS_SQL"),
        ("line_reports_equivalent", "LINE_REPORTS_EQUIVALENT_SQL"),
    ]:
        df = getattr(table_jobs, job)(spark, path)
        rel = con.sql(getattr(table_jobs, statement))
        assert rel.columns == df.columns, job
        assert bag(df.collect()) == bag(rel.fetchall()), job


def test_schema_equivalence_reports_both_sides(spark, sf001):
    rows = {r.column: r for r in table_jobs.compare_line_report_schemas(spark, sf001).collect()}
    assert len(rows) == 15
    assert (rows["ItemQty"].left_type, rows["ItemQty"].right_type, rows["ItemQty"].same) == ("int", "bigint", False)
    assert rows["City"].same is True


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_checksum_diff_of_reports_equals_the_plain_one(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert bag(table_jobs.diff_line_reports_by_checksum(spark, path).collect()) == bag(table_jobs.diff_line_reports(spark, path).collect())
