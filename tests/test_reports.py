"""Invoice reports over small made-up invoices; the SQL comparisons are with the table jobs."""
from tillstream.plans.reports import BASKET_SHARES, basket_quantiles, basket_summaries, copied_files, items_bought_together, wrong_totals
from tillstream.plans import table_jobs
from tillstream.schemas import INVOICE_SCHEMA


def invoices(spark, rows):
    """Invoices from (number, total, item count, [(code, value)])."""
    return spark.createDataFrame(
        [
            {"InvoiceNumber": n, "TotalAmount": t, "NumberOfItems": c, "InvoiceLineItems": i and [x and {"ItemCode": x[0], "TotalValue": x[1]} for x in i]}
            for n, t, c, i in rows
        ],
        INVOICE_SCHEMA,
    )


def test_wrong_totals_and_counts(spark):
    nan, inf = float("nan"), float("inf")
    found = wrong_totals(invoices(spark, [
        ("right", 3.004, 2, [("a", 1.0), ("b", 2.0)]), ("empty", 0.0, 0, []), ("none", 0.0, 0, None), ("endless", inf, 1, [("a", inf)]),
        ("null item", 1.0, 2, [("a", 1.0), None]), ("null value", 1.0, 1, [("a", None)]), ("nan", nan, 1, [("a", nan)]),
        ("no total", None, 1, [("a", 1.0)]), ("no count", 1.0, None, [("a", 1.0)]),
    ]))
    assert {r.InvoiceNumber: (r.total_wrong, r.count_wrong) for r in found.collect()} == {
        "null value": (True, False), "nan": (True, False), "no total": (True, False), "no count": (False, True),
    }


def test_pairs_at_the_exact_share_with_their_lift(spark):
    rows = [(str(i), 1.0, 2, [("b", 1.0), ("a", 1.0), ("a", 1.0), (None, 1.0)]) for i in range(3)]
    rows += [("x", 1.0, 1, [("a", 1.0), ("c", 1.0)]), ("y", 0.0, 0, None)] + [(f"z{i}", 0.0, 0, []) for i in range(5)]
    found = items_bought_together(invoices(spark, rows + rows[:3]), min_share=0.3).collect()
    assert [tuple(r) for r in found] == [("a", "b", 3, 3 * 10 / (4 * 3))]
    assert items_bought_together(invoices(spark, [])).count() == 0


def check_ranks(found, values):
    """At most (q + 1%) of the values are smaller, at least (q - 1%) not greater."""
    assert len(found) == len(values)
    for row in found:
        own = values[row.StoreID]
        assert row.invoices == len(own) and row.p10 <= row.p50 <= row.p90 <= row.p99
        for name, q in BASKET_SHARES.items():
            assert row[name] in own
            assert sum(v < row[name] for v in own) <= (q + 0.01) * len(own) and sum(v <= row[name] for v in own) >= (q - 0.01) * len(own)


def test_quantiles_from_merged_summaries(spark):
    rows = [("S1", float(i % 9001), i % 13) for i in range(40_000)] + [("S2", 5.0, 0), (None, 1.0, 1), (None, 2.0, 2), ("S3", None, 0), ("S3", float("nan"), 1)]
    table = spark.createDataFrame(rows, "StoreID string, TotalAmount double, part int")
    found = basket_quantiles(basket_summaries(table, ["StoreID", "part"])).collect()
    values = {}
    for store, total, _ in rows:
        if total is not None and total == total:
            values.setdefault(store, []).append(total)
    check_ranks(found, values)
    assert basket_quantiles(basket_summaries(table.limit(0))).count() == 0


def test_quantiles_of_stored_invoices(spark, sf001):
    values = {}
    for row in spark.read.parquet(f"{sf001}/invoices.parquet").where("TotalAmount is not null").select("StoreID", "TotalAmount").collect():
        values.setdefault(row.StoreID, []).append(row.TotalAmount)
    check_ranks(table_jobs.basket_value_quantiles(spark, sf001).collect(), values)


def test_a_copied_file_names_the_first_of_its_kind(spark):
    contents = {"b": (2, "x", "y"), "a": (2, "x", "y"), "old": (1, "x", "y"), "turned": (0, "y", "x"), "longer": (3, "x", "y", ""), "cr": (3, "x", "y\r")}
    rows = [(name, n, day, line) for name, (day, *lines) in contents.items() for n, line in enumerate(lines)]
    found = copied_files(spark.createDataFrame(rows, "file_name string, line_number int, modified_at int, value string"))
    assert {r.file_name: (r.lines, r.copy_of) for r in found.collect()} == {
        "b": (2, "old"), "a": (2, "old"), "old": (2, None), "turned": (2, None), "longer": (3, None), "cr": (2, None),
    }
