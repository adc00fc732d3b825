import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_views
from tests.helpers import bag
from tillstream.functions.json import json_double
from tillstream.plans import table_jobs
from tillstream.plans.invoices import (
    decode_invoices,
    encode_invoice_records,
    flatten_invoice_records,
    flatten_invoices,
    json_roundtrip_check,
    loyalty_points_of_records,
    notifications_of_records,
)
from tillstream.schemas import FLAT_LINE_COLUMNS, INVOICE_SCHEMA


def invoice(number="A1", items=None, address=True, **fields):
    # A made-up invoice for the tests: numbers, card, address and phone are invented.
    doc = {
        "InvoiceNumber": number,
        "CreatedTime": 1772323688467,
        "StoreID": "STR4021",
        "PosID": "POS724",
        "CashierID": "OAS516",
        "CustomerType": "PRIME",
        "CustomerCardNo": "007",
        "TotalAmount": 100.0,
        "NumberOfItems": 1,
        "PaymentMethod": "CASH",
        "TaxableAmount": 100.0,
        "CGST": 2.5,
        "SGST": 2.5,
        "CESS": 0.125,
        "DeliveryType": "HOME-DELIVERY" if address else "TAKEAWAY",
        "InvoiceLineItems": items if items is not None else [
            {"ItemCode": "43", "ItemDescription": "Copper table runner", "ItemPrice": 50.0, "ItemQty": 2, "TotalValue": 100.0}
        ],
    }
    if address:
        doc["DeliveryAddress"] = {"AddressLine": "1 Main", "City": "Nevo", "State": "Molahan", "PinCode": "221172",
                                  "ContactNumber": "9172677983"}
    doc.update(fields)
    return doc


def records(spark, payloads):
    rows = [(None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8")), i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, offset bigint")


def test_flatten_columns_and_address(spark):
    item = {"ItemCode": "1", "ItemDescription": "d", "ItemPrice": 1.0, "ItemQty": 1, "TotalValue": 1.0}
    payloads = [json.dumps(invoice("A", [item, item])), json.dumps(invoice("B", [item], address=False))]
    flat = flatten_invoice_records(records(spark, payloads))
    assert tuple(flat.columns) == FLAT_LINE_COLUMNS
    rows = flat.collect()
    # Two identical items stay two identical rows; no line ordinal.
    assert sum(1 for r in rows if r.InvoiceNumber == "A") == 2
    takeaway = [r for r in rows if r.InvoiceNumber == "B"][0]
    assert takeaway.City is None and takeaway.State is None and takeaway.PinCode is None


def test_bad_payloads_give_no_flat_row_but_a_notification(spark):
    # Made-up broken payloads for the test.
    payloads = [None, "", "   ", '{"InvoiceNumber":"1","Tot', "junk", "[1,2]", "42",
                json.dumps(invoice("E", [])), json.dumps(invoice("N", None, InvoiceLineItems=None))]
    recs = records(spark, payloads)
    assert flatten_invoice_records(recs).count() == 0
    notes = notifications_of_records(recs).collect()
    assert len(notes) == len(payloads)
    bad = [n for n in notes if n.key is None]
    assert len(bad) == 7 and all(n.value == "{}" for n in bad)


def test_decode_is_permissive_per_field(spark):
    doc = invoice("M", [
        {"ItemCode": "1", "ItemDescription": "a", "ItemPrice": 2.0, "ItemQty": "bad", "TotalValue": 2.0},
        {"ItemCode": "2", "ItemDescription": "b", "ItemPrice": 3.0, "ItemQty": 2.0, "TotalValue": 6.0},
    ], TotalAmount="8.0", LoyaltyTier="gold")
    text = json.dumps(doc).replace('"InvoiceNumber"', '"invoiceNumber"')
    decoded = decode_invoices(records(spark, [json.dumps(doc), text]), keep=("offset",)).orderBy("offset").collect()
    first, second = decoded
    assert first.TotalAmount is None and first.StoreID == "STR4021"
    assert [i.ItemQty for i in first.InvoiceLineItems] == [None, None]
    assert [i.ItemCode for i in first.InvoiceLineItems] == ["1", "2"]
    assert second.InvoiceNumber is None and second.StoreID == "STR4021"
    assert "TaxableAmount" not in decoded[0].asDict()


def test_points_are_an_unrounded_double_product(spark):
    recs = records(spark, [json.dumps(invoice("P", TotalAmount=3374.0)), json.dumps(invoice("Q", TotalAmount=None))])
    rows = {r.InvoiceNumber: r for r in loyalty_points_of_records(recs).collect()}
    assert rows["P"].EarnedLoyaltyPoints == 3374.0 * 0.2 == 674.8000000000001
    assert rows["Q"].EarnedLoyaltyPoints is None


def test_notification_golden(spark):
    recs = records(spark, [json.dumps(invoice("A1"))])
    three = notifications_of_records(recs).first()
    four = notifications_of_records(recs, include_invoice=True).first()
    assert (three.key, three.value) == ("A1", '{"CustomerCardNo":"007","TotalAmount":100.0,"EarnedLoyaltyPoints":20.0}')
    assert four.value == '{"InvoiceNumber":"A1","CustomerCardNo":"007","TotalAmount":100.0,"EarnedLoyaltyPoints":20.0}'


def test_notification_leaves_out_null_card_and_escapes(spark):
    recs = records(spark, [json.dumps(invoice('Q"1', CustomerCardNo=None, TotalAmount=3374.0))])
    note = notifications_of_records(recs, include_invoice=True).first()
    assert note.value == '{"InvoiceNumber":"Q\\"1","TotalAmount":3374.0,"EarnedLoyaltyPoints":674.8000000000001}'
    assert json.loads(note.value)["InvoiceNumber"] == 'Q"1'


@pytest.mark.parametrize(
    "value,text",
    [(100.0, "100.0"), (0.0, "0.0"), (674.8000000000001, "674.8000000000001"), (12345678.9, "12345678.9"),
     (1e7, "10000000.0"), (1.5e22, "15000000000000000000000.0"), (0.0001, "0.0001"), (-2.5e-5, "-0.000025"),
     (1.2345e-3, "0.0012345"), (9.867420672233277e16, "98674206722332770.0"), (-1e300, "-1" + "0" * 300 + ".0"),
     (None, None)],
)
def test_json_double_is_plain_and_round_trips(spark, value, text):
    got = spark.createDataFrame([(value,)], "d double").select(json_double("d")).first()[0]
    assert got == text
    if text is not None:
        assert float(got) == value


def test_flatten_keep_empty(spark):
    item = {"ItemCode": "1", "ItemDescription": "d", "ItemPrice": 1.0, "ItemQty": 1, "TotalValue": 1.0}
    docs = [invoice("A", [item, item]), invoice("E", []), invoice("N", None, InvoiceLineItems=None), invoice("Z", [None])]
    invoices = decode_invoices(records(spark, [json.dumps(d) for d in docs]))
    kept = flatten_invoices(invoices, keep_empty=True).collect()
    assert sorted(r.InvoiceNumber for r in kept) == ["A", "A", "E", "N", "Z"]
    assert all(r.ItemCode is None for r in kept if r.InvoiceNumber in "ENZ")
    plain = flatten_invoices(invoices).collect()
    assert sorted(r.InvoiceNumber for r in plain) == ["A", "A", "Z"]


def test_encode_then_decode_is_identity_on_odd_rows(spark, odd):
    result = table_jobs.check_invoice_json_roundtrip(spark, odd).first()
    assert result.rows_in == result.rows_out and result.rows_differing == 0


def test_encode_leaves_out_nulls_and_keeps_empty_arrays(spark):
    recs = records(spark, [json.dumps(invoice("E", [], CustomerCardNo=None))])
    inv = decode_invoices(recs, schema=INVOICE_SCHEMA)
    value = encode_invoice_records(inv).first().value
    doc = json.loads(value)
    assert "CustomerCardNo" not in doc and doc["InvoiceLineItems"] == []
    assert list(doc)[:2] == ["InvoiceNumber", "CreatedTime"]
    assert json_roundtrip_check(inv).first().rows_differing == 0


@pytest.mark.parametrize(
    "job,statement",
    [
        ("flatten_stored_invoices", "FLATTENED_INVOICES_SQL"),
        ("flatten_stored_invoices_keep_empty", "FLATTENED_INVOICES_KEEP_EMPTY_SQL"),
        ("flatten_topic_records", "FLATTENED_TOPIC_RECORDS_SQL"),
        ("loyalty_points_of_topic", "LOYALTY_POINTS_SQL"),
        ("notifications_of_topic", "NOTIFICATION_RECORDS_SQL"),
        ("full_notifications_of_topic", "FULL_NOTIFICATION_RECORDS_SQL"),
        ("quarantine_topic_records", "QUARANTINED_RECORDS_SQL"),
        ("check_invoice_json_roundtrip", "INVOICE_JSON_ROUNDTRIP_SQL"),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, folder, job, statement):
    path = request.getfixturevalue(folder)
    df = getattr(table_jobs, job)(spark, path)
    rel = duck_views(path).sql(getattr(table_jobs, statement))
    assert rel.columns == df.columns
    assert bag(df.collect()) == bag(rel.fetchall())


def test_decode_keeps_every_record(spark, odd):
    df = table_jobs.decode_topic_records(spark, odd)
    assert df.count() == spark.read.parquet(f"{odd}/invoice_messages.parquet").count()
    assert df.columns[:2] == ["partition", "offset"]
    assert df.schema["InvoiceLineItems"].dataType == INVOICE_SCHEMA["InvoiceLineItems"].dataType


def _typed(doc, path, kind):
    if kind == "text":
        return f"json_extract_string({doc}, '{path}')"
    if kind == "double":
        return (f"CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END")
    low, high, sql_type = {"int": (-(2**31), 2**31 - 1, "INTEGER"), "bigint": (-(2**63), 2**63 - 1, "BIGINT")}[kind]
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') AND "
            f"CAST(json_extract({doc}, '{path}') AS HUGEINT) BETWEEN {low} AND {high} "
            f"THEN CAST(json_extract({doc}, '{path}') AS {sql_type}) END")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decoded_header_fields_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    fields = [("CreatedTime", "bigint"), ("CashierID", "text"), ("NumberOfItems", "int"), ("CGST", "double"),
              ("SGST", "double"), ("CESS", "double"), ("DeliveryAddress.AddressLine", "text"),
              ("DeliveryAddress.ContactNumber", "text")]
    cte = table_jobs.json_records_cte("invoice_messages", "decode(value)", '"partition", "offset"')
    select = ", ".join(f"{_typed('j', '$.' + f, k)} AS f{i}" for i, (f, k) in enumerate(fields))
    want = bag(duck_views(path).sql(f'WITH {cte} SELECT "partition", "offset", {select} FROM records').fetchall())
    decoded = table_jobs.decode_topic_records(spark, path)
    cols = [F.col(f.split(".")[0]).getField(f.split(".")[1]) if "." in f else F.col(f) for f, _ in fields]
    got = bag(decoded.select("partition", "offset", *cols).collect())
    assert got == want


def test_truncated_text_decodes_to_all_nulls(spark):
    # Made-up payloads cut off inside the item array and inside a later item.
    whole = json.dumps(invoice("T", [
        {"ItemCode": "1", "ItemDescription": "a", "ItemPrice": 2.0, "ItemQty": 1, "TotalValue": 2.0},
        {"ItemCode": "2", "ItemDescription": "b", "ItemPrice": 3.0, "ItemQty": 2, "TotalValue": 6.0},
    ]))
    cut_first = whole[: whole.index('"ItemQty"') + len('"ItemQty":')]
    cut_second = whole[: whole.rindex('"TotalValue"')]
    rows = decode_invoices(records(spark, [cut_first, cut_second, whole]), keep=("offset",)).orderBy("offset").collect()
    assert all(v is None for v in list(rows[0].asDict().values())[1:])
    assert all(v is None for v in list(rows[1].asDict().values())[1:])
    assert rows[2].InvoiceNumber == "T" and len(rows[2].InvoiceLineItems) == 2


# Made-up payloads, none of which is one JSON object.
NOT_ONE_OBJECT = ['{"InvoiceNumber":"A1"} xyz', '{"InvoiceNumber":"A1"}{"InvoiceNumber":"A2"}', "{'InvoiceNumber':'A1'}", '[{"InvoiceNumber":"A1"}]', '{"InvoiceNumber":"A1"', "3"]


def test_text_around_an_object_makes_it_no_record(spark):
    from tillstream.operators.validation import invalid_reason
    from tillstream.plans.invoices import decode_invoices, notifications_of_records

    records = spark.createDataFrame([(p,) for p in [*NOT_ONE_OBJECT, ' {"InvoiceNumber":"A1"} \n']], "value string")
    assert [r.InvoiceNumber for r in decode_invoices(records).collect()] == [None] * 6 + ["A1"]
    assert [r[0] for r in records.select(invalid_reason("value")).collect()] == ["not_json"] * 6 + [None]
    assert [tuple(r) for r in notifications_of_records(records).collect()] == [(None, "{}")] * 6 + [("A1", "{}")]


def test_a_total_that_is_no_number_is_left_out(spark):
    from tillstream.plans.invoices import notification_records, notifications_of_records

    records = spark.createDataFrame([('{"InvoiceNumber":"A1","TotalAmount":"NaN"}',), ('{"InvoiceNumber":"A1","TotalAmount":Infinity}',)], "value string")
    assert {r.value for r in notifications_of_records(records).collect()} == {"{}"}
    points = spark.createDataFrame([("A1", "7", float("nan"), float("inf"))], "InvoiceNumber string, CustomerCardNo string, TotalAmount double, EarnedLoyaltyPoints double")
    assert notification_records(points).first().value == '{"CustomerCardNo":"7"}'
