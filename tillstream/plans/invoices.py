"""Invoice jobs: decode records, flatten to line items, loyalty notifications.

Each function maps a DataFrame to a DataFrame and runs unchanged on a table
or a stream.  None of them shuffles: decoding, flattening and encoding are
per-row projections and generators that Spark fuses into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.json import (
    decode_json_fields,
    json_double,
    json_object,
    json_string,
    payload_text,
    struct_all_columns,
    to_json_text,
)
from tillstream.functions.money import scale_amount
from tillstream.operators.compare import copy_counts
from tillstream.operators.nested import flatten
from tillstream.operators.schema_paths import narrow_schema
from tillstream.schemas import (
    FLAT_ADDRESS_FIELDS,
    FLAT_HEADER_FIELDS,
    FLAT_ITEM_FIELDS,
    INVOICE_SCHEMA,
)

LOYALTY_RATE = 0.2
FLAT_KEEP = FLAT_HEADER_FIELDS + tuple(f"DeliveryAddress.{f}" for f in FLAT_ADDRESS_FIELDS)
FLAT_DECODE_SCHEMA = narrow_schema(INVOICE_SCHEMA, FLAT_KEEP + ("InvoiceLineItems",))
POINTS_DECODE_SCHEMA = narrow_schema(INVOICE_SCHEMA, ("InvoiceNumber", "CustomerCardNo", "TotalAmount"))


def decode_invoices(
    records: DataFrame,
    value: str = "value",
    schema: T.StructType = INVOICE_SCHEMA,
    keep: tuple[str, ...] = (),
    non_numbers: bool = False,
) -> DataFrame:
    """Decode each record's JSON payload (binary or text) into invoice fields.

    One row per record, ``keep`` columns first.  A null, empty or malformed
    payload gives all fields null; a mistyped field is null while its
    siblings survive; unknown keys are ignored; keys are case-sensitive.
    """
    return decode_json_fields(records, payload_text(value), schema, keep, non_numbers)


def flatten_invoices(
    invoices: DataFrame, keep_empty: bool = False, carry: tuple[str, ...] = (), decoded: bool = False
) -> DataFrame:
    """Nested invoices to one row per line item: seven header columns, City,
    State and PinCode of the delivery address (null without one), then the
    five item columns.  Values are copied unchanged.  A null or empty item
    array gives no row, or with ``keep_empty`` one row with null items.
    ``carry`` columns (such as a record's topic, partition and offset) are
    kept in front.  Set ``decoded`` when the invoices were just decoded from
    JSON, so that the decode is not repeated for a pushed-down filter."""
    return flatten(
        invoices, tuple(carry) + FLAT_KEEP, "InvoiceLineItems", FLAT_ITEM_FIELDS,
        keep_empty=keep_empty, computed_array=decoded,
    )


def flatten_invoice_records(records: DataFrame, value: str = "value", carry: tuple[str, ...] = ()) -> DataFrame:
    """Topic records holding JSON invoices to flat line items.

    Only the fields the flat line needs are decoded.  Null, empty and
    malformed payloads decode to no items and so give no row.
    """
    decoded = decode_invoices(records, value, FLAT_DECODE_SCHEMA, keep=carry)
    return flatten_invoices(decoded, carry=carry, decoded=True)


def loyalty_points(invoices: DataFrame, rate: float = LOYALTY_RATE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Invoice number, card, total and the points earned: total * rate as an
    unrounded double product.  Every invoice earns points."""
    return invoices.select(
        *carry,
        "InvoiceNumber",
        "CustomerCardNo",
        "TotalAmount",
        scale_amount("TotalAmount", rate).alias("EarnedLoyaltyPoints"),
    )


def loyalty_points_of_records(
    records: DataFrame, value: str = "value", rate: float = LOYALTY_RATE, carry: tuple[str, ...] = ()
) -> DataFrame:
    """``loyalty_points`` of topic records, decoding only the three fields used."""
    return loyalty_points(decode_invoices(records, value, POINTS_DECODE_SCHEMA, keep=carry), rate, carry)


def notification_records(points: DataFrame, include_invoice: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Keyed notifications from ``loyalty_points`` rows.

    key is the invoice number (null stays null); value is a JSON object with
    CustomerCardNo, TotalAmount and EarnedLoyaltyPoints in that order (the
    invoice number first when ``include_invoice``), each left out when null.
    Doubles are written as the shortest decimal that reads back as the same
    double, with at least one fractional digit.
    """
    fields = []
    if include_invoice:
        fields.append(("InvoiceNumber", json_string("InvoiceNumber")))
    fields += [
        ("CustomerCardNo", json_string("CustomerCardNo")),
        ("TotalAmount", json_double("TotalAmount")),
        ("EarnedLoyaltyPoints", json_double("EarnedLoyaltyPoints")),
    ]
    return points.select(*carry, F.col("InvoiceNumber").alias("key"), json_object(fields).alias("value"))


def notifications_of_records(
    records: DataFrame, include_invoice: bool = False, rate: float = LOYALTY_RATE, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One keyed notification per topic record; an undecodable payload gives
    a null key and the value ``{}``."""
    return notification_records(loyalty_points_of_records(records, "value", rate, carry), include_invoice, carry)


def encode_invoice_records(invoices: DataFrame) -> DataFrame:
    """Each invoice row as a keyless record whose value is the row as JSON:
    non-null columns in column order, nested objects and arrays kept."""
    return invoices.select(
        F.lit(None).cast("string").alias("key"), to_json_text(struct_all_columns(invoices)).alias("value")
    )


def json_roundtrip_check(invoices: DataFrame) -> DataFrame:
    """Encode every row as JSON, decode it with the table's own types, and
    count the differences.

    One row: rows_in, rows_out and rows_differing, the sum over distinct rows
    of the difference in copies before and after.  One aggregation over both
    sides computes all three.
    """
    decoded = decode_invoices(encode_invoice_records(invoices), "value", invoices.schema, non_numbers=True)
    counted = copy_counts(invoices, decoded, "__in", "__out")
    return counted.agg(
        F.coalesce(F.sum("__in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("__out"), F.lit(0)).cast("bigint").alias("rows_out"),
        F.coalesce(F.sum(F.abs(F.col("__in") - F.col("__out"))), F.lit(0)).cast("bigint").alias("rows_differing"),
    )
