"""Setting aside records whose payload is not a usable invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.json import is_json_object

REASON_NULL = "null_payload"
REASON_EMPTY = "empty_payload"
REASON_NOT_JSON = "not_json"
REASON_NO_ID = "no_invoice_number"

def invalid_reason(payload: Column | str, id_field: str = "InvoiceNumber") -> Column:
    """Why a payload is not a usable invoice, or null when it is.

    Checked in order: null payload; zero bytes or only white space; bytes
    that are not UTF-8 or text that is not one JSON object (truncated, junk,
    an array, a bare number or string); an object without a non-null
    ``id_field`` spelled exactly so.  Mistyped or unknown fields pass.
    """
    raw = F.col(payload) if isinstance(payload, str) else payload
    text = raw.cast("string")
    identifier = F.from_json(text, T.StructType([T.StructField(id_field, T.StringType())])).getField(id_field)
    return (
        F.when(raw.isNull(), F.lit(REASON_NULL))
        .when(F.length(F.regexp_replace(text, r"\s", "")) == 0, F.lit(REASON_EMPTY))
        .when(~F.is_valid_utf8(text) | ~F.coalesce(is_json_object(text), F.lit(False)), F.lit(REASON_NOT_JSON))
        .when(identifier.isNull(), F.lit(REASON_NO_ID))
    )


def classify_records(records: DataFrame, value: str = "value") -> DataFrame:
    """The records with a ``reason`` column (null for usable ones)."""
    return records.withColumn("reason", invalid_reason(value))


def quarantined_records(records: DataFrame, value: str = "value", keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per unusable record: ``keep`` columns, reason, and the payload
    as UTF-8 text with invalid bytes replaced (null for a null payload)."""
    classified = classify_records(records, value)
    return classified.filter(F.col("reason").isNotNull()).select(
        *keep, "reason", F.make_valid_utf8(F.col(value).cast("string")).alias("value")
    )


def usable_records(records: DataFrame, value: str = "value") -> DataFrame:
    """The records that pass, unchanged."""
    return records.filter(invalid_reason(value).isNull())
