"""Declared schemas shared by the invoice and text jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Delivery address of a home-delivery invoice; absent on most takeaways.
ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("AddressLine", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("PinCode", T.StringType()),
        T.StructField("ContactNumber", T.StringType()),
    ]
)

# One line item of an invoice.
LINE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("ItemCode", T.StringType()),
        T.StructField("ItemDescription", T.StringType()),
        T.StructField("ItemPrice", T.DoubleType()),
        T.StructField("ItemQty", T.IntegerType()),
        T.StructField("TotalValue", T.DoubleType()),
    ]
)

# The sixteen declared invoice fields, in the order producers send them.
# Every field is nullable.  Producers also send an undeclared TaxableAmount,
# which decoding ignores.
INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNumber", T.StringType()),
        T.StructField("CreatedTime", T.LongType()),
        T.StructField("StoreID", T.StringType()),
        T.StructField("PosID", T.StringType()),
        T.StructField("CashierID", T.StringType()),
        T.StructField("CustomerType", T.StringType()),
        T.StructField("CustomerCardNo", T.StringType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("NumberOfItems", T.IntegerType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("CGST", T.DoubleType()),
        T.StructField("SGST", T.DoubleType()),
        T.StructField("CESS", T.DoubleType()),
        T.StructField("DeliveryType", T.StringType()),
        T.StructField("DeliveryAddress", ADDRESS_SCHEMA),
        T.StructField("InvoiceLineItems", T.ArrayType(LINE_ITEM_SCHEMA)),
    ]
)

INVOICE_FIELDS = tuple(f.name for f in INVOICE_SCHEMA.fields)

# Header columns copied onto every flat line, then the address parts kept.
FLAT_HEADER_FIELDS = (
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    "PosID",
    "CustomerType",
    "PaymentMethod",
    "DeliveryType",
)
FLAT_ADDRESS_FIELDS = ("City", "State", "PinCode")
FLAT_ITEM_FIELDS = tuple(f.name for f in LINE_ITEM_SCHEMA.fields)
FLAT_LINE_COLUMNS = FLAT_HEADER_FIELDS + FLAT_ADDRESS_FIELDS + FLAT_ITEM_FIELDS

FLAT_LINE_SCHEMA = T.StructType(
    [INVOICE_SCHEMA[name] for name in FLAT_HEADER_FIELDS]
    + [ADDRESS_SCHEMA[name] for name in FLAT_ADDRESS_FIELDS]
    + list(LINE_ITEM_SCHEMA.fields)
)

# A record as a topic source delivers it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One text line, as a line source delivers it.
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# A typed text line with its arrival: id (arrival order), time and text.
TYPED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
