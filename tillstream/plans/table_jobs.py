"""Bounded jobs over a folder of tables (``<folder>/<table>.parquet``).

Each function takes the session and the folder and returns a DataFrame;
nothing runs until the caller acts on it.  The tables they read:

* ``text_lines``  -- typed text lines (line_id, received_at, value)
* ``invoices``    -- stored nested invoices, one row per invoice as received
* ``invoice_messages`` -- invoice topic records (key, value, topic, ...)
* ``line_report_prev`` / ``line_report_curr`` -- two runs of the flat report
* ``dataset_links`` -- the dataset catalog
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.json import payload_text
from tillstream.functions.money import scale_amount
from tillstream.functions.text import split_words
from tillstream.operators.compare import frames_equivalent, schema_equivalence, sort_all_columns, table_diff, table_diff_by_checksum
from tillstream.operators.counting import explode_tokens, group_count
from tillstream.operators.nested import derive_columns, drop_columns, explode_records, nested_field, project_columns
from tillstream.operators.validation import quarantined_records
from tillstream.plans.invoices import (
    LOYALTY_RATE,
    decode_invoices,
    encode_invoice_records,
    flatten_invoice_records,
    flatten_invoices,
    json_roundtrip_check,
    loyalty_points_of_records,
    notifications_of_records,
)
from tillstream.plans.reports import basket_quantiles, basket_summaries, copied_files, items_bought_together, nest_lines, wrong_totals
from tillstream.plans.versions import SALES_SCHEMA, latest_versions, top_items_per_store
from tillstream.plans.words import approx_distinct_words, heavy_hitter_words, word_count
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.catalog import normalize_catalog


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def count_words(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count) over every text line."""
    return word_count(read_table(spark, folder, "text_lines"))


def estimate_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words over every text line."""
    return approx_distinct_words(read_table(spark, folder, "text_lines"))


def find_heavy_hitter_words(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Words making up at least 0.1% of all words, with estimated counts."""
    return heavy_hitter_words(read_table(spark, folder, "text_lines"), share=share)


def flatten_stored_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Stored nested invoices to one row per line item."""
    return flatten_invoices(read_table(spark, folder, "invoices"))


def flatten_stored_invoices_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """As ``flatten_stored_invoices``, keeping item-less invoices as one row."""
    return flatten_invoices(read_table(spark, folder, "invoices"), keep_empty=True)


def decode_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record's payload decoded into the sixteen invoice fields,
    identified by partition and offset."""
    return decode_invoices(read_table(spark, folder, "invoice_messages"), "value", INVOICE_SCHEMA, keep=("partition", "offset"))


def flatten_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records, taken as a table, to flat line items."""
    return flatten_invoice_records(read_table(spark, folder, "invoice_messages"))


def loyalty_points_of_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice, card, total and points for every topic record."""
    return loyalty_points_of_records(read_table(spark, folder, "invoice_messages"))


def notifications_of_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Three-field keyed notifications for every topic record."""
    return notifications_of_records(read_table(spark, folder, "invoice_messages"))


def full_notifications_of_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Four-field keyed notifications (invoice number first in the value)."""
    return notifications_of_records(read_table(spark, folder, "invoice_messages"), include_invoice=True)


def encode_stored_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored invoice row as a keyless JSON record."""
    return encode_invoice_records(read_table(spark, folder, "invoices"))


def check_invoice_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, rows out and rows differing after a JSON encode and decode."""
    return json_roundtrip_check(read_table(spark, folder, "invoices"))


def quarantine_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records whose payload is not a usable invoice, with the reason."""
    return quarantined_records(read_table(spark, folder, "invoice_messages"))


def diff_line_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose number of copies differs between the two report runs."""
    return table_diff(read_table(spark, folder, "line_report_prev"), read_table(spark, folder, "line_report_curr"))


def diff_line_reports_by_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """The same, comparing in full only the rows of ranges whose checksums
    differ."""
    return table_diff_by_checksum(read_table(spark, folder, "line_report_prev"), read_table(spark, folder, "line_report_curr"))


def compare_line_report_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Column-by-column schema comparison of the two report runs."""
    return schema_equivalence(read_table(spark, folder, "line_report_prev"), read_table(spark, folder, "line_report_curr"))


def line_reports_equivalent(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the two report runs hold the same columns and rows."""
    return frames_equivalent(read_table(spark, folder, "line_report_prev"), read_table(spark, folder, "line_report_curr"))


def sort_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier report run in canonical order, with positions 1..n."""
    return sort_all_columns(read_table(spark, folder, "line_report_prev"))


def resolve_dataset_links(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset catalog as it resolves: format, path and an option map."""
    return normalize_catalog(read_table(spark, folder, "dataset_links"))


def notification_header(spark: SparkSession, folder: str) -> DataFrame:
    """Stored invoices projected and renamed to the notification's fields:
    key (the invoice number), CustomerCardNo, TotalAmount."""
    invoices = read_table(spark, folder, "invoices")
    return project_columns(invoices, {"key": "InvoiceNumber", "CustomerCardNo": "CustomerCardNo", "TotalAmount": "TotalAmount"})


def invoice_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice number with City, State and PinCode lifted out of the
    delivery address; null where the invoice has no address."""
    invoices = read_table(spark, folder, "invoices")
    return invoices.select(
        "InvoiceNumber", *[nested_field(f"DeliveryAddress.{f}").alias(f) for f in ("City", "State", "PinCode")]
    )


def invoice_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stored invoice headers with EarnedLoyaltyPoints appended."""
    invoices = read_table(spark, folder, "invoices").select("InvoiceNumber", "CustomerType", "TotalAmount")
    return derive_columns(invoices, {"EarnedLoyaltyPoints": scale_amount("TotalAmount", LOYALTY_RATE)})


def declared_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Stored invoices reduced to the sixteen declared fields."""
    return drop_columns(read_table(spark, folder, "invoices"), "TaxableAmount")


def invoice_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line item: the invoice number and the item as a struct."""
    return explode_records(read_table(spark, folder, "invoices"), "InvoiceLineItems", "LineItem", keep=["InvoiceNumber"])


def text_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every typed text line, with its line id."""
    return explode_tokens(read_table(spark, folder, "text_lines"), "value", "word", keep=["line_id"])


def text_line_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed text line with the array of its tokens (null for a null line)."""
    return read_table(spark, folder, "text_lines").select("line_id", split_words("value").alias("words"))


def topic_payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record's payload read as UTF-8 text."""
    records = read_table(spark, folder, "invoice_messages")
    return records.select("partition", "offset", payload_text("value").alias("value"))


def invoices_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored invoice rows per store, the null store included."""
    return group_count(read_table(spark, folder, "invoices"), "StoreID", "invoices")


def audit_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored invoices whose total or item count disagrees with their items."""
    return wrong_totals(read_table(spark, folder, "invoices"))


def basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical basket values of each store, from summaries of each store's days."""
    invoices = read_table(spark, folder, "invoices").selectExpr("StoreID", "TotalAmount", "CreatedTime div 86400000 AS day")
    return basket_quantiles(basket_summaries(invoices, ["StoreID", "day"]))


def find_items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items on at least 0.1% of all stored invoices, with their lift."""
    return items_bought_together(read_table(spark, folder, "invoices"))


def find_copied_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoice files, with the earlier file that each one repeats."""
    return copied_files(read_table(spark, folder, "invoice_files"))


def nest_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier report run as nested invoices."""
    return nest_lines(read_table(spark, folder, "line_report_prev"))


def best_sellers_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling items of each store, every invoice counted once."""
    return top_items_per_store(latest_versions(read_table(spark, folder, "invoice_messages"), SALES_SCHEMA))


# SQL stating what some of the jobs above return, over the same tables
# registered as views under their names (DuckDB dialect).  The tests compare
# each job with its statement.

_FLAT_SELECT = """
    InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType,
    DeliveryAddress.City AS City, DeliveryAddress.State AS State, DeliveryAddress.PinCode AS PinCode,
    item.ItemCode AS ItemCode, item.ItemDescription AS ItemDescription, item.ItemPrice AS ItemPrice,
    item.ItemQty AS ItemQty, item.TotalValue AS TotalValue"""

WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL)
GROUP BY word
"""

FLATTENED_INVOICES_SQL = f"""
SELECT {_FLAT_SELECT}
FROM (SELECT *, unnest(InvoiceLineItems) AS item FROM invoices)
"""

FLATTENED_INVOICES_KEEP_EMPTY_SQL = f"""
SELECT {_FLAT_SELECT}
FROM (
    SELECT *, unnest(CASE WHEN len(InvoiceLineItems) > 0 THEN InvoiceLineItems ELSE [NULL] END) AS item
    FROM invoices
)
"""

_REPORT_COLUMNS = (
    "InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType, "
    "City, State, PinCode, ItemCode, ItemDescription, ItemPrice, CAST(ItemQty AS BIGINT) AS ItemQty, TotalValue"
)

LINE_REPORT_DIFF_SQL = f"""
SELECT * EXCLUDE (l, r), CAST(l AS BIGINT) AS left_count, CAST(r AS BIGINT) AS right_count
FROM (
    SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType,
           City, State, PinCode, ItemCode, ItemDescription, ItemPrice, ItemQty, TotalValue,
           sum(l) AS l, sum(r) AS r
    FROM (
        SELECT {_REPORT_COLUMNS}, 1 AS l, 0 AS r FROM line_report_prev
        UNION ALL
        SELECT {_REPORT_COLUMNS}, 0 AS l, 1 AS r FROM line_report_curr
    )
    GROUP BY ALL
    HAVING sum(l) <> sum(r)
)
"""

SORTED_LINE_REPORT_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY
    InvoiceNumber NULLS FIRST, CreatedTime NULLS FIRST, StoreID NULLS FIRST, PosID NULLS FIRST,
    CustomerType NULLS FIRST, PaymentMethod NULLS FIRST, DeliveryType NULLS FIRST, City NULLS FIRST,
    State NULLS FIRST, PinCode NULLS FIRST, ItemCode NULLS FIRST, ItemDescription NULLS FIRST,
    ItemPrice NULLS FIRST, ItemQty NULLS FIRST, TotalValue NULLS FIRST) AS BIGINT) AS position
FROM line_report_prev
"""

# JSON payloads decoded the way the jobs decode them: a payload that is not
# one JSON object gives nulls, a value of the wrong JSON type gives null.
def json_records_cte(source: str, text: str, keep: str) -> str:
    """A ``records`` CTE: the ``keep`` columns of ``source`` and ``j``, the
    payload ``text`` as JSON when it is one JSON object, else null."""
    return f"""
records AS (
    SELECT {keep},
           CASE WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' THEN CAST({text} AS JSON) END AS j
    FROM {source}
)"""


_TOPIC_RECORDS = json_records_cte("invoice_messages", "decode(value)", 'topic, "partition", "offset"')


def _json_text(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


def _json_double(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END"
    )


def _json_integer(doc: str, path: str, sql_type: str, low: int, high: int) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND CAST(json_extract({doc}, '{path}') AS HUGEINT) BETWEEN {low} AND {high} "
        f"THEN CAST(json_extract({doc}, '{path}') AS {sql_type}) END"
    )


_POINTS_FIELDS = f"""
    {_json_text('j', '$.InvoiceNumber')} AS InvoiceNumber,
    {_json_text('j', '$.CustomerCardNo')} AS CustomerCardNo,
    {_json_double('j', '$.TotalAmount')} AS TotalAmount"""

LOYALTY_POINTS_SQL = f"""
WITH {_TOPIC_RECORDS}
SELECT InvoiceNumber, CustomerCardNo, TotalAmount, TotalAmount * CAST(0.2 AS DOUBLE) AS EarnedLoyaltyPoints
FROM (SELECT {_POINTS_FIELDS} FROM records)
"""


def notification_value_sql(include_invoice: bool) -> str:
    """The notification JSON built from InvoiceNumber, CustomerCardNo and
    TotalAmount columns, leaving nulls out."""
    members = ["'\"InvoiceNumber\":' || to_json(InvoiceNumber)"] if include_invoice else []
    members += [
        "'\"CustomerCardNo\":' || to_json(CustomerCardNo)",
        "'\"TotalAmount\":' || CAST(TotalAmount AS VARCHAR)",
        "'\"EarnedLoyaltyPoints\":' || CAST(TotalAmount * CAST(0.2 AS DOUBLE) AS VARCHAR)",
    ]
    return f"'{{' || concat_ws(',', {', '.join(members)}) || '}}'"


def notifications_sql(records_cte: str, include_invoice: bool, keep: str = "") -> str:
    """Notifications per record of a ``records`` CTE, ``keep`` columns first."""
    lead = f"{keep}, " if keep else ""
    return f"""
WITH {records_cte}
SELECT {lead}InvoiceNumber AS key, {notification_value_sql(include_invoice)} AS value
FROM (SELECT {lead}{_POINTS_FIELDS} FROM records)
"""


NOTIFICATION_RECORDS_SQL = notifications_sql(_TOPIC_RECORDS, False)
FULL_NOTIFICATION_RECORDS_SQL = notifications_sql(_TOPIC_RECORDS, True)


def flattened_json_sql(records_cte: str) -> str:
    """Flat line items of the invoices in a ``records`` CTE."""
    return f"""
WITH {records_cte},
items AS (
    SELECT j, unnest(CAST(json_extract(j, '$.InvoiceLineItems') AS JSON[])) AS it
    FROM records
    WHERE json_type(j, '$.InvoiceLineItems') = 'ARRAY'
)
SELECT {_json_text('j', '$.InvoiceNumber')} AS InvoiceNumber,
       {_json_integer('j', '$.CreatedTime', 'BIGINT', -(2**63), 2**63 - 1)} AS CreatedTime,
       {_json_text('j', '$.StoreID')} AS StoreID,
       {_json_text('j', '$.PosID')} AS PosID,
       {_json_text('j', '$.CustomerType')} AS CustomerType,
       {_json_text('j', '$.PaymentMethod')} AS PaymentMethod,
       {_json_text('j', '$.DeliveryType')} AS DeliveryType,
       {_json_text('j', '$.DeliveryAddress.City')} AS City,
       {_json_text('j', '$.DeliveryAddress.State')} AS State,
       {_json_text('j', '$.DeliveryAddress.PinCode')} AS PinCode,
       {_json_text('it', '$.ItemCode')} AS ItemCode,
       {_json_text('it', '$.ItemDescription')} AS ItemDescription,
       {_json_double('it', '$.ItemPrice')} AS ItemPrice,
       {_json_integer('it', '$.ItemQty', 'INTEGER', -(2**31), 2**31 - 1)} AS ItemQty,
       {_json_double('it', '$.TotalValue')} AS TotalValue
FROM items
"""


FLATTENED_TOPIC_RECORDS_SQL = flattened_json_sql(_TOPIC_RECORDS)

QUARANTINED_RECORDS_SQL = """
SELECT topic, "partition", "offset", reason, text AS value
FROM (
    SELECT topic, "partition", "offset", decode(value) AS text,
           CASE WHEN value IS NULL THEN 'null_payload'
                WHEN regexp_replace(decode(value), '\\s', '', 'g') = '' THEN 'empty_payload'
                WHEN NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT' THEN 'not_json'
                WHEN json_extract_string(decode(value), '$.InvoiceNumber') IS NULL THEN 'no_invoice_number'
           END AS reason
    FROM invoice_messages
)
WHERE reason IS NOT NULL
"""

INVOICE_JSON_ROUNDTRIP_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out, CAST(0 AS BIGINT) AS rows_differing
FROM invoices
"""

HEAVY_HITTER_WORDS_SQL = """
WITH counts AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL)
    GROUP BY word
)
SELECT word, CAST(n AS BIGINT) AS count_estimate
FROM counts
WHERE n >= 0.001 * (SELECT sum(n) FROM counts)
"""

_SPARK_TYPE_NAME = """CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
    WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END"""

_REPORT_SCHEMAS = f"""
l AS (SELECT column_name, {_SPARK_TYPE_NAME} AS t, is_nullable = 'YES' AS n
      FROM information_schema.columns WHERE table_name = 'line_report_prev'),
r AS (SELECT column_name, {_SPARK_TYPE_NAME} AS t, is_nullable = 'YES' AS n
      FROM information_schema.columns WHERE table_name = 'line_report_curr'),
cols AS (
    SELECT coalesce(l.column_name, r.column_name) AS "column", l.t AS left_type, r.t AS right_type,
           l.n AS left_nullable, r.n AS right_nullable,
           coalesce(l.t = r.t AND l.n = r.n, false) AS same
    FROM l FULL OUTER JOIN r ON l.column_name = r.column_name
)"""

LINE_REPORT_SCHEMAS_SQL = f"""
WITH {_REPORT_SCHEMAS}
SELECT * FROM cols
"""

LINE_REPORTS_EQUIVALENT_SQL = f"""
WITH {_REPORT_SCHEMAS},
s AS (SELECT bool_and(same) AS schema_equal FROM cols),
d AS (SELECT count(*) = 0 AS no_diff FROM ({LINE_REPORT_DIFF_SQL}))
SELECT schema_equal, CASE WHEN schema_equal THEN no_diff END AS rows_equal,
       schema_equal AND coalesce(no_diff, false) AS equivalent
FROM s, d
"""

NOTIFICATION_HEADER_SQL = "SELECT InvoiceNumber AS key, CustomerCardNo, TotalAmount FROM invoices"

INVOICE_ADDRESSES_SQL = """
SELECT InvoiceNumber, DeliveryAddress.City AS City, DeliveryAddress.State AS State,
       DeliveryAddress.PinCode AS PinCode
FROM invoices
"""

INVOICE_POINTS_SQL = """
SELECT InvoiceNumber, CustomerType, TotalAmount, TotalAmount * CAST(0.2 AS DOUBLE) AS EarnedLoyaltyPoints
FROM invoices
"""

TEXT_LINE_TOKENS_SQL = "SELECT line_id, unnest(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL"

TEXT_LINE_WORDS_SQL = "SELECT line_id, string_split(value, ' ') AS words FROM text_lines"

TOPIC_PAYLOAD_TEXT_SQL = 'SELECT "partition", "offset", decode(value) AS value FROM invoice_messages'

INVOICES_PER_STORE_SQL = "SELECT StoreID, CAST(count(*) AS BIGINT) AS invoices FROM invoices GROUP BY StoreID"

INVOICE_TOTAL_AUDIT_SQL = """
SELECT InvoiceNumber, CreatedTime, StoreID, TotalAmount, lines_total, total_wrong, NumberOfItems, line_count, count_wrong
FROM (
    SELECT *, TotalAmount IS NULL OR isnan(TotalAmount) OR isnan(lines_total) OR abs(TotalAmount - lines_total) > 0.005 AS total_wrong,
           NumberOfItems IS NULL OR NumberOfItems <> line_count AS count_wrong
    FROM (
        SELECT *, coalesce(list_sum(list_transform(InvoiceLineItems, lambda x: x.TotalValue)), 0.0) AS lines_total,
               CAST(coalesce(len(InvoiceLineItems), 0) AS BIGINT) AS line_count
        FROM invoices
    )
)
WHERE total_wrong OR count_wrong
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct(list_transform(InvoiceLineItems, lambda x: x.ItemCode)) AS codes
    FROM (SELECT DISTINCT * FROM invoices)
),
items AS (SELECT basket, unnest(codes) AS item FROM baskets),
sold AS (SELECT item, count(*) AS n FROM items GROUP BY item),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets
    FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL
)
SELECT item_a, item_b, pairs.baskets, pairs.baskets * CAST((SELECT count(*) FROM baskets) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.item = item_a JOIN sold b ON b.item = item_b
WHERE 1000 * pairs.baskets >= (SELECT count(*) FROM baskets)
"""

NESTED_LINE_REPORT_SQL = """
SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType,
       CASE WHEN coalesce(City, State, PinCode) IS NOT NULL
            THEN {'City': City, 'State': State, 'PinCode': PinCode} END AS DeliveryAddress,
       list({'ItemCode': ItemCode, 'ItemDescription': ItemDescription, 'ItemPrice': ItemPrice, 'ItemQty': ItemQty,
             'TotalValue': TotalValue}
            ORDER BY ItemCode NULLS FIRST, ItemDescription NULLS FIRST, ItemPrice NULLS FIRST, ItemQty NULLS FIRST,
                     TotalValue NULLS FIRST) AS InvoiceLineItems
FROM line_report_prev
GROUP BY InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType, City, State, PinCode
"""

# Each invoice number's current version, as the JSON document ``j``.
_CURRENT_INVOICES = f"""
{json_records_cte("invoice_messages", "decode(value)", 'topic, "partition", "offset", "timestamp"')},
numbered AS (
    SELECT *, {_json_text('j', '$.InvoiceNumber')} AS InvoiceNumber,
           {_json_integer('j', '$.CreatedTime', 'BIGINT', -(2**63), 2**63 - 1)} AS CreatedTime
    FROM records
),
current_invoices AS (
    SELECT * FROM numbered WHERE InvoiceNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY InvoiceNumber
                               ORDER BY CreatedTime DESC NULLS LAST, "timestamp", topic, "partition", "offset") = 1
)"""

LOYALTY_BALANCES_SQL = f"""
WITH {_CURRENT_INVOICES}
SELECT CustomerCardNo, count(*) AS invoices, sum(coalesce(TotalAmount * CAST(0.2 AS DOUBLE), 0)) AS points
FROM (SELECT {_json_text('j', '$.CustomerCardNo')} AS CustomerCardNo, {_json_double('j', '$.TotalAmount')} AS TotalAmount
      FROM current_invoices)
WHERE CustomerCardNo IS NOT NULL
GROUP BY CustomerCardNo
"""

# A version becomes current when it was created later than all that came before it.
LOYALTY_LEDGER_SQL = f"""
WITH {_CURRENT_INVOICES},
delivered AS (
    SELECT topic, "partition", "offset", "timestamp", InvoiceNumber, coalesce(CreatedTime, -(2::HUGEINT ** 63)::HUGEINT) AS created,
           {_json_text('j', '$.CustomerCardNo')} AS card, coalesce({_json_double('j', '$.TotalAmount')} * CAST(0.2 AS DOUBLE), 0) AS points
    FROM numbered WHERE InvoiceNumber IS NOT NULL
),
judged AS (
    SELECT *, max(created) OVER (PARTITION BY InvoiceNumber ORDER BY "timestamp", topic, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM delivered
),
versions AS (
    SELECT *, lag(card) OVER w AS old_card, lag(points) OVER w AS old_points
    FROM judged WHERE newest IS NULL OR created > newest
    WINDOW w AS (PARTITION BY InvoiceNumber ORDER BY "timestamp", topic, "partition", "offset")
)
SELECT topic, "partition", "offset", 'earned' AS entry, InvoiceNumber, card AS CustomerCardNo, points FROM versions WHERE card IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", 'taken_back', InvoiceNumber, old_card, -old_points FROM versions WHERE old_card IS NOT NULL
"""

BEST_SELLERS_PER_STORE_SQL = f"""
WITH {_CURRENT_INVOICES},
items AS (
    SELECT {_json_text('j', '$.StoreID')} AS StoreID, unnest(CAST(json_extract(j, '$.InvoiceLineItems') AS JSON[])) AS it
    FROM current_invoices
    WHERE json_type(j, '$.InvoiceLineItems') = 'ARRAY'
),
sold AS (
    SELECT StoreID, {_json_text('it', '$.ItemCode')} AS ItemCode,
           CAST(sum(coalesce({_json_integer('it', '$.ItemQty', 'INTEGER', -(2**31), 2**31 - 1)}, 0)) AS BIGINT) AS units,
           sum(coalesce({_json_double('it', '$.TotalValue')}, 0)) AS revenue
    FROM items
    GROUP BY ALL
)
SELECT StoreID, CAST(row_number() OVER (PARTITION BY StoreID ORDER BY units DESC, ItemCode) AS INTEGER) AS rank, ItemCode, units, revenue
FROM sold
WHERE StoreID IS NOT NULL AND ItemCode IS NOT NULL
QUALIFY rank <= 10
"""

INVOICES_PER_STORE_HOUR_SQL = f"""
WITH {_CURRENT_INVOICES},
timely AS (
    SELECT *, {_json_text('j', '$.StoreID')} AS StoreID, {_json_double('j', '$.TotalAmount')} AS TotalAmount
    FROM numbered
    WHERE CreatedTime BETWEEN epoch_ms("timestamp") - 48 * 3600000 AND epoch_ms("timestamp")
    QUALIFY InvoiceNumber IS NULL
         OR row_number() OVER (PARTITION BY InvoiceNumber, CreatedTime ORDER BY "timestamp", topic, "partition", "offset") = 1
)
SELECT StoreID, CreatedTime // 3600000 * 3600000 AS hour_start, count(*) AS invoices, sum(TotalAmount) AS revenue
FROM timely
GROUP BY ALL
"""

# The deliveries of each payload in order, of which each is kept that comes over a day after the last one kept.
ARCHIVE_WITHOUT_RESENDS_SQL = """
WITH deliveries AS (
    SELECT topic, value, list({'t': "timestamp", 'p': "partition", 'o': "offset"} ORDER BY "timestamp", "partition", "offset") AS sent
    FROM invoice_messages WHERE octet_length(value) > 0 GROUP BY topic, value
),
stored AS (
    SELECT topic, unnest(list_reduce(list_transform(sent, lambda d: [d]),
        lambda kept, d: CASE WHEN d[1].t > kept[-1].t + INTERVAL 24 HOUR THEN list_concat(kept, d) ELSE kept END)) AS d
    FROM deliveries
)
SELECT m.* FROM invoice_messages m
WHERE coalesce(octet_length(value), 0) = 0
   OR (topic, "partition", "offset") IN (SELECT (topic, d.p, d.o) FROM stored)
"""

COPIED_INVOICE_FILES_SQL = """
WITH files AS (
    SELECT file_name, count(*) AS lines, min(modified_at) AS landed, list({'n': line_number, 'v': value} ORDER BY line_number) AS content
    FROM invoice_files GROUP BY file_name
)
SELECT file_name, lines, nullif(first_value(file_name) OVER (PARTITION BY content ORDER BY landed, file_name), file_name) AS copy_of
FROM files
"""
