"""Reports on stored invoices and on the flat line report."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schemas import FLAT_ADDRESS_FIELDS, FLAT_HEADER_FIELDS, FLAT_ITEM_FIELDS
from tillstream.session import materialize


def wrong_totals(invoices: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Invoices whose total or item count is missing or disagrees with their
    own line items.  Missing values count as 0 in ``lines_total``."""
    items, total, lines = F.col("InvoiceLineItems"), F.col("TotalAmount"), F.col("lines_total")
    summed = F.aggregate(items, F.lit(0.0), lambda so_far, item: so_far + F.coalesce(item["TotalValue"], F.lit(0.0)))
    counted = invoices.select(
        "InvoiceNumber", "CreatedTime", "StoreID", "TotalAmount", F.coalesce(summed, F.lit(0.0)).alias("lines_total"),
        "NumberOfItems", F.when(items.isNull(), 0).otherwise(F.size(items)).cast("bigint").alias("line_count"),
    )
    total_wrong = total.isNull() | F.isnan(total) | F.isnan(lines) | (total != lines) & (F.abs(total - lines) > tolerance)
    count_wrong = F.col("NumberOfItems").isNull() | (F.col("NumberOfItems") != F.col("line_count"))
    return counted.select(
        "InvoiceNumber", "CreatedTime", "StoreID", "TotalAmount", "lines_total", total_wrong.alias("total_wrong"),
        "NumberOfItems", "line_count", count_wrong.alias("count_wrong"),
    ).where("total_wrong or count_wrong")


# Keeps ranks within 0.3% of the exact ones, in some 10 kB a store.
SKETCH_SIZE = 1000
BASKET_SHARES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def basket_summaries(invoices: DataFrame, by: Sequence[str] = ("StoreID",)) -> DataFrame:
    """A summary of bounded size of the basket values (totals that are neither
    null nor NaN) of each group.  Keep those of each day or batch and merge them
    later; the invoices themselves are not needed again."""
    baskets = invoices.where("TotalAmount is not null and not isnan(TotalAmount)")
    return baskets.groupBy(*by).agg(F.count(F.lit(1)).alias("invoices"), F.kll_sketch_agg_double("TotalAmount", SKETCH_SIZE).alias("summary"))


def basket_quantiles(summaries: DataFrame, by: Sequence[str] = ("StoreID",)) -> DataFrame:
    """Number of invoices and typical basket values of each group, from any
    number of ``basket_summaries``.  Each value is one of the group's own totals,
    and its rank is within 1% of the exact one."""
    merged = summaries.groupBy(*by).agg(F.sum("invoices").alias("invoices"), F.kll_merge_agg_double("summary").alias("summary"))
    quantiles = [F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in BASKET_SHARES.items()]
    return merged.select(*by, "invoices", *quantiles)


def items_bought_together(invoices: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of items that at least ``min_share`` of all invoices hold, and
    their lift: how many times more often than if they were bought
    independently.  Identical rows are one invoice.

    A pair is never more frequent than its items, so items below the share are
    left out before any pair is made.  Few items reach it: at most the mean
    number of items on an invoice, divided by ``min_share``.
    """
    codes = F.array_distinct(F.filter(F.transform("InvoiceLineItems", lambda item: item["ItemCode"]), lambda code: code.isNotNull()))
    baskets = materialize(invoices.distinct().select(F.monotonically_increasing_id().alias("basket"), codes.alias("codes")))
    n = baskets.count()
    least = max(1, math.ceil(Decimal(str(min_share)) * n))
    items = baskets.select("basket", F.explode("codes").alias("item"))
    frequent = items.groupBy("item").agg(F.count(F.lit(1)).alias("sold")).where(F.col("sold") >= least)
    kept = items.join(frequent, "item").groupBy("basket").agg(F.sort_array(F.collect_list(F.struct("item", "sold"))).alias("items"))
    pairs = kept.select("items", F.posexplode("items").alias("place", "a")).select(
        "a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b")
    )
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least)
    lift = F.col("baskets") * F.lit(float(n)) / (F.col("a.sold").cast("double") * F.col("b.sold"))
    return together.select(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"), "baskets", lift.alias("lift"))


def nest_lines(lines: DataFrame) -> DataFrame:
    """Flat report lines back to nested invoices: the reverse of flattening.

    Lines that agree in all header and address columns are one invoice; its
    items are sorted, repeated ones kept.  An invoice is one row by nature, so
    its lines meet in one task.
    """
    address = F.when(F.coalesce(*FLAT_ADDRESS_FIELDS).isNotNull(), F.struct(*FLAT_ADDRESS_FIELDS))
    items = F.sort_array(F.collect_list(F.struct(*FLAT_ITEM_FIELDS)))
    grouped = lines.groupBy(*FLAT_HEADER_FIELDS, *FLAT_ADDRESS_FIELDS).agg(items.alias("InvoiceLineItems"))
    return grouped.select(*FLAT_HEADER_FIELDS, address.alias("DeliveryAddress"), "InvoiceLineItems")


def copied_files(lines: DataFrame) -> DataFrame:
    """Each file with its number of lines and, where an earlier file has exactly
    the same lines, the name of the earliest such file as ``copy_of``.

    ``lines``: file_name, line_number, modified_at, value.  A file is as old as
    its oldest line; of equally old ones the smaller name is first.  Contents are
    compared by 120 bits of their lines' SHA-256 hashes, summed per file, so no
    file has to fit into one task.
    """
    line = F.sha2(F.to_json(F.struct("line_number", "value")), 256)
    sums = [F.sum(F.conv(F.substring(line, at, 15), 16, 10).cast("decimal(20,0)")).alias(name) for at, name in ((1, "left_sum"), (16, "right_sum"))]
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.min("modified_at").alias("landed"), *sums)
    content = ["lines", "left_sum", "right_sum"]
    first = files.groupBy(*content).agg(F.min(F.struct("landed", "file_name")).alias("first"))
    return files.join(first, content).select("file_name", "lines", F.nullif(F.col("first.file_name"), F.col("file_name")).alias("copy_of"))
