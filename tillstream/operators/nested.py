"""Projecting and flattening nested records.

All operators here are narrow: they add no shuffle, so on a stream they run
per micro-batch without state and on a table they pipeline into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators._columns import as_column, quoted


def project_columns(df: DataFrame, columns: Mapping[str, Column | str] | Sequence[str]) -> DataFrame:
    """Select columns, renaming where a mapping ``{output: source}`` is given."""
    if isinstance(columns, Mapping):
        return df.select(*[as_column(src).alias(out) for out, src in columns.items()])
    return df.select(*[quoted(c) for c in columns])


def nested_field(path: str) -> Column:
    """A struct field by dotted path (``a.b.c``); a null parent gives null."""
    parts = path.split(".")
    column = quoted(parts[0])
    for part in parts[1:]:
        column = column.getField(part)
    return column


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append (or replace) computed columns in one projection."""
    return df.withColumns(dict(columns))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns by name; unknown names are ignored."""
    return df.drop(*names)


def explode_records(
    df: DataFrame,
    array: str,
    alias: str,
    keep: Sequence[Column | str] = (),
    keep_empty: bool = False,
    computed_array: bool = False,
) -> DataFrame:
    """One row per element of ``array``, with ``keep`` repeated on each.

    A null or empty array gives no row, unless ``keep_empty`` is set, in which
    case it gives one row whose element is null.  A null element gives a row
    with a null element.

    Set ``computed_array`` when the array comes out of an expensive
    expression, such as a JSON decode.  For a plain ``explode`` Spark infers
    a non-empty-array filter and pushes it below the projections, which
    would evaluate that expression twice; instead the array is exploded with
    an outer generator and rows without an element position dropped
    afterwards.  For arrays read from Parquet the plain form is better: the
    inferred filter is cheap and nested-field pruning reaches the scan.
    """
    kept = [as_column(c) for c in keep]
    if keep_empty:
        return df.select(*kept, F.explode_outer(nested_field(array)).alias(alias))
    if not computed_array:
        return df.select(*kept, F.explode(nested_field(array)).alias(alias))
    exploded = df.select(*kept, F.posexplode_outer(nested_field(array)).alias("__position", alias))
    return exploded.filter(F.col("__position").isNotNull()).drop("__position")


def flatten(
    df: DataFrame,
    keep: Sequence[str],
    array: str,
    fields: Sequence[str] | None = None,
    keep_empty: bool = False,
    computed_array: bool = False,
) -> DataFrame:
    """Flatten nested records to one row per array element.

    ``keep`` are dotted paths lifted to top-level columns named by their leaf
    (``DeliveryAddress.City`` becomes ``City``); a null parent gives null.
    ``fields`` are the element's fields to lift (all by default).  Values are
    copied unchanged.  One select with a generator: Catalyst prunes every
    column and nested field that is not used, down to the Parquet scan.
    ``computed_array`` is passed to ``explode_records``.
    """
    element = "__element"
    exploded = explode_records(
        df,
        array,
        element,
        keep=[nested_field(p).alias(p.split(".")[-1]) for p in keep],
        keep_empty=keep_empty,
        computed_array=computed_array,
    )
    if fields is None:
        element_type = df.select(nested_field(array)).schema[0].dataType.elementType
        fields = element_type.fieldNames()
    leaves = [p.split(".")[-1] for p in keep]
    return exploded.select(
        *[quoted(c) for c in leaves],
        *[F.col(element).getField(f).alias(f) for f in fields],
    )
