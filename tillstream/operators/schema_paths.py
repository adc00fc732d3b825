"""Schemas as flat lists of field paths, and narrowing a schema to paths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T


def field_paths(schema: T.DataType, prefix: str = "", leaves_only: bool = False) -> list[tuple[str, T.DataType]]:
    """(path, type) for every field: ``parent.child`` inside structs and
    ``parent.element.child`` inside arrays of structs."""
    out: list[tuple[str, T.DataType]] = []

    def walk(dt: T.DataType, path: str) -> None:
        if isinstance(dt, T.StructType):
            if path and not leaves_only:
                out.append((path, dt))
            for f in dt.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name)
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, (T.StructType, T.ArrayType)):
            if not leaves_only:
                out.append((path, dt))
            walk(dt.elementType, f"{path}.element")
        else:
            out.append((path, dt))

    walk(schema, prefix)
    return out


def narrow_schema(schema: T.StructType, paths: Iterable[str]) -> T.StructType:
    """Keep only the fields on the given dotted paths (a struct path keeps
    the whole struct).  Decoding JSON with the narrowed schema gives the same
    values for those fields, since a mistyped or malformed field elsewhere
    never affects its siblings, and the parser skips the rest."""
    wanted: dict[str, list[str]] = {}
    for p in paths:
        head, _, rest = p.partition(".")
        wanted.setdefault(head, [])
        if rest:
            wanted[head].append(rest)
    fields = []
    for f in schema.fields:
        if f.name not in wanted:
            continue
        sub = wanted[f.name]
        if sub and isinstance(f.dataType, T.StructType):
            fields.append(T.StructField(f.name, narrow_schema(f.dataType, sub), f.nullable))
        else:
            fields.append(f)
    return T.StructType(fields)


def schema_paths_table(spark, schema: T.StructType) -> "DataFrame":
    """One row per field path of ``schema`` (containers included): field,
    type (the Spark type name, nested types in full)."""
    rows = [(path, dt.simpleString()) for path, dt in field_paths(schema)]
    return spark.createDataFrame(rows, "field string, type string")


def compare_leaf_types(spark, found: T.StructType, declared: T.StructType) -> "DataFrame":
    """One row per leaf path in either schema, compared case-sensitively:
    field, inferred_type, declared_type (null where absent) and same (both
    present and equal).  Declared paths come first, in declared order."""
    seen = {p: t.simpleString() for p, t in field_paths(found, leaves_only=True)}
    wanted = {p: t.simpleString() for p, t in field_paths(declared, leaves_only=True)}
    names = list(wanted) + [p for p in seen if p not in wanted]
    rows = [(p, seen.get(p), wanted.get(p), p in seen and seen.get(p) == wanted.get(p)) for p in names]
    return spark.createDataFrame(rows, "field string, inferred_type string, declared_type string, same boolean")
