"""JSON records: decoding payloads and encoding rows.

Decoding is permissive field by field, as Spark's ``from_json`` is: a value
of the wrong JSON type gives null for that field only while its siblings
survive, unknown keys are ignored and key names are matched
case-sensitively.  Text that is not one well-formed JSON object gives nulls
for every field; that is checked explicitly, because Spark alone keeps the
fields it parsed before a break in some truncated texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators._columns import as_column, quoted


def payload_text(payload: Column | str) -> Column:
    """Read a binary payload as UTF-8 text (a string column passes through)."""
    return as_column(payload).cast("string")


# A schema of nothing but the corrupt-record column: parsing with it checks
# that a text starts with well-formed JSON without converting any field.
_SYNTAX_PROBE = T.StructType([T.StructField("__malformed", T.StringType())])
_STRICT = {"columnNameOfCorruptRecord": "__malformed", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _one_in_braces(value: Column) -> Column:
    """Whether a text in braces holds a single value: Spark's parser stops
    after the first one and says nothing of what follows."""
    return value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$") & F.coalesce(
        F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2, F.lit(False)
    )


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object (white space around
    it allowed), false otherwise, null for null text."""
    value = as_column(text).cast("string")
    probe = F.from_json(value, _SYNTAX_PROBE, _STRICT)
    return _one_in_braces(value) & probe.getField("__malformed").isNull()


def decode_json_fields(
    df: DataFrame, text: Column | str, schema: T.StructType, keep: Sequence[str] = (), non_numbers: bool = False
) -> DataFrame:
    """``keep`` columns plus one column per field of ``schema``, parsed
    permissively, field by field.

    A value of the wrong JSON type is null while its siblings survive;
    unknown keys are ignored; keys are case-sensitive.  Text that is not one
    well-formed JSON object (null, empty, truncated, junk, an array, a bare
    value, an object with more behind it) gives nulls for every field.
    ``NaN`` and infinities are no JSON numbers and give null, unless
    ``non_numbers`` asks for them.

    The text is decoded with a corrupt-record column added; only the rows it
    flags (a mistyped field, or malformed text) get the syntax check that
    tells the two apart.  Decode, check and field selection are separate
    projections, so nothing is decoded twice for one row.
    """
    flagged = T.StructType(list(schema.fields) + list(_SYNTAX_PROBE.fields))
    opts = {**_STRICT, "allowNonNumericNumbers": str(non_numbers).lower()}
    value = as_column(text).cast("string")
    parsed = df.select(*keep, value.alias("__text"), F.from_json(value, flagged, opts).alias("__parsed"))
    checked = parsed.select(
        *keep,
        "__parsed",
        F.when(F.col("__parsed").getField("__malformed").isNull(), _one_in_braces(F.col("__text")))
        .otherwise(is_json_object("__text"))
        .alias("__whole"),
    )
    return checked.select(
        *keep, *[F.when(F.col("__whole"), F.col("__parsed").getField(f)).alias(f) for f in schema.fieldNames()]
    )


def struct_all_columns(df: DataFrame) -> Column:
    """The whole row packed into one struct, in column order."""
    return F.struct(*[quoted(c) for c in df.columns])


def to_json_text(struct: Column) -> Column:
    """Serialize a struct as a JSON object in field order, leaving nulls out.

    Nested structs become objects and arrays become arrays in element order,
    an empty array ``[]``.  Strings are JSON-escaped; numbers are written so
    they read back as the same value.
    """
    return F.to_json(struct)


def json_string(text: Column | str) -> Column:
    """A string as a JSON string literal, escaped exactly as ``to_json``
    escapes it.  Null stays null."""
    value = as_column(text).cast("string")
    wrapped = F.to_json(F.array(value))
    # to_json of a one-element array is '["..."]'; keep what is inside.
    return F.when(value.isNotNull(), wrapped.substr(F.lit(2), F.length(wrapped) - 2))


def _shortest_scientific(value: Column) -> Column:
    """``d.dddE<exp>`` with the fewest significant digits (15 to 17) that
    read back as the same double, for magnitudes where Java's rendering may
    print more digits than needed."""
    candidates = [F.upper(F.regexp_replace(F.format_string(f"%.{n}e", value), r"e\+?", "E")) for n in (14, 15, 16)]
    out = candidates[-1]
    for text in reversed(candidates[:-1]):
        out = F.when(text.cast("double") == value, text).otherwise(out)
    return out


def json_double(number: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same double,
    with at least one fractional digit and no exponent: 100.0,
    674.8000000000001, 12345678.9, 0.0001.  Null stays null.

    Spark renders doubles like Java's ``Double.toString``, which switches to
    an exponent below 1e-3 and from 1e7 on; those forms are rewritten here by
    moving the decimal point, which keeps the same significant digits.  From
    1e16 on, where that rendering can carry a digit too many, the digits are
    the shortest of 15, 16 or 17 that read back exactly.  NaN and infinities
    have no JSON form and give null.
    """
    value = as_column(number).cast("double")
    value = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)
    text = F.when(F.abs(value) >= F.lit(1e16), _shortest_scientific(value)).otherwise(value.cast("string"))
    pattern = r"^(-?)([0-9])(?:\.([0-9]*))?E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits_raw = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3))
    trimmed = F.regexp_replace(digits_raw, "0+$", "")
    digits = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
    exponent = F.regexp_extract(text, pattern, 4).cast("int")
    n = F.length(digits)
    int_long = F.concat(digits, F.repeat(F.lit("0"), exponent + 1 - n), F.lit(".0"))
    int_split = F.concat(
        digits.substr(F.lit(1), exponent + 1), F.lit("."), digits.substr(exponent + 2, F.lit(1 << 20))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.when(exponent >= 0, F.when(n <= exponent + 1, int_long).otherwise(int_split)).otherwise(small)
    return F.when(text.contains("E"), F.concat(sign, plain)).otherwise(text)


def json_object(fields: Mapping[str, Column] | Iterable[tuple[str, Column]]) -> Column:
    """A JSON object from (key, JSON fragment) pairs, in order.

    Each fragment is already JSON text (see ``json_string`` and
    ``json_double``); a null fragment leaves its key out, so a row of nulls
    gives ``{}``.
    """
    pairs = list(fields.items()) if isinstance(fields, Mapping) else list(fields)
    members = [F.concat(F.lit('"' + key + '":'), fragment) for key, fragment in pairs]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
