"""Column expressions.  All are built-in Spark SQL functions, so they stay
inside whole-stage code generation and never move a row into Python."""

from tillstream.functions.json import (
    json_double,
    json_object,
    json_string,
    payload_text,
    struct_all_columns,
    to_json_text,
)
from tillstream.functions.text import split_words

__all__ = [
    "json_double",
    "json_object",
    "json_string",
    "payload_text",
    "split_words",
    "struct_all_columns",
    "to_json_text",
]
