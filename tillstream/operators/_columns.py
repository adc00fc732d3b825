"""Small helpers for accepting column names or Column objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A top-level column by its exact name, even when it contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")
