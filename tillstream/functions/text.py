"""Tokenizing text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.operators._columns import as_column


def split_words(line: Column | str, separator: str = " ") -> Column:
    """Cut a line at every occurrence of ``separator`` (a plain string).

    Nothing else separates: tabs, no-break spaces and carriage returns stay
    inside tokens.  Leading, trailing and doubled separators give empty
    tokens, an empty line gives one empty token and a null line gives null
    (so an explode of it gives no row).  Case, punctuation and Unicode form
    are kept.
    """
    # split() takes a regular expression; quote the separator so that it is
    # matched literally, and keep trailing empty strings (limit -1).
    return F.split(as_column(line), re.escape(separator), -1)
