"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, newlines, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True for null, empty or all-white-space text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(strip_unicode(c)) == 0)


def text_part(col: Column | str) -> Column:
    """A stripped text part, or null when absent, empty or exactly ``nan``."""
    s = strip_unicode(col)
    return F.when((F.length(s) > 0) & (s != F.lit("nan")), s)
