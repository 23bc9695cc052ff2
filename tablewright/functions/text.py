"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode spaces included ((?U) turns on Unicode classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """``col`` without leading and trailing white space (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when ``col`` is NULL, empty or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_space(c) == "")
