"""Masking of sensitive values such as card numbers."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.shipping import ship_by_value

ship_by_value(__name__)


def mask_keep_last(col: Column | str, keep: int = 4, char: str = "*") -> Column:
    """Replace every character but the last ``keep`` by ``char``.

    Length in characters (code points) is kept, separators are masked like digits, values of at
    most ``keep`` characters pass unchanged and NULL stays NULL.  Pure JVM expression, no Python.
    """
    c = F.col(col) if isinstance(col, str) else col
    hidden = F.greatest(F.length(c) - F.lit(keep), F.lit(0))
    return F.concat(F.repeat(F.lit(char), hidden), F.right(c, F.lit(keep)))


def mask_value(value: str, keep: int = 4, char: str = "*") -> str:
    """Plain-Python form of :func:`mask_keep_last` for one non-NULL value."""
    if len(value) <= keep:
        return value
    return char * (len(value) - keep) + value[-keep:]


def value_function(fn: Callable[[str], str | None], return_type: T.DataType = T.StringType()):
    """Wrap a caller's per-value function as an Arrow-batched pandas UDF.

    NULL inputs give NULL without calling ``fn``; every non-NULL value is decided by ``fn`` alone.
    """

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v), na_action="ignore")

    return apply
