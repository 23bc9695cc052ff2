"""Date windows over event dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.timestamps import as_date


def filter_recent(
    df: DataFrame,
    date_col: str,
    days: int = 7,
    as_of: dt.date | str | None = None,
    include_future: bool = True,
) -> DataFrame:
    """Rows dated at most ``days`` days before ``as_of`` (a row exactly ``days`` old is kept).

    Later-dated rows are kept unless ``include_future`` is False.  Written as a range on the column
    (not ``datediff``) so that a date or timestamp column is pushed down to the scan.  ``as_of``
    defaults to today, resolved once per query.
    """
    end = as_of_col = as_date(as_of)
    cond = F.col(date_col) >= F.date_sub(as_of_col, days)
    if not include_future:
        cond = cond & (F.col(date_col) <= end)
    return df.where(cond)


def trailing_day_totals(daily: DataFrame, key: str, date_col: str, value: str, days: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows dated ``days - 1`` days back through the row's date.

    ``daily`` holds one row per key and date, so each key's window spans at most one row per day.
    """
    day_number = F.unix_date(F.col(date_col))
    w = Window.partitionBy(key).orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.withColumn(out, F.sum(value).over(w))
