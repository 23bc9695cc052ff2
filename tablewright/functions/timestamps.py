"""Event-time parsing for raw time stamp text.

A time stamp is valid when, after trimming white space, it reads ``yyyy-MM-dd`` optionally followed
by a space or ``T`` and ``HH:mm:ss`` with an optional ``.`` and 1-6 fraction digits, and names a real
date and time.  The shape (surrounding white space allowed) is checked with one anchored regular
expression; the calendar check (no 30 February, no hour 24) is left to Spark's ``try_cast``, which trims
the same white space and yields NULL instead of failing the job.  A date alone means midnight.
Everything else -- NULL, empty, ``n/a``, ``dd/MM/yyyy`` -- is invalid and parses to NULL.  White space
here is ASCII white space (space, tab, line breaks), which is what the cast itself trims.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# Accepted shape of a time stamp after trimming.
EVENT_TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
_VALID_TEXT = rf"^\s*{EVENT_TIME_SHAPE}\s*$"


def event_time(col: Column | str) -> Column:
    """Parse time stamp text into a ``timestamp_ntz``; NULL when the text is not valid."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(_VALID_TEXT), text.try_cast("timestamp_ntz"))


def event_date(col: Column | str) -> Column:
    """Calendar date of the event time of time stamp text; NULL when invalid."""
    return event_time(col).cast("date")


def as_date(value: dt.date | str | None) -> Column:
    """A date literal, or ``current_date()`` (evaluated once per query) when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def date_parts(col: Column | str) -> list[Column]:
    """Integer ``year``, ``month`` and ``day`` columns of a date or timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return [F.year(c).alias("year"), F.month(c).alias("month"), F.dayofmonth(c).alias("day")]


# Wall-clock arithmetic on TIMESTAMP_NTZ values.  Casting NTZ to TIMESTAMP goes through the session time
# zone (and so does timestamp_diff, by an implicit cast), which shifts wall-clock times that fall in a
# daylight-saving gap; these helpers read only the wall-clock fields.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 on the wall clock, from the day number, hour, minute and
    fractional second of a TIMESTAMP_NTZ value (no time zone involved)."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.unix_date(c.cast("date")).cast("bigint") * _MICROS_PER_DAY
        + F.hour(c).cast("bigint") * 3_600_000_000
        + F.minute(c).cast("bigint") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock."""
    return epoch_micros(end) - epoch_micros(start)


def as_instant(col: Column | str) -> Column:
    """A TIMESTAMP whose UTC reading equals the wall-clock value (for watermarks and time windows)."""
    return F.timestamp_micros(epoch_micros(col))


def from_instant(col: Column | str) -> Column:
    """The TIMESTAMP_NTZ wall-clock value of an instant made by :func:`as_instant`."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    of_day = micros - days * _MICROS_PER_DAY
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", of_day, midnight)


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not pass through any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
