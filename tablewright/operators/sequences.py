"""Ordered per-key sequences: previous-row lookups, transitions and gap-based sessions.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; when one key holds a large
share of a table that task holds it all.  These operators split each key's rows into time buckets:

1. a window partitioned by ``(key, bucket)`` gives each row its predecessor inside the bucket;
2. a window over the first and last rows of a key's buckets gives each bucket's first row its predecessor,
   the last row of the previous non-empty bucket.

The result equals an unbucketed window exactly, provided the bucket is non-decreasing in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tablewright.functions.timestamps import epoch_micros

_BUCKET = "_seq_bucket"


def time_bucket(ts: str | Column, seconds: int = 3600) -> Column:
    """Bucket number of a timestamp for buckets ``seconds`` long (monotone in time)."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000))


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value in the key's previous row.

    Rows are ordered by ``order_by`` within each key (the order must have no ties); ``bucket`` must
    be non-decreasing in that order.  The first row of a key gets NULLs.
    """
    order_by, carry = list(order_by), list(carry)
    # Both parts below read this one shuffle.
    rows = df.withColumn(_BUCKET, bucket).repartition(key, _BUCKET)
    in_bucket = Window.partitionBy(key, _BUCKET).orderBy(*order_by)
    lagged = rows.select(
        "*",
        *[F.lag(c).over(in_bucket).alias(f"{prefix}{c}") for c in carry],
        (F.row_number().over(in_bucket) == 1).alias("_first"),
        F.lead(F.lit(False), 1, True).over(in_bucket).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy(_BUCKET, *order_by)
    edges = lagged.where("_first OR _last").withColumns({f"{prefix}{c}": F.lag(c).over(across) for c in carry})
    return lagged.where("NOT _first").unionByName(edges.where("_first")).drop(_BUCKET, "_first", "_last")


def transitions(
    df: DataFrame, key: str, item: str, order_by: Sequence[str], bucket: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Every adjacent pair of a key's rows: the row plus ``prev_<item>`` and ``prev_<carry>``."""
    with_prev = with_previous(df, key, order_by, [item, *carry], bucket)
    return with_prev.where(F.col(f"prev_{item}").isNotNull())


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
    copies_share_tiebreak: bool = False,
) -> DataFrame:
    """Split each key's rows into sessions: a new one starts when more than ``gap_seconds`` pass.

    A gap of exactly ``gap_seconds`` stays in the session.  Returns ``key, session_start,
    session_end, actions``.

    Each (key, hour bucket) is first split by itself, which leaves few parts however many rows it has.  Only
    these are then put in order for each key, and those with no long gap between them joined.

    With ``copies_share_tiebreak`` rows equal in ``tiebreak`` are copies (same key and time) and count
    once.
    """
    rows = df.select(key, F.col(ts).alias("session_start"), tiebreak, time_bucket(ts, bucket_seconds).alias(_BUCKET))
    in_bucket = Window.partitionBy(key, _BUCKET).orderBy("session_start", tiebreak)
    copy = (F.lag("session_start").over(in_bucket) == F.col("session_start")) & (F.lag(tiebreak).over(in_bucket) == F.col(tiebreak))
    actions = F.when(copy, 0).otherwise(1) if copies_share_tiebreak else F.lit(1)
    rows = rows.select("*", F.col("session_start").alias("session_end"), actions.alias("actions"))
    parts = _without_gaps(rows, in_bucket, gap_seconds).select(key, "session_start", "session_end", "actions")
    in_order = Window.partitionBy(key).orderBy("session_start")
    return _without_gaps(parts, in_order, gap_seconds).select(key, "session_start", "session_end", "actions")


def _without_gaps(parts: DataFrame, in_order: WindowSpec, gap_seconds: int) -> DataFrame:
    """Join neighbouring parts of sessions, which must not overlap, unless more than ``gap_seconds`` lie between.

    All windows share one order, so the rows are sorted once and no group is held in memory.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    start, end = epoch_micros("session_start"), epoch_micros("session_end")
    before, after = F.lag(end).over(in_order), F.lead(start).over(in_order)
    so_far = F.sum("actions").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = parts.withColumns(
        {
            "_begins": before.isNull() | (start - before > gap),
            "_ends": after.isNull() | (after - end > gap),
            "_so_far": so_far,
        }
    )
    # Of each session its first and last part are left, which may be the same one.
    edges = marked.where("_begins OR _ends").withColumn("_earlier", F.col("_so_far") - F.col("actions"))

    def of_first(column: str) -> Column:
        return F.when(F.col("_begins"), F.col(column)).otherwise(F.lag(column).over(in_order))

    whole = edges.withColumns({"_start": of_first("session_start"), "_earlier": of_first("_earlier")}).where("_ends")
    return whole.withColumns({"session_start": F.col("_start"), "actions": F.col("_so_far") - F.col("_earlier")})


def merge_sessions(sessions: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Join sessions of a key that no more than ``gap_seconds`` lie between.

    Takes and returns the columns of :func:`gap_sessions`; parts of one session can come from separate runs of
    it, over any split of the rows.
    """
    in_order = Window.partitionBy(key).orderBy("session_start")
    # Parts may overlap, so each is taken to last as long as any before it.
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = sessions.withColumn("session_end", reached)
    return _without_gaps(parts, in_order, gap_seconds).select(key, "session_start", "session_end", "actions")
