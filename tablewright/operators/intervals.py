"""Intervals of time: how many are open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.sequences import time_bucket
from tablewright.sinks.files import materialize


def open_counts(intervals: DataFrame, start: str, end: str, bucket_seconds: int = 3600) -> DataFrame:
    """(moment, open): how many intervals are open from each moment on, until the next one.

    Both ends belong to an interval.  Moments are those at which an interval starts or has just ended, and the
    midnights of all days that an interval touches.  Intervals with a NULL end or start are ignored.

    Starts and ends at one moment combine before the shuffle.  A bucket's running total starts from the sum of
    all earlier buckets, so only one row per bucket is ever added up in one task.

    The intervals are stored first: they are read twice, and tasks that find them have no memory left for sums.
    """
    known = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(start, end)
    known = materialize(intervals.sparkSession, known, "intervals")

    def change(moment: Column, by: int) -> Column:
        return F.struct(moment.alias("moment"), F.lit(by).alias("change"))

    days = F.sequence(F.col(start).cast("date"), F.col(end).cast("date"))
    midnights = F.transform(days, lambda day: change(day.cast("timestamp_ntz"), 0))
    over = F.col(end) + F.expr("INTERVAL '0.000001' SECOND")
    own = F.array(change(F.col(start), 1), change(over, -1))
    changes = known.select(F.explode(F.concat(own, midnights)).alias("c")).groupBy("c.moment").agg(F.sum("c.change").alias("change"))
    changes = changes.withColumn("_bucket", time_bucket("moment", bucket_seconds)).repartition("_bucket")
    within = Window.partitionBy("_bucket").orderBy("moment")
    so_far = changes.withColumns({"_so_far": F.sum("change").over(within), "_last": F.lead(F.lit(False), 1, True).over(within)})
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = so_far.where("_last").select("_bucket", F.coalesce(F.sum("_so_far").over(earlier), F.lit(0)).alias("_before"))
    summed = so_far.join(before, "_bucket")
    return summed.select("moment", (F.col("_before") + F.col("_so_far")).alias("open"))


def daily_peaks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """(day, peak, peak_at): the most intervals open at one moment of each day, and the first such moment.

    Days on which no interval is open are absent.
    """
    counts = open_counts(intervals, start, end).where("open > 0")
    first_peak = F.min(F.struct((-F.col("open")).alias("peak"), "moment"))
    peaks = counts.groupBy(F.col("moment").cast("date").alias("day")).agg(first_peak.alias("p"))
    return peaks.select("day", (-F.col("p.peak")).alias("peak"), F.col("p.moment").alias("peak_at"))
