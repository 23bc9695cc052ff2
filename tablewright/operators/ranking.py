"""Ranking within groups and over whole tables without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc_within(df: DataFrame, group: str, value: str, out: str = "rank") -> DataFrame:
    """``out`` = 1 + number of rows in the same group with a strictly greater ``value`` (SQL ``RANK``).

    Rows are first counted per (group, value) -- a map-side aggregate -- and the running count is taken
    over those distinct values only, so a group holding a large share of the rows costs one row per
    distinct value rather than one per row.  The ranks are joined back on (group, value).
    """
    counts = df.groupBy(group, value).agg(F.count("*").alias("_n"))
    higher_first = Window.partitionBy(group).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        group, value, (F.coalesce(F.sum("_n").over(higher_first), F.lit(0)) + 1).cast("int").alias(out)
    )
    return df.join(ranks, [group, value], "inner")


def score_by_rank(df: DataFrame, value: str, scores: int, ranges: int = 200) -> Column:
    """1 + floor(``scores`` * L / N) for each of the N rows of ``df``, L of which have a lower number as ``value``.

    NULL is lower than every number.  Equal values are counted together first, and their running count is
    taken within ``ranges`` ranges of about equal size; it is exact wherever the ranges begin.  It only
    yields the value at which each score begins, so the rows themselves aren't shuffled.  ``df`` is read
    three times, twice before this returns: pass stored rows.
    """
    shares = [i / ranges for i in range(1, ranges)]
    bounds, total = df.agg(F.percentile_approx(value, shares, 10 * ranges), F.count("*")).first()
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    # NULL comes before the first range.
    lower_bounds = F.size(F.filter(F.lit(sorted(set(bounds or [0]))), lambda b: b < F.col("_value")))
    placed = counts.withColumn("_range", F.when(F.col("_value").isNull(), -1).otherwise(lower_bounds))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range").agg(F.sum("_n").alias("_rows"))  # at most ``ranges`` + 1 rows
    totals = totals.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.join(totals, "_range").select(
        "_value", (F.coalesce(F.sum("_n").over(within), F.lit(0)) + F.col("_before")).alias("_lower")
    )
    starts = ranked.agg(
        *[F.min(F.when(scores * F.col("_lower") >= k * total, F.col("_value"))) for k in range(1, scores)]
    ).first()
    score = F.lit(1)
    for start in starts:
        if start is not None:
            score += F.when(F.col(value) >= start, 1).otherwise(0)
    return score
