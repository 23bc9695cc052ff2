"""Aggregations: group averages, ranked top-n reports and approximate statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_average(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Mean of the non-NULL ``value`` per key (NULL keys form one group)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own top ``n`` and only
    those reach the final merge, so the window that numbers them sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


# Sketches of 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def totals_at_every_level(df: DataFrame, dimensions: Sequence[str], total: str, distinct: str) -> DataFrame:
    """(levels, dimensions, total, distinct): for every subset of ``dimensions``, the sum of ``total`` and the
    estimated number of distinct non-NULL values of ``distinct``.

    ``levels`` lists the dimensions that a row is about; the others are NULL in it, while NULL values of its own
    dimensions form groups like any other.  Rows are read once: only the finest level sees them, and all others
    add up its sums and merge its sketches.  An empty table gives no rows.
    """
    finest = df.groupBy(*dimensions).agg(
        F.sum(total).alias("_total"), F.hll_sketch_agg(distinct, F.lit(SKETCH_BITS)).alias("_sketch")
    )
    levels = F.array_compact(F.array(*(F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions)))
    return finest.cube(*dimensions).agg(
        levels.alias("levels"),
        F.sum("_total").alias("total"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("distinct"),
    )
