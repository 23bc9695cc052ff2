"""Execution-partition control: how many partitions a table has and how rows move between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resize_partitions(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Spread rows over exactly ``n`` partitions (round-robin shuffle), or with ``shuffle=False``
    merge existing partitions down to ``n`` without moving rows between executors (``coalesce``;
    asking for more partitions than exist leaves the count unchanged)."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_count(df: DataFrame) -> int:
    """Number of partitions of ``df``, empty ones included.  Runs the shuffles below it, if there are any."""
    return df.rdd.getNumPartitions()


def partition_profile(df: DataFrame, stage: str) -> tuple[str, int, int]:
    """``(stage, partitions, rows)`` of ``df``, both counted."""
    return stage, partition_count(df), df.count()


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition (a diagnostic; empty partitions do not appear)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count("*").alias("rows"))
