"""As-of joins: the latest fact that was known at the time of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.sequences import time_bucket

# Rows without a key or time find nothing; they are spread over so many groups.
_UNTIMED = 1024


def join_as_of(
    df: DataFrame, facts: DataFrame, key: str, at: str, known_since: str, carry: Sequence[str], bucket_seconds: int = 3600
) -> DataFrame:
    """``df`` plus ``known_since`` and ``carry`` of the latest of ``facts`` with the same ``key``.

    Only facts known at or before ``at`` count.  The latest one has the greatest ``known_since``, then the
    greatest values of ``carry`` in order.  Every row of ``df`` gives exactly one row, with NULLs where there is
    no such fact or ``key`` or ``at`` is NULL.

    Both tables are merged in time order within (key, time bucket), so neither a key with very many rows nor one
    with very many facts ends up in one task.  What a bucket needs from earlier ones is one fact.
    """
    fact = F.struct(known_since, *carry)
    row = F.struct(*df.columns)
    no_row, no_fact = F.lit(None).cast(_type(df, row)), F.lit(None).cast(_type(facts, fact))
    asked = df.select(F.col(key).alias("_key"), F.col(at).alias("_at"), row.alias("_row"), no_fact.alias("_fact"))
    known = facts.where(F.col(key).isNotNull() & F.col(known_since).isNotNull())
    known = known.select(F.col(key).alias("_key"), F.col(known_since).alias("_at"), no_row.alias("_row"), fact.alias("_fact"))
    spread = -1 - F.pmod(F.xxhash64("_row"), F.lit(_UNTIMED))
    merged = asked.unionByName(known).withColumn("_untimed", F.col("_key").isNull() | F.col("_at").isNull())
    merged = merged.withColumn("_bucket", F.when(F.col("_untimed"), spread).otherwise(time_bucket("_at", bucket_seconds)))
    so_far = Window.partitionBy("_key", "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("_here", F.max("_fact").over(so_far)).where(F.col("_row").isNotNull())
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = merged.where("NOT _untimed").groupBy("_key", "_bucket").agg(F.max("_fact").alias("_latest"))
    before = buckets.withColumn("_before", F.max("_latest").over(earlier)).where(F.col("_before").isNotNull()).drop("_latest")
    joined = found.join(before, ["_key", "_bucket"], "left").withColumn("_fact", F.coalesce("_here", "_before"))
    return joined.select("_row.*", *(F.col("_fact").getField(c).alias(c) for c in (known_since, *carry)))


def _type(df: DataFrame, column: Column) -> T.DataType:
    return df.select(column.alias("c")).schema["c"].dataType
