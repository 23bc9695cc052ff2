"""Validation: label each row with the first check it fails, then split passed rows from quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED = "passed"


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing check, or NULL when every check passes.

    ``checks`` are ``(reason, failed)`` pairs evaluated in order.
    """
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def label_failures(df: DataFrame, checks: Sequence[tuple[str, Column]], out: str = "reason") -> DataFrame:
    """``df`` plus ``out``, the first failing check (NULL for rows that pass)."""
    return df.withColumn(out, first_failure(checks))


def write_split(df: DataFrame, reason_col: str, path: str, mode: str = "overwrite") -> None:
    """Write passed and failing rows in one pass to ``path``, partitioned by outcome.

    Failing rows land in ``{path}/outcome=<reason>`` folders (the quarantine), passed rows in
    ``{path}/outcome=passed``; readers prune to either side by the partition value.
    """
    (
        df.withColumn("outcome", F.coalesce(F.col(reason_col), F.lit(PASSED)))
        .drop(reason_col)
        .write.mode(mode)
        .partitionBy("outcome")
        .parquet(path)
    )


def column_profiles(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """One row per column: rows, NULLs and estimated distinct values (relative standard error ``rsd``).

    One pass over the table; every task sends one row of counts and sketches.
    """
    counts = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.count("*") - F.count(df[c])).alias("nulls"),
            F.approx_count_distinct(df[c], rsd).cast("double").alias("distinct_values"),
        )
        for c in df.columns
    ]
    profile = df.agg(F.count("*").alias("rows"), F.array(*counts).alias("_columns"))
    return profile.select(F.lit(table_name).alias("table_name"), "rows", F.inline("_columns")).select(
        "table_name", "column_name", "rows", "nulls", "distinct_values"
    )
