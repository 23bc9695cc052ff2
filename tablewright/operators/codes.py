"""Correcting codes to the spelling of a lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _loose(code: Column) -> Column:
    return F.lower(F.trim(code))


def correct_codes(df: DataFrame, column: str, lookup: DataFrame, code: str, out: str) -> DataFrame:
    """Add ``out``: the lookup code that ``column`` stands for, NULL if there is none.

    An equal code comes first, then the smallest one that is equal but for case and outer spaces.  Repeated
    lookup rows don't multiply rows of ``df``.
    """
    spellings = (
        lookup.where(F.col(code).isNotNull())
        .groupBy(_loose(F.col(code)).alias("_loose"))
        .agg(F.array_sort(F.collect_set(code)).alias("_codes"))
    )
    matched = df.join(spellings, _loose(df[column]) == F.col("_loose"), "left")
    exact = F.when(F.array_contains("_codes", df[column]), df[column])
    return matched.select(*[df[c] for c in df.columns], F.coalesce(exact, F.get("_codes", F.lit(0))).alias(out))
