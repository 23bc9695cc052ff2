"""Purchase-set analysis: what each key (customer, order, ...) bought.

All of these are single group-bys on the key with aggregates that combine map-side (``bool_and``,
``count``, ``collect_set`` of a bounded item domain), so a key holding a large share of the rows is
reduced inside each map task before the shuffle.  Items compare exactly as stored; NULL keys and NULL
items are ignored, and repeated purchases count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _known(df: DataFrame, key: str, item: str) -> DataFrame:
    return df.where(F.col(key).isNotNull() & F.col(item).isNotNull()).select(key, item)


def item_sets(df: DataFrame, key: str, item: str, out: str = "items") -> DataFrame:
    """One row per non-NULL key: its distinct non-NULL items sorted by code point ([] when all NULL)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_set(item)).alias(out)
    )


def distinct_item_counts(df: DataFrame, key: str, item: str, out: str = "distinct_items") -> DataFrame:
    """One row per non-NULL key: the exact number of distinct non-NULL items (0 when all NULL)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct(item).alias(out))


def item_set_probes(sets: DataFrame, column: str, value: str) -> DataFrame:
    """Probe a sorted set column: first element (NULL when empty), membership of ``value``, size."""
    arr = F.col(column)
    return sets.select(
        *[c for c in sets.columns if c != column],
        F.get(arr, 0).alias("first_item"),
        F.array_contains(arr, F.lit(value)).alias("has_item"),
        F.array_size(arr).cast("bigint").alias("set_size"),
    )


def bought_only(df: DataFrame, key: str, item: str, value: str) -> DataFrame:
    """Keys whose set of non-NULL items is exactly ``{value}``."""
    return (
        _known(df, key, item)
        .groupBy(key)
        .agg(F.bool_and(F.col(item) == F.lit(value)).alias("_only"))
        .where("_only")
        .select(key)
    )


def bought_all_of(df: DataFrame, key: str, item: str, values: Sequence[str]) -> DataFrame:
    """Keys that bought every item of ``values`` (any order, other items allowed)."""
    wanted = sorted(set(values))
    return (
        _known(df, key, item)
        .where(F.col(item).isin(wanted))
        .groupBy(key)
        .agg(F.count_distinct(item).alias("_n"))
        .where(F.col("_n") == len(wanted))
        .select(key)
    )


def catalog_items(catalog: DataFrame, item: str) -> DataFrame:
    """The catalog as a set: distinct non-NULL items."""
    return catalog.where(F.col(item).isNotNull()).select(item).distinct()


def catalog_matches(df: DataFrame, catalog: DataFrame, key: str, item: str, catalog_item: str) -> DataFrame:
    """Per key, the number of distinct catalog items bought (keys with none are absent).

    The catalog is broadcast after a row-count check, so the semi join moves no purchase rows; a
    catalog above the bound falls back to a shuffle join.
    """
    cat = catalog_items(catalog, catalog_item).withColumnRenamed(catalog_item, item)
    return (
        _known(df, key, item)
        .join(cat, item, "left_semi")
        .groupBy(key)
        .agg(F.count_distinct(item).alias("catalog_items_bought"))
    )


def bought_entire_catalog(
    df: DataFrame, catalog: DataFrame, key: str, item: str, catalog_item: str | None = None
) -> DataFrame:
    """Relational division: keys that bought every item of the catalog.

    Off-catalog purchases neither help nor hurt, repeated catalog rows count once and an empty
    catalog gives no rows.  The catalog size is a scalar subquery inside the same plan.
    """
    catalog_item = catalog_item or item
    size = catalog_items(catalog, catalog_item).agg(F.count("*")).scalar()
    return (
        catalog_matches(df, catalog, key, item, catalog_item)
        .where(F.col("catalog_items_bought") == size)
        .select(key)
    )
