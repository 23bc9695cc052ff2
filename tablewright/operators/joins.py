"""Equi-joins and code lookups against dimension tables.

Spark broadcasts a dimension that is small by its size in bytes, which keeps a skewed fact key (one
department holding a third of all employees) from landing in a single shuffle partition; larger ones are
joined by shuffle, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner"
) -> DataFrame:
    """Single-key equi-join keeping both key columns (NULL keys never match).

    ``how='right'`` is computed as the inner join plus the right rows that match nothing, so that a small
    right side can be broadcast and the left side isn't hash-partitioned on a skewed key.
    """
    cond = left[left_key] == right[right_key]
    if how in ("right", "right_outer"):
        matched = left.join(right, cond, "inner")
        keys = left.where(F.col(left_key).isNotNull()).select(F.col(left_key).alias("_k")).distinct()
        unmatched = right.join(keys, right[right_key] == keys["_k"], "left_anti")
        padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
        return matched.unionByName(unmatched.select(*padding, *right.columns))
    return left.join(right, cond, how)


def decode_column(df: DataFrame, column: str, lookup: DataFrame, code: str, label: str) -> DataFrame:
    """Replace ``column`` in place by the ``label`` of the lookup row whose ``code`` equals it.

    Unknown or NULL codes give NULL; the lookup key is not kept.  Duplicate codes in the lookup would
    multiply rows, as in any join.
    """
    lk = lookup.select(F.col(code).alias("_code"), F.col(label).alias("_label"))
    joined = df.join(lk, df[column] == F.col("_code"), "left")
    return joined.select(*[F.col("_label").alias(c) if c == column else df[c] for c in df.columns])


# A key is common if it holds more than this share of all rows; there can't be more such keys than 1 / share.
COMMON_SHARE = 1e-4


def join_by_common_keys(df: DataFrame, lookup: DataFrame, key: str, rows: str, total: int) -> DataFrame:
    """Inner join of ``df`` with ``lookup``, which has one row for each ``key`` and says in its column ``rows``
    how many of the ``total`` rows of ``df`` have it.

    Rows with common keys find theirs in a broadcast of those alone, whose size is bounded; so no task of the
    shuffle that joins the others gets more than a small share of ``df``.
    """
    common = F.col(rows) > COMMON_SHARE * total
    value = F.struct(*(c for c in lookup.columns if c not in (key, rows))).alias("_found")
    found = df.join(F.broadcast(lookup.where(common).select(key, value)), key, "left")
    rest = found.where("_found IS NULL").drop("_found").join(lookup.where(~common).select(key, value), key)
    return found.where("_found IS NOT NULL").unionByName(rest).select(*df.columns, "_found.*")


def unmatched_keys(dim: DataFrame, dim_key: str, fact: DataFrame, fact_key: str) -> DataFrame:
    """Rows of ``dim`` whose key no ``fact`` row points to.

    The fact side is first reduced to its distinct keys (a map-side aggregate), so only those are
    shuffled, whatever the skew of the fact table.
    """
    keys = fact.where(F.col(fact_key).isNotNull()).select(F.col(fact_key).alias("_k")).distinct()
    return dim.join(keys, dim[dim_key] == keys["_k"], "left_anti")


