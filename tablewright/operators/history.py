"""Keeping every version of changing records, from full exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_export(history: DataFrame, export: DataFrame, key: str, fields: Sequence[str], loaded: dt.date) -> DataFrame:
    """The history after loading a full ``export`` (one row per ``key``) on the date ``loaded``.

    ``history`` has ``key``, ``fields``, ``valid_from`` and ``valid_to``, which is NULL while a version is
    open.  A version stays open while the export holds the same values, NULLs included; otherwise it ends,
    and what is new or different opens one.  Loading the same export again changes nothing.  Rows without
    a key are left out.
    """
    columns = [key, *fields, "valid_from", "valid_to"]
    ended = history.where(F.col("valid_to").isNotNull()).select(*columns)
    current = history.where(F.col("valid_to").isNull()).select(
        key, F.struct(*fields).alias("_old"), F.col("valid_from").alias("_since")
    )
    incoming = export.where(F.col(key).isNotNull()).select(key, F.struct(*fields).alias("_new"))
    both = current.join(incoming, key, "full_outer")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    day, still_open = F.lit(loaded), F.lit(None).cast("date")

    def version(values: str, since, until):
        return F.struct(F.col(values).alias("values"), since.alias("valid_from"), until.alias("valid_to"))

    old = F.when(F.col("_old").isNotNull(), version("_old", F.col("_since"), F.when(~same, day)))
    new = F.when(F.col("_new").isNotNull() & ~same, version("_new", day, still_open))
    versions = both.select(key, F.explode(F.array_compact(F.array(old, new))).alias("_version"))
    return ended.unionByName(versions.select(key, "_version.values.*", "_version.valid_from", "_version.valid_to"))
