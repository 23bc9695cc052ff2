"""Profiles of the raw tables, to look at before they are used."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.quality import column_profiles
from tablewright.session import table_path

PROFILED_TABLES = [
    "activity_log",
    "purchases",
    "product_catalog",
    "card_accounts",
    "company_feed",
    "employees",
    "employees_later",
    "departments",
    "countries",
]


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every stored column of every table."""
    profiles = [column_profiles(spark.read.parquet(table_path(data_dir, t)), t) for t in PROFILED_TABLES]
    return functools.reduce(DataFrame.unionByName, profiles)
