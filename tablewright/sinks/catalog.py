"""Databases, managed tables, external tables and single-partition replacement.

Works with Spark's session catalog; Hive support is not needed.  Names are quoted, so reserved words
such as ``user`` are valid database names.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PartitionSpecError(ValueError):
    """Rows handed to a partition replacement lie outside the named partition."""


def quote(name: str) -> str:
    """Quote a (possibly dotted) identifier part by part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` unless it exists; ``location`` is only used when creating it."""
    if spark.catalog.databaseExists(name):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")


def save_table(
    df: DataFrame,
    table: str,
    format: str = "parquet",
    mode: str = "error",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Save ``df`` as managed table ``table`` (``mode='overwrite'`` replaces it entirely)."""
    writer = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def _literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of ``table`` as recorded in the catalog."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'").collect()
    if not rows:
        raise ValueError(f"{table} has no storage location")
    return rows[0].data_type


def replace_partition(
    df: DataFrame, table: str, spec: Mapping[str, object], format: str = "parquet", **options: str
) -> int:
    """Replace exactly one partition of ``table`` with ``df``; every other partition is untouched.

    A row of ``df`` outside ``spec`` fails the job before anything is committed (the check runs inside
    the write, as a ``raise_error`` guard).  The rows go to the table's folder with dynamic partition
    overwrite: files are staged and the partition folder is swapped only when the job commits, so a
    failed run leaves the old partition in place.  Empty input clears the partition.  A missing table is
    created, partitioned by the keys of ``spec``.  Rerunning with the same rows leaves the table as one
    run would.  Returns the number of rows written.

    (The ``replaceWhere`` writer option and overwriting ``saveAsTable`` both erase the other partitions
    of a file-source table, which is why neither is used.)
    """
    if not spec:
        raise PartitionSpecError("a partition replacement needs at least one partition value")
    spark = df.sparkSession
    in_spec = None
    for col, value in spec.items():
        cond = F.col(col).eqNullSafe(F.lit(value))
        in_spec = cond if in_spec is None else in_spec & cond
    message = f"row outside partition {dict(spec)} handed to {table}"
    checked = df.where(F.when(in_spec, F.lit(True)).otherwise(F.raise_error(F.lit(message))))
    written = Observation(f"replace_{uuid.uuid4().hex}")
    if not spark.catalog.tableExists(table):
        save_table(checked.observe(written, F.count(F.lit(1)).alias("rows")), table, format, "error", list(spec), **options)
        return written.get["rows"]
    columns = spark.table(table).columns
    (
        checked.select(*columns)
        .observe(written, F.count(F.lit(1)).alias("rows"))
        .write.format(format)
        .options(**options)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*spec)
        .save(table_location(spark, table))
    )
    fixed = ", ".join(f"{quote(k)} = {_literal(v)}" for k, v in spec.items())
    rows = written.get["rows"]
    if rows:
        spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS PARTITION ({fixed})")
    else:
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({fixed})")
    spark.catalog.refreshTable(table)
    return rows


def register_external(
    spark: SparkSession,
    table: str,
    path: str,
    format: str,
    schema: T.StructType | None = None,
    replace: bool = True,
    **options: str,
) -> DataFrame:
    """Register files at ``path`` as external table ``table`` with the written column types.

    With ``replace`` an existing entry is dropped first; dropping an external table leaves its files.
    """
    if spark.catalog.tableExists(table):
        if not replace:
            return spark.table(table)
        spark.sql(f"DROP TABLE {quote(table)}")
    return spark.catalog.createTable(table, path=path, source=format, schema=schema, **options)
