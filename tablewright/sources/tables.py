"""Loading tables from files.

``load`` is the general reader (any format Spark reads, declared or inferred schema).
``read_table`` reads one of the named project tables from a data folder under its declared schema;
with ``strict=True`` it first compares the file's own schema with the declaration and rejects a
mismatch instead of silently projecting NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.session import table_path
from tablewright.sources import schemas


class SchemaMismatchError(ValueError):
    """A file's columns do not match the schema it was declared to have."""


def load(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read ``path`` in ``format``.  With ``schema`` nothing is inferred; without it, types are
    inferred by the source (Parquet footers, or a pass over CSV / JSON text with ``inferSchema``)."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif format == "csv":
        reader = reader.option("inferSchema", "true")
    return reader.load(path)


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatchError` unless names and types agree field by field."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatchError(f"{what}: columns {got} do not match the declared {want}")


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = False, format: str = "parquet"
) -> DataFrame:
    """Read files under a declared schema.  ``strict`` compares the stored schema first (this only
    reads file footers) and raises on any difference."""
    if strict:
        stored = spark.read.format(format).load(path).schema
        check_schema(stored, schema, path)
    return spark.read.format(format).schema(schema).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema when one is known."""
    path = table_path(data_dir, name)
    declared = schemas.BY_NAME.get(name)
    if declared is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, declared, strict=strict)
