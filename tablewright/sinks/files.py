"""File sinks and the option sets that make text round trips lossless.

Spark's CSV defaults trim spaces, turn empty strings into NULL and split rows at embedded newlines;
the JSON and CSV defaults drop timestamp microseconds.  ``CSV_EXACT`` and ``JSON_EXACT`` fix that:
NULL is written as ``\\N`` (empty stays ``""``), white space is kept, quotes are doubled, timestamps carry
six fraction digits.  Empty strings keep Spark's defaults: written as ``""`` and read back as empty.
Read CSV back with the same options (plus ``multiLine``) to recover every value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.session import new_run_dir

_MICROS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options that keep NULL, empty and padded text apart and keep microseconds, for writing and reading.
CSV_EXACT = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _MICROS_NTZ,
    "dateFormat": "yyyy-MM-dd",
}
# Reading CSV whose values may hold newlines needs multiLine (it makes each file one split).
CSV_EXACT_READ = {**CSV_EXACT, "multiLine": "true"}

JSON_EXACT = {"timestampNTZFormat": _MICROS_NTZ, "dateFormat": "yyyy-MM-dd"}


def write_files(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "error",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` as ``format`` files to ``path``.  ``mode`` defaults to ``error`` so overwriting is explicit."""
    writer = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    """Headed CSV that reads back exactly with :func:`read_csv`."""
    write_files(df, path, "csv", mode, **{**CSV_EXACT, **options})


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str
) -> DataFrame:
    """Read headed CSV written by :func:`write_csv`; types are inferred when no schema is given."""
    reader = spark.read.options(**{**CSV_EXACT_READ, **options})
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (), **options: str
) -> None:
    """JSON lines with microsecond timestamps, optionally in partition folders."""
    write_files(df, path, "json", mode, partition_by, **{**JSON_EXACT, **options})


def read_json(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read JSON written by :func:`write_json` under a declared schema (partition columns included)."""
    return spark.read.options(**{**JSON_EXACT, **options}).schema(schema).json(path)


# Names of the folders that this process has written with ``materialize``.
_made: set[str] = set()


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the session's shared folder and read it back.

    Later steps then read the stored rows instead of repeating the work, also after an executor is lost.
    :func:`discard` removes them once nothing reads them any more.
    """
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    _made.add(path.rsplit("/", 1)[1])
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, *stored: DataFrame) -> None:
    """Remove what :func:`materialize` wrote for ``stored``, in this process; other files stay."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for folder in {file.rsplit("/", 1)[0] for df in stored for file in df.inputFiles()}:
        name = folder.rsplit("/", 1)[1]
        if name in _made:
            path = hadoop.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _made.discard(name)
