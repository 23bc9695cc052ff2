"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_arrivals(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``source`` (oldest first), under a declared schema.
    A micro-batch takes all that has arrived unless ``max_files_per_trigger`` limits it."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything that had arrived, then stop.

    Raises the query's failure, if any.
    """
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
    return query
