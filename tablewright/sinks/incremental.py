"""Restartable batch appends to one Parquet dataset.

Each batch is written into its own partition folder with dynamic partition overwrite, so writing a
batch again replaces it instead of adding a second copy.  After a batch is written its value is
appended to a commit log (a small Parquet dataset beside the data).  A run skips committed batches,
so a job stopped after any batch resumes at the first uncommitted one, and a batch interrupted
between its write and its commit is simply rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def committed_batches(spark: SparkSession, commit_log: str, batch_type: T.DataType) -> set:
    """Batch values recorded in ``commit_log`` (empty when nothing was committed yet)."""
    schema = T.StructType([T.StructField("batch", batch_type, False)])
    try:
        rows = spark.read.schema(schema).parquet(commit_log).collect()
    except AnalysisException:
        return set()
    return {r.batch for r in rows}


def append_batches(
    batches: Sequence[tuple[object, DataFrame]],
    batch_col: str,
    target: str,
    commit_log: str,
    batch_type: T.DataType,
    stop_after: int | None = None,
) -> list:
    """Append ``(value, rows)`` batches in order to ``target``, partitioned by ``batch_col``.

    Every row of a batch must carry its batch value in ``batch_col``.  Committed batches are skipped.
    ``stop_after`` ends the run after that many batches were written (a planned stop).  Returns the
    batch values written by this run.
    """
    if not batches:
        return []
    spark = batches[0][1].sparkSession
    done = committed_batches(spark, commit_log, batch_type)
    written = []
    for value, rows in batches:
        if value in done:
            continue
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(batch_col)
            .parquet(target)
        )
        schema = T.StructType([T.StructField("batch", batch_type, False)])
        spark.createDataFrame([(value,)], schema).write.mode("append").parquet(commit_log)
        written.append(value)
        if stop_after is not None and len(written) >= stop_after:
            break
    return written
