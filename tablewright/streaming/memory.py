"""Streams that remember rows between micro-batches in stored tables.

Each micro-batch turns its rows and what is remembered into results and a new memory.  Both are written to
folders of their own for every batch, with overwrite; so a batch that is run again after a stop starts from the
same memory and replaces its own results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.sinks.files import discard

# (micro-batch, memory) -> (results, new memory, stored tables that both are read from)
Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame, list[DataFrame]]]


def start_with_memory(
    stream: DataFrame, step: Step, schema: str, output: str, memory: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``step`` on every micro-batch of ``stream``; results go to ``output``, rows of ``schema`` to ``memory``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            before = spark.read.schema(schema).parquet(f"{memory}/batch_id={batch_id - 1}")
        else:
            before = spark.createDataFrame([], schema)
        results, kept, stored = step(batch, before)
        kept.write.mode("overwrite").parquet(f"{memory}/batch_id={batch_id}")
        results.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        discard(spark, *stored)

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
