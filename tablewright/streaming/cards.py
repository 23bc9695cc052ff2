"""Streaming card masking: unmasked numbers never reach the published output."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.masking import mask_keep_last
from tablewright.sources.schemas import CARD_ACCOUNTS
from tablewright.streaming.common import read_arrivals


def start_masked_cards(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Mask card numbers as card records arrive; append ``card_id, customer, masked_card_number,
    issued_at`` to an exactly-once Parquet file sink."""
    cards = read_arrivals(spark, source, CARD_ACCOUNTS, max_files)
    masked = cards.select("card_id", "customer", mask_keep_last("card_number").alias("masked_card_number"), "issued_at")
    writer = masked.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)
