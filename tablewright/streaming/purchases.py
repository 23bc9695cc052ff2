"""Streaming upgrade detection: orbit 13 followed directly by orbit 14 for the same customer.

Each customer's last purchase is remembered between micro-batches, so a pair split across batches is found
once.  Purchases are expected in ``purchased_at`` order, as they are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.sequences import time_bucket, transitions
from tablewright.sources.schemas import PURCHASES
from tablewright.streaming.common import read_arrivals
from tablewright.streaming.memory import start_with_memory

UPGRADES = "customer bigint, from_purchase_id bigint, to_purchase_id bigint, upgraded_at timestamp_ntz"
LAST_PURCHASES = "customer bigint, purchased_at timestamp_ntz, purchase_id bigint, product_model string"


def start_model_upgrades(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    before: str = "orbit 13",
    after: str = "orbit 14",
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Detect ``before`` -> ``after`` upgrades as purchases arrive; :func:`read_model_upgrades` reads them.

    Every micro-batch is ordered in (customer, hour) buckets like the batch job, so a customer with very many
    purchases is spread over tasks.
    """

    def find(batch: DataFrame, memory: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
        known = batch.where("customer IS NOT NULL AND product_model IS NOT NULL AND purchased_at IS NOT NULL")
        rows = known.select(*memory.columns, F.lit(True).alias("new")).unionByName(memory.withColumn("new", F.lit(False)))
        order = ["purchased_at", "purchase_id"]
        pairs = transitions(rows, "customer", "product_model", order, time_bucket("purchased_at"), carry=["purchase_id"])
        upgrades = pairs.where(F.col("new") & (F.col("prev_product_model") == before) & (F.col("product_model") == after)).select(
            "customer",
            F.col("prev_purchase_id").alias("from_purchase_id"),
            F.col("purchase_id").alias("to_purchase_id"),
            F.col("purchased_at").alias("upgraded_at"),
        )
        last = rows.groupBy("customer").agg(F.max(F.struct(*order, "product_model")).alias("last"))
        return upgrades, last.select("customer", "last.*"), []

    stream = read_arrivals(spark, source, PURCHASES, max_files)
    return start_with_memory(stream, find, LAST_PURCHASES, f"{output}/results", f"{output}/memory", checkpoint, available_now)


def read_model_upgrades(spark: SparkSession, output: str) -> DataFrame:
    """All upgrades found so far."""
    return spark.read.schema(f"{UPGRADES}, batch_id bigint").parquet(f"{output}/results").drop("batch_id")
