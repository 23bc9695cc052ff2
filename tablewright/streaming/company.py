"""Streaming company-feed ingest into the flattened, date-partitioned employee table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.company import flat_employees, load_rows
from tablewright.sources.documents import parse_documents
from tablewright.sources.schemas import COMPANY_FEED
from tablewright.streaming.common import read_arrivals

INGEST_COLUMNS = [
    "feed_id",
    "id",
    "company_name",
    "store_size",
    "employee_id",
    "employee_name",
    "load_date",
    "year",
    "month",
    "day",
]


def read_company_table(spark: SparkSession, table: str):
    """The ingested employee table: committed files only, as recorded by the sink's log."""
    return spark.read.parquet(table).select(*INGEST_COLUMNS)


def start_company_feed_ingest(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Parse uploads as they arrive; append one row per employee of each valid upload, stamped with the
    arrival date, to ``table`` partitioned by year/month/day; send invalid uploads to ``quarantine``.

    Both outputs are exactly-once file sinks, so a restart never writes an upload twice.
    """
    parsed = parse_documents(read_arrivals(spark, source, COMPANY_FEED, max_files))
    docs = parsed.where("valid").select("feed_id", "id", "properties", "employees", "received_at")
    flat = flat_employees(docs, extra=("received_at",))
    with_day = load_rows(flat, F.col("received_at").cast("date")).drop("received_at")
    bad = parsed.where(~F.col("valid")).select("feed_id", "received_at", "payload")
    queries = []
    for df, path, name, parts in [
        (with_day, table, "table", ["year", "month", "day"]),
        (bad, quarantine, "quarantine", []),
    ]:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    return queries
