"""Streaming activity-log jobs: per-user daily counts, validation with quarantine, and hourly windows
that finalise behind a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.timestamps import as_instant, event_time, from_instant
from tablewright.operators import quality
from tablewright.plans.activity import activity_checks
from tablewright.sources.schemas import ACTIVITY_LOG
from tablewright.streaming.common import read_arrivals

WINDOW = "1 hour"
LATENESS = "2 hours"
# Event times further ahead of their arrival come from a wrong clock.
CLOCK_ERROR = "1 day"


def start_daily_action_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Per-user daily action counts over a stream of activity rows.

    Rows with a user and a valid time stamp count however late they arrive, and copies of an action count
    once however far apart they are delivered.  Each micro-batch writes its distinct actions to
    ``output/batch_id=<n>`` with overwrite, so a replayed batch replaces its own output;
    :func:`read_daily_action_counts` counts them.
    """
    rows = read_arrivals(spark, source, ACTIVITY_LOG, max_files)
    event_date = event_time("time_stamp").cast("date").alias("event_date")
    actions = rows.select("user_id", event_date, "log_id").where("user_id IS NOT NULL AND event_date IS NOT NULL")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = actions.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_action_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per-user daily counts of the distinct actions of every committed micro-batch."""
    actions = spark.read.schema("user_id bigint, event_date date, log_id bigint, batch_id bigint").parquet(output)
    return actions.groupBy("user_id", "event_date").agg(F.count_distinct("log_id").alias("actions"))


def start_activity_validation(
    spark: SparkSession, source: str, passed: str, quarantine: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Validate activity rows as they arrive: valid rows go to ``passed``, failing rows with the first
    failing check to ``quarantine``.  Both are exactly-once file sinks with their own checkpoints."""
    rows = read_arrivals(spark, source, ACTIVITY_LOG, max_files)
    labelled = quality.label_failures(rows, activity_checks(rows))
    outputs = [
        (labelled.where(F.col("reason").isNull()).drop("reason"), passed, "passed"),
        (
            labelled.where(F.col("reason").isNotNull()).select(
                "log_id", "user_id", "user_activity", "time_stamp", "reason"
            ),
            quarantine,
            "quarantine",
        ),
    ]
    queries = []
    for df, path, name in outputs:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    return queries


def start_windowed_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Per-user hourly action counts finalised behind a 2-hour event-time watermark.

    An hour is written once the watermark (latest event time seen minus 2 hours) passes its end; rows
    whose event time is already behind the watermark when they arrive are dropped.  Copies of an action
    within the watermark delay count once.  Rows whose event time is more than a day after their arrival
    are left out, or one wrong clock would push the watermark past everyone else's rows.
    """
    rows = read_arrivals(spark, source, ACTIVITY_LOG, max_files)
    timed = rows.withColumn("event_time", event_time("time_stamp")).where(
        F.col("user_id").isNotNull() & (F.col("event_time") <= F.col("received_at") + F.expr(f"INTERVAL {CLOCK_ERROR}"))
    )
    # Watermarks need a TIMESTAMP; as_instant maps wall-clock values to instants without a time zone.
    stamped = timed.withColumn("_event", as_instant("event_time"))
    unique = stamped.withWatermark("_event", LATENESS).dropDuplicatesWithinWatermark(["log_id"])
    counts = unique.groupBy(F.window("_event", WINDOW).alias("w"), "user_id").agg(F.count("*").alias("actions"))
    out = counts.select(
        "user_id",
        from_instant("w.start").alias("window_start"),
        from_instant("w.end").alias("window_end"),
        "actions",
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)
