"""What users did, reported from the live activity stream once it can no longer change.

Rows arrive in ``received_at`` order.  An action counts if it is received within 72 hours, so once the stream
has passed a moment by that long (and the 30 minutes that a session or a purchase may go on), nothing before
that moment can change any more.  Only what is younger is remembered between micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.text import strip_space
from tablewright.functions.timestamps import event_time, ntz_literal
from tablewright.operators.sequences import gap_sessions, merge_sessions, time_bucket
from tablewright.sinks.files import materialize
from tablewright.sources.schemas import ACTIVITY_LOG
from tablewright.streaming.common import read_arrivals
from tablewright.streaming.memory import start_with_memory

LATEST_ARRIVAL = dt.timedelta(hours=72)
GAP = dt.timedelta(minutes=30)

SESSIONS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, actions bigint"
VIEWS_TO_PURCHASES = "view_id bigint, user_id bigint, viewed_at timestamp_ntz, purchase_id bigint, purchased_at timestamp_ntz"
# Besides unfinished sessions, the actions of the last moment received: their copies may be in the next batch.
_OPEN_SESSIONS = f"{SESSIONS}, log_id bigint, received_at timestamp_ntz"
# Besides actions, a row that only says how far the stream has come.
_RECENT_ACTIONS = "log_id bigint, user_id bigint, event_time timestamp_ntz, activity string, received_at timestamp_ntz"


def _reached(batch: DataFrame, memory: DataFrame) -> dt.datetime | None:
    """The latest time of arrival so far."""
    return batch.select("received_at").unionByName(memory.select("received_at")).agg(F.max("received_at")).first()[0]


def _in_time(batch: DataFrame) -> DataFrame:
    """(log_id, user_id, user_activity, event_time, received_at) of the actions that count."""
    timed = batch.where("user_id IS NOT NULL").select(
        "log_id", "user_id", "user_activity", "received_at", F.explode(F.array(event_time("time_stamp"))).alias("event_time")
    )
    return timed.where(F.col("received_at") <= F.col("event_time") + F.lit(LATEST_ARRIVAL))


def close_sessions(batch: DataFrame, memory: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Sessions that are over after ``batch``, what to remember, and the stored tables that both come from."""
    spark = batch.sparkSession
    reached = _reached(batch, memory)
    if reached is None:
        return memory.select("user_id", "session_start", "session_end", "actions"), memory, []
    seen = memory.where("log_id IS NOT NULL").select("log_id")
    actions = _in_time(batch).join(seen, "log_id", "left_anti").select("user_id", "event_time", "log_id")
    gap = int(GAP.total_seconds())
    parts = gap_sessions(actions, "user_id", "event_time", "log_id", gap, copies_share_tiebreak=True)
    known = memory.where("user_id IS NOT NULL").select(*parts.columns)
    sessions = materialize(spark, merge_sessions(known.unionByName(parts), "user_id", gap), "stream-sessions")
    over = F.col("session_end") < ntz_literal(reached - LATEST_ARRIVAL - GAP)
    latest = batch.select("log_id", "received_at").unionByName(memory.select("log_id", "received_at"))
    latest = latest.where(F.col("received_at") == ntz_literal(reached)).distinct()
    return sessions.where(over), sessions.where(~over).unionByName(latest, allowMissingColumns=True), [sessions]


def match_purchases(batch: DataFrame, memory: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Views whose purchase is certain after ``batch``, what to remember, and the stored table that both come from."""
    spark = batch.sparkSession
    reached = _reached(batch, memory)
    actions = _in_time(batch).withColumn("activity", F.lower(strip_space("user_activity"))).drop("user_activity")
    actions = actions.where(F.col("activity").isin("view", "purchase")).unionByName(memory.where("log_id IS NOT NULL"))
    actions = materialize(spark, actions.dropDuplicates(["log_id"]), "stream-actions")
    settled = F.lit(False) if reached is None else F.col("event_time") < ntz_literal(reached - LATEST_ARRIVAL - GAP)
    clock = spark.createDataFrame([(reached,)], "received_at timestamp_ntz").where("received_at IS NOT NULL")
    kept = actions.where(~settled).unionByName(clock, allowMissingColumns=True)
    found = first_followers(actions, "user_id", "event_time", "log_id", F.col("activity") == "view", F.col("activity") == "purchase")
    matched = found.where(settled).select(
        F.col("log_id").alias("view_id"),
        "user_id",
        F.col("event_time").alias("viewed_at"),
        F.col("next.log_id").alias("purchase_id"),
        F.col("next.event_time").alias("purchased_at"),
    )
    return matched, kept, [actions]


def first_followers(df: DataFrame, key: str, at: str, tiebreak: str, leads, follows, within: dt.timedelta = GAP) -> DataFrame:
    """Rows where ``leads`` holds with ``next``, the key's first later row where ``follows`` holds, if it comes
    ``within`` that time.  Rows are ordered by ``at``, then ``tiebreak``.

    Followers also stand in the time bucket before their own, so every row finds its own in one bucket and no
    key is ever looked at as a whole.
    """
    bucket = time_bucket(at, int(within.total_seconds()))
    rows = df.withColumns({"_leads": leads, "_follows": follows}).where("_leads OR _follows")
    places = F.when(F.col("_follows"), F.array(bucket, bucket - 1)).otherwise(F.array(bucket))
    dealt = rows.withColumn("_own", bucket).withColumn("_bucket", F.explode(places))
    later = Window.partitionBy(key, "_bucket").orderBy(at, tiebreak).rowsBetween(1, Window.unboundedFollowing)
    follower = F.when(F.col("_follows"), F.struct(at, tiebreak))
    found = dealt.withColumn("next", F.min(follower).over(later)).where("_leads AND _bucket = _own")
    found = found.where(F.col(f"next.{at}") <= F.col(at) + F.lit(within))
    return found.select(*df.columns, "next")


def _start(spark: SparkSession, source: str, step, schema: str, output: str, checkpoint: str, available_now: bool, max_files: int | None):
    rows = read_arrivals(spark, source, ACTIVITY_LOG, max_files)
    return start_with_memory(rows, step, schema, f"{output}/results", f"{output}/memory", checkpoint, available_now)


def start_user_sessions(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Report each user session once the stream is more than 72.5 hours past its end; it is then forgotten.

    Sessions are those of more than 30 idle minutes between actions, and copies of an action count once."""
    return _start(spark, source, close_sessions, _OPEN_SESSIONS, output, checkpoint, available_now, max_files)


def start_view_to_purchase(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Report each view that the same user's purchase followed within 30 minutes, with the first such purchase,
    once the stream is more than 72.5 hours past the view."""
    return _start(spark, source, match_purchases, _RECENT_ACTIONS, output, checkpoint, available_now, max_files)


def read_results(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All rows reported so far: ``schema`` is :data:`SESSIONS` or :data:`VIEWS_TO_PURCHASES`."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{output}/results").drop("batch_id")
