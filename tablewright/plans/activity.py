"""Activity-log jobs: event-time parsing, recent activity, daily and per-user figures, sessions,
late and duplicate deliveries, validation and publishing.

The log is at-least-once: rows sharing a ``log_id`` are copies, so "actions" always count distinct
``log_id`` values.  Event time comes from the raw ``time_stamp`` text under the rules in
:mod:`tablewright.functions.timestamps`; invalid text never stops a job, it only yields NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.text import is_blank, strip_space
from tablewright.functions.timestamps import date_parts, event_time, micros_between, ntz_literal
from tablewright.operators import columns, dates, quality, sequences
from tablewright.operators.aggregates import top_n
from tablewright.operators.intervals import daily_peaks
from tablewright.operators.shifts import level_shifts
from tablewright.session import new_output_dir, new_run_dir, table_path
from tablewright.sinks import catalog, files, incremental
from tablewright.sources import schemas
from tablewright.sources.tables import read_declared, read_table

RECENT_AS_OF = dt.date(2025, 3, 20)
RECENT_ROWS_AS_OF = dt.date(2025, 2, 15)
RECENT_DAYS = 7
SESSION_GAP_SECONDS = 30 * 60
LATE_AFTER_SECONDS = 3600
ROLLING_DAYS = 7

# Names given by position in the activity rename job.
RENAMED_COLUMNS = ["action_id", "actor_id", "action", "action_time_text", "arrived_at"]
# Positional names of the published activity table (the raw export's own names).
PUBLISHED_COLUMNS = ["log_id", "user_id", "user_activity", "time_stamp", "received_at"]

PUBLISH_DATABASE = "user"
PUBLISH_TABLE = "user.login_details"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def _with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", event_time("time_stamp"))


def valid_actions(df: DataFrame) -> DataFrame:
    """Rows with a known user and a valid time stamp, one per ``log_id`` (copies are identical)."""
    timed = _with_event_time(df).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return timed.dropDuplicates(["log_id"]).withColumn("event_date", F.col("event_time").cast("date"))


def user_recent_action_counts(
    spark: SparkSession, data_dir: str, as_of: dt.date = RECENT_AS_OF, days: int = RECENT_DAYS
) -> DataFrame:
    """Actions per user dated at most ``days`` before ``as_of``, later-dated actions included."""
    return recent_action_counts(_log(spark, data_dir), as_of, days)


def recent_action_counts(log: DataFrame, as_of: dt.date, days: int, include_future: bool = True) -> DataFrame:
    """Distinct ``log_id`` per non-NULL user over the recent window; idle users are absent."""
    timed = _with_event_time(log).withColumn("event_date", F.col("event_time").cast("date"))
    recent = dates.filter_recent(timed, "event_date", days, as_of, include_future)
    return (
        recent.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("log_id").alias("actions"))
    )


def recent_activity_rows(
    spark: SparkSession, data_dir: str, as_of: dt.date = RECENT_ROWS_AS_OF, days: int = RECENT_DAYS
) -> DataFrame:
    """Rows whose event date lies within ``days`` days up to and including ``as_of``."""
    timed = _log(spark, data_dir).withColumn("event_date", event_time("time_stamp").cast("date"))
    recent = dates.filter_recent(timed, "event_date", days, as_of, include_future=False)
    return recent.select("log_id", "user_id", "user_activity", "time_stamp", "event_date")


def activity_columns_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log with its columns renamed by position."""
    return columns.rename_positional(_log(spark, data_dir), RENAMED_COLUMNS)


def activity_dates_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log with ``time_stamp`` replaced in place by its calendar date (NULL if invalid)."""
    log = _log(spark, data_dir)
    return log.withColumn("time_stamp", event_time("time_stamp").cast("date"))


def activity_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event date of each row and its integer year, month and day."""
    d = _log(spark, data_dir).select("log_id", event_time("time_stamp").cast("date").alias("event_date"))
    return d.select("log_id", "event_date", *date_parts("event_date"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: distinct active users and distinct actions (NULL users' actions included)."""
    timed = _with_event_time(_log(spark, data_dir)).where(F.col("event_time").isNotNull())
    return timed.groupBy(F.col("event_time").cast("date").alias("event_date")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count_distinct("log_id").alias("actions")
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per event date (relative std. error ``rsd``)."""
    timed = _with_event_time(_log(spark, data_dir)).where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    )
    return timed.groupBy(F.col("event_time").cast("date").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate")
    )


def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap_seconds`` without an action."""
    timed = _with_event_time(_log(spark, data_dir)).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    actions = timed.select("user_id", "event_time", "log_id")
    return sequences.gap_sessions(actions, "user_id", "event_time", "log_id", gap_seconds, copies_share_tiebreak=True)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most user sessions open at one moment, and the first such moment."""
    peaks = daily_peaks(user_sessions(spark, data_dir), "session_start", "session_end")
    return peaks.select(F.col("day").alias("event_date"), F.col("peak").alias("peak_sessions"), "peak_at")


def user_activity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and normalised activity type (trimmed, lower case): distinct actions."""
    log = _log(spark, data_dir)
    activity = F.lower(F.regexp_replace("user_activity", r"(?U)^\s+|\s+$", ""))
    typed = log.select("user_id", "log_id", activity.alias("activity")).where(
        F.col("user_id").isNotNull() & F.col("activity").isNotNull() & (F.col("activity") != "")
    )
    return typed.groupBy("user_id", "activity").agg(F.count_distinct("log_id").alias("actions"))


def activity_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from which on an activity (trimmed, lower case) has another usual number of distinct actions a day.

    Actions dated after they arrived are ignored, and so is whatever is dated before the log began or on its
    last day, which isn't over.
    """
    activity = F.lower(strip_space("user_activity"))
    log = _with_event_time(_log(spark, data_dir)).where("event_time <= received_at")
    named = log.select("log_id", activity.alias("activity"), F.col("event_time").cast("date").alias("day"))
    daily = named.where("activity != ''").groupBy("activity", "day").agg(F.count_distinct("log_id").alias("actions"))
    first, last = log.agg(F.min("received_at").cast("date"), F.date_sub(F.max("event_time").cast("date"), 1)).first()
    return level_shifts(daily, "activity", "day", "actions", first, last)


def top_active_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the most distinct actions, ties to the smaller id."""
    per_user = (
        _log(spark, data_dir)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("log_id").alias("actions"))
    )
    return top_n(per_user, n, [F.col("actions").desc(), F.col("user_id").asc()]).select(
        "rank", "user_id", "actions"
    )


def duplicate_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action ids delivered more than once, with the number of copies."""
    return (
        _log(spark, data_dir)
        .groupBy("log_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_arrivals(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Actions received more than ``late_after`` seconds after their event time."""
    # Behind a generator, the filters can't make Spark parse the time stamp again.
    parsed = _log(spark, data_dir).select("*", F.explode(F.array(event_time("time_stamp"))).alias("event_time"))
    timed = parsed.where(F.col("event_time").isNotNull())
    delay_micros = micros_between("event_time", "received_at")
    late = timed.where(delay_micros > F.lit(late_after * 1_000_000)).dropDuplicates(["log_id"])
    return late.select(
        "log_id",
        "user_id",
        "event_time",
        "received_at",
        F.floor(delay_micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def rolling_7day_actions(spark: SparkSession, data_dir: str, days: int = ROLLING_DAYS) -> DataFrame:
    """Per user and active date: that day's actions and the actions of the trailing ``days`` days."""
    daily = (
        valid_actions(_log(spark, data_dir))
        .groupBy("user_id", "event_date")
        .agg(F.count("*").alias("day_actions"))
    )
    return dates.trailing_day_totals(daily, "user_id", "event_date", "day_actions", days, "actions_7d")


def activity_checks(df: DataFrame) -> list:
    """Validation checks of an activity row, in order: 'missing_user', 'missing_activity' (NULL or only
    white space) and 'bad_time' (time stamp text not valid)."""
    return [
        ("missing_user", F.col("user_id").isNull()),
        ("missing_activity", is_blank("user_activity")),
        ("bad_time", event_time("time_stamp").isNull()),
    ]


def activity_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing validation with the first failing check.

    One pass writes every row to a run folder partitioned by outcome; the failing partitions are the
    quarantine, ``outcome=passed`` holds the valid rows for publishing.  Returns the quarantine read back.
    """
    log = _log(spark, data_dir)
    labelled = quality.label_failures(log, activity_checks(log))
    out = new_run_dir(spark, "activity-validation")
    quality.write_split(labelled, "reason", out)
    stored = spark.read.schema(T.StructType([*log.schema.fields, T.StructField("outcome", T.StringType())])).parquet(out)
    return stored.where(F.col("outcome") != quality.PASSED).select(
        "log_id", "user_id", "user_activity", "time_stamp", F.col("outcome").alias("reason")
    )


PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_activity", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("login_date", T.DateType()),
        T.StructField("login_day", T.StringType()),
    ]
)


def login_details(log: DataFrame) -> DataFrame:
    """Published activity rows: parsed event time, ``login_date`` and its ``yyyy-MM-dd`` text."""
    parsed = log.select("log_id", "user_id", "user_activity", event_time("time_stamp").alias("event_time"))
    login_date = F.col("event_time").cast("date")
    return parsed.withColumns(
        {"login_date": login_date, "login_day": F.date_format(login_date, "yyyy-MM-dd")}
    )


def activity_log_publish(spark: SparkSession, data_dir: str, as_of: dt.date = RECENT_AS_OF) -> DataFrame:
    """Whole activity job: declared load, positional rename, date parsing, ``login_date``; publish as a
    headed CSV folder and as managed table ``user.login_details``; side output of recent action counts.
    """
    raw = read_declared(spark, table_path(data_dir, "activity_log"), schemas.ACTIVITY_LOG, strict=True)
    log = columns.rename_positional(raw, PUBLISHED_COLUMNS)
    rows = login_details(log)
    run = new_output_dir(spark, "activity-publish")
    files.write_csv(rows, f"{run}/login_details_csv")
    catalog.ensure_database(spark, PUBLISH_DATABASE, location=f"{run}/{PUBLISH_DATABASE}.db")
    catalog.save_table(rows, PUBLISH_TABLE, "parquet", "overwrite")
    recent_action_counts(log, as_of, RECENT_DAYS).write.mode("overwrite").parquet(f"{run}/recent_action_counts")
    return spark.table(catalog.quote(PUBLISH_TABLE))


JSON_BY_DAY_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_activity", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


def activity_by_day_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rows with a valid time stamp as JSON in year/month/day folders and read them back."""
    timed = _with_event_time(_log(spark, data_dir)).where(F.col("event_time").isNotNull())
    rows = timed.select(
        "log_id", "user_id", "user_activity", "event_time", "received_at", *date_parts("event_time")
    )
    out = f"{new_run_dir(spark, 'activity-json')}/by_day"
    files.write_json(rows, out, partition_by=["year", "month", "day"])
    return files.read_json(spark, out, JSON_BY_DAY_SCHEMA)


APPEND_SCHEMA = T.StructType([*schemas.ACTIVITY_LOG.fields, T.StructField("arrival_date", T.DateType())])


def append_by_arrival_day(log: DataFrame, target: str, commit_log: str, stop_after: int | None = None) -> list:
    """Append the log, which has an ``arrival_date``, to ``target`` one arrival day at a time, resuming after
    committed days.

    Parquet scans skip nothing by a TIMESTAMP_NTZ range, but they do by a date: if the log is stored with its
    ``arrival_date`` in about the order of arrival, each day reads little more than its own rows.
    """
    days = sorted(r.arrival_date for r in log.select("arrival_date").distinct().collect())
    batches = []
    for day in days:
        start = dt.datetime.combine(day, dt.time())
        rows = log.where(
            (F.col("arrival_date") == F.lit(day))
            & (F.col("received_at") >= ntz_literal(start))
            & (F.col("received_at") < ntz_literal(start + dt.timedelta(days=1)))
        ).withColumn("arrival_date", F.lit(day))
        batches.append((day, rows))
    return incremental.append_batches(batches, "arrival_date", target, commit_log, T.DateType(), stop_after)


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """The appended dataset read back with its batch column."""
    return spark.read.schema(APPEND_SCHEMA).parquet(target)


def activity_log_append(spark: SparkSession, data_dir: str, stop_after: int = 30) -> DataFrame:
    """Incremental load by arrival day: a first run stops after ``stop_after`` days, a second run
    resumes from the first uncommitted day; the dataset is then read back."""
    log = _log(spark, data_dir)
    run = new_run_dir(spark, "activity-append")
    target, commits = f"{run}/dataset", f"{run}/_commits"
    nothing = log.limit(0).withColumn("arrival_date", F.lit(None).cast("date"))
    nothing.write.parquet(target)  # an empty log leaves an empty dataset
    dated = files.materialize(spark, log.withColumn("arrival_date", F.col("received_at").cast("date")), "activity-arrivals")
    append_by_arrival_day(dated, target, commits, stop_after=stop_after)
    append_by_arrival_day(dated, target, commits)
    files.discard(spark, dated)
    return read_appended(spark, target)


def late_arrival_share_by_day(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival date: distinct actions received, those received more than ``late_after`` seconds after
    their (valid) event time, and their share -- a daily view of ingestion delay."""
    timed = _with_event_time(_log(spark, data_dir))
    delay_micros = micros_between("event_time", "received_at")
    late_id = F.when(F.col("event_time").isNotNull() & (delay_micros > F.lit(late_after * 1_000_000)), F.col("log_id"))
    per_day = timed.groupBy(F.col("received_at").cast("date").alias("arrival_date")).agg(
        F.count_distinct("log_id").alias("actions"), F.count_distinct(late_id).alias("late_actions")
    )
    return per_day.withColumn("late_share", F.col("late_actions") / F.col("actions"))


def daily_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: distinct users, and how many of them viewed, then clicked, then purchased, in that order.

    A click counts after the user's first view of the day, and a purchase counts if such a click lies before
    the day's last purchase.  First and last moments combine before the shuffle, so no user's actions are
    ever sorted in one task, and copies of an action change nothing.
    """
    log = _log(spark, data_dir).where(F.col("user_id").isNotNull())
    # Behind a generator, the filters can't make Spark parse the time stamp again.
    timed = log.select("*", F.explode(F.array(event_time("time_stamp"))).alias("event_time"))
    actions = timed.where(F.col("event_time").isNotNull()).select(
        F.col("event_time").cast("date").alias("event_date"),
        "user_id",
        F.lower(strip_space("user_activity")).alias("activity"),
        F.struct("event_time", "log_id").alias("moment"),
    )

    def moment_of(activity: str):
        return F.when(F.col("activity") == activity, F.col("moment"))

    day = ["event_date", "user_id"]
    user_days = actions.groupBy(*day).agg(
        F.min(moment_of("view")).alias("first_view"),
        F.max(moment_of("click")).alias("last_click"),
        F.max(moment_of("purchase")).alias("last_purchase"),
    )
    clicks = actions.where("activity = 'click'").select(*day, "moment")
    purchased = (
        clicks.join(user_days.where("first_view < last_purchase"), day)
        .where("first_view < moment AND moment < last_purchase")
        .select(*day)
        .distinct()
        .groupBy("event_date")
        .agg(F.count("*").alias("purchased"))
    )
    steps = user_days.groupBy("event_date").agg(
        F.count("*").alias("users"),
        F.count("first_view").alias("viewed"),
        F.count_if(F.col("first_view") < F.col("last_click")).alias("clicked"),
    )
    return steps.join(purchased, "event_date", "left").fillna(0, ["purchased"])
