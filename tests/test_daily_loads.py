"""Loads that go day by day: each keeps every row, and reads little more than its own day.

All rows are made up for these tests.
"""

import datetime as dt

import pytest

from tablewright.plans import activity
from tablewright.sinks import incremental
from tablewright.sources.schemas import ACTIVITY_LOG

MIDNIGHT = dt.datetime(2025, 1, 2)
MICRO = dt.timedelta(microseconds=1)
LOG = [
    (5, 1, "view", "2025-01-03", MIDNIGHT + dt.timedelta(days=3)),  # not in order of arrival
    (1, 1, "view", "2025-01-01 10:00:00", MIDNIGHT - MICRO),
    (2, None, None, None, MIDNIGHT),
    (2, None, None, None, MIDNIGHT),
    (3, 2, "", "n/a", MIDNIGHT + dt.timedelta(days=1) - MICRO),
    (4, 2, " click ", "2025-01-02", MIDNIGHT + dt.timedelta(days=1)),
]


@pytest.mark.parametrize("log", [LOG, []])
def test_appended_log_keeps_every_row_and_copy(spark, scratch, log):
    spark.createDataFrame(log, ACTIVITY_LOG).write.parquet(f"{scratch}/activity_log.parquet")
    got = activity.activity_log_append(spark, scratch, stop_after=2)
    assert got.schema == activity.APPEND_SCHEMA
    assert sorted(map(str, got.collect())) == sorted(map(str, spark.createDataFrame([(*r, r[4].date()) for r in log], activity.APPEND_SCHEMA).collect()))


def test_each_appended_day_is_found_by_a_pushed_date(spark, scratch, monkeypatch):
    plans = []
    append = incremental.append_batches

    def keep_plans(batches, *args):
        plans.extend(rows._jdf.queryExecution().executedPlan().toString() for _, rows in batches)
        return append(batches, *args)

    monkeypatch.setattr(incremental, "append_batches", keep_plans)
    spark.createDataFrame(LOG, ACTIVITY_LOG).write.parquet(f"{scratch}/activity_log.parquet")
    activity.activity_log_append(spark, scratch, stop_after=2)
    assert len(plans) == 8 and all("EqualTo(arrival_date," in plan for plan in plans)
