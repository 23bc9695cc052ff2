"""Wall-clock arithmetic on TIMESTAMP_NTZ gives the same answers whatever the session time zone."""

import datetime as dt

import pytest

from tablewright.functions.timestamps import as_instant, epoch_micros, from_instant, micros_between
from tablewright.operators import sequences

# Wall-clock values around the 2025 US daylight-saving changes, including one inside the spring gap.
STAMPS = [
    dt.datetime(2025, 3, 8, 3, 28, 13),
    dt.datetime(2025, 3, 9, 1, 59, 59),
    dt.datetime(2025, 3, 9, 2, 30, 0, 250000),
    dt.datetime(2025, 3, 9, 3, 10, 0),
    dt.datetime(2025, 11, 2, 1, 30, 0),
    dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
]


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_and_differences_ignore_the_zone(spark, zone):
    df = spark.createDataFrame([(t,) for t in STAMPS], "t timestamp_ntz")
    got = [r.m for r in df.select(epoch_micros("t").alias("m")).collect()]
    assert got == [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in STAMPS]
    back = df.select((from_instant(as_instant("t")) == df.t).alias("same")).collect()
    assert all(r.same for r in back)
    pair = spark.createDataFrame([(STAMPS[0], STAMPS[2])], "a timestamp_ntz, b timestamp_ntz")
    assert pair.select(micros_between("a", "b").alias("d")).first().d == (STAMPS[2] - STAMPS[0]) // dt.timedelta(microseconds=1)


def test_sessions_across_the_spring_gap(spark, zone):
    rows = [(1, dt.datetime(2025, 3, 9, 1, 50), 1), (1, dt.datetime(2025, 3, 9, 2, 10), 2), (1, dt.datetime(2025, 3, 9, 3, 5), 3)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint")
    got = sorted((r.session_start, r.actions) for r in sequences.gap_sessions(df, "k", "ts", "id", 1800).collect())
    assert got == [(dt.datetime(2025, 3, 9, 1, 50), 2), (dt.datetime(2025, 3, 9, 3, 5), 1)]
