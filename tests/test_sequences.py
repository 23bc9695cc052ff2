"""Bucketed sequence operators against plain windows and brute-force Python."""

import datetime as dt
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import sequences

BASE = dt.datetime(2025, 1, 1)


def _events(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot key holds a third of the rows; several keys share timestamps (ties broken by id)
        key = 0 if rng.random() < 0.33 else rng.randint(1, 40)
        ts = BASE + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        rows.append((key, ts, i, rng.choice(["a", "b", "c"])))
    return rows


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400 * 30])
def test_with_previous_equals_unbucketed_lag(spark, bucket_seconds):
    df = spark.createDataFrame(_events(), "k bigint, ts timestamp_ntz, id bigint, item string")
    got = sequences.with_previous(df, "k", ["ts", "id"], ["item", "id"], sequences.time_bucket("ts", bucket_seconds))
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("*", F.lag("item").over(w).alias("prev_item"), F.lag("id").over(w).alias("prev_id"))
    assert got.exceptAll(want.select(got.columns)).count() == 0
    assert want.select(got.columns).exceptAll(got).count() == 0


def _sessions_brute(rows, gap):
    out = []
    by_key = {}
    for k, ts, i, _ in rows:
        by_key.setdefault(k, []).append((ts, i))
    for k, evs in by_key.items():
        evs.sort()
        start = prev = evs[0][0]
        n = 0
        for ts, _ in evs:
            if (ts - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = ts, 0
            n += 1
            prev = ts
        out.append((k, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400 * 30])
def test_gap_sessions_match_brute_force(spark, bucket_seconds):
    rows = _events(2000, seed=11)
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint, item string")
    got = sequences.gap_sessions(df, "k", "ts", "id", gap_seconds=1800, bucket_seconds=bucket_seconds)
    got_rows = sorted((r.k, r.session_start, r.session_end, r.actions) for r in got.collect())
    assert got_rows == _sessions_brute(rows, 1800)


def test_gap_of_exactly_the_limit_stays_in_session(spark):
    rows = [(1, BASE, 1), (1, BASE + dt.timedelta(minutes=30), 2), (1, BASE + dt.timedelta(minutes=61), 3)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint")
    got = sorted((r.session_start, r.actions) for r in sequences.gap_sessions(df, "k", "ts", "id", 1800).collect())
    assert got == [(BASE, 2), (BASE + dt.timedelta(minutes=61), 1)]


def test_transitions_only_adjacent_and_ordered(spark):
    rows = [
        (1, BASE, 1, "y"), (1, BASE + dt.timedelta(days=1), 2, "x"),  # y then x: not x -> y
        (2, BASE, 3, "x"), (2, BASE + dt.timedelta(hours=5), 4, "z"), (2, BASE + dt.timedelta(days=3), 5, "y"),
        (3, BASE, 6, "x"), (3, BASE + dt.timedelta(days=40), 7, "y"),  # far apart buckets still adjacent
        (4, BASE, 9, "y"), (4, BASE, 8, "x"),  # same time: id decides the order
    ]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint, item string")
    pairs = sequences.transitions(df, "k", "item", ["ts", "id"], sequences.time_bucket("ts"), carry=["id"])
    hits = pairs.where((F.col("prev_item") == "x") & (F.col("item") == "y"))
    assert sorted((r.k, r.prev_id, r.id) for r in hits.collect()) == [(3, 6, 7), (4, 8, 9)]


def test_gap_sessions_count_copies_once(spark):
    rows = _events(1500, seed=23)
    copies = rows + rows[::4]  # every fourth action delivered twice
    df = spark.createDataFrame(copies, "k bigint, ts timestamp_ntz, id bigint, item string")
    got = sequences.gap_sessions(df, "k", "ts", "id", gap_seconds=1800, copies_share_tiebreak=True)
    got_rows = sorted((r.k, r.session_start, r.session_end, r.actions) for r in got.collect())
    assert got_rows == _sessions_brute(rows, 1800)


def test_overlapping_parts_of_sessions_are_merged_in_sorted_rows(spark):
    def at(minutes):
        return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)

    parts = [
        *[(1, at(0), at(100), 5), (1, at(0), at(0), 1), (1, at(10), at(20), 2), (1, at(130), at(130), 1)],  # 30 minutes after the longest
        *[(1, at(161), at(170), 3), (1, at(161), at(170), 3)],
        *[(2, at(5), at(5), 1), (None, at(5), at(6), 2)],
    ]
    df = spark.createDataFrame(parts, "k bigint, session_start timestamp_ntz, session_end timestamp_ntz, actions bigint")
    got = sequences.merge_sessions(df, "k", 1800)
    expected = {(1, at(0), at(130), 9), (1, at(161), at(170), 6), (2, at(5), at(5), 1), (None, at(5), at(6), 2)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Sort [") == 1
    assert got.schema.simpleString() == df.schema.simpleString()
    assert len(found := got.collect()) == 4 and set(map(tuple, found)) == expected
