"""As-of joins and open intervals against plain searches, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tablewright.operators.asof import join_as_of
from tablewright.operators.intervals import daily_peaks, open_counts

BASE = dt.datetime(2025, 3, 8, 20)


def _moment(rnd: random.Random, hours: float) -> dt.datetime:
    # Few distinct minutes, so that many rows fall on one moment.
    return BASE + dt.timedelta(minutes=10 * rnd.randrange(int(hours * 6)))


@pytest.mark.parametrize("bucket_seconds", [600, 3600, 86400 * 400])
def test_each_row_finds_its_latest_earlier_fact(spark, bucket_seconds):
    rnd = random.Random(bucket_seconds)
    rows = [(k, rnd.choice([1, 1, 1, 2, 3, None]), rnd.choice([None, *(_moment(rnd, 90) for _ in range(9))])) for k in range(800)]
    facts = [(rnd.choice([1, 2, 4, None]), _moment(rnd, 80), k) for k in range(60)] + [(3, None, 99)]
    df = spark.createDataFrame(rows, "id bigint, who bigint, at timestamp_ntz").repartition(3)
    known = spark.createDataFrame(facts, "who bigint, since timestamp_ntz, card bigint")
    got = join_as_of(df, known, "who", "at", "since", ["card"], bucket_seconds)
    assert got.columns == ["id", "who", "at", "since", "card"]

    def latest(who, at):
        found = [(since, card) for w, since, card in facts if who == w and who and at and since and since <= at]
        return max(found, default=(None, None))

    assert sorted(map(tuple, got.collect())) == sorted(((*r, *latest(*r[1:])) for r in rows), key=lambda r: r[0])


def test_no_facts_leave_every_row(spark):
    df = spark.createDataFrame([(1, BASE), (1, BASE), (None, None)], "who bigint, at timestamp_ntz")
    none = spark.createDataFrame([], "who bigint, since timestamp_ntz, card bigint")
    assert [r.card for r in join_as_of(df, none, "who", "at", "since", ["card"]).collect()] == [None] * 3
    assert join_as_of(df.limit(0), none, "who", "at", "since", ["card"]).count() == 0


def test_open_intervals_are_counted_at_every_moment(spark):
    rnd = random.Random(1)
    spans = []
    for _ in range(300):
        start = _moment(rnd, 100)
        spans.append((start, start + dt.timedelta(minutes=10 * rnd.choice([0, 0, 1, 5, 300]))))
    df = spark.createDataFrame([*spans, (None, BASE), (BASE, None)], "a timestamp_ntz, b timestamp_ntz")

    def open_at(moment):
        return sum(a <= moment <= b for a, b in spans)

    counts = open_counts(df, "a", "b").collect()
    assert {r.moment for r in counts} >= {a for a, _ in spans}
    assert all(r.open == open_at(r.moment) for r in counts)

    want = {}
    for k in range(14 * 24 * 6):
        moment = dt.datetime(2025, 3, 8) + dt.timedelta(minutes=10 * k)
        best = want.get(moment.date(), (0, None))
        if open_at(moment) > best[0]:
            want[moment.date()] = (open_at(moment), moment)
    assert {r.day: (r.peak, r.peak_at) for r in daily_peaks(df, "a", "b").collect()} == want


def test_an_interval_that_ends_as_another_starts_overlaps_it(spark):
    t = [dt.datetime(2025, 1, 1, 23, 59, 59, 999999) + dt.timedelta(hours=h) for h in (-1, 0, 1)]
    df = spark.createDataFrame([(t[0], t[1]), (t[1], t[1])], "a timestamp_ntz, b timestamp_ntz")
    assert [tuple(r) for r in daily_peaks(df, "a", "b").collect()] == [(t[1].date(), 2, t[1])]
