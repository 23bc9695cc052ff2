"""Level shifts in daily counts that the tests make up."""

import datetime as dt

import numpy as np
import pytest

from tablewright.operators.shifts import MIN_CHANGE, MIN_DAYS, MIN_SCORE, level_shifts, shift_days
from tablewright.plans.activity import activity_level_shifts

from .conftest import data_dir

WEEK = np.array([1.2, 1.1, 1.0, 1.0, 1.1, 0.8, 0.6])


def find(counts):
    return shift_days(counts, MIN_DAYS, MIN_SCORE, MIN_CHANGE)


def test_ordinary_ups_and_downs_are_no_shift():
    rnd = np.random.default_rng(1)
    alarms = 0
    for _ in range(300):
        level = rnd.choice([0.2, 3, 40, 900])
        counts = rnd.poisson(level * WEEK[np.arange(120) % 7])
        counts[rnd.integers(0, 120, 2)] *= 4  # single odd days
        alarms += bool(find(counts))
    assert alarms <= 6


@pytest.mark.parametrize("levels", [(300, 400), (300, 200, 300), (20, 60), (0, 50), (900, 700, 500, 900)])
def test_lasting_changes_are_found_on_their_day(levels):
    rnd = np.random.default_rng(2)
    for _ in range(30):
        counts = rnd.poisson(np.repeat(levels, 35) * WEEK[np.arange(35 * len(levels)) % 7])
        found = find(counts)
        assert len(found) == len(levels) - 1
        assert all(abs(cut - 35 * (k + 1)) <= 2 for k, cut in enumerate(found))


def test_a_short_change_is_not_for_good():
    counts = np.full(100, 400)
    counts[40:45] = 700
    assert find(counts) == []
    assert find([5] * 10) == find([]) == []


def test_missing_days_count_as_none(spark):
    start = dt.date(2025, 1, 1)
    rows = [("stops", start + dt.timedelta(days=i), 100) for i in range(30)]
    rows += [("steady", start + dt.timedelta(days=i), 100) for i in range(60)]
    daily = spark.createDataFrame(rows, "name string, day date, n long")
    got = level_shifts(daily, "name", "day", "n", start, start + dt.timedelta(days=59)).collect()
    assert [tuple(r) for r in got] == [("stops", dt.date(2025, 1, 31), 100.0, 0.0)]


def test_steady_log_has_no_shift_and_a_changed_one_has(spark, scratch):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/activity_log.parquet")
    assert activity_level_shifts(spark, data_dir("sf0.01")).count() == 0
    log.where("user_activity != 'view' OR received_at < '2025-02-10' OR log_id % 2 = 0").write.parquet(
        f"{scratch}/activity_log.parquet"
    )
    found = activity_level_shifts(spark, scratch).collect()
    assert [r.activity for r in found] == ["view"]
    assert abs((found[0].day - dt.date(2025, 2, 10)).days) <= 2 and found[0].level_after < 0.6 * found[0].level_before
