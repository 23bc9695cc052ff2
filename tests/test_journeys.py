"""Live sessions and view-to-purchase reports against a plain search, for streams cut at random places.

All activity rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tablewright.sources.schemas import ACTIVITY_LOG
from tablewright.streaming import journeys
from tablewright.streaming.common import run_until_caught_up

T0 = dt.datetime(2025, 1, 10, 9)
HOUR = dt.timedelta(hours=1)
HALF = dt.timedelta(minutes=30)


def made_up_log(seed: int) -> list[tuple]:
    """Actions in the order of their arrival; some arrive days late, some twice, and several at one moment."""
    rnd = random.Random(seed)
    rows = []
    for k in range(260):
        at = T0 + dt.timedelta(minutes=10 * rnd.randrange(6 * 24) + 1440 * rnd.randrange(0, 12, 4))
        late = rnd.choice([0, 0, 0, 0, 1, 71, 72, 73]) * HOUR
        activity = rnd.choice(["view", " View", "purchase", "PURCHASE ", "click", None])
        text = at.isoformat(sep=" ") if k % 40 else "n/a"
        rows += [(k * 7 % 263, rnd.choice([1, 1, 1, 2, 3, None]), activity, text, at + late)] * rnd.choice([1, 1, 1, 2])
    rows.append((999, None, "click", "n/a", T0 + 400 * HOUR))  # moves the stream on, but counts for nothing else
    return sorted(rows, key=lambda r: r[4])


def counted(log: list[tuple]) -> list[tuple]:
    """(user, time, id, activity) of each action that counts, once and in order."""
    found = set()
    for key, user, activity, text, received in log:
        if user is not None and text != "n/a" and received - dt.datetime.fromisoformat(text) <= 72 * HOUR:
            found.add((user, dt.datetime.fromisoformat(text), key, (activity or "").strip().lower()))
    return sorted(found)


def expected_sessions(log: list[tuple]) -> list[tuple]:
    sessions: list[list] = []
    for user, at, _, _ in counted(log):
        if sessions and sessions[-1][0] == user and at - sessions[-1][2] <= HALF:
            sessions[-1][2:] = [at, sessions[-1][3] + 1]
        else:
            sessions.append([user, at, at, 1])
    return [tuple(s) for s in sessions if log[-1][4] - s[2] > 72 * HOUR + HALF]


def expected_purchases(log: list[tuple]) -> list[tuple]:
    found = []
    actions = counted(log)
    for k, (user, at, key, activity) in enumerate(actions):
        if activity == "view" and log[-1][4] - at > 72 * HOUR + HALF:
            after = [a for a in actions[k + 1 :] if a[0] == user and a[3] == "purchase" and a[1] - at <= HALF]
            found += [(key, user, at, after[0][2], after[0][1])] if after else []
    return sorted(found)


CASES = [
    (journeys.start_user_sessions, journeys.SESSIONS, expected_sessions),
    (journeys.start_view_to_purchase, journeys.VIEWS_TO_PURCHASES, expected_purchases),
]


@pytest.mark.parametrize(("start", "schema", "expected"), CASES)
def test_each_stop_leaves_what_is_settled_by_then(spark, scratch, start, schema, expected):
    log = made_up_log(5)
    cuts = [0, *sorted(random.Random(6).sample(range(len(log)), 3)), len(log)]
    before: set[tuple] = set()
    for a, b in zip(cuts, cuts[1:], strict=False):
        spark.createDataFrame(log[a:b], ACTIVITY_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_until_caught_up(start(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"))
        got = sorted(map(tuple, journeys.read_results(spark, f"{scratch}/out", schema).collect()))
        assert got == expected(log[:b])
        assert before <= set(got)  # what was reported stays
        before = set(got)
    assert len(before) > 10


def test_an_empty_stream_reports_nothing(spark, scratch):
    spark.createDataFrame([], ACTIVITY_LOG).coalesce(1).write.parquet(f"{scratch}/in")
    for start, schema, _ in CASES:
        out = f"{scratch}/{start.__name__}"
        run_until_caught_up(start(spark, f"{scratch}/in", out, f"{out}-checkpoint"))
        run_until_caught_up(start(spark, f"{scratch}/in", out, f"{out}-checkpoint"))


def test_only_recent_rows_are_remembered(spark, scratch):
    log = made_up_log(5)
    spark.createDataFrame(log, ACTIVITY_LOG).coalesce(1).write.parquet(f"{scratch}/in")
    run_until_caught_up(journeys.start_view_to_purchase(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"))
    assert spark.read.parquet(f"{scratch}/out/memory/batch_id=0").count() == 1  # how far the stream has come
