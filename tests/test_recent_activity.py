"""Recent-activity windows on a small made-up log."""

import datetime as dt

import pytest

from tablewright.plans.activity import recent_action_counts

# Made-up actions: user 1 on the 2nd, 9th and 10th, user 2 on the 3rd and twice on the 10th.
LOG = [
    (60, 1, "view", "2024-05-02 23:59:59"),
    (61, 2, "view", "2024-05-03"),
    (62, 1, "search", "2024-05-09 00:00:00"),
    (63, 1, "view", "2024-05-10T07:00:00"),
    (64, 2, "purchase", "2024-05-10 12:00:00"),
    (65, 2, "logout", "2024-05-10 12:00:00"),
    (65, 2, "logout", "2024-05-10 12:00:00"),  # a re-delivered copy counts once
    (66, None, "view", "2024-05-10 12:00:00"),
    (67, 1, "view", "10/05/2024"),
]


@pytest.fixture
def log(spark):
    rows = [(*r, dt.datetime(2024, 5, 11)) for r in LOG]
    return spark.createDataFrame(
        rows, "log_id bigint, user_id bigint, user_activity string, time_stamp string, received_at timestamp_ntz"
    )


@pytest.mark.parametrize(
    "as_of,include_future,want",
    [
        (dt.date(2024, 5, 9), True, {1: 3, 2: 3}),  # a row exactly 7 days old is kept
        (dt.date(2024, 5, 10), True, {1: 2, 2: 3}),  # 8 days old is dropped
        (dt.date(2024, 5, 9), False, {1: 2, 2: 1}),  # later days only count while the window is open
        (dt.date(2024, 5, 30), True, {}),  # idle users are absent, not zero
    ],
)
def test_recent_action_counts(log, as_of, include_future, want):
    got = {r.user_id: r.actions for r in recent_action_counts(log, as_of, 7, include_future).collect()}
    assert got == want
