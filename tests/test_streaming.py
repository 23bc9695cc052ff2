"""Streaming jobs over small arrival folders written by the tests, stopped and resumed."""

import datetime as dt

from pyspark.sql import functions as F

from tablewright.sources.schemas import ACTIVITY_LOG, CARD_ACCOUNTS, COMPANY_FEED, PURCHASES
from tablewright.streaming import activity, cards, company, purchases
from tablewright.streaming.common import run_until_caught_up

T0 = dt.datetime(2025, 1, 10, 9, 0)


def _arrive(spark, rows, schema, source):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)


def _activity(log_id, user, ts_text, received):
    return (log_id, user, "click", ts_text, received)


def test_daily_counts_dedupe_across_batches_and_resume(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(spark, [
        _activity(1, 7, "2025-01-10 08:00:00", T0),
        _activity(1, 7, "2025-01-10 08:00:00", T0),  # copy in the same batch
        _activity(2, 7, "2025-01-10 08:30:00", T0 + dt.timedelta(minutes=1)),
        _activity(3, None, "2025-01-10 08:30:00", T0),
        _activity(4, 8, "n/a", T0),
    ], ACTIVITY_LOG, src)
    run_until_caught_up(activity.start_daily_action_counts(spark, src, out, ckpt))
    # stopped; later files arrive, with a copy of action 2 and a row whose event is days old
    _arrive(spark, [
        _activity(2, 7, "2025-01-10 08:30:00", T0 + dt.timedelta(minutes=1)),
        _activity(5, 7, "2025-01-02", T0 + dt.timedelta(hours=3)),
        _activity(7, 8, "2025-01-11", T0 - dt.timedelta(hours=9)),  # delivered long after later rows
    ], ACTIVITY_LOG, src)
    _arrive(spark, [_activity(6, 8, "2025-01-11T10:00:00", T0 + dt.timedelta(days=1))], ACTIVITY_LOG, src)
    run_until_caught_up(activity.start_daily_action_counts(spark, src, out, ckpt))
    got = {(r.user_id, r.event_date): r.actions for r in activity.read_daily_action_counts(spark, out).collect()}
    assert got == {(7, dt.date(2025, 1, 10)): 2, (7, dt.date(2025, 1, 2)): 1, (8, dt.date(2025, 1, 11)): 2}


def test_activity_validation_splits_rows(spark, scratch):
    src = f"{scratch}/in"
    _arrive(spark, [
        (1, 7, "click", "2025-01-10 08:00:00", T0),
        (2, None, "click", "junk", T0),
        (3, 7, "  ", "2025-01-10", T0),
        (4, 7, "view", "2025-02-30", T0),
    ], ACTIVITY_LOG, src)
    qs = activity.start_activity_validation(spark, src, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/ckpt")
    for q in qs:
        run_until_caught_up(q)
    bad = {r.log_id: r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {2: "missing_user", 3: "missing_activity", 4: "bad_time"}
    assert [r.log_id for r in spark.read.parquet(f"{scratch}/ok").collect()] == [1]


def test_hourly_windows_finalise_once_and_drop_rows_after_that(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    batches = [
        [_activity(1, 7, "2025-01-10 08:10:00", T0), _activity(2, 7, "2025-01-10 08:20:00", T0)],
        [_activity(3, 7, "2025-01-10 12:00:00", T0), _activity(9, 7, "2031-01-01", T0)],  # watermark reaches 10:00
        [_activity(4, 7, "2025-01-10 08:50:00", T0), _activity(5, 7, "2025-01-10 15:00:00", T0)],  # 08:00 hour closes
        [_activity(8, 7, "2025-01-10 08:55:00", T0)],  # arrives after its hour was finalised: dropped
        [_activity(6, 7, "2025-01-10 18:00:00", T0)],
    ]
    for rows in batches:
        _arrive(spark, rows, ACTIVITY_LOG, src)
    run_until_caught_up(activity.start_windowed_counts(spark, src, out, ckpt, max_files=1))
    got = sorted((r.window_start.hour, r.actions) for r in spark.read.parquet(out).collect())
    assert got == [(8, 3), (12, 1), (15, 1)]  # each hour once; 18:00 is still open


def test_masked_cards_resume_without_duplicates(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    # made-up card numbers for the test
    _arrive(spark, [(1, 10, "9123 4567 1234 5678", T0), (2, 11, None, T0)], CARD_ACCOUNTS, src)
    run_until_caught_up(cards.start_masked_cards(spark, src, out, ckpt))
    run_until_caught_up(cards.start_masked_cards(spark, src, out, ckpt))  # restart with nothing new
    _arrive(spark, [(3, 12, "abcd", T0)], CARD_ACCOUNTS, src)
    run_until_caught_up(cards.start_masked_cards(spark, src, out, ckpt))
    got = sorted((r.card_id, r.masked_card_number) for r in spark.read.parquet(out).collect())
    assert got == [(1, "***************5678"), (2, None), (3, "abcd")]
    assert "card_number" not in spark.read.parquet(out).columns


def test_upgrades_found_across_batches(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    h = dt.timedelta(hours=1)
    _arrive(spark, [
        (1, 100, "orbit 13", T0, 1, 10), (2, 101, "orbit 13", T0, 1, 10), (3, 102, "orbit 14", T0, 1, 10),
        (4, 102, "orbit 13", T0 + h, 1, 10),
    ], PURCHASES, src)
    run_until_caught_up(purchases.start_model_upgrades(spark, src, out, ckpt))
    _arrive(spark, [
        (5, 100, "orbit 14", T0 + 2 * h, 1, 10),  # pair split across batches
        (6, 101, "lumen s5", T0 + 2 * h, 1, 10), (7, 101, "orbit 14", T0 + 3 * h, 1, 10),  # not adjacent
        (8, None, "orbit 14", T0 + 3 * h, 1, 10),
        (9, 102, "orbit 14", T0 + 4 * h, 1, 10),
        (2**60 + 1, 103, "orbit 13", T0, 1, 10), (2**60 + 3, 103, "orbit 14", T0 + h, 1, 10),
    ], PURCHASES, src)
    run_until_caught_up(purchases.start_model_upgrades(spark, src, out, ckpt))
    got = sorted((r.customer, r.from_purchase_id, r.to_purchase_id) for r in purchases.read_model_upgrades(spark, out).collect())
    assert got == [(100, 1, 5), (102, 4, 9), (103, 2**60 + 1, 2**60 + 3)]


def test_company_ingest_partitions_and_quarantine(spark, scratch):
    src, table, bad, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/bad", f"{scratch}/ckpt"
    # made-up uploads for the test
    _arrive(spark, [
        (1, T0, '{"id": 1, "properties": {"name": "A", "storeSize": "S"}, "employees": [{"empId": 5, "empName": "x"}]}'),
        (2, T0, '{"id": "2"}'),
    ], COMPANY_FEED, src)
    for q in company.start_company_feed_ingest(spark, src, table, bad, ckpt):
        run_until_caught_up(q)
    _arrive(spark, [(3, T0 + dt.timedelta(days=1), '{"id": 1, "employees": [{"empId": 5}, {"empId": 6}]}')], COMPANY_FEED, src)
    for q in company.start_company_feed_ingest(spark, src, table, bad, ckpt):
        run_until_caught_up(q)
    rows = company.read_company_table(spark, table)
    got = sorted((r.feed_id, r.employee_id, r.load_date, r.day) for r in rows.collect())
    assert got == [(1, 5, dt.date(2025, 1, 10), 10), (3, 5, dt.date(2025, 1, 11), 11), (3, 6, dt.date(2025, 1, 11), 11)]
    assert [r.feed_id for r in spark.read.parquet(bad).collect()] == [2]
    assert rows.where(F.col("year") == 2025).count() == 3


def test_daily_counts_survive_a_replayed_batch(spark, scratch):
    import os

    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(spark, [_activity(1, 7, "2025-01-10 08:00:00", T0), _activity(2, 7, "2025-01-10 09:00:00", T0)], ACTIVITY_LOG, src)
    _arrive(spark, [_activity(3, 7, "2025-01-10 10:00:00", T0 + dt.timedelta(hours=1))], ACTIVITY_LOG, src)
    run_until_caught_up(activity.start_daily_action_counts(spark, src, out, ckpt))
    before = sorted(tuple(r) for r in activity.read_daily_action_counts(spark, out).collect())
    # Simulate a crash after the last batch wrote its output but before it was committed: drop the
    # commit marker this run created, so a restart replays that batch with the same id and data.
    commits = sorted((f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()), key=int)
    last = commits[-1]
    for name in (last, f".{last}.crc"):  # the marker and its checksum file
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    run_until_caught_up(activity.start_daily_action_counts(spark, src, out, ckpt))
    after = sorted(tuple(r) for r in activity.read_daily_action_counts(spark, out).collect())
    assert before == after == [(7, dt.date(2025, 1, 10), 3)]
