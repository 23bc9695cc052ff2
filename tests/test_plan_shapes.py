"""The physical plans do what the design promises: pushdown, pruning, no Python in native jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.functions.masking import mask_keep_last
from tablewright.operators import dates, mining
from tablewright.operators.intervals import daily_peaks
from tablewright.operators.sequences import gap_sessions, time_bucket, with_previous
from tablewright.sinks.files import materialize
from tablewright.sources.documents import parse_documents, read_documents


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored(spark, scratch):
    rows = [(i, f"name{i}" if i % 3 else f"m{i}", dt.datetime(2025, 1, 1) + dt.timedelta(days=i), "x" * 5) for i in range(40)]
    spark.createDataFrame(rows, "id bigint, name string, at timestamp_ntz, pad string").write.parquet(f"{scratch}/t")
    return spark.read.parquet(f"{scratch}/t")


def test_recent_filter_is_a_pushed_range(stored):
    kept = dates.filter_recent(stored.withColumn("d", F.col("at")), "at", 7, dt.date(2025, 1, 20), include_future=False)
    plan = _plan(kept)
    assert "GreaterThanOrEqual(at" in plan and "LessThanOrEqual(at" in plan
    assert kept.count() == 8


def test_masking_runs_without_python_and_reads_one_column(stored):
    plan = _plan(stored.select(mask_keep_last("name").alias("m")))
    assert "Python" not in plan
    assert "ReadSchema: struct<name:string>" in plan


def test_read_multiline_documents(spark, scratch):
    # a made-up document over several lines
    doc = """{"employees":
   [ {"empName": "Wu", "empId": 8},
     {"empId": 9} ],
 "id": 77, "properties":
   {"storeSize": "S"}}
"""
    with open(f"{scratch}/doc.json", "w") as f:
        f.write(doc)
    df = read_documents(spark, f"{scratch}/doc.json", multiline=True)
    row = df.first()
    assert row.id == 77 and row.properties.storeSize == "S" and [e.empId for e in row.employees] == [8, 9]
    with open(f"{scratch}/bad.json", "w") as f:
        f.write('{"id": 1, "properties": {"name": "A"')
    with pytest.raises(Exception):
        read_documents(spark, f"{scratch}/bad.json", multiline=True).collect()


def test_daily_range_on_timestamp_ntz_is_pushed_to_the_scan(stored):
    from tablewright.functions.timestamps import ntz_literal

    start = dt.datetime(2025, 1, 5)
    day = stored.where((F.col("at") >= ntz_literal(start)) & (F.col("at") < ntz_literal(start + dt.timedelta(days=1))))
    plan = _plan(day)
    assert "GreaterThanOrEqual(at," in plan and "LessThan(at," in plan
    assert day.count() == 1


def test_document_fields_are_computed_before_the_generator(spark):
    feed = spark.createDataFrame([("{}",)], "payload string").repartition(2)
    generators = [line for line in _plan(parse_documents(feed)).splitlines() if "Generate explode" in line]
    assert len(generators) == 2 and not any("variant_get" in line for line in generators)


def test_ordered_jobs_scan_and_shuffle_their_rows_once(stored):
    rows = stored.withColumn("key", F.col("id") % 3)
    found = with_previous(rows, "key", ["at", "id"], ["name"], time_bucket("at"))
    assert found.count() == 40 and found.where("prev_name IS NULL").count() == 3
    found.collect()
    plan = _plan(found).split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1


def test_sessions_keep_no_rows_in_hash_tables_and_read_the_log_once(stored):
    rows = stored.withColumn("key", F.col("id") % 3)
    found = gap_sessions(rows, "key", "at", "id", 1800, copies_share_tiebreak=True)
    assert found.count() == 40
    plan = _plan(found)
    assert "Aggregate" not in plan and "Join" not in plan
    assert plan.count("FileScan") == 1 and plan.count("Sort [") == 2


def test_peaks_are_counted_over_stored_sessions(stored):
    rows = stored.withColumn("key", F.col("id") % 3)
    sessions = gap_sessions(rows, "key", "at", "id", 1800)
    found = daily_peaks(sessions, "session_start", "session_end")
    assert found.count() == 40
    plan = _plan(found)
    assert "FileScan" in plan and "name:string" not in plan and "key#" not in plan


def test_events_are_not_sorted_to_find_keys_with_many(spark, monkeypatch):
    stored_plans = []

    def keep_plan(session, df, label):
        stored_plans.append(_plan(df))
        return materialize(session, df, label)

    monkeypatch.setattr(mining, "materialize", keep_plan)
    monkeypatch.setattr(mining, "MANY_EVENTS", 3)
    events = spark.createDataFrame([(k, i, n) for k in range(4) for n, i in enumerate("abab"[k // 2 :])], "who bigint, item string, at bigint")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = mining.frequent_sequences(events, "who", "item", ["at"], F.col("at"), 4)
        assert {tuple(r["items"]): r.support for r in found.collect()}["b", "a", "b"] == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin [key" in stored_plans[0] and "SortMergeJoin [key" not in stored_plans[0]
