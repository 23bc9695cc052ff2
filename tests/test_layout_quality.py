"""Partition layout and the quarantine split."""

from pyspark.sql import functions as F

from tablewright.operators import layout, quality
from tablewright.plans.activity import activity_checks


def test_repartition_spreads_evenly_and_coalesce_does_not_shuffle(spark):
    df = spark.range(10_000).withColumn("v", F.col("id") % 7)
    spread = layout.resize_partitions(df, 5)
    assert layout.partition_count(spread) == 5
    sizes = [r.rows for r in layout.partition_sizes(spread).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 5
    shrunk = layout.resize_partitions(spread, 2, shuffle=False)
    assert layout.partition_count(shrunk) == 2
    plan = shrunk._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("== Initial Plan ==")[-1]  # adaptive plans print the final and the initial plan
    assert initial.count("Exchange") == 1 and "Coalesce" in initial
    assert layout.partition_count(layout.resize_partitions(spread, 9, shuffle=False)) == 5
    assert sorted(r.id for r in shrunk.collect()) == list(range(10_000))
    assert layout.partition_profile(spread, "spread") == ("spread", 5, 10_000)


def test_quarantine_split_keeps_every_row_once(spark, scratch):
    rows = [
        (1, 7, "click", "2025-01-01 10:00:00"),
        (2, None, None, "junk"),
        (3, 7, " ", "2025-01-01"),
        (4, 7, "view", "2025-02-30"),
        (4, 7, "view", "2025-02-30"),
        (5, 8, "login", " 2025-01-02T08:00:00 "),
    ]
    df = spark.createDataFrame(rows, "log_id bigint, user_id bigint, user_activity string, time_stamp string")
    labelled = quality.label_failures(df, activity_checks(df))
    quality.write_split(labelled, "reason", f"{scratch}/split")
    stored = spark.read.parquet(f"{scratch}/split")
    failed = sorted((r.log_id, r.outcome) for r in stored.where("outcome != 'passed'").collect())
    assert failed == [(2, "missing_user"), (3, "missing_activity"), (4, "bad_time"), (4, "bad_time")]
    passed = sorted(r.log_id for r in stored.where("outcome = 'passed'").collect())
    assert passed == [1, 5]
    assert stored.drop("outcome").exceptAll(df).count() == 0 and df.exceptAll(stored.drop("outcome")).count() == 0
