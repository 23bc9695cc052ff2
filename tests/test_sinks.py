"""Write-and-read-back tests for the sinks."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sinks import catalog, files, incremental

ODD_TEXT = [
    (1, None, dt.datetime(2025, 1, 1, 0, 0, 0, 123456)),
    (2, "", dt.datetime(2025, 1, 1, 0, 0, 1)),
    (3, "  padded  ", dt.datetime(2025, 1, 1, 0, 0, 2, 1)),
    (4, 'say "hi", then leave', None),
    (5, "line one\nline two", dt.datetime(2025, 1, 1)),
    (6, "zoë, søren, 東京", dt.datetime(2025, 1, 1)),
    (7, "back\\slash", dt.datetime(2025, 1, 1)),
    (7, "back\\slash", dt.datetime(2025, 1, 1)),
]
SCHEMA = "id bigint, text string, at timestamp_ntz"


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_inferred_types(spark, scratch):
    df = spark.createDataFrame([(10_000_000_385, "a b", 2_000_000_000, None)], "e bigint, n string, s int, a int")
    files.write_csv(df.union(df), f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv")
    assert back.dtypes[:3] == [("e", "bigint"), ("n", "string"), ("s", "int")]
    assert back.count() == 2


def test_json_partitioned_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA).where("at is not null").select(
        "id", "text", "at", F.year("at").alias("year"), F.month("at").alias("month"), F.dayofmonth("at").alias("day")
    )
    files.write_json(df, f"{scratch}/json", partition_by=["year", "month", "day"])
    schema = T.StructType([*df.schema.fields[:3], *[T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")]])
    back = files.read_json(spark, f"{scratch}/json", schema)
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.fixture
def daily_table(spark, scratch):
    catalog.ensure_database(spark, "sink_test", location=f"{scratch}/sink_test.db")
    catalog.ensure_database(spark, "sink_test")  # again: no error, no change
    return f"sink_test.daily_{uuid.uuid4().hex[:8]}"


def _day_rows(spark, day, n, tag):
    return spark.createDataFrame([(i, f"{tag}{i}", day.year, day.month, day.day) for i in range(n)],
                                 "k bigint, v string, year int, month int, day int")


def _spec(day):
    return {"year": day.year, "month": day.month, "day": day.day}


def test_replace_partition_leaves_other_partitions(spark, daily_table):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    for d in days:
        catalog.replace_partition(_day_rows(spark, d, 3, "a"), daily_table, _spec(d), format="json")
    for _ in range(2):  # replacing the same day twice leaves one copy
        catalog.replace_partition(_day_rows(spark, days[1], 2, "b"), daily_table, _spec(days[1]), format="json")
    rows = spark.table(daily_table).collect()
    assert len(rows) == 3 + 2 + 3
    assert sorted({r.v[0] for r in rows if r.day == 2}) == ["b"]
    assert all(r.v.startswith("a") for r in rows if r.day != 2)


def test_replace_partition_rejects_rows_outside_before_writing(spark, daily_table):
    day = dt.date(2025, 1, 1)
    catalog.replace_partition(_day_rows(spark, day, 3, "a"), daily_table, _spec(day), format="json")
    stray = _day_rows(spark, day, 2, "x").union(_day_rows(spark, dt.date(2025, 1, 9), 1, "x"))
    with pytest.raises(Exception, match="outside partition"):
        catalog.replace_partition(stray, daily_table, _spec(day), format="json")
    assert sorted(r.v for r in spark.table(daily_table).collect()) == ["a0", "a1", "a2"]


def test_replace_partition_with_empty_input_clears_it(spark, daily_table):
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    catalog.replace_partition(_day_rows(spark, day, 3, "a"), daily_table, _spec(day), format="json")
    catalog.replace_partition(_day_rows(spark, other, 1, "a"), daily_table, _spec(other), format="json")
    catalog.replace_partition(_day_rows(spark, day, 0, "a"), daily_table, _spec(day), format="json")
    assert [r.day for r in spark.table(daily_table).collect()] == [2]


def test_partition_pruning_on_read(spark, daily_table):
    day = dt.date(2025, 1, 1)
    catalog.replace_partition(_day_rows(spark, day, 3, "a"), daily_table, _spec(day), format="json")
    plan = spark.table(daily_table).where("year = 2025 AND month = 1 AND day = 1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_external_tables_keep_files_when_dropped(spark, scratch):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    df.write.parquet(f"{scratch}/pq")
    files.write_csv(df, f"{scratch}/csv")
    catalog.ensure_database(spark, "ext_test", location=f"{scratch}/ext_test.db")
    pq = catalog.register_external(spark, "ext_test.pq", f"{scratch}/pq", "parquet", df.schema)
    csv = catalog.register_external(spark, "ext_test.csv", f"{scratch}/csv", "csv", df.schema, **files.CSV_EXACT_READ)
    assert sorted(pq.collect()) == sorted(df.collect())
    assert sorted(csv.collect()) == sorted(df.collect()) and csv.dtypes == df.dtypes
    spark.sql("DROP TABLE ext_test.pq")
    assert spark.read.parquet(f"{scratch}/pq").count() == len(ODD_TEXT)


def test_append_batches_resumes_without_duplicates(spark, scratch):
    days = [dt.date(2025, 1, d) for d in range(1, 6)]
    batches = [(d, spark.createDataFrame([(i, d) for i in range(d.day)], "k bigint, batch date")) for d in days]
    target, log = f"{scratch}/data", f"{scratch}/commits"
    first = incremental.append_batches(batches, "batch", target, log, T.DateType(), stop_after=2)
    assert first == days[:2]
    # a batch written but not committed (a crash between write and commit) is rewritten, not duplicated
    batches[2][1].write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target)
    rest = incremental.append_batches(batches, "batch", target, log, T.DateType())
    assert rest == days[2:]
    assert incremental.append_batches(batches, "batch", target, log, T.DateType()) == []
    back = spark.read.parquet(target)
    assert back.count() == sum(d.day for d in days)
    assert back.groupBy("batch").count().where("count > 5").count() == 0
