"""Joins, lookups and ranking on a few made-up employees with odd keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import joins
from tablewright.operators.aggregates import group_average, top_n
from tablewright.operators.ranking import rank_desc_within
from tablewright.plans import employees

from .conftest import data_dir

# Made-up staff of a bakery: two people share a name, one code has a leading space, one has no row.
EMPLOYEES = [
    (501, "odile", "OVEN", "lu", 3100, 58),
    (502, "odile", "SHOP", "be", 2650, 23),
    (503, "per", "OVEN", "lu", 2900, 47),
    (504, "øyvind", "OVEN", "no", 3300, 31),
    (505, "paz", " OVEN", "LU", None, 19),
    (506, None, None, None, 2_000_000_000, None),
    (507, "petra", "VAN", "be", 2500, 62),
]
DEPARTMENTS = [("OVEN", "Baking"), ("SHOP", "Counter"), ("CAKE", "Pastry")]
COUNTRIES = [("lu", "Luxembourg"), ("no", "Norge")]


@pytest.fixture
def emp(spark):
    return spark.createDataFrame(
        EMPLOYEES, "employee_id bigint, employee_name string, department string, state string, salary int, age int"
    )


@pytest.fixture
def dept(spark):
    return spark.createDataFrame(DEPARTMENTS, "dept_id string, dept_name string")


def test_join_types(emp, dept):
    assert joins.join_on(emp, dept, "department", "dept_id", "inner").count() == 4
    assert joins.join_on(emp, dept, "department", "dept_id", "left").count() == 7
    right = joins.join_on(emp, dept, "department", "dept_id", "right")
    plain = emp.join(dept, emp.department == dept.dept_id, "right")
    assert right.count() == 5 and right.exceptAll(plain.select(right.columns)).count() == 0
    assert [r.dept_id for r in right.where(F.col("employee_id").isNull()).collect()] == ["CAKE"]


def test_small_dimension_is_broadcast_by_its_size(spark):
    for job in (employees.employee_departments_left, employees.employee_departments_right):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_decode_column_in_place(emp, spark):
    countries = spark.createDataFrame(COUNTRIES, "country_code string, country_name string")
    decoded = joins.decode_column(emp, "state", countries, "country_code", "country_name")
    assert decoded.columns == emp.columns
    got = {r.employee_id: r.state for r in decoded.collect()}
    assert got == {501: "Luxembourg", 502: None, 503: "Luxembourg", 504: "Norge", 505: None, 506: None, 507: None}


def test_unmatched_keys(emp, dept):
    assert [r.dept_id for r in joins.unmatched_keys(dept, "dept_id", emp, "department").collect()] == ["CAKE"]


def test_group_average(emp):
    got = {r.department: r.avg for r in group_average(emp, ["department"], "salary", "avg").collect()}
    assert got == {"OVEN": 3100.0, "SHOP": 2650.0, "VAN": 2500.0, " OVEN": None, None: 2e9}


def test_rank_desc_within_equals_sql_rank(spark):
    rows = [(g, v) for g in ("a", "b") for v in (5, 3, 5, 9, 1, 3, 3)] + [("c", 1)]
    df = spark.createDataFrame(rows, "g string, v int").withColumn("i", F.monotonically_increasing_id())
    got = rank_desc_within(df, "g", "v", "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).cast("int"))
    assert got.select("i", "r").exceptAll(want.select("i", "r")).count() == 0
    assert got.count() == df.count()


def test_top_n_orders_and_ranks(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(20)], "k bigint, v int")
    top = top_n(df, 3, [F.col("v").desc(), F.col("k").asc()]).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in top] == [(1, 3), (2, 7), (3, 11)]
