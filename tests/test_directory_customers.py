"""Employee history, code correction, column profiles, customer groups and forecasts on small rows."""

import datetime as dt

import pytest

from tablewright.operators.codes import correct_codes
from tablewright.operators.components import connected_components
from tablewright.operators.history import apply_export
from tablewright.operators.quality import column_profiles
from tablewright.plans.customers import forecast_units
from tablewright.plans.profiles import PROFILED_TABLES, table_profiles

from .conftest import data_dir

JAN, FEB, MAR = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_closes_opens_and_keeps_versions(spark):
    schema = "id long, city string, valid_from date, valid_to date"
    empty = spark.createDataFrame([], schema)
    first = spark.createDataFrame([(1, "Bern"), (2, None), (3, "Rome"), (None, "Oslo")], "id long, city string")
    second = spark.createDataFrame([(1, "Bern"), (2, "Lyon"), (4, None)], "id long, city string")
    history = apply_export(empty, first, "id", ["city"], JAN)
    history = apply_export(history, second, "id", ["city"], FEB)
    want = [(1, "Bern", JAN, None), (2, None, JAN, FEB), (2, "Lyon", FEB, None), (3, "Rome", JAN, FEB), (4, None, FEB, None)]
    assert rows(history) == sorted(want, key=repr)
    assert rows(apply_export(history, second, "id", ["city"], FEB)) == rows(history)
    # Whoever returns gets a new version; the closed one stays.
    back = apply_export(history, first, "id", ["city"], MAR)
    assert [r for r in rows(back) if r[0] == 3] == [(3, "Rome", JAN, FEB), (3, "Rome", MAR, None)]


def test_codes_take_the_lookup_spelling(spark):
    lookup = spark.createDataFrame([("ab",), ("AB",), ("AB",), ("cd ",), (None,)], "code string")
    df = spark.createDataFrame([("ab",), (" Ab",), ("AB",), ("CD",), ("zz",), (None,), ("",)], "raw string")
    got = correct_codes(df, "raw", lookup, "code", "clean")
    assert dict(map(tuple, got.collect())) == {"ab": "ab", " Ab": "AB", "AB": "AB", "CD": "cd ", "zz": None, None: None, "": None}
    assert got.count() == 7


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 5)]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 130)}


def test_column_profiles_count_blank_text_and_empty_tables(spark):
    df = spark.createDataFrame([("a", None), ("", None), (" ", None), (None, None), ("a", None)], "x string, y int")
    assert rows(column_profiles(df, "t")) == [("t", "x", 5, 1, 3.0), ("t", "y", 5, 5, 0.0)]
    assert rows(column_profiles(df.limit(0), "t")) == [("t", "x", 0, 0, 0.0), ("t", "y", 0, 0, 0.0)]


def test_distinct_estimates_lie_within_five_percent(spark):
    profiles = table_profiles(spark, data_dir("sf0.01")).collect()
    assert {r.table_name for r in profiles} == set(PROFILED_TABLES)
    for table in PROFILED_TABLES:
        df = spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet")
        exact = df.selectExpr(*[f"count(DISTINCT `{c}`) AS `{c}`" for c in df.columns]).first().asDict()
        for r in profiles:
            if r.table_name == table:
                assert abs(r.distinct_values - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_forecast_follows_recent_weeks(spark):
    monday = dt.datetime(2025, 1, 6)
    sold = [("steady", monday + dt.timedelta(weeks=w, days=d), 2) for w in range(8) for d in range(7)]
    sold += [("faded", monday, 70), (None, monday, 5), ("steady", None, 5)]
    df = spark.createDataFrame(sold, "product_model string, purchased_at timestamp_ntz, quantity int")
    got = forecast_units(df, weeks=2).collect()
    steady = {r.week: r.expected_units for r in got if r.product_model == "steady"}
    assert steady == pytest.approx({dt.date(2025, 3, 3): 14.0, dt.date(2025, 3, 10): 14.0})
    assert all(r.expected_units < 10 for r in got if r.product_model == "faded")
    assert forecast_units(df.limit(0)).count() == 0


def test_forecast_beats_the_overall_mean_on_held_out_weeks(spark):
    bought = spark.read.parquet(f"{data_dir('sf0.01')}/purchases.parquet")
    past = bought.where("purchased_at < TIMESTAMP_NTZ'2025-03-03 00:00:00'")
    week = "CAST(date_trunc('week', purchased_at) AS DATE)"
    units = bought.selectExpr("product_model", f"{week} AS week", "quantity").groupBy("product_model", "week")
    actual = {(r[0], r[1]): r[2] for r in units.sum("quantity").collect()}
    expected = {(r.product_model, r.week): r.expected_units for r in forecast_units(past, weeks=3).collect()}
    models = {m for m, _ in expected}
    mean = sum(actual.get(k, 0) for k in expected) / len(expected)
    error = sum(abs(actual.get(k, 0) - e) for k, e in expected.items())
    assert len(models) > 20 and error < 0.5 * sum(abs(actual.get(k, 0) - mean) for k in expected)
