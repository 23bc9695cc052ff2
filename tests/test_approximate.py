"""Approximate and Unicode-sensitive jobs checked against exact answers computed outside Spark."""

import math
import os

import duckdb
import pytest

from tablewright.plans import activity, employees, purchases

from .conftest import data_dir

SCALE = "sf0.01"


def _table(name):
    return os.path.join(data_dir(SCALE), f"{name}.parquet")


def test_daily_active_user_estimates_within_5_percent(spark):
    got = {r.event_date: r.active_users_estimate for r in activity.approx_daily_active_users(spark, data_dir(SCALE)).collect()}
    exact = {r.event_date: r.active_users for r in activity.daily_active_users(spark, data_dir(SCALE)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_model_estimates_within_5_percent(spark):
    got = {r.customer: r.distinct_models_estimate for r in purchases.approx_distinct_models_per_customer(spark, data_dir(SCALE)).collect()}
    exact = {r.customer: r.distinct_models for r in purchases.customer_distinct_models(spark, data_dir(SCALE)).collect()}
    assert got.keys() == exact.keys()
    assert all((got[c] == 0) == (exact[c] == 0) and abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_salary_quantiles_within_one_percent_rank(spark):
    rows = duckdb.sql(
        f"SELECT department, list(salary ORDER BY salary) FROM (SELECT DISTINCT ON (employee_id) * FROM '{_table('employees')}') "
        "WHERE salary IS NOT NULL AND department IS NOT NULL GROUP BY department"
    ).fetchall()
    salaries = dict(rows)
    got = employees.approx_salary_quantiles(spark, data_dir(SCALE)).collect()
    assert {r.department for r in got} == set(salaries)
    for r in got:
        values = salaries[r.department]
        n = len(values)
        assert r.employees == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)


def test_upper_case_names_use_full_unicode_mapping(spark):
    got = {r.employee_id: r.employee_name for r in employees.employee_names_upper(spark, data_dir(SCALE)).collect()}
    raw = duckdb.sql(f"SELECT employee_id, employee_name FROM '{_table('employees')}'").fetchall()
    for emp_id, name in raw:
        assert got[emp_id] == (None if name is None else name.upper())
