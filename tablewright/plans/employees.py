"""Employee jobs: salary figures per department, joins to departments, code lookups and publishing.

The HR export repeats some rows (re-run export); rows sharing ``employee_id`` are copies.  Jobs that
count employees use one row per id, jobs that transform rows keep every row.  Codes compare exactly
as stored (' DP01', 'dp01' and 'DP99' match no department).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import columns, joins
from tablewright.operators.aggregates import group_average
from tablewright.operators.ranking import rank_desc_within
from tablewright.session import new_output_dir, new_run_dir
from tablewright.sinks import catalog, files
from tablewright.sources.tables import read_table

NAME_PREFIX = "m"
BONUS_FACTOR = 2
LOAD_DATE = dt.date(2025, 3, 31)
# Column order of the employee directory (other columns follow).
DIRECTORY_ORDER = ["employee_id", "employee_name", "salary", "state", "age", "department"]
# What other teams may not see, and the names under which they look codes up.
PAY_COLUMNS = ["salary", "age"]
CODE_NAMES = {"department": "dept_id", "state": "country_code"}
DIRECTORY_DATABASE = "db_1"
PARQUET_TABLE = "db_1.parquet_table"
CSV_TABLE = "db_1.csv_table"


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries")


def distinct_employees(df: DataFrame) -> DataFrame:
    """One row per ``employee_id`` (copies are identical)."""
    return df.dropDuplicates(["employee_id"])


def department_average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per department code as stored (NULL department is one group)."""
    return group_average(distinct_employees(_employees(spark, data_dir)), ["department"], "salary", "avg_salary")


def department_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (dept_id, dept_name): headcount and salary min, max, mean and 64-bit total."""
    staff = distinct_employees(_employees(spark, data_dir))
    depts = _departments(spark, data_dir).distinct()
    matched = joins.join_on(staff, depts, "department", "dept_id", "inner")
    return matched.groupBy("dept_id", "dept_name").agg(
        F.count_distinct("employee_id").alias("employees"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("avg_salary"),
        F.sum(F.col("salary").cast("bigint")).alias("total_salary"),
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per department (rank error about 1/``accuracy``)."""
    staff = distinct_employees(_employees(spark, data_dir)).where(
        F.col("salary").isNotNull() & F.col("department").isNotNull()
    )
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return staff.groupBy("department").agg(F.count("*").alias("employees"), q.alias("_q")).select(
        "department", "employees", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def salary_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each employee's salary within the department, highest first, ties sharing a rank."""
    staff = distinct_employees(_employees(spark, data_dir)).where(
        F.col("department").isNotNull() & F.col("salary").isNotNull()
    )
    ranked = rank_desc_within(staff.select("employee_id", "department", "salary"), "department", "salary", "salary_rank")
    return ranked.select("employee_id", "department", "salary", "salary_rank")


def employees_name_prefix(spark: SparkSession, data_dir: str, prefix: str = NAME_PREFIX) -> DataFrame:
    """Employees whose name starts with ``prefix`` (case-sensitive, no trimming)."""
    return columns.filter_prefix(_employees(spark, data_dir), "employee_name", prefix)


def prefix_employee_department_names(spark: SparkSession, data_dir: str, prefix: str = NAME_PREFIX) -> DataFrame:
    """Name and department name of employees whose name starts with ``prefix``."""
    kept = employees_name_prefix(spark, data_dir, prefix)
    matched = joins.join_on(kept, _departments(spark, data_dir), "department", "dept_id", "inner")
    return matched.select("employee_name", "dept_name")


def _employee_departments(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    emp, dept = _employees(spark, data_dir), _departments(spark, data_dir)
    return joins.join_on(emp, dept, "department", "dept_id", how).select(*emp.columns, "dept_id", "dept_name")


def employee_departments_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department, matches only."""
    return _employee_departments(spark, data_dir, "inner")


def employee_departments_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department, keeping employees that match none."""
    return _employee_departments(spark, data_dir, "left")


def employee_departments_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department, keeping departments that have no employee."""
    return _employee_departments(spark, data_dir, "right")


def employees_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees whose department is NULL or matches no ``dept_id`` exactly."""
    emp = _employees(spark, data_dir).select("employee_id", "department")
    orphans = joins.join_on(emp, _departments(spark, data_dir), "department", "dept_id", "left_anti")
    return distinct_employees(orphans)


def departments_without_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments that no employee row points to, one row per distinct (dept_id, dept_name)."""
    unmatched = joins.unmatched_keys(_departments(spark, data_dir), "dept_id", _employees(spark, data_dir), "department")
    return unmatched.select("dept_id", "dept_name").distinct()


def employee_state_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """``state`` replaced in place by the country name of its code (unknown codes give NULL)."""
    return joins.decode_column(_employees(spark, data_dir), "state", _countries(spark, data_dir), "country_code", "country_name")


def employee_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employee columns plus ``bonus`` = 2 x salary as a 64-bit integer."""
    return columns.scaled_column(_employees(spark, data_dir), "salary", BONUS_FACTOR, "bonus")


def employee_columns_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee columns in the directory order, any other columns after them."""
    return columns.reorder_columns(_employees(spark, data_dir), DIRECTORY_ORDER)


def employee_names_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee names upper-cased (full Unicode mapping)."""
    return columns.uppercase_values(_employees(spark, data_dir), ["employee_name"])


def employees_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write employees as headed CSV, then read the folder back with inferred types."""
    out = f"{new_run_dir(spark, 'employees-csv')}/employees"
    files.write_csv(_employees(spark, data_dir), out, mode="overwrite")
    return files.read_csv(spark, out)


def employee_directory(employees: DataFrame, countries: DataFrame, load_date: dt.date) -> DataFrame:
    """Bonus, directory column order, state decoded in place, lower-case names, load date."""
    with_bonus = columns.scaled_column(employees, "salary", BONUS_FACTOR, "bonus")
    ordered = columns.reorder_columns(with_bonus, DIRECTORY_ORDER)
    decoded = joins.decode_column(ordered, "state", countries, "country_code", "country_name")
    return columns.lowercase_columns(decoded).withColumn("load_date", F.lit(load_date))


def employee_directory_publish(spark: SparkSession, data_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Whole employee job: publish the directory as Parquet and headed CSV folders and register them as
    external tables ``db_1.parquet_table`` and ``db_1.csv_table`` with the written column types."""
    rows = employee_directory(_employees(spark, data_dir), _countries(spark, data_dir), load_date)
    run = new_output_dir(spark, "employee-directory")
    parquet_path, csv_path = f"{run}/parquet", f"{run}/csv"
    rows.write.mode("overwrite").parquet(parquet_path)
    files.write_csv(spark.read.parquet(parquet_path), csv_path, mode="overwrite")
    catalog.ensure_database(spark, DIRECTORY_DATABASE, location=f"{run}/{DIRECTORY_DATABASE}.db")
    schema = rows.schema
    catalog.register_external(spark, PARQUET_TABLE, parquet_path, "parquet", schema)
    catalog.register_external(spark, CSV_TABLE, csv_path, "csv", schema, **files.CSV_EXACT_READ)
    return spark.table(catalog.quote(PARQUET_TABLE))


def department_headcount_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees per department name and country name, codes matched exactly on both lookups;
    employees whose department or state code matches nothing are left out."""
    staff = distinct_employees(_employees(spark, data_dir)).select("employee_id", "department", "state")
    depts = _departments(spark, data_dir).distinct()
    with_dept = joins.join_on(staff, depts, "department", "dept_id", "inner")
    with_country = joins.join_on(with_dept, _countries(spark, data_dir), "state", "country_code", "inner")
    return with_country.groupBy("dept_name", "country_name").agg(F.count_distinct("employee_id").alias("employees"))


def employee_list_without_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee list for other teams: salary and age dropped, code columns named as in the lookup tables."""
    return columns.drop_and_rename(_employees(spark, data_dir), PAY_COLUMNS, CODE_NAMES)
