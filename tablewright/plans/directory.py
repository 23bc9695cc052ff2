"""Employee directory jobs over two HR exports: changes, history, and codes corrected to the lookup tables.

Rows sharing ``employee_id`` within an export are copies and count once.  Values compare exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import strip_space
from tablewright.operators.codes import correct_codes
from tablewright.operators.history import apply_export
from tablewright.operators.similar import join_similar
from tablewright.plans.employees import distinct_employees
from tablewright.session import new_output_dir
from tablewright.sinks.files import materialize
from tablewright.sources.tables import read_table

WATCHED_FIELDS = ["department", "state", "salary"]
VERSIONED_FIELDS = ["employee_name", "department", "state", "salary", "age"]
FIRST_LOAD = dt.date(2025, 2, 28)
SECOND_LOAD = dt.date(2025, 3, 31)
MAX_NAME_EDITS = 2


def _export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return distinct_employees(read_table(spark, data_dir, name))


def employee_directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees in both exports whose department, state or salary differ, with old and new values."""
    old = _export(spark, data_dir, "employees").select(
        "employee_id", *[F.col(c).alias(f"old_{c}") for c in WATCHED_FIELDS]
    )
    new = _export(spark, data_dir, "employees_later").select(
        "employee_id", *[F.col(c).alias(f"new_{c}") for c in WATCHED_FIELDS], "export_date"
    )
    same = F.lit(True)
    for c in WATCHED_FIELDS:
        same &= F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    pairs = [f"{age}_{c}" for c in WATCHED_FIELDS for age in ("old", "new")]
    return old.join(new, "employee_id").where(~same).select("employee_id", *pairs, "export_date")


def employee_directory_history(
    spark: SparkSession, data_dir: str, first_load: dt.date = FIRST_LOAD, second_load: dt.date = SECOND_LOAD
) -> DataFrame:
    """Every version of every employee over both exports, with the load dates between which it held.

    Each load reads the stored history and stores the next one in a folder of its own, so a load that was
    interrupted can be run again.
    """
    folder = new_output_dir(spark, "employee-history")
    first = _export(spark, data_dir, "employees")
    history = first.limit(0).select("*", *[F.lit(None).cast("date").alias(c) for c in ("valid_from", "valid_to")])
    for name, loaded in (("employees", first_load), ("employees_later", second_load)):
        export = _export(spark, data_dir, name)
        path = f"{folder}/{loaded.isoformat()}"
        apply_export(history, export, "employee_id", VERSIONED_FIELDS, loaded).write.parquet(path)
        history = spark.read.parquet(path)
    return history


def employees_clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee with department and state codes spelt as in the lookup tables, else NULL.

    Employees with a code that matches nothing are also set aside, with their original codes, in a folder
    of published data.
    """
    staff = _export(spark, data_dir, "employees")
    checked = correct_codes(staff, "department", read_table(spark, data_dir, "departments"), "dept_id", "dept_id")
    checked = correct_codes(checked, "state", read_table(spark, data_dir, "countries"), "country_code", "country_code")
    checked = materialize(spark, checked, "employee-codes")
    unmatched = checked.where(
        "(department IS NOT NULL AND dept_id IS NULL) OR (state IS NOT NULL AND country_code IS NULL)"
    )
    unmatched.select(*staff.columns).write.parquet(new_output_dir(spark, "employees-unmatched-codes"))
    return checked.select(
        "employee_id",
        "employee_name",
        F.col("dept_id").alias("department"),
        F.col("country_code").alias("state"),
        "salary",
        "age",
    )


def department_payroll_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each department's monthly pay between two exports: leavers, joiners, moves and raises.

    Everybody adds to at most two departments, and ``opening_pay - left_pay - moved_out_pay + joined_pay +
    moved_in_pay + raises = closing_pay`` holds for each.  People without a known department form one of
    their own, NULL.
    """
    departments = read_table(spark, data_dir, "departments")

    def staff(name: str, age: str) -> DataFrame:
        placed = correct_codes(_export(spark, data_dir, name), "department", departments, "dept_id", "dept_id")
        pay = F.coalesce(F.col("salary").cast("bigint"), F.lit(0))
        return placed.select("employee_id", F.struct(F.col("dept_id").alias("department"), pay.alias("pay")).alias(age))

    both = staff("employees", "old").join(staff("employees_later", "new"), "employee_id", "full_outer")
    left, joined = F.col("new").isNull(), F.col("old").isNull()
    stayed = F.coalesce(F.col("old.department").eqNullSafe(F.col("new.department")) & ~left & ~joined, F.lit(False))
    moved = ~left & ~joined & ~stayed

    def entry(department: str, **amounts: Column) -> Column:
        names = ["opening", "left", "moved_out", "joined", "moved_in", "raises", "closing"]
        nothing = F.lit(0).cast("bigint")
        return F.struct(F.col(department).alias("department"), *[amounts.get(n, nothing).alias(n) for n in names])

    def amount(when: Column, pay: Column) -> Column:
        return F.when(when, pay).otherwise(F.lit(0).cast("bigint"))

    before, after = F.col("old.pay"), F.col("new.pay")
    leaving = entry("old.department", opening=before, left=amount(left, before), moved_out=amount(moved, before))
    arriving = entry(
        "new.department",
        joined=amount(joined, after),
        moved_in=amount(moved, after),
        raises=amount(stayed, after - before),
        closing=after,
    )
    entries = both.select(F.explode(F.array_compact(F.array(F.when(~joined, leaving), F.when(~left, arriving)))).alias("e"))
    return entries.groupBy("e.department").agg(
        F.sum("e.opening").alias("opening_pay"),
        F.sum("e.left").alias("left_pay"),
        F.sum("e.moved_out").alias("moved_out_pay"),
        F.sum("e.joined").alias("joined_pay"),
        F.sum("e.moved_in").alias("moved_in_pay"),
        F.sum("e.raises").alias("raises"),
        F.sum("e.closing").alias("closing_pay"),
    )


def employees_rehired(spark: SparkSession, data_dir: str) -> DataFrame:
    """People new in the later export whose name and age fit somebody who had left, and who that was.

    The age may have gone up by one and the name may differ by two edits.  Names are compared once for each
    age, however many people share them.
    """
    name = F.lower(strip_space("employee_name"))
    old, new = (_export(spark, data_dir, t).where("employee_id IS NOT NULL") for t in ("employees", "employees_later"))
    leavers = old.join(new.select("employee_id"), "employee_id", "left_anti")
    joiners = new.join(old.select("employee_id"), "employee_id", "left_anti")
    leavers = leavers.where("age IS NOT NULL AND employee_name IS NOT NULL").select(
        name.alias("name"),
        F.explode(F.array("age", F.col("age") + 1)).alias("age"),
        F.struct("employee_id", "employee_name").alias("former"),
    )
    joiners = joiners.where("age IS NOT NULL AND employee_name IS NOT NULL").withColumn("name", name)
    former = leavers.groupBy("age", "name").agg(F.min("former").alias("former"))
    near = join_similar(former, joiners.select("age", "name").distinct(), "name", "age", MAX_NAME_EDITS)
    best = near.groupBy("age", F.col("right_text").alias("name")).agg(F.min(F.struct("edits", "former")).alias("best"))
    return joiners.join(best, ["age", "name"]).select(
        "employee_id",
        F.col("best.former.employee_id").alias("former_employee_id"),
        "employee_name",
        F.col("best.former.employee_name").alias("former_name"),
        "best.edits",
    )
