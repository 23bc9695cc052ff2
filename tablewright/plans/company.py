"""Company-document jobs: validate and parse uploaded JSON, flatten employees, track versions and staff
changes, publish a JSON table partitioned by load date and replace one day at a time.

Every upload counts on its own: a company re-sent in later uploads appears once per upload.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.json_fields import json_fields
from tablewright.functions.timestamps import date_parts, ntz_literal
from tablewright.operators import nested, sequences
from tablewright.operators.columns import snake_case_columns
from tablewright.session import new_output_dir, new_run_dir
from tablewright.sinks import catalog, files
from tablewright.sources import schemas
from tablewright.sources.cut_documents import salvage_documents
from tablewright.sources.documents import parse_documents, read_documents
from tablewright.sources.tables import read_table

COMPANY_ID = 999000001
LOAD_DATE = dt.date(2025, 3, 31)
RERUN_DATE = dt.date(2025, 2, 15)
DATABASE = "employee"
DETAILS_TABLE = "employee.employee_details"
DAILY_TABLE = "employee.employee_details_daily"
PARTITION_COLUMNS = ["year", "month", "day"]

# Output names of the flattened document fields.
FLAT_NAMES = {
    "properties.name": "company_name",
    "properties.storeSize": "store_size",
    "employees.empId": "employee_id",
    "employees.empName": "employee_name",
}


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_feed")


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Every upload with its ``valid`` flag and typed document fields."""
    return parse_documents(feed, "payload")


def valid_documents(feed: DataFrame) -> DataFrame:
    """Valid uploads as ``feed_id, received_at, id, properties, employees``."""
    return parsed_feed(feed).where("valid").select("feed_id", "received_at", "id", "properties", "employees")


def flat_employees(docs: DataFrame, outer: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per employee element: ``feed_id, id, company_name, store_size, employee_id, employee_name``
    followed by any ``extra`` document columns."""
    return nested.flatten_documents(
        docs.select("feed_id", "id", "properties", "employees", *extra), "employees", FLAT_NAMES, outer=outer
    )


def company_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that cannot be read as a company document, written to a quarantine folder and read back."""
    bad = parsed_feed(_feed(spark, data_dir)).where(~F.col("valid")).select("feed_id", "received_at", "payload")
    out = f"{new_run_dir(spark, 'company-quarantine')}/quarantine"
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def company_docs_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per valid upload under the declared nested schema."""
    return valid_documents(_feed(spark, data_dir)).select("feed_id", "id", "properties", "employees")


def company_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name and store size (as written) lifted to top-level columns."""
    docs = valid_documents(_feed(spark, data_dir))
    return nested.struct_fields(
        docs, {"properties.name": "company_name", "properties.storeSize": "store_size"}, keep=("feed_id", "id")
    )


def _employee_rows(spark: SparkSession, data_dir: str, outer: bool) -> DataFrame:
    docs = valid_documents(_feed(spark, data_dir)).select("feed_id", "id", "employees")
    rows = nested.explode_rows(docs, "employees", "e", outer=outer)
    return rows.select("feed_id", "id", F.col("e.empId").alias("employee_id"), F.col("e.empName").alias("employee_name"))


def company_employees_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee element; uploads without employees drop out."""
    return _employee_rows(spark, data_dir, outer=False)


def company_employees_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the exploded form, but an upload without employees keeps one row of NULL employee fields."""
    return _employee_rows(spark, data_dir, outer=True)


def company_employee_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee element with its zero-based position in the document's list."""
    docs = valid_documents(_feed(spark, data_dir)).select("feed_id", "id", "employees")
    rows = nested.explode_rows(docs, "employees", "e", position="pos")
    return rows.select(
        "feed_id", "id", "pos", F.col("e.empId").alias("employee_id"), F.col("e.empName").alias("employee_name")
    )


def company_feed_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee entries that arrived whole in uploads that were cut off, with their place in the upload's list.

    Only uploads that can't be read as they are leave the JVM.
    """
    invalid = parsed_feed(_feed(spark, data_dir)).where(~F.col("valid")).select("feed_id", "payload")
    rows = nested.explode_rows(salvage_documents(invalid).drop("payload"), "employees", "e", position="pos")
    return rows.select(
        "feed_id", "id", "pos", F.col("e.empId").alias("employee_id"), F.col("e.empName").alias("employee_name")
    )


def company_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that uploads contain, announced or not: its JSON types, in how many uploads, first and last seen.

    Each upload is reduced to its distinct fields before anything is shuffled.
    """
    fields = _feed(spark, data_dir).select("received_at", F.explode(json_fields("payload")).alias("field"))
    return fields.groupBy("field.path", "field.json_type").agg(
        F.count("*").alias("uploads"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def company_docs_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per employee, repeating the company's fields."""
    return flat_employees(valid_documents(_feed(spark, data_dir)))


def company_flatten_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid documents, flattened rows and outer-flattened rows, in one pass."""
    return nested.flatten_row_counts(valid_documents(_feed(spark, data_dir)), "employees")


def company_employees_by_id(spark: SparkSession, data_dir: str, company_id: int = COMPANY_ID) -> DataFrame:
    """Flattened employee rows of one company id over all its valid uploads."""
    docs = valid_documents(_feed(spark, data_dir)).where(F.col("id") == company_id)
    return flat_employees(docs)


def company_columns_snake_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten keeping the documents' own field names, then convert them to snake_case."""
    docs = valid_documents(_feed(spark, data_dir)).select("feed_id", "id", "properties", "employees")
    return snake_case_columns(nested.flatten_documents(docs, "employees"))


def latest_company_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each company: its valid upload with the greatest (received_at, feed_id)."""
    docs = valid_documents(_feed(spark, data_dir))
    version = F.struct(
        "received_at",
        "feed_id",
        F.col("properties.name").alias("company_name"),
        F.col("properties.storeSize").alias("store_size"),
        F.coalesce(F.array_size("employees"), F.lit(0)).alias("employee_count"),
    )
    latest = docs.groupBy("id").agg(F.max(version).alias("v"))
    return latest.select("id", "v.feed_id", "v.received_at", "v.company_name", "v.store_size", "v.employee_count")


def company_staff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who joined or left a company between consecutive uploads of its document.

    Each upload carries the staff list of the one before it, and the two lists are compared in place.
    """
    staff = F.array_distinct(F.array_compact(F.coalesce(F.col("employees.empId"), F.array().cast("array<bigint>"))))
    slim = valid_documents(_feed(spark, data_dir)).select("id", "feed_id", "received_at", staff.alias("staff"))
    uploads = sequences.with_previous(
        slim, "id", ["received_at", "feed_id"], ["staff"], sequences.time_bucket("received_at")
    ).where(F.col("prev_staff").isNotNull())

    def changed(there: str, not_there: str, change: str) -> F.Column:
        ids = F.array_except(there, not_there)
        return F.transform(ids, lambda e: F.struct(e.alias("employee_id"), F.lit(change).alias("change")))

    changes = F.concat(changed("staff", "prev_staff", "joined"), changed("prev_staff", "staff", "left"))
    return uploads.select("id", "feed_id", F.explode(changes).alias("c")).select("id", "feed_id", "c.employee_id", "c.change")


def load_rows(flat: DataFrame, load_date: F.Column) -> DataFrame:
    """Flattened rows stamped with ``load_date`` and its integer year, month and day."""
    stamped = flat.withColumn("load_date", load_date)
    return stamped.select(*stamped.columns, *date_parts("load_date"))


def _partition_spec(day: dt.date) -> dict:
    return {"year": day.year, "month": day.month, "day": day.day}


def publish_load(rows: DataFrame, table: str, day: dt.date) -> int:
    """Replace the ``day`` partition of JSON table ``table`` with ``rows`` (others stay untouched)."""
    return catalog.replace_partition(rows, table, _partition_spec(day), format="json", **files.JSON_EXACT)


def _ensure_database(spark: SparkSession) -> None:
    catalog.ensure_database(spark, DATABASE, location=f"{new_output_dir(spark, 'employee-db')}/{DATABASE}.db")


def company_docs_publish(spark: SparkSession, data_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Whole document job: parse, quarantine invalid uploads, flatten, stamp the load date and replace
    that date's partition of JSON table ``employee.employee_details``; returns the partition read back."""
    feed = _feed(spark, data_dir)
    parsed = parsed_feed(feed)
    run = new_run_dir(spark, "company-publish")
    parsed.where(~F.col("valid")).select("feed_id", "received_at", "payload").write.mode("overwrite").parquet(
        f"{run}/quarantine"
    )
    docs = parsed.where("valid").select("feed_id", "id", "properties", "employees")
    rows = load_rows(flat_employees(docs).drop("feed_id"), F.lit(load_date))
    _ensure_database(spark)
    publish_load(rows, DETAILS_TABLE, load_date)
    spec = _partition_spec(load_date)
    table = spark.table(catalog.quote(DETAILS_TABLE))
    return table.where(" AND ".join(f"{k} = {v}" for k, v in spec.items()))


def daily_load(flat: DataFrame, table: str, day: dt.date) -> int:
    """One restartable daily run: the rows uploaded on ``day`` replace partition ``day`` of ``table``.

    ``flat`` holds flattened rows with their upload time in ``received_at``; the day's range filter is
    pushed down to the scan.
    """
    start = dt.datetime.combine(day, dt.time())
    todays = flat.where(
        (F.col("received_at") >= ntz_literal(start)) & (F.col("received_at") < ntz_literal(start + dt.timedelta(days=1)))
    ).drop("received_at")
    rows = load_rows(todays, F.lit(day))
    return publish_load(rows, table, day)


def company_docs_replace_day(spark: SparkSession, data_dir: str, rerun: dt.date = RERUN_DATE) -> DataFrame:
    """Run the daily load for every upload date in order, then rerun ``rerun`` as a restart would;
    returns the whole table, which equals one clean run per day.  Every run replaces only its own
    partition, so running the whole sequence again over the same table leaves it unchanged."""
    feed = _feed(spark, data_dir)
    days = sorted(r.d for r in feed.select(F.col("received_at").cast("date").alias("d")).distinct().collect())
    _ensure_database(spark)
    flat = flat_employees(valid_documents(feed), extra=("received_at",))
    for day in [*days, rerun]:
        daily_load(flat, DAILY_TABLE, day)
    return spark.table(catalog.quote(DAILY_TABLE))


def load_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Company documents from JSON files in one folder for each ``upload_date``.

    Documents may span lines; a file holds one document or an array of them.
    """
    schema = T.StructType([*schemas.COMPANY_DOCUMENT.fields, T.StructField("upload_date", T.DateType())])
    docs = read_documents(spark, path, schema, multiline=True)
    return docs.select("upload_date", "id", "properties", "employees")
