"""Publishing jobs: the tables they register read back the rows they wrote."""

from tablewright.plans import employees

from .conftest import data_dir


def test_directory_csv_and_parquet_tables_agree(spark):
    parquet = employees.employee_directory_publish(spark, data_dir("sf0.001"))
    csv = spark.table(employees.CSV_TABLE)
    assert csv.dtypes == parquet.dtypes
    assert csv.exceptAll(parquet).count() == 0 and parquet.exceptAll(csv).count() == 0
    assert [c for c in parquet.columns] == [c.lower() for c in parquet.columns]
    assert parquet.columns[-2:] == ["bonus", "load_date"]


def test_document_publish_replaces_only_its_load_date(spark):
    import datetime as dt

    from tablewright.plans import company
    from tablewright.sinks.catalog import quote

    first = company.company_docs_publish(spark, data_dir("sf0.001"), load_date=dt.date(2025, 3, 30)).count()
    second = company.company_docs_publish(spark, data_dir("sf0.001"), load_date=dt.date(2025, 3, 31)).count()
    table = spark.table(quote(company.DETAILS_TABLE))
    by_day = {r.day: r["count"] for r in table.where("year = 2025 AND month = 3").groupBy("day").count().collect()}
    assert by_day[30] == first and by_day[31] == second
    again = company.company_docs_publish(spark, data_dir("sf0.001"), load_date=dt.date(2025, 3, 31)).count()
    by_day_after = {r.day: r["count"] for r in spark.table(quote(company.DETAILS_TABLE)).groupBy("day").count().collect()}
    assert again == second and by_day_after[31] == second and by_day_after[30] == first


def test_activity_publish_replaces_the_managed_table(spark):
    from tablewright.plans import activity
    from tablewright.sinks.catalog import quote

    n = spark.read.parquet(f"{data_dir('sf0.001')}/activity_log.parquet").count()
    assert activity.activity_log_publish(spark, data_dir("sf0.001")).count() == n
    activity.activity_log_publish(spark, data_dir("sf0.001"))
    assert spark.table(quote(activity.PUBLISH_TABLE)).count() == n  # replaced, not appended
    assert spark.catalog.databaseExists(activity.PUBLISH_DATABASE)


def test_folder_layouts_of_published_files(spark):
    import re

    from tablewright.plans import activity, company

    by_day = activity.activity_by_day_json(spark, data_dir("sf0.001"))
    files = by_day.inputFiles()
    assert files and all(re.search(r"/year=\d{4}/month=\d{1,2}/day=\d{1,2}/[^/]+\.json", f) for f in files)
    quarantined = company.company_feed_quarantine(spark, data_dir("sf0.001"))
    assert all("/quarantine/" in f for f in quarantined.inputFiles())
