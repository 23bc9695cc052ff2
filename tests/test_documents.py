"""Validation and flattening of uploaded company documents."""

import pytest
from pyspark.sql import functions as F
from tablewright.sources.documents import parse_documents

# Made-up uploads for the test: valid, odd-but-valid and invalid shapes.
PAYLOADS = [
    (1, '{"employees": [{"empName": "Ödön", "empId": 70}, {"empId": 71, "empName": "Bea"}], "id": 1, "properties": {"storeSize": "XL", "name": "Kiosk 9"}}', True),
    (2, '{"id": 2, "employees": [{"empId": 72, "empName": ""}], "properties": {"storeSize": null, "name": ""}}', True),
    (3, ' {"id": 3, "employees": null}\n\n', True),
    (4, '{\n  "id": 4,\n  "properties": {"name": "Z\\u00fcrich AG"},\n  "employees": []\n}\n', True),
    (5, '{"id": 5, "employees": [null, {"empId": null, "empName": null}], "updatedAt": "2025-01-01"}', True),
    (6, '{"id": 6, "properties": null}', True),
    (7, '{"id": "7", "properties": {"name": "A"}}', False),
    (8, '{"id": 8, "properties": {"name": "A", "storeSize": "M"}, "employees": [{"empId": 1, "empN', False),
    (9, "not json: upload aborted", False),
    (10, '{"id": 10, "properties": {"name": 12}}', False),
    (11, '{"id": 11, "employees": [{"empId": "x1"}]}', False),
    (12, '{"id": 12, "employees": {"empId": 1}}', False),
    (13, '[{"id": 13}]', False),
    (14, '{"id": 14.5}', False),
    (15, '{"properties": {"name": "no id"}}', False),
    (16, '{"id": 16} trailing', False),
    (22, '{"id": 22}{"id": 23}', False),
    (23, '{"id": 23} x}', False),
    (24, '{"id": 24},{"id": 25}', False),
    (25, '{"id": 25}]', False),
    (26, "", False),
    (27, None, False),
    (17, '{"id": 17, "employees": [1, 2]}', False),
    (18, '{"id": 18, "properties": "big"}', False),
    (19, '{"id": 19, "employees": [{"empId": 1, "empName": "a", "role": "lead"}, {"empId": 2}]}', True),
    (20, '{"id": 20, "employees": [{"empId": 1}, {"empId": "2"}]}', False),
    (21, '{"id": 21, "employees": [{"empId": 1, "empName": ["x"]}]}', False),
]


@pytest.fixture
def docs(spark):
    feed = spark.createDataFrame([(f, p) for f, p, _ in PAYLOADS], "feed_id bigint, payload string")
    return parse_documents(feed)


def test_validity(docs):
    got = {r.feed_id: r.valid for r in docs.collect()}
    assert got == {f: ok for f, _, ok in PAYLOADS}


def test_invalid_uploads_never_become_rows_of_nulls(docs):
    bad = docs.where(~F.col("valid"))
    assert bad.where(F.col("id").isNotNull() | F.col("properties").isNotNull() | F.col("employees").isNotNull()).count() == 0


def test_typed_fields(docs):
    got = {r.feed_id: r for r in docs.where("valid").collect()}
    assert got[1].properties.storeSize == "XL"
    assert [(e.empId, e.empName) for e in got[1].employees] == [(70, "Ödön"), (71, "Bea")]
    assert got[3].employees is None
    assert got[4].properties.name == "Zürich AG" and got[4].properties.storeSize is None and got[4].employees == []
    assert got[5].properties is None and got[5].employees[0] is None
    assert got[6].properties is None


def test_each_payload_is_parsed_once(spark):
    from tablewright.plans import activity, company

    from .conftest import data_dir

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    docs = plan(company.company_docs_flat(spark, data_dir("sf0.001")))
    assert docs.lower().count("parsejson") + docs.lower().count("parse_json") == 1
    late = plan(activity.late_arrivals(spark, data_dir("sf0.001")))
    assert late.count("Generate explode") == 1
    assert "time_stamp" not in late.split("Generate explode")[0]
