"""Documents cut off in transit, and the fields of documents of unknown format.  All documents are made up."""

import datetime as dt
import json

import pytest

from tablewright.functions.json_fields import field_kinds
from tablewright.plans.company import company_feed_fields, company_feed_salvage
from tablewright.sources.cut_documents import salvage_documents
from tablewright.sources.documents import parse_documents

DOCUMENTS = [
    '{"id": 70, "properties": {"name": "N\\u00f8rd \\"Süd\\" \\\\", "storeSize": null},\n "employees": '
    '[{"empId": 1, "empName": "a}]\\n"}, {"empName": null}, {"empId": -3, "x": [1.5e+3, true, {"y": "{"}]}], "tags": []}',
    '{"employees": [{"empId": 5, "empName": "zo\\u00eb"}, {}], "updatedAt": "2025", "id": 71}',
    '{"id": 72, "employees": null, "properties": null}',
]
# No ending makes these valid.
BEYOND_REPAIR = [
    'not json',
    '{"id": "7", "employees": [{"empId": 1}, ',
    '{"id": 7.5, "employees": [{"empId": 1}, ',
    '{"id": 7, "employees": [{"empId": "1"}, ',
    '{"id": 7, "employees": [{"empId": 1}, 5',
    '{"id": 7, "employees": [{"empId": 1}}, ',
    '{"properties": {}, "employees": [{"empId": 1}]}',
    '{"id": 7, "employees": [{"empId": 1}]} x',
    '{"id": 7, "employees": [{"empId": 1}], "id": 8, ',
]


def test_every_cut_gives_the_entries_before_it(spark):
    cuts = [(k, n, text[:n]) for k, text in enumerate(DOCUMENTS) for n in range(len(text))]
    feed = spark.createDataFrame(cuts, "document int, size int, payload string")
    assert parse_documents(feed).where("valid").count() == 0
    got = {(r.document, r.size): r for r in salvage_documents(feed).collect()}
    assert len(got) == len(cuts)
    for k, n, part in cuts:
        whole = json.loads(DOCUMENTS[k])
        # An entry has arrived once its closing brace has.
        arrived = []
        for e in whole["employees"] or []:
            at = DOCUMENTS[k].index('"employees"')
            ends = [i + 1 for i in range(at, n) if part[i] == "}" and _balanced(part[part.index("[", at) + 1 : i + 1])]
            if len(arrived) < len(ends):
                arrived.append((e.get("empId"), e.get("empName")))
        assert [tuple(e) for e in got[k, n].employees or []] == arrived, part
        id_end = DOCUMENTS[k].index(f"{whole['id']}") + 2
        assert got[k, n].id == (whole["id"] if n > id_end else None), part


def _balanced(text: str) -> bool:
    """Whether ``text`` is a list of whole entries."""
    try:
        return isinstance(json.loads(f"[{text}]"), list)
    except ValueError:
        return False


def test_what_no_ending_repairs_gives_nothing(spark):
    feed = spark.createDataFrame([(t,) for t in BEYOND_REPAIR], "payload string")
    assert salvage_documents(feed).count() == 0


@pytest.mark.parametrize(
    "text,want",
    [
        ('{"a": 1, "a": "x", "A": null}', [("A", "null"), ("a", "number"), ("a", "string")]),
        (
            ' {"l": [[], {"k": true}, {"k": 1e400}], "o": {"": {}}}\n',
            [("l", "array"), ("l[]", "array"), ("l[]", "object"), ("l[].k", "boolean"), ("l[].k", "number"),
             ("o", "object"), ("o.", "object")],
        ),
        ("{}", []), ("[1]", []), ('{"a": 1} 2', []), ('{"a": NaN}', []), ('{"a": 1', []), ("", []), (None, []),
        ('{"a": ' + "9" * 5000 + "}", [("a", "number")]),
    ],
)
def test_fields_of_a_document(text, want):
    assert field_kinds(text) == want


def test_jobs_over_a_feed(spark, scratch):
    day = dt.datetime(2025, 1, 1)
    texts = [DOCUMENTS[0], DOCUMENTS[1].split("}, {}")[0] + "}, {", '{"id": "7", "new": [1, 2]}', "oops", '{"id": 8, "new": []}']
    rows = [(i, day + dt.timedelta(days=i), t) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, "feed_id long, received_at timestamp_ntz, payload string")
    feed.write.parquet(f"{scratch}/company_feed.parquet")
    assert [tuple(r) for r in company_feed_salvage(spark, scratch).collect()] == [(1, None, 0, 5, "zoë")]
    fields = {(r.path, r.json_type): tuple(r)[2:] for r in company_feed_fields(spark, scratch).collect()}
    assert fields["id", "number"] == (2, day, day + dt.timedelta(days=4))
    assert fields["id", "string"] == (1, day + dt.timedelta(days=2), day + dt.timedelta(days=2))
    assert fields["new", "array"][0] == 2 and fields["new[]", "number"][0] == 1
    assert ("employees[].x[].y", "string") in fields
