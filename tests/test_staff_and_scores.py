"""Payroll changes, people who came back, texts a few edits apart and scores by rank, on made-up rows."""

import datetime as dt
import random
from itertools import product

import pytest

from tablewright.operators.ranking import score_by_rank
from tablewright.operators.similar import join_similar
from tablewright.plans.directory import department_payroll_bridge, employees_rehired

STAFF = "employee_id long, employee_name string, department string, state string, salary int, age int"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_similar_texts_are_those_of_a_full_comparison(spark, max_edits):
    rnd = random.Random(max_edits)
    sides = [{"".join(rnd.choices("aé😀", k=rnd.randint(0, 9))) for _ in range(120)} for _ in range(2)]
    left = spark.createDataFrame([(1, t) for t in sides[0]] + [(1, None)], "k int, t string")
    right = spark.createDataFrame([(1, t) for t in sides[1]] + [(2, "a"), (1, None)], "k int, t string")
    got = [(r.left_text, r.right_text, r.edits) for r in join_similar(left, right, "t", "k", max_edits).collect()]
    want = [(a, b, edits(a, b)) for a, b in product(*sides) if edits(a, b) <= max_edits]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("n", [0, 1, 4, 5, 333])
def test_scores_follow_the_number_of_lower_values(spark, n):
    rnd = random.Random(n)
    values = [rnd.choice([None, 1, 2, 2, 2, rnd.randint(-50, 50)]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [tuple(r) for r in df.select("v", score_by_rank(df, "v", 5, ranges=7)).collect()]
    order = [float("-inf") if v is None else v for v in values]
    want = [(v, 1 + 5 * sum(o < mine for o in order) // n) for v, mine in zip(values, order, strict=True)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.fixture
def exports(spark, scratch):
    old = [
        (1, "Ana Silva", "D1", "pt", 100, 30), (1, "Ana Silva", "D1", "pt", 100, 30),  # stays, gets a raise
        (2, "Bo Chen", " d1", "cn", 200, 40),  # stays under a tidied code
        (3, " Zoë Whitlock", "D2", "uk", 300, 50),  # leaves and comes back
        (4, "zoe whitlock", "D2", "uk", 5, 50),  # leaves; her name is further off
        (5, "Max Ott", "D9", "de", None, 20),  # moves from nowhere
        (6, None, "D1", "de", 7, 20), (7, "Lee Roy", None, "us", 9, None),
    ]
    new = [
        (1, "Ana Silva", "D1", "pt", 150, 31), (2, "Bo Chen", "D1", "cn", 200, 40), (5, "Max Ott", "D2", "de", 60, 20),
        (10, "zoë whitlok", "D1", "uk", 310, 51), (11, "Zoë Whitlock", "D3", "uk", 1, 52),  # too old
        (12, None, "D3", "de", 2, 20), (13, "lee roy", "D3", "us", 3, None), (14, "Ana Silva", "D3", "pt", 4, 30),
    ]
    spark.createDataFrame(old, STAFF).write.parquet(f"{scratch}/employees.parquet")
    later = [(*r, dt.date(2025, 3, 31)) for r in new]
    spark.createDataFrame(later, STAFF + ", export_date date").write.parquet(f"{scratch}/employees_later.parquet")
    names = [("D1", "One"), ("D1", "One"), ("D2", "Two"), ("D3", "Three"), ("D4", "Nobody's")]
    spark.createDataFrame(names, "dept_id string, dept_name string").write.parquet(f"{scratch}/departments.parquet")
    return scratch


def test_payroll_bridge_explains_every_change(spark, exports):
    rows = {r.department: tuple(r)[1:] for r in department_payroll_bridge(spark, exports).collect()}
    assert rows == {
        "D1": (307, 7, 0, 310, 0, 50, 660),
        "D2": (305, 305, 0, 0, 60, 0, 60),
        "D3": (0, 0, 0, 10, 0, 0, 10),
        None: (9, 9, 0, 0, 0, 0, 0),
    }
    for opening, left, out, joined, into, raises, closing in rows.values():
        assert opening - left - out + joined + into + raises == closing


def test_people_who_came_back_are_matched_to_who_they_were(spark, exports):
    assert [tuple(r) for r in employees_rehired(spark, exports).collect()] == [
        (10, 3, "zoë whitlok", " Zoë Whitlock", 1)
    ]
