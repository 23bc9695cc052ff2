"""Totals at every level and frequent sequences against plain counting, on made-up rows."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tablewright.operators import mining
from tablewright.operators.aggregates import totals_at_every_level

from .conftest import data_dir


def test_totals_add_up_at_every_level(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([1, 2, None]), rnd.choice(["x", " x", None]), rnd.randrange(10**10), rnd.choice([None, *range(3000)])) for _ in range(20_000)]
    rows += [(3, "x", 5, None)]
    df = spark.createDataFrame(rows, "a int, b string, n bigint, who bigint").repartition(5)
    got = {(*r.levels, r.a, r.b): (r.total, r.distinct) for r in totals_at_every_level(df, ["a", "b"], "n", "who").collect()}
    want: dict = {}
    for a, b, n, who in rows:
        for key in [("a", "b", a, b), ("a", a, None), ("b", None, b), (None, None)]:
            total = want.setdefault(key, [0, set()])
            total[0] += n
            total[1] |= {who} - {None}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    for key, (_, people) in want.items():
        assert got[key][1] == pytest.approx(len(people), rel=0.05) and (got[key][1] == 0) == (not people)
    assert totals_at_every_level(df.limit(0), ["a", "b"], "n", "who").count() == 0


def follows(events: list[str], sequence: tuple[str, ...]) -> bool:
    rest = iter(events)
    return all(item in rest for item in sequence)


@pytest.mark.parametrize("many", [10_000, 20])
def test_all_frequent_sequences_are_found(spark, monkeypatch, many):
    monkeypatch.setattr(mining, "MANY_EVENTS", many)
    rnd = random.Random(9)
    keys: dict[int, list[str]] = {k: rnd.choices("abcd", weights=[4, 3, 2, 1], k=rnd.choice([1, 2, 3, 5, 8])) for k in range(60)}
    keys[99] = ["d"] * 30 + rnd.choices("abc", k=400) + ["e"]
    rows = [(k, item, at) for k, events in keys.items() for at, item in enumerate(events)]
    df = spark.createDataFrame(rows, "who bigint, item string, at bigint").repartition(4)
    got = {tuple(r["items"]): r.support for r in mining.frequent_sequences(df, "who", "item", ["at"], F.expr("at div 10"), 9).collect()}
    want = {}
    for n in range(1, 9):
        for sequence in product("abcde", repeat=n) if n < 6 else ():
            support = sum(follows(events, sequence) for events in keys.values())
            if support >= 9:
                want[sequence] = support
    assert got == want and max(map(len, got)) in (3, 4, 5)


def test_no_sequence_when_too_few_keys(spark):
    df = spark.createDataFrame([(1, "a", 1)], "who bigint, item string, at bigint")
    assert mining.frequent_sequences(df, "who", "item", ["at"], F.col("at"), 2).count() == 0
    assert mining.frequent_sequences(df.limit(0), "who", "item", ["at"], F.col("at"), 1).count() == 0


def test_sales_cube_names_its_levels(spark):
    from tablewright.plans.purchases import sales_cube

    rows = sales_cube(spark, data_dir("sf0.001")).collect()
    assert {r.level for r in rows} == {"week_model", "week", "model", "all"}
    totals = {level: sum(r.revenue_cents for r in rows if r.level == level) for level in {r.level for r in rows}}
    assert len(set(totals.values())) == 1
