"""Basket operators on made-up fruit boxes, including repeats, NULLs and fruit outside the catalog."""

import pytest

from tablewright.operators import baskets

# What each customer took, by letter: a pple, b anana, c herry, d ate; "-" is NULL, "A" and " a" are other names.
BOXES = {21: "aa", 22: "ab", 23: "bcda", 24: "abc", 25: "--", 26: "a-", 27: "dcbaz", 28: "A", 29: "b", None: "a"}
CATALOG = "abcdb-"


def item(letter):
    return None if letter == "-" else letter


@pytest.fixture
def boxes(spark):
    rows = [(k, item(x)) for k, box in BOXES.items() for x in box] + [(30, " a")]
    return spark.createDataFrame(rows, "customer bigint, fruit string")


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([(item(x),) for x in CATALOG], "fruit string")


def keys(df):
    return sorted(r.customer for r in df.collect())


def test_bought_only(boxes):
    assert keys(baskets.bought_only(boxes, "customer", "fruit", "a")) == [21, 26]


def test_bought_all_of(boxes):
    assert keys(baskets.bought_all_of(boxes, "customer", "fruit", ["a", "b"])) == [22, 23, 24, 27]


def test_bought_entire_catalog(boxes, catalog, spark):
    # More than the catalog is fine, one item less is not; the catalog's repeat and NULL don't count.
    assert keys(baskets.bought_entire_catalog(boxes, catalog, "customer", "fruit")) == [23, 27]
    more = boxes.union(spark.createDataFrame([(23, "zz"), (24, "zz")], boxes.schema))
    assert keys(baskets.bought_entire_catalog(more, catalog, "customer", "fruit")) == [23, 27]
    assert baskets.bought_entire_catalog(boxes, catalog.limit(0), "customer", "fruit").count() == 0


def test_item_sets_counts_and_probes(boxes):
    sets = baskets.item_sets(boxes, "customer", "fruit")
    got = {r.customer: r.items for r in sets.collect()}
    assert got == {k: sorted(set(b) - {"-"}) for k, b in BOXES.items() if k} | {30: [" a"]}
    counts = {r.customer: r.distinct_items for r in baskets.distinct_item_counts(boxes, "customer", "fruit").collect()}
    assert counts == {k: len(v) for k, v in got.items()}
    probes = {r.customer: (r.first_item, r.has_item, r.set_size) for r in baskets.item_set_probes(sets, "items", "a").collect()}
    assert probes[25] == (None, False, 0) and probes[28] == ("A", False, 1) and probes[27] == ("a", True, 5)
