"""Basket mining against brute-force enumeration and held-out purchases."""

import itertools
import math
import random

import pytest

from tablewright.operators import mining

ITEMS = ["a", "b", "c", "d", "e", "f", "zoë", "Ω"]


def _sets(n=80, seed=5):
    rng = random.Random(seed)
    out = []
    for k in range(n):
        size = rng.choice([0, 1, 2, 3, 4, 5])
        out.append((k, sorted(set(rng.choices(ITEMS, weights=[8, 6, 5, 4, 3, 2, 2, 1], k=size)))))
    return out


@pytest.fixture
def sets(spark):
    return spark.createDataFrame(_sets(), "k bigint, items array<string>")


def _support(rows, itemset):
    return sum(1 for _, s in rows if set(itemset) <= set(s))


def test_pair_counts_match_brute_force(sets):
    got = {(r.item_a, r.item_b): r.sets for r in mining.pair_counts(sets, "items").collect()}
    want = {}
    for _, s in _sets():
        for a, b in itertools.combinations(sorted(s), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_min_support_count():
    assert mining.min_support_count(1500, 0.05) == 75
    assert mining.min_support_count(1501, 0.05) == 76
    assert mining.min_support_count(0, 0.05) == 0


def test_frequent_itemsets_match_brute_force(sets):
    rows = _sets()
    need = mining.min_support_count(len(rows), 0.1)
    got = {tuple(r["items"]): (r.set_size, r.support) for r in mining.frequent_itemsets(sets, "items", need, len(rows)).collect()}
    want = {}
    for size in range(1, len(ITEMS) + 1):
        for combo in itertools.combinations(sorted(ITEMS), size):
            sup = _support(rows, combo)
            if sup >= need:
                want[combo] = (size, sup)
    assert got == want


def test_association_rules_match_brute_force(sets):
    rows = _sets()
    n = len(rows)
    need = mining.min_support_count(n, 0.1)
    freq = mining.frequent_itemsets(sets, "items", need, n)
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in mining.association_rules(freq, n, 0.3).collect()}
    want = {}
    for f in {tuple(r["items"]) for r in freq.collect()}:
        if len(f) < 2:
            continue
        for y in f:
            a = tuple(x for x in f if x != y)
            conf = _support(rows, f) / _support(rows, a)
            if conf >= 0.3:
                want[(a, y)] = (_support(rows, f), conf, conf / (_support(rows, (y,)) / n))
    assert got.keys() == want.keys()
    for key, (sup, conf, lift) in want.items():
        assert got[key][0] == sup
        assert math.isclose(got[key][1], conf) and math.isclose(got[key][2], lift)


def test_recommendations_skip_seen_items_and_beat_random_on_held_out(spark):
    rng = random.Random(1)
    groups = [[f"g{k}" for k in range(8)], [f"h{k}" for k in range(8)]]
    train, held_out = {}, {}
    for user in range(120):
        liked = rng.sample(groups[user % 2], 5)
        held_out[user], train[user] = liked[-1], sorted(liked[:-1])
    rows = [*train.items(), (500, [])]
    results = []
    for partitions in (1, 7):
        df = spark.createDataFrame(rows, "customer bigint, models array<string>").repartition(partitions)
        results.append({(r.user, r.rank): r.other for r in mining.recommend_unseen(df, "customer", "models", 5).collect()})
    assert results[0] == results[1]  # however the input is partitioned
    assert not any(item in train.get(user, []) for (user, _), item in results[0].items())
    assert all((user, rank) in results[0] for user in [*train, 500] for rank in range(1, 5))
    counts = {m: sum(m in s for s in train.values()) for m in groups[0] + groups[1]}
    assert results[0][500, 1] == min(counts, key=lambda m: (-counts[m], m))  # without models: the most popular
    everything = sorted(groups[0] + groups[1])
    rows = [(1, everything[:13]), (2, everything), (3, ["alone"]), (4, ["alone"])]
    df = spark.createDataFrame(rows, "customer bigint, models array<string>")
    few: dict = {}
    for r in mining.recommend_unseen(df, "customer", "models", 5).collect():
        few.setdefault(r.user, {})[r.rank] = r.other
    assert sorted(few[1].values()) == ["alone", *everything[13:]] and sorted(few[1]) == [1, 2, 3, 4]
    assert few[2] == {1: "alone"}
    assert few[3] == few[4] == dict(enumerate(everything[:5], 1))  # never bought with others, so the most popular ones
    hits = sum(item == held_out.get(user) for (user, _), item in results[0].items())
    assert hits / len(held_out) > 1.5 * 5 / 12
    assert mining.recommend_unseen(df.limit(0), "customer", "models", 5).count() == 0


def test_recommendations_are_the_same_in_small_groups_and_parts(spark, monkeypatch):
    for name, size in [("GROUP_USERS", 20), ("PART_SHARES", 30), ("PART_ITEMS", 4), ("SCORES_AT_ONCE", 40)]:
        monkeypatch.setattr(mining, name, size)
    rows = [*_sets(), (900, ["alone", None]), (901, [])]
    sets = spark.createDataFrame(rows, "k bigint, items array<string>")
    got: dict = {}
    for r in mining.recommend_unseen(sets, "k", "items", 3).collect():
        got[r.user, r.rank] = r.other, r.score
    want = {}
    holders = {i: _support(rows, [i]) for i in [*ITEMS, "alone"]}
    for user, held in rows:
        own = [i for i in held if i]
        score = {o: sum(_support(rows, [i, o]) / holders[i] for i in own) for o in holders if o not in own}
        best = sorted(score, key=lambda o: (-round(score[o], 9), 0 if score[o] else -holders[o], o))[:3]
        want |= {(user, n): (o, score[o] if own else holders[o] / len(rows)) for n, o in enumerate(best, 1)}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[key][1], want[key][1]) for key in want)
    ties = [key for key in want if got[key][0] != want[key][0]]
    assert not ties, [(got[key], want[key]) for key in ties]


def test_only_the_best_candidates_are_shuffled(sets):
    plan = mining.recommend_unseen(sets, "k", "items", 3)._jdf.queryExecution().executedPlan().toString()
    assert "CoGroups" in plan and "Window" not in plan and "Aggregate" not in plan
