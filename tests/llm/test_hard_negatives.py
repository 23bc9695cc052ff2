"""Hard negatives against plain integer products over all rows, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablewright.llm import hard_negatives
from tablewright.llm.hard_negatives import exact_scores, mine_hard_negatives, primes_for

SCHEMA = "vec_id bigint, embedding array<float>, label int, goals string, block string"


@pytest.mark.parametrize(("dimensions", "largest"), [(1, 2**27), (3, 10**7), (64, 300), (5000, 2000)])
def test_scores_are_exact(dimensions, largest):
    random = np.random.default_rng(dimensions)
    a, b = (random.integers(-largest, largest + 1, (n, dimensions)) for n in (5, 8))
    bound = float(max((a * a).sum(1).max(), (b * b).sum(1).max()))
    assert (exact_scores(a, b, primes_for(bound, dimensions)) == a @ b.T).all()


def expected(rows) -> set[tuple]:
    one: dict[int, tuple] = {}
    for key, vector, label, *_ in rows:
        if key is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        vector = [float(np.float32(x)) for x in vector]
        one[key] = min(one.get(key, (label, vector)), (label, vector))
    whole = {k: [math.floor(256 * x) for x in v] for k, (_, v) in one.items()}
    found = set()
    for a in (k for k in one if k % 10 == 0):
        scores = {k: sum(x * y for x, y in zip(whole[a], v, strict=True)) for k, v in whole.items() if len(v) == len(whole[a])}
        order = sorted(scores, key=lambda k: (-scores[k], k))
        for p in [k for k in order if one[k][0] == one[a][0] and k != a][:5]:
            hard = [k for k in order if one[k][0] != one[a][0] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            found |= {(a, p, rank, k, scores[p], scores[k]) for rank, k in enumerate(hard[:10], 1)}
    return found


def test_negatives_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 3)
    random = np.random.default_rng(5)
    centres = random.normal(size=(3, 6)) + 1
    rows = []
    for k in range(300):
        label = k % 3
        vector = (centres[label if k % 4 else (k + 1) % 3] + random.normal(size=6) / 2).round(1 if k % 2 else 3).tolist()
        rows.append((k, vector, label, "x", "x"))
    rows += [
        (400, None, 1, "x", "x"), (410, [1.0] * 6, None, "x", "x"), (420, [1.0, None] * 3, 1, "x", "x"),
        (430, [math.nan] * 6, 1, "x", "x"), (440, [math.inf] * 6, 1, "x", "x"), (None, [1.0] * 6, 1, "x", "x"),
        (450, [0.0] * 6, 1, "x", "x"), (460, [1.0, 2.0], 1, "x", "x"), (461, [1.0, 1.0], 1, "x", "x"),
        (462, [1.0, 0.5], 2, "x", "x"), rows[10], (20, [9.0] * 6, 2, "x", "x"),
    ]
    got = [tuple(r) for r in mine_hard_negatives(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), 10).collect()]
    assert len(got) == len(set(got)) > 1000
    assert set(got) == expected(rows)


def test_vectors_too_long_for_exact_scores_take_no_part(spark):
    rows = [(0, [1.0], 0, "", ""), (1, [1.0], 0, "", ""), (2, [0.5], 1, "", ""), (3, [1e30], 0, "", "")]
    got = mine_hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), 10).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]


def test_an_empty_table_has_no_negatives(spark):
    assert mine_hard_negatives(spark, spark.createDataFrame([], SCHEMA), 10).count() == 0
