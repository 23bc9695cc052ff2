"""Periodic runs against a search of all periods, on made-up words."""

from __future__ import annotations

import random

import pytest

from tablewright.llm import periodic_runs
from tablewright.llm.periodic_runs import collapse_runs, strongest_run


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying every period at every place."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            if len(run) >= max(24, 3 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, len(run), q))
            i += 1
    return sorted(found)


def made_up_texts() -> list[list[str]]:
    rnd = random.Random(11)
    texts = [["a"] * 23, ["a"] * 24, ["a", "b", "c"] * 8, ["a"] * 40 + ["b"] * 40, ["a", "b"] * 300]
    for _ in range(150):
        words: list[str] = []
        n, kinds = rnd.choice([30, 80, 300, 700]), rnd.choice([1, 2, 3, 50])
        while len(words) < n:
            part = [str(rnd.randrange(kinds)) for _ in range(rnd.randint(1, n // 3))]
            words += (part * 8)[: rnd.randint(1, 5 * len(part))]
        texts.append(words[:n])
    return texts


@pytest.fixture(scope="module")
def found(spark):
    texts = made_up_texts()
    rows = [(k, " \n".join(words), "x") for k, words in enumerate(texts)]
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, " \t\n ", "x"), (None, "a " * 30, "x"), (2, " ".join(texts[2]), "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, runs string").repartition(4)
    return texts, collapse_runs(spark, docs).withColumn("best", strongest_run()).collect()


def test_all_runs_are_found_and_no_others(found):
    texts, rows = found
    got = {r.doc_id: [tuple(run) for run in r.runs] for r in rows}
    assert sum(map(len, got.values())) > 100
    for k, words in enumerate(texts):
        assert got[k] == runs_of(words), words


def test_runs_keep_their_first_period(found):
    texts, rows = found
    got = {r.doc_id: r.text for r in rows}
    for k, words in enumerate(texts):
        gone = {i for start, length, q in runs_of(words) for i in range(start + q, start + length)}
        assert got[k] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_the_strongest_run_repeats_most_often_and_comes_first(found):
    texts, rows = found
    for r in rows:
        if r.doc_id is not None and r.doc_id < len(texts):
            best = max(r.runs, key=lambda run: (run.length / run.period, -run.start, -run.period), default=None)
            assert r.best == best


def test_odd_rows(spark, found):
    texts, rows = found
    assert len(rows) == len(texts) + 5
    for k in (1000, 1001, 1002):
        assert [(r.runs, r.text, r.best) for r in rows if r.doc_id == k] == [([], "", None)]
    assert [r.text for r in rows if r.doc_id is None] == ["a"]
    assert len([r for r in rows if r.doc_id == 2 and r.text == "a b c"]) == 2
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert collapse_runs(spark, empty).count() == 0


def test_a_long_document_is_solved_in_many_tiles():
    rnd = random.Random(3)
    passage = [str(rnd.random()) for _ in range(700)]
    words = [str(rnd.random()) for _ in range(5000)] + passage * 4 + ["end"]
    codes = periodic_runs.word_codes([w.encode() for w in words])
    places = list(periodic_runs.tile_places(codes))
    assert {scale for scale, _ in places} == {512, 1024}  # twice the period fits, too, but isn't the smallest
    for scale, place in places:
        start = max(0, place - scale)
        parts = periodic_runs.fragments(codes[start : place + 4 * scale].tolist(), place - start, scale)
        assert all(5000 <= start + a and start + b <= 7100 and q == 700 for q, a, b in parts)
