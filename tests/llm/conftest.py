"""Small made-up documents with the odd rows that every corpus operator has to take."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, source string, lang string, n_chars bigint, n_lines string, node string"


def made_up_rows() -> list[tuple]:
    """Random words, copies, near copies, shared lines, NULLs, empty and long texts, and a repeated row.
    The last two columns carry names that operators use themselves."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abdeiklmnorstuß", k=rnd.randint(1, 9))) for _ in range(900)]
    base = [rnd.choice(words) for _ in range(120)]
    shared = "This line is in quite a few of the documents."
    texts: list[str | None] = []
    for k in range(120):
        text = [rnd.choice(words) for _ in range(rnd.choice([0, 1, 3, 4, 5, 60, 200]))]
        if k % 4 == 1:  # near copies that differ more and more
            text = [rnd.choice(words) if rnd.random() < k / 3000 else w for w in base]
        lines = [" ".join(text[a : a + 12]) for a in range(0, len(text), 12)]
        if k % 5 == 0:
            lines.insert(len(lines) // 2, shared.upper() if k % 10 else f"  {shared}\t")
        texts.append("\n".join(lines))
    texts += [None, "", " \n\t ", texts[1], texts[1].upper(), "word " * 300, "x" * 30_000, " ".join(words * 30), "a\x1cb  c\r\nd"]
    sources = ["web", "books", "é", None, "news"]
    rows = [(k * 7 % 1009, t, sources[k % 5 if k % 3 else 0], "en", len(t or ""), "n", "x") for k, t in enumerate(texts)]
    return [*rows, rows[5]]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def components(nodes, links):
    """Smallest node reachable from each, by plain union-find."""
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}
