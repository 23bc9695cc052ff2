"""Rules, name splitting and the learned verdicts of the address filter, on made-up addresses."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from pyspark.sql import functions as F

from tablewright.llm.url_filter import judge_urls, longest_rule, split_name, split_url, word_counts

RULES = [("allow", "org/"), ("block", "bad.org/"), ("allow", "bad.org/fine/"), ("block", "com/x")]


def test_hosts_paths_and_longest_rules(spark):
    cases = {
        "http://A.Bad.ORG/Fine/?q=/fine/": ("a.bad.org", "/Fine/", "bad.org/"),
        "http://bad.org/fine/1#x": ("bad.org", "/fine/1", "bad.org/fine/"),
        "https://notbad.org/": ("notbad.org", "/", "org/"),
        "https://notbad.org": ("notbad.org", "", None),
        "https://É.com/x://y/z": ("É.com", "/x://y/z", "com/x"),
        "//bad.org/": ("", "", None),
        "mailto:x": ("", "", None),
        "x://?a/b": ("", "", None),
        None: ("", "", None),
    }
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = split_url(F.col("url"))
    rows = urls.select("url", host.alias("host"), path.alias("path"))
    rule, _ = longest_rule(RULES, F.col("host"), F.col("path"))
    assert {r[0]: tuple(r[1:]) for r in rows.select("*", rule).collect()} == cases


def test_names_split_into_their_likeliest_words():
    rnd = random.Random(2)
    counts = {"".join(rnd.choices("abc", k=rnd.randint(1, 4))): rnd.randint(1, 500) for _ in range(40)}
    total = sum(counts.values())

    def cost(word: str) -> float:
        n = counts.get(word)
        return math.log(total / n) if n else math.log(total + 1) + (len(word) - 1) * math.log(10)

    for _ in range(60):
        name = "".join(rnd.choices("abcd", k=rnd.randint(1, 9)))
        splits = []
        for n_cuts in range(len(name)):
            for cuts in combinations(range(1, len(name)), n_cuts):
                edges = [0, *cuts, len(name)]
                splits.append([name[a:b] for a, b in zip(edges, edges[1:], strict=False)])
        words = split_name(name, counts, total)
        assert "".join(words) == name
        assert sum(map(cost, words)) == pytest.approx(min(sum(map(cost, s)) for s in splits))


def made_up_pages() -> list[tuple]:
    """Sites whose names run two words together, cheap ones or plain ones; the text uses all words."""
    rnd = random.Random(8)
    plain = "garden music history science library kitchen weather travel museum school".split()
    cheap = "cheap pills loans discount winner bonus replica crypto profit instant".split()
    text = "<p class='unseen'>" + " ".join(plain + cheap)
    pages: list[tuple] = []
    for k in range(600):
        words = rnd.sample(cheap if k % 3 == 0 else plain, 2)
        domain = rnd.choice(["test", "ruled"]) if k % 3 else rnd.choice(["test", "spam"])
        pages.append((k, f"http://{''.join(words)}.{domain}/a/{k}", text, "x"))
    return pages


def test_verdicts_learned_from_ruled_addresses_hold_for_new_names(spark):
    pages = made_up_pages()
    rows = [*pages, (900, None, None, "x"), (901, "", "", "x"), (902, "http://adserver.test/", "", "x"), pages[4], (None, pages[4][1], "", "x")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string").repartition(3)
    got = judge_urls(spark, table, [("block", "spam/"), ("allow", "ruled/")]).collect()
    assert len(got) == len(rows)
    verdicts = {r.page_id: r for r in got}
    assert sum(r.rule is None for r in got) > 250
    for k in range(600):
        assert verdicts[k].verdict == ("allow" if k % 3 else "block"), verdicts[k]
    assert verdicts[902].verdict == "block"
    assert verdicts[900][1:] == verdicts[901][1:] and verdicts[900].verdict == "allow"
    assert len({tuple(r) for r in got if r.page_id == 4}) == 1


def test_words_are_counted_outside_tags(spark):
    texts = spark.createDataFrame([("<b>One</b> two, one",), (None,), ("a" * 30,)], "t string")
    assert {tuple(r) for r in word_counts(texts, "t").collect()} == {("one", 2), ("two", 1)}


def test_no_pages_no_verdicts(spark):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert judge_urls(spark, empty, RULES).count() == 0
