"""Near duplicates, repeated lines and near-duplicate vectors against brute force."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from tablewright.llm import near_duplicates as pruning
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.near_duplicates import distinct_documents, near_duplicates
from tablewright.llm.vector_duplicates import near_duplicate_vectors
from tablewright.operators.components import connected_components

from .conftest import components

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(UPPER))
    width = min(5, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def test_groups_equal_brute_force(spark, docs, no_docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    similar = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = components(sets, similar)
    assert len(set(group.values())) < len(sets) - 20
    got = [tuple(r) for r in near_duplicates(spark, docs).collect()]
    assert Counter(got) == Counter((r[0], len(sets[r[0]]), group[r[0]], group[r[0]] == r[0]) for r in rows)
    left = distinct_documents(spark, docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group.values()))
    assert near_duplicates(spark, no_docs).count() == 0


def test_documents_without_id_stay(spark):
    rows = [(None, "the same few words here again"), (None, "the same few words here again"), (3, "the same few words here again")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r.component_id, r.kept) for r in near_duplicates(spark, df).collect()} == {(None, True), (3, True)}
    assert distinct_documents(spark, df).count() == 3


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(200, 260)]
    links = [*chain, *star, (260, 200), (5, 5), (None, 9), (300, 301), (301, 300)]
    random.Random(3).shuffle(links)
    found = connected_components(spark, spark.createDataFrame(links, "a bigint, b bigint"))
    want = components({n for e in links for n in e if n not in (None, 5, 9)}, [e for e in links if None not in e and e[0] != e[1]])
    assert {tuple(r) for r in found.collect()} == set(want.items())


def expected_lines(rows):
    def key(line):
        return line.strip(" \t\n\r\x0b\x0c").translate(UPPER)

    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders[key(line)].add(r[0])
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r[0]]
        yield r[0], len(lines), len(lines) - len(kept), "\n".join(kept)


def test_lines_equal_brute_force(spark, docs, no_docs, rows):
    for n in ("1", "8", "64"):  # with few partitions a line lies in one, with many it is cut
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = drop_repeated_lines(spark, docs.withColumnRenamed("n_lines", "other")).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got) == Counter(expected_lines(rows))
        assert all(r.n_chars == len(r.text) for r in got if r.text is not None)
    assert drop_repeated_lines(spark, no_docs).count() == 0


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(1200, 24))
    vectors[300:900] = vectors[300] + random_.normal(size=(600, 24)) * 0.2  # a large group
    vectors[900:1000] = vectors[900:1000] * 1e-3 + vectors[:100]
    vectors[1000:1010] = vectors[5] * 3
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [0.0] * 24, [math.nan] * 24, [math.inf, *[1.0] * 23], [None, *[1.0] * 23], [1.0] * 12, [1e30] * 12]
    rows += [(2000 + k, v) for k, v in enumerate(odd)]
    df = spark.createDataFrame([*rows, rows[3]], "vec_id bigint, embedding array<float>").repartition(4)
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1)).tolist() + [[2006, 2007]]
    group = components([r[0] for r in rows], close)
    n_links = Counter(x for pair in close for x in pair)
    got = {r.vec_id: r for r in near_duplicate_vectors(spark, df).collect()}
    assert len(got) == len(rows)
    assert all(got[k].n_links <= n_links[k] for k in got)  # nothing below the threshold
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(n_links.values())
    assert sum(got[k].component_id == group[k] for k in got) >= 0.98 * len(got)
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert near_duplicate_vectors(spark, df.limit(0)).count() == 0


def test_pruning_loses_fewer_pairs_than_the_bands():
    share = pruning.MIN_PERCENT / 100
    step, hashes = pruning.STEP, pruning.HASHES
    alive = {0: 1.0}  # chance of so many equal minima in a pair at the threshold that is still compared
    for n in range(step, hashes + 1, step):
        after: dict[int, float] = {}
        for k, chance in alive.items():
            for new in range(step + 1):
                after[k + new] = after.get(k + new, 0.0) + chance * math.comb(step, new) * share**new * (1 - share) ** (step - new)
        least = pruning.fewest_matches(n, share, pruning.MISS)
        alive = {k: chance for k, chance in after.items() if k >= least}
    missed_by_bands = (1 - share**pruning.ROWS) ** pruning.BANDS
    assert 1 - sum(alive.values()) < missed_by_bands
