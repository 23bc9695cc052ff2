"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact verification.

A document is the set of its distinct five-word shingles.  Its signature has 128 minima in 32 bands of 4;
documents that agree in a band are candidates.  Their signatures are compared a few minima at a time, and a
pair is given up as soon as the posterior chance that its similarity reaches the threshold is below
``MISS``.  Whatever survives is decided on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import in_blocks, whole_groups, worker_store
from tablewright.operators.components import connected_components
from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 32
ROWS = 4
HASHES = BANDS * ROWS
# Minima compared between two looks at the posterior.
STEP = 16
MISS = 1e-7
# Groups of more documents are compared in blocks of about so many.
BLOCK = 1_000
SEED = 8

_WORDS_AT_ONCE = 20_000


def shingle_set(text: str | None, width: int = SHINGLE_WORDS):
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text.

    A-Z is lower-cased; words end at ASCII white space.  A shorter text is one shingle, a text without
    words has none.
    """
    import numpy as np

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    parts = [
        _span_hashes(words[at : at + _WORDS_AT_ONCE + width - 1], width)
        for at in range(0, len(words) - width + 1, _WORDS_AT_ONCE)
    ]
    return np.unique(np.concatenate(parts))


def _span_hashes(words: list[bytes], width: int):
    """Hashes of every ``width`` neighbouring words: a polynomial over random numbers for the bytes, taken
    from running sums, so each costs the same however long its words are."""
    import numpy as np

    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    numbers, powers, inverses = _tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers[data] * powers[: len(data)], dtype=np.uint64)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    spans = (sums[ends[width - 1 :]] - sums[starts]) * inverses[starts]
    spans ^= spans >> np.uint64(32)
    spans *= np.uint64(0xD6E8FEB86659FD93)
    return spans ^ (spans >> np.uint64(32))


def _tables(length: int):
    """Random numbers for the byte values, and powers of an odd base and their inverses modulo 2**64."""
    import numpy as np

    store = worker_store("shingle_tables")
    if len(store.get("powers", ())) < length:
        base = 0x9E3779B97F4A7C15
        size = max(1 << 16, 1 << (length - 1).bit_length())
        for name, factor in (("powers", base), ("inverses", pow(base, -1, 1 << 64))):
            factors = np.full(size, factor, np.uint64)
            factors[0] = 1
            store[name] = np.multiply.accumulate(factors)
        store["numbers"] = np.random.default_rng(SEED).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    return store["numbers"], store["powers"], store["inverses"]


def signature(shingles):
    """The low 16 bits of 128 minima, as 32 64-bit numbers: one for each band."""
    import numpy as np

    store = worker_store("minhash")
    if not store:
        random = np.random.default_rng(SEED + 1)
        store["a"] = random.integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        store["b"] = random.integers(0, 1 << 32, (HASHES, 1), np.uint32)
    a, b = store["a"], store["b"]
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at : at + 2048] * a + b).min(axis=1), out=least)
    return least.astype(np.uint16).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands) for every row; the first three identify a set of shingles."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            sizes, marks, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                mixed = shingles * (shingles | np.uint64(1))
                marks.append((shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed, initial=np.uint64(0))))
                bands.append(signature(shingles))
            a, b = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64).T
            flat = np.concatenate(bands) if bands else np.empty(0, np.int64)
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.ListArray.from_arrays(ends, flat)],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    schema = f"doc_id {doc_type}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def fewest_matches(n: int, threshold: float, miss: float) -> int:
    """Fewest of ``n`` equal minima with which the similarity still reaches ``threshold`` with a chance of
    at least ``miss``, from a uniform prior."""
    chance = 0.0
    for k in range(n + 1):
        # The posterior is Beta(k + 1, n - k + 1); its upper tail is a binomial sum.
        chance += math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k)
        if chance >= miss:
            return k
    return n


def plausible(pairs: DataFrame, signed: DataFrame, threshold: float, miss: float = MISS) -> DataFrame:
    """The pairs (a, b) whose signatures leave a chance that they are similar enough."""
    least = [(n, fewest_matches(n, threshold, miss)) for n in range(STEP, HASHES + 1, STEP)]
    node = pairs.schema["a"].dataType.simpleString()

    def prune(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            left, right = (
                batch.column(k).flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(-1, HASHES) for k in (2, 3)
            )
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, np.int32)
            for n, needed in least:
                now = slice(n - STEP, n)
                matches[alive] += (left[alive, now] == right[alive, now]).sum(axis=1, dtype=np.int32)
                alive = alive[matches[alive] >= needed]
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(alive)) for k in (0, 1)], ["a", "b"])

    a = signed.select(F.col("rep").alias("a"), F.col("bands").alias("bands_a"))
    b = signed.select(F.col("rep").alias("b"), F.col("bands").alias("bands_b"))
    joined = pairs.join(b, "b").join(a, "a").select("a", "b", "bands_a", "bands_b")
    return joined.mapInArrow(prune, f"a {node}, b {node}")


def is_similar(a, b, min_percent: int) -> bool:
    """Whether two sorted sets share at least ``min_percent`` % of what either holds."""
    import numpy as np

    if 100 * min(len(a), len(b)) < min_percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")  # two sorted runs are merged
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= min_percent * (len(both) - common)


def similar(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.  ``texts`` has (rep, text)."""
    node = pairs.schema["a"].dataType.simpleString()

    def verify(batches: Iterator) -> Iterator:
        import pyarrow as pa

        last, known = None, None
        for batch in batches:
            good = []
            for a, text_a, text_b in zip(batch.column(0), batch.column(2), batch.column(3), strict=True):
                if last is None or a != last:  # rows with the same a mostly follow each other
                    last, known = a, shingle_set(text_a.as_py())
                good.append(is_similar(known, shingle_set(text_b.as_py()), min_percent))
            keep = pa.array(good, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(keep) for k in (0, 1)], ["a", "b"])

    a, b = (texts.select(F.col("rep").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(verify, f"a {node}, b {node}")


def near_duplicates(spark: SparkSession, docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when they share at least ``min_percent`` % of the shingles of both.
    ``component_id`` is the smallest doc_id reachable by links, and ``kept`` marks the row that holds it.
    Equal sets are one class from the start, so thousands of copies cost no comparisons.  A text without
    words (or NULL) links with nothing; a row without doc_id takes part in nothing, has no component and
    is kept; repeated rows are all kept or all dropped.

    Documents that agree in a band are first compared with the smallest one only, which joins most of a
    large group of near copies at one comparison each.  Where that leaves documents apart, tasks compare
    what isn't linked yet, so no pair of a band is left out; they return the links that join groups, never
    all pairs.
    """
    signed = materialize(spark, sketches(docs), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
    classes = materialize(spark, classes.agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "sketch-classes")

    band = F.posexplode("bands").alias("band", "value")
    in_bands = classes.select("rep", band)
    shared = in_bands.groupBy("band", "value").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = materialize(spark, in_bands.join(shared.drop("n"), ["band", "value"]), "band-members")

    involved = members.select("rep").distinct()
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(involved, "rep", "left_semi").dropDuplicates(["rep"])
    texts = materialize(spark, texts, "candidate-texts")
    threshold = min_percent / 100

    with_hub = members.where("rep != hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    links = materialize(spark, similar(plausible(with_hub, classes, threshold), texts, min_percent), "links")
    apart = _links_between(members, connected_components(spark, links), classes, texts, min_percent)
    links = links.unionByName(materialize(spark, apart, "links"))
    found = connected_components(spark, links).select(F.col("node").alias("rep"), "component")

    component = F.coalesce("component", "rep")
    classed = classes.select(*same_set, "rep").join(found, "rep", "left").select(*same_set, component.alias("component"))
    own = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", *same_set)
        .join(classed, same_set, "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def _links_between(
    members: DataFrame, found: DataFrame, classes: DataFrame, texts: DataFrame, min_percent: int
) -> DataFrame:
    """Links (a, b) that join components of ``found`` among documents that agree in a band."""
    node = classes.schema["rep"].dataType.simpleString()
    placed = members.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "band", "value", "rep", F.coalesce("component", "rep").alias("component")
    )
    bands = placed.groupBy("band", "value").agg(
        F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    mixed = placed.join(bands.where("least != most").drop("least", "most"), ["band", "value"])
    task = ["band", "value", "low", "high"]
    return (
        in_blocks(mixed, "rep", "n", BLOCK)
        .join(classes.select("rep", "bands"), "rep")
        .join(texts, "rep")
        .select(*task, "part", "rep", "component", "bands", "text")
        .repartition(*task)
        .sortWithinPartitions(*task)
        .mapInArrow(lambda batches: _compare_groups(batches, task, min_percent), f"a {node}, b {node}")
    )


def _compare_groups(batches: Iterator, task: list[str], min_percent: int) -> Iterator:
    import numpy as np
    import pyarrow as pa

    least = [(n, fewest_matches(n, min_percent / 100, MISS)) for n in range(STEP, HASHES + 1, STEP)]
    for rows in whole_groups(batches, task):
        keys = [rows[k].to_numpy() for k in task]
        bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        part, texts = rows["part"].to_numpy(), rows["text"]
        component = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        new = np.any([np.diff(k) != 0 for k in keys], axis=0)
        edges = [0, *(np.flatnonzero(new) + 1), len(rows)]
        found = []
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a > 1:
                across = part[a:b] if keys[2][a] != keys[3][a] else None
                text = texts.slice(a, b - a)
                links = _join_components(bands[a:b], keys[0][a], component[a:b], across, text, least, min_percent)
                found += [(a + i, a + j) for i, j in links]
        rep = rows["rep"].combine_chunks()
        yield pa.RecordBatch.from_arrays([rep.take(pa.array([f[k] for f in found], pa.int64())) for k in (0, 1)], ["a", "b"])


def _join_components(bands, band: int, component, across, texts, least, min_percent: int) -> list[tuple[int, int]]:
    """Positions of linked documents of different components, one link for each two components it joins.

    Pairs that agree in an earlier band are left to that one.  The likeliest pairs come first, so most
    others needn't be verified any more.
    """
    import numpy as np

    minima = bands.view(np.uint16).reshape(-1, HASHES)
    left, right, matches = [], [], []
    for i in range(len(bands) - 1):
        j = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
        if across is not None:
            j = j[across[j] != across[i]]
        equal = np.zeros(len(j), np.int64)
        for n, needed in least:
            if not len(j):
                break
            equal += (minima[j, n - STEP : n] == minima[i, n - STEP : n]).sum(axis=1)
            j, equal = j[equal >= needed], equal[equal >= needed]
        first = ~(bands[j, :band] == bands[i, :band]).any(axis=1)
        left.append(np.full(first.sum(), i))
        right.append(j[first])
        matches.append(equal[first])
    left, right, matches = (np.concatenate(x) for x in (left, right, matches))
    component = component.copy()
    sets: dict[int, object] = {}
    links = []
    for k in np.argsort(-matches, kind="stable"):
        i, j = int(left[k]), int(right[k])
        if component[i] != component[j]:
            for x in (i, j):
                if x not in sets:
                    sets[x] = shingle_set(texts[x].as_py())
            if is_similar(sets[i], sets[j], min_percent):
                links.append((i, j))
                component[component == component[j]] = component[i]
    return links


def distinct_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of every group of near duplicates, the one with the smallest id.
    Of rows with the same doc_id one stays; rows without one all stay."""
    dropped = near_duplicates(spark, docs).where("NOT kept").select("doc_id").distinct()
    known = docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)
