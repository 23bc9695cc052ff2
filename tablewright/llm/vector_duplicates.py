"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations.

Three rounds of random signs and a Hadamard transform act as a random rotation.  A hash is the axis, with
its sign, that the rotated vector lies closest to; several hashes together name a bucket.  In each of a few
tables, a vector goes to its own bucket and to the next likely ones, and pairs that meet anywhere are
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import in_blocks, whole_groups
from tablewright.operators.components import connected_components
from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

MIN_COSINE = 0.9
# Share of the links at exactly MIN_COSINE that hashing must find; closer pairs are found more surely.
RECALL = 0.97
# Buckets of each table that a vector goes to.
PROBES = 4
# So many hashes name a bucket that chance puts fewer vectors than this in one.
CHANCE_SIZE = 0.5
# Larger buckets are compared in blocks of about this many vectors.
BLOCK = 1_000
# A bucket's number has room for the table's, too.
MAX_CODE_BITS = 48
SEED = 9


def rotate(vectors, seed: int):
    """Pseudo-random rotation of each row: signs and a Hadamard transform, three times.  Rows are padded with
    zeros to a power of two."""
    import numpy as np

    n, size = len(vectors), 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((n, size))
    out[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    for _ in range(3):
        out *= random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = out.reshape(n, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            half *= 2
        out /= math.sqrt(size)
    return out


def buckets(vectors, n_hashes: int, table: int, probes: int = PROBES):
    """The ``probes`` likeliest buckets of each row in one table, the likeliest first.

    Besides the closest axis of every hash, the second and third closest of one hash are tried, in the order
    of how little closer the first is.
    """
    import numpy as np

    n = len(vectors)
    own = np.zeros(n, np.int64)
    changes, losses = [], []
    for h in range(n_hashes):
        turned = rotate(vectors, SEED + table * 1000 + h)
        size = turned.shape[1]
        far = np.abs(turned)
        top = np.argsort(-far, axis=1, kind="stable")[:, : min(3, size)]
        height = np.take_along_axis(far, top, 1)
        code = (top + size * (np.take_along_axis(turned, top, 1) < 0)).astype(np.int64)
        weight = (2 * size) ** h
        own += code[:, 0] * weight
        for k in range(1, top.shape[1]):
            changes.append((code[:, k] - code[:, 0]) * weight)
            losses.append(height[:, 0] - height[:, k])
    if not changes:
        return own[:, None]
    order = np.argsort(np.stack(losses, 1), axis=1, kind="stable")[:, : probes - 1]
    return np.concatenate([own[:, None], own[:, None] + np.take_along_axis(np.stack(changes, 1), order, 1)], axis=1)


def plan(n_vectors: int, dimensions: int) -> tuple[int, int]:
    """(hashes in a table, tables) for a collection: buckets keep their size as it grows, and the number of
    tables follows from how often pairs at the threshold meet in one, measured on 4,000 random pairs."""
    import numpy as np

    axes = 2 << max(0, dimensions - 1).bit_length()
    n_hashes = math.ceil(math.log(max(n_vectors, 2) * PROBES / CHANCE_SIZE) / math.log(axes))
    n_hashes = max(1, min(n_hashes, int(MAX_CODE_BITS / math.log2(axes))))
    if dimensions < 2:
        return n_hashes, 1
    random = np.random.default_rng(SEED)
    a, b = random.normal(size=(2, 4000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b *= math.sqrt(1 - MIN_COSINE**2) / np.linalg.norm(b, axis=1, keepdims=True)
    left, right = buckets(a, n_hashes, 0), buckets(MIN_COSINE * a + b, n_hashes, 0)
    met = (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean()
    return n_hashes, max(1, math.ceil(math.log(1 - RECALL) / math.log(max(1 - met, 1e-9))))


def compare(vectors, weights, codes, blocks, across: bool, bucket: int):
    """Links among unit vectors that share ``bucket``: (number of links of each, position of its root).

    A pair that shares several buckets counts in the smallest only.  With ``across``, only pairs of
    different ``blocks`` are looked at.  ``weights`` is the number of vectors that each stands for, and
    ``codes`` (vector, table, probe) are the buckets of each.  Vectors that links join, directly or not,
    get the same root.
    """
    import numpy as np

    close = vectors @ vectors.T >= MIN_COSINE
    np.fill_diagonal(close, False)
    if across:
        close &= blocks[:, None] != blocks[None, :]
    left, right = np.nonzero(np.triu(close))
    links = np.zeros(len(vectors), np.int64)
    for at in range(0, len(left), 1 << 15):
        i, j = left[at : at + (1 << 15)], right[at : at + (1 << 15)]
        # Codes are ordered by table and only those of one table can be equal.
        a, b = codes[i], codes[j]
        earlier = ((a[:, :, :, None] == b[:, :, None, :]) & (a < bucket)[:, :, :, None]).any(axis=(1, 2, 3))
        i, j = i[~earlier], j[~earlier]
        links += np.bincount(i, weights[j], len(links)).astype(np.int64)
        links += np.bincount(j, weights[i], len(links)).astype(np.int64)
    root = np.arange(len(vectors))
    seen = np.zeros(len(vectors), bool)
    for k in range(len(vectors)):
        if not seen[k]:
            reached = np.zeros(len(vectors), bool)
            edge = np.array([k])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(close[edge].any(axis=0) & ~reached)
            root[reached] = k
            seen |= reached
    return links, root


def near_duplicate_vectors(spark: SparkSession, table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``table``.

    Two vectors are linked when their cosine, in double precision, is at least 0.9.  ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest key reachable by links, and
    ``kept`` marks the row that holds it.  Hashing finds at least the share ``RECALL`` of the links, and
    none below the threshold is reported.  A vector that is NULL, empty or zero, or holds a NULL or
    non-finite component, links with nothing, and so does one without a key.  Vectors of different length
    aren't compared.  Rows that share key and vector are one vector.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    nonzero = F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(finite & nonzero & F.col(key).isNotNull(), F.lit(False))
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"), usable.alias("usable")).withColumns(
        {"mark_a": F.xxhash64("vector"), "mark_b": F.xxhash64(F.lit(SEED), "vector")}
    )
    # Equal vectors are compared once, by the smallest key.
    classes = rows.where("usable").groupBy("mark_a", "mark_b").agg(
        F.min("key").alias("rep"), F.count_distinct("key").alias("weight"), F.first("vector").alias("vector")
    )
    classes = materialize(spark, classes.withColumn("length", F.size("vector")), "vector-classes")
    n, length = classes.agg(F.count("*"), F.mode("length")).first()
    n_hashes, n_tables = plan(n, length or 1)
    node = classes.schema["rep"].dataType.simpleString()

    hashed = classes.select("rep", "weight", "length", "vector").mapInArrow(
        lambda batches: _hash(batches, n_hashes, n_tables),
        f"rep {node}, weight bigint, length int, vector array<double>, codes array<bigint>",
    )
    hashed = materialize(spark, hashed, "vector-codes")
    entries = hashed.select("rep", "length", F.explode(F.array_distinct("codes")).alias("bucket"))
    shared = entries.groupBy("length", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = in_blocks(entries.join(shared, ["length", "bucket"]), "rep", "n", BLOCK)
    task = ["length", "bucket", "low", "high"]
    compared = (
        members.join(hashed.drop("length"), "rep")
        .select(*task, "part", "rep", "weight", "vector", "codes")
        .repartition(*task)
        .sortWithinPartitions(*task)
        .mapInArrow(lambda batches: _compare_groups(batches, n_tables), f"rep {node}, links bigint, root {node}")
    )
    compared = materialize(spark, compared, "vector-links")
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    found = connected_components(spark, compared.select(F.col("rep").alias("a"), F.col("root").alias("b")))

    judged = (
        classes.join(links, "rep", "left")
        .join(found.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            "mark_a",
            "mark_b",
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )
    component = F.when(F.col("usable"), F.col("component")).otherwise(F.col("key"))
    result = rows.drop("vector").join(judged, ["mark_a", "mark_b"], "left")
    return result.select(
        F.col("key").alias(key),
        F.when(F.col("usable"), F.col("links")).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"),
    )


def _hash(batches: Iterator, n_hashes: int, n_tables: int) -> Iterator:
    """Scale vectors to length 1 and add their buckets in every table."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        lengths = batch.column(2).to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = part.column(3).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay in range
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            tables = [buckets(vectors, n_hashes, t) + (t << MAX_CODE_BITS) for t in range(n_tables)]
            codes = np.concatenate(tables, axis=1)
            columns = [*part.columns[:3], _lists(vectors), _lists(codes)]
            yield pa.RecordBatch.from_arrays(columns, ["rep", "weight", "length", "vector", "codes"])


def _lists(matrix):
    import numpy as np
    import pyarrow as pa

    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _compare_groups(batches: Iterator, n_tables: int) -> Iterator:
    """Compare the vectors of each bucket, or of two of its blocks.  Rows come sorted by these."""
    import numpy as np
    import pyarrow as pa

    def results(rows: pa.Table) -> pa.RecordBatch:
        """Links in ``rows``, whole groups of vectors of one length."""
        length = rows["length"][0].as_py()
        buckets_, low, high, block, weights = (
            rows[c].to_numpy() for c in ("bucket", "low", "high", "part", "weight")
        )
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(rows), n_tables, -1)
        new = (np.diff(buckets_) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        edges = [0, *(np.flatnonzero(new) + 1), len(rows)]
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a > 1:
                s = slice(a, b)
                links[s], found = compare(vectors[s], weights[s], codes[s], block[s], low[a] != high[a], buckets_[a])
                root[s] = found + a
        told = np.flatnonzero((links > 0) | (root != np.arange(len(rows))))
        rep = rows["rep"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [rep.take(pa.array(told)), pa.array(links[told]), rep.take(pa.array(root[told]))], ["rep", "links", "root"]
        )

    for rows in whole_groups(batches, ["length", "bucket", "low", "high"]):
        lengths = rows["length"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(lengths)) + 1), len(rows)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield results(rows.slice(a, b - a).combine_chunks())
