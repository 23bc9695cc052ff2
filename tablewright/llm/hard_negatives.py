"""Hard negatives for anchor vectors: rows of other labels that score nearly as high as a positive.

Scores are exact integers.  Vectors become integers, and matrix products of their remainders modulo a few
small primes, which single precision holds exactly, tell each score by the Chinese remainder theorem.  Every
anchor meets every row, in blocks: a task holds one block of rows and takes the anchors a few at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

# Components count in steps of 1 / SCALE.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of its positive.
LOWEST_PERCENT = 30
HIGHEST_PERCENT = 90
# About so many rows meet so many anchors in one matrix product.
BLOCK_ROWS = 16_384
ANCHORS_AT_ONCE = 256
# So many components are multiplied before remainders are taken again.
COMPONENTS_AT_ONCE = 4_096
# Single precision holds all whole numbers up to this.
_EXACT = 1 << 24
# Scores up to this can be compared by percentages in 64 bits.
MAX_SCORE = float(1 << 56)


def primes_for(bound: float, dimensions: int) -> list[int]:
    """Odd primes whose product is more than twice ``bound``, small enough for exact products of remainders."""
    most = 2 * math.isqrt(_EXACT // max(1, min(dimensions, COMPONENTS_AT_ONCE))) + 1
    found, product = [], 1
    for p in range(min(most, 4096), 2, -1):
        if all(p % d for d in range(2, math.isqrt(p) + 1)):
            found.append(p)
            product *= p
            if product > 2 * bound + 1:
                return found
    raise ValueError("scores are too large for the primes that single precision allows")


def _centred(values, p: int):
    """Remainders modulo ``p`` nearest to zero."""
    return (values + p // 2) % p - p // 2


def exact_scores(left, right, primes: list[int]):
    """Inner products of the integer rows of ``left`` and ``right``, as 64-bit integers."""
    import numpy as np

    scores = np.zeros((len(left), len(right)), np.int64)
    weight = 1  # product of the primes before this one
    for p in primes:
        remainder = np.zeros(scores.shape, np.int64)
        for k in range(0, left.shape[1], COMPONENTS_AT_ONCE):
            a, b = (_centred(m[:, k : k + COMPONENTS_AT_ONCE], p).astype(np.float32) for m in (left, right))
            remainder += (a @ b.T).astype(np.int64)
        # The next digit, nearest to zero as well, so that signs come out right.
        digit = _centred((remainder - scores) % p * pow(weight, -1, p), p)
        scores += digit * weight
        weight *= p
    return scores


def first_rows(scores, allowed, n: int):
    """Positions of the ``n`` highest ``scores`` among the ``allowed`` ones; equal ones in order of position."""
    import numpy as np

    at = np.flatnonzero(allowed)
    if len(at) > n:
        found = scores[at]
        at = at[found >= np.partition(found, len(at) - n)[len(at) - n]]
    return at[np.argsort(-scores[at], kind="stable")][:n]


def _whole_vectors(vectors) -> Iterator:
    """(length, positions, matrix of whole numbers) for the vectors of each length in an Arrow list column."""
    import numpy as np
    import pyarrow as pa

    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        flat = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield int(length), at, np.floor(SCALE * flat).astype(np.int64).reshape(len(at), length)


def _meet(table: DataFrame, anchors: DataFrame, n_blocks: int, primes: list[int], pick: Callable, most: int) -> DataFrame:
    """(anchor, goal, partner, score, rank): the first ``most`` rows of ``table`` for each goal of each anchor.

    ``pick(scores, keys, labels, key, label, goals)`` yields (goal's number, position) for one anchor and the
    rows of one block, its best ones first; what the blocks give is ranked together.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    rows = table.select("block", F.lit(0).alias("role"), "key", "label", "vector", F.lit(None).cast("array<bigint>").alias("goals"))
    met = rows.unionByName(anchors.select(every, F.lit(1).alias("role"), "key", "label", "vector", "goals"))

    def compare(batches: Iterator) -> Iterator:
        """Rows come sorted: those of a block, then the anchors for it."""
        import numpy as np
        import pyarrow as pa

        block, rows_of = None, {}
        for batch in batches:
            blocks, roles = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            edges = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(roles) != 0)) + 1), len(blocks)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                if blocks[a] != block:
                    block, rows_of = blocks[a], {}
                part = batch.slice(a, b - a)
                keys, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in (2, 3))
                if roles[a] == 0:
                    for length, at, values in _whole_vectors(part.column(4)):
                        rows_of.setdefault(length, []).append((keys[at], labels[at], values))
                    continue
                found = []
                for length, at, values in _whole_vectors(part.column(4)):
                    if length not in rows_of:
                        continue
                    rows_of[length] = [tuple(map(np.concatenate, zip(*rows_of[length], strict=True)))]
                    others, other_labels, other_values = rows_of[length][0]
                    for k in range(0, len(at), ANCHORS_AT_ONCE):
                        some = at[k : k + ANCHORS_AT_ONCE]
                        for row, scores in zip(some, exact_scores(values[k : k + len(some)], other_values, primes), strict=True):
                            goals = part.column(5)[int(row)].as_py()
                            for goal, position in pick(scores, others, other_labels, keys[row], labels[row], goals):
                                found.append((keys[row], goal, others[position], scores[position]))
                kinds = [part.column(2).type, pa.int32(), part.column(2).type, pa.int64()]
                columns = [pa.array([f[c] for f in found], kind) for c, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "goal", "partner", "score"])

    kind = table.schema["key"].dataType.simpleString()
    chosen = (
        met.repartition("block")
        .sortWithinPartitions("block", "role", "key")
        .mapInArrow(compare, f"anchor {kind}, goal int, partner {kind}, score bigint")
    )
    best = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "partner")
    return chosen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _positives(scores, keys, labels, key, label, goals) -> Iterator[tuple[int, int]]:
    for position in first_rows(scores, (labels == label) & (keys != key), POSITIVES):
        yield 0, position


def _negatives(scores, keys, labels, key, label, goals) -> Iterator[tuple[int, int]]:
    """``goals`` are the scores of the anchor's positives."""
    others = labels != label
    for goal, score in enumerate(goals):
        lowest, highest = -(-LOWEST_PERCENT * score // 100), HIGHEST_PERCENT * score // 100
        for position in first_rows(scores, others & (scores >= lowest) & (scores <= highest), NEGATIVES):
            yield goal, position


def mine_hard_negatives(
    spark: SparkSession, table: DataFrame, every: int, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    Anchors are the rows whose ``key`` is divisible by ``every``.

    Components are taken in whole steps of 1/256, rounded down, and a score is the inner product of two such
    vectors.  An anchor's positives are the 5 other rows of its label with the highest scores.  For each of
    them, the negatives are the 10 rows of other labels that score highest between 30 % and 90 % of it.  Equal
    scores go by the smaller key, and there are fewer rows where fewer qualify.

    Rows take no part if key, label or vector is NULL, a component is NULL or not finite, or the vector is so
    long that scores could pass 2^56.  Vectors of different lengths don't meet.  Of rows that share a key, the
    one with the smallest label, then vector, counts.  An empty table gives no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    slim = table.where(F.coalesce(finite, F.lit(False)) & F.col(key).isNotNull() & F.col(label).isNotNull())
    row = F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = slim.select(F.col(key).alias("key"), row.alias("row")).groupBy("key").agg(F.min("row").alias("row"))
    # No score is higher than the largest square sum.
    square = F.aggregate("row.vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x * float(SCALE)) + 1, F.lit(2)))
    rows = rows.select("key", "row.*", square.alias("square")).where(F.col("square") <= MAX_SCORE)
    rows = materialize(spark, rows, "anchor-rows")
    n, highest, longest = rows.agg(F.count("*"), F.max("square"), F.max(F.size("vector"))).first()
    primes = primes_for(highest or 0.0, longest or 1)
    n_blocks = max(1, -(-n // BLOCK_ROWS))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("int")).drop("square")
    anchors = rows.where(F.col("key") % every == 0)

    unasked = anchors.withColumn("goals", F.expr("cast(array() AS array<bigint>)"))
    positives = materialize(spark, _meet(rows, unasked, n_blocks, primes, _positives, POSITIVES), "positives")
    ranked = F.sort_array(F.collect_list(F.struct(F.col("rank").alias("at"), F.col("score").alias("score"))))
    goals = positives.groupBy("anchor").agg(F.col("anchor").alias("key"), ranked["score"].alias("goals")).drop("anchor")
    negatives = _meet(rows, anchors.join(goals, "key"), n_blocks, primes, _negatives, NEGATIVES)
    negatives = negatives.select("anchor", "goal", "rank", F.col("partner").alias("negative_id"), F.col("score").alias("negative_score"))
    asked = positives.select(
        "anchor", (F.col("rank") - 1).alias("goal"), F.col("partner").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(asked, ["anchor", "goal"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
