"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import join_by_common_keys
from tablewright.sinks.files import discard, materialize


def connected_components(spark: SparkSession, links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Depth halves each time, so long chains end in few passes.
    Both steps are a partial ``min`` and a join in which nodes with very many links don't go through the
    shuffle, so such a node is never gathered in one place.  Links that are NULL or join a node to itself are
    ignored.
    """
    ends = links.where(F.col(a) != F.col(b))
    stars = ends.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct()
    stars = materialize(spark, stars, "components")
    before = None
    while (now := _fingerprint(stars)) != before:
        before, last = now, stars
        both = stars.unionByName(stars.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        smallest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("root"), F.count("*").alias("n"))
        larger = join_by_common_keys(both.where("parent > node"), smallest, "node", "n", now[0])
        stars = materialize(spark, larger.select(F.col("parent").alias("node"), F.col("root").alias("parent")).distinct(), "components")
        smallest = stars.groupBy("node").agg(F.min("parent").alias("root"), F.count("*").alias("n"))
        handed = join_by_common_keys(stars, smallest, "node", "n", now[0]).where("parent != root")
        halfway, stars = stars, smallest.select("node", F.col("root").alias("parent")).unionByName(
            handed.select(F.col("parent").alias("node"), F.col("root").alias("parent"))
        )
        stars = materialize(spark, stars.distinct(), "components")
        discard(spark, last, halfway)
    roots = stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return stars.select("node", F.col("parent").alias("component")).unionByName(roots)


def _fingerprint(stars: DataFrame) -> tuple:
    """Number of links, and marks that are equal for equal sets of them."""
    mark = F.xxhash64("node", "parent")
    return tuple(stars.agg(F.count("*"), F.bit_xor(mark), F.sum(mark.bitwiseAND(0xFFFFFFFF))).first())
