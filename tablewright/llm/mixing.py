"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import word_count
from tablewright.sinks.files import materialize

# Source weights repeat in this order over the sources sorted by name.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
# Quotas are whole blocks of this many words; small, so that small sources also come near their target.
BLOCK_WORDS = 16
# A source is dealt over shards of about this size, each ordered on its own.
SHARD_WORDS = 250_000
SEED = 20


def apportion(shares: DataFrame, group: list[str], key: str, share: str, seats: str) -> DataFrame:
    """Divide each group's ``seats`` over its rows in proportion to ``share``; adds a column ``quota``.

    Sainte-Laguë's rule: seats go one by one to the highest quotient share / (2 * seats held + 1), ties to
    the smaller ``key``.  A row's result is known beforehand to within a few seats, so only those are
    ranked, about four a row however many seats there are.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count("*").over(whole), F.sum(share).over(whole)
    exact = F.when(total > 0, F.col(share) * F.col(seats) / total).otherwise(0.0)
    spread = F.when(F.col(seats) > 0, n / (2 * F.col(seats))).otherwise(0.0)
    known = shares.withColumns(
        {
            "_sure": F.greatest(F.floor(exact * (1 - spread) - 0.5), F.lit(0)),
            "_most": F.ceil(exact * (1 + spread) + 0.5),
        }
    )
    open_seats = F.col(seats) - F.sum("_sure").over(whole)
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), F.col(key).asc_nulls_last(), "_seat")
    candidates = (
        known.withColumn("_open", open_seats)
        .withColumn("_seat", F.explode(F.expr("sequence(_sure, greatest(_most, _sure + 1) - 1)")))
        .withColumn("_quotient", F.col(share) / (2 * F.col("_seat") + 1))
        .withColumn("_won", (F.row_number().over(ranked) <= F.col("_open")).cast("long"))
    )
    columns = [F.first(c).alias(c) for c in shares.columns if c not in (*group, key)]
    return candidates.groupBy(*group, key).agg(*columns, (F.first("_sure") + F.sum("_won")).alias("quota"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    The weights share ``TOTAL_SHARE`` of all words.  A source stops at ``MAX_REPEATS`` times its size and
    what it can't take is shared again by weight until no source is above its stop.  That ends at one
    level of words per weight: taking sources by how early they fill up, the level left for the others
    rises as long as sources fill up and falls after, so it is the highest one.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
    weighed = sources.withColumn("_weight", weight).withColumn("_stop", F.col("source_size") * float(MAX_REPEATS))
    fills_up = Window.orderBy(F.col("_stop") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    words_left = F.sum("source_size").over(everything) * TOTAL_SHARE - (
        F.sum("_stop").over(fills_up.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_stop")
    )
    weight_left = F.sum("_weight").over(fills_up.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("_level").over(everything)
    return (
        weighed.withColumn("_level", words_left / weight_left)
        .withColumn("target", F.least("_stop", level * F.col("_weight")))
        .drop("_weight", "_stop", "_level")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes: (doc_id, source, size, source_size, target, taken).

    Sources get quotas of equal blocks for their targets, and each source's quota is divided over its
    shards in the same way.  Within a shard, documents lie end to end in a seeded order, twice over, and
    its blocks are taken from the front; so all but one document of a shard are taken whole, once or
    twice or not at all.  The order depends on ids and sizes alone, so reruns agree.

    A NULL source is a source of its own, the last in order.  NULL and empty texts have size 0 and take
    nothing.  Repeated rows count, and are taken, row by row.  Other columns are not read.
    """
    sizes = materialize(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = apportion(sources.withColumns({"_all": F.lit(1), "_blocks": blocks}), ["_all"], "source", "target", "_blocks")
    sources = sources.select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.col("quota").alias("source_quota"),
        F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / SHARD_WORDS).alias("n_shards"),
    )
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = (
        sizes.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("shard", F.pmod(F.xxhash64(order), "n_shards"))
    )
    # A NULL source has a name of its own here, so that the keys can be compared with =.
    dealt = dealt.withColumn("origin", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    shards = dealt.groupBy("origin", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota")
    )
    quotas = apportion(shards, ["origin"], "shard", "shard_size", "source_quota")
    quotas = quotas.select("origin", "shard", "shard_size", (F.col("quota") * BLOCK_WORDS).alias("words"))
    line = Window.partitionBy("origin", "shard").orderBy(order, "doc_id", "size")
    start = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.join(quotas, ["origin", "shard"]).withColumn("start", start)
    taken = sum(
        (_overlap(F.col("words") - F.col("start") - F.col("shard_size") * k) for k in range(MAX_REPEATS)), F.lit(0)
    )
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _overlap(words_left: Column) -> Column:
    return F.greatest(F.least(words_left, F.col("size")), F.lit(0))


def mixed_documents(spark: SparkSession, docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself, with the columns of ``docs``: whole documents, each there as often as it is taken.

    Where :func:`mix_sources` takes part of a document, that part is the chance of one more whole copy, drawn
    by a seeded hash; so no text is cut and totals still come near the targets.  ``n_chars`` follows the text."""
    keyed = docs.withColumn("_key", F.struct("doc_id", "source", word_count(F.col("text")).alias("size")))
    # Repeated rows share what they take.
    taken = (
        mix_sources(spark, docs, seed)
        .where("size > 0")
        .groupBy(F.struct("doc_id", "source", "size").alias("_key"))
        .agg(F.count("*").alias("_rows"), (F.sum("taken") / F.first("size")).alias("_share"))
        .where("_share > 0")
    )
    chance = F.pmod(F.xxhash64(F.lit(seed), F.lit("copies"), "_key"), F.lit(1 << 30)) / (1 << 30)
    taken = taken.withColumn("_copies", F.floor("_share") + (chance < F.col("_share") % 1).cast("long")).drop("_share")
    row = F.row_number().over(Window.partitionBy("_key").orderBy(F.xxhash64("text")))
    each = F.expr("int(_copies div _rows)") + (F.col("_row") <= F.col("_copies") % F.col("_rows")).cast("int")
    mixed = keyed.join(taken.where("_copies > 0"), "_key").withColumn("_row", row)
    mixed = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), each)))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
