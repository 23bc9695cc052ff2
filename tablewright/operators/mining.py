"""Basket mining: co-occurrence counts, frequent itemsets, association rules and recommendations.

Input is one row per key (customer) holding its set of distinct items, as built by
:func:`tablewright.operators.baskets.item_sets`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

# Only keys with more events than this are looked at for events that can't matter.
MANY_EVENTS = 10_000
# Recommendations: users that share a copy of the item shares, and how many shares and new items one copy has.
GROUP_USERS = 20_000
PART_SHARES = 2_000_000
PART_ITEMS = 10_000
SCORES_AT_ONCE = 1_000_000

_PAIRS = """
flatten(transform(_items, (x, i) ->
  transform(slice(_items, i + 2, size(_items)), y -> struct(x AS item_a, y AS item_b))))
"""


def pair_counts(sets: DataFrame, items: str = "items") -> DataFrame:
    """For every unordered pair of different items held together by at least one set: the number of
    such sets.  Pairs are written ``item_a < item_b`` by code point.

    Pairs are counted inside each task first, so the shuffle carries a row per pair and task.
    """
    pairs = sets.select(F.array_sort(F.array_distinct(items)).alias("_items")).select(F.explode(F.expr(_PAIRS)).alias("p"))
    return pairs.groupBy("p.item_a", "p.item_b").agg(F.count("*").alias("sets"))


def min_support_count(n_sets: int, share: float) -> int:
    """Smallest whole number of sets that is at least ``share`` of ``n_sets`` (ceil, in exact arithmetic
    for shares given in whole hundredths or thousandths)."""
    scaled = round(share * 1_000_000)
    return -(-n_sets * scaled // 1_000_000)


def frequent_itemsets(sets: DataFrame, items: str, min_count: int, n_sets: int) -> DataFrame:
    """All non-empty itemsets held by at least ``min_count`` of the ``n_sets`` sets (``n_sets`` must be
    the row count of ``sets``), via Spark's parallel FP-growth.  Returns ``items`` (sorted),
    ``set_size`` and ``support`` (a count)."""
    spark = sets.sparkSession
    if n_sets == 0 or min_count > n_sets:
        return spark.createDataFrame([], "items array<string>, set_size int, support bigint")
    # FP-growth keeps itemsets with freq >= ceil(minSupport * rows it is given); every set is passed
    # (empty ones too), so with this share that ceil is exactly min_count.
    share = (max(min_count, 1) - 0.5) / n_sets
    model = FPGrowth(itemsCol=items, minSupport=share, minConfidence=1.0).fit(sets.select(items))
    found = model.freqItemsets
    return found.select(
        F.sort_array("items").alias("items"), F.array_size("items").alias("set_size"), F.col("freq").alias("support")
    )


def association_rules(itemsets: DataFrame, n_sets: int, min_confidence: float) -> DataFrame:
    """Rules A -> y from frequent itemsets F (|F| >= 2, y in F, A = F without y) with
    confidence = support(F) / support(A) >= ``min_confidence`` and lift = confidence / (support({y}) / n).

    All subsets of a frequent itemset are frequent, so both lookups are joins against ``itemsets``.
    """
    big = itemsets.where(F.col("set_size") >= 2)
    consequents = big.select(
        F.col("items").alias("_f"), F.col("support").alias("support"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_except("_f", F.array("consequent")))
    antecedent_support = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("_sup_a"))
    single_support = itemsets.where(F.col("set_size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_sup_y")
    )
    rules = consequents.join(antecedent_support, "antecedent").join(single_support, "consequent")
    confidence = F.col("support") / F.col("_sup_a")
    lift = confidence / (F.col("_sup_y") / F.lit(n_sets))
    return (
        rules.select("antecedent", "consequent", "support", confidence.alias("confidence"), lift.alias("lift"))
        .where(F.col("confidence") >= min_confidence)
    )


def recommend_unseen(sets: DataFrame, user: str, items: str, k: int) -> DataFrame:
    """Top ``k`` items for each user that the user doesn't have: (user, rank, item, score).

    ``sets`` has one row per user with its set of distinct items.  An item's score is the sum, over the
    user's items, of the share of that item's holders who also have the new one; ties go to the item
    that is smaller by code point.  Where that gives fewer than ``k``, the items that most users have follow, with
    the score 0, or for users without any item the share of users who have them.

    Groups of users meet a copy of the shares, so that no candidates but the best ones leave a task.  Shares of
    very many items are dealt out by the new item, and each part of them finds its own best ones.
    """
    spark = sets.sparkSession
    users = sets.select(F.col(user).alias("user"), F.array_compact(items).alias("items"))
    n_users = users.count()
    holders = users.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("holders"))
    pairs = pair_counts(users)
    both_ways = pairs.unionByName(pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "sets"))
    also_held = both_ways.withColumnRenamed("item_a", "item").join(holders, "item")
    likely = also_held.select("item", F.col("item_b").alias("other"), (F.col("sets") / F.col("holders")).alias("share"))
    # An item stands for itself with the number of its holders.
    likely = likely.unionByName(holders.select("item", F.col("item").alias("other"), F.col("holders").cast("double").alias("share")))
    likely = materialize(spark, likely, "item-shares")
    n_shares, n_items = likely.agg(F.count("*"), F.count_if(F.col("item") == F.col("other"))).first()

    groups, parts = n_users // GROUP_USERS + 1, max(n_shares // PART_SHARES, n_items // PART_ITEMS) + 1
    asking = users.withColumn("group", F.pmod(F.xxhash64("user"), F.lit(groups)))
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    offers = likely.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(parts)).cast("int"))
    offers = offers.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")))
    both = asking.groupBy("group", "part").cogroup(offers.groupBy("group", "part"))
    schema = T.StructType([users.schema["user"], *T.StructType.fromDDL("rank int, other string, score double, holders double")])
    found = both.applyInArrow(lambda asked, offered: _best_unseen(asked, offered, k, n_users), schema)
    if parts > 1:
        best = Window.partitionBy("user").orderBy(F.desc("score"), F.desc("holders"), "other")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("user", "rank", "other", "score")


def _best_unseen(asked: pa.Table, offered: pa.Table, k: int, n_users: int) -> pa.Table:
    """The best ``k`` of the ``offered`` items for each user.  ``holders`` is 0 for those with a share."""
    offered = offered.sort_by([("item", "ascending"), ("other", "ascending")])
    itself = pc.equal(offered["item"], offered["other"])
    own, shares = offered.filter(itself), offered.filter(pc.invert(itself))
    names, holders = own["other"].combine_chunks(), own["share"].to_numpy()
    items = pc.unique(offered["item"])
    first = np.searchsorted(pc.index_in(shares["item"], items).to_numpy(), np.arange(len(items) + 1))
    others, share = pc.index_in(shares["other"], names).to_numpy(), shares["share"].to_numpy()
    popularity = np.empty(len(names))
    popularity[np.argsort(-holders, kind="stable")] = np.arange(len(names))

    lists = asked["items"].combine_chunks()
    had = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    held = pc.fill_null(pc.index_in(lists.flatten(), items), -1).to_numpy(zero_copy_only=False)
    holder = np.repeat(np.arange(len(had)), had)[held >= 0]
    held = held[held >= 0]
    as_new = pc.fill_null(pc.index_in(items, names), -1).to_numpy(zero_copy_only=False)[held]
    many = first[held + 1] - first[held]
    # A few users at a time, so that their scores need little memory.
    work = np.cumsum(np.bincount(holder, many, len(had)) + len(names)) // SCORES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(work)) + 1), len(had)]
    found = []
    for start, end in zip(cuts, cuts[1:]):
        a, b = np.searchsorted(holder, [start, end])
        ends = np.cumsum(many[a:b])
        entry = np.arange(ends[-1] if b > a else 0) + np.repeat(first[held[a:b]] - ends + many[a:b], many[a:b])
        place = np.repeat((holder[a:b] - start) * len(names), many[a:b]) + others[entry]
        score = np.bincount(place, share[entry], (end - start) * len(names)).reshape(end - start, len(names))
        order = np.where(score > 0, -score, popularity + 1)
        known = as_new[a:b] >= 0
        order[holder[a:b][known] - start, as_new[a:b][known]] = np.inf
        best = np.argsort(order, axis=1, kind="stable")[:, :k]
        row, rank = np.nonzero(np.take_along_axis(order, best, 1) < np.inf)
        item = best[row, rank]
        likely = score[row, item]
        popular = np.where(likely > 0, 0.0, holders[item])
        likely = np.where((likely > 0) | (had[start + row] > 0), likely, popular / n_users)
        found.append((start + row, rank + 1, item, likely, popular))
    row, rank, item, likely, popular = (np.concatenate(c) for c in zip(*found))
    columns = [asked["user"].take(pa.array(row)), pa.array(rank, pa.int32()), names.take(pa.array(item)), likely, popular]
    return pa.table(columns, ["user", "rank", "other", "score", "holders"])


def frequent_sequences(
    events: DataFrame, key: str, item: str, order_by: Sequence[str], period: Column, min_count: int
) -> DataFrame:
    """(items, support): all sequences of items that at least ``min_count`` keys follow.

    A key follows a sequence if its events, ordered by ``order_by``, hold the items in that order, with any
    others between them.  An item that stands in the sequence several times needs as many events.

    Keys with very many events are shortened without losing anything: no sequence is longer than the number of
    events that ``min_count`` keys have, and after as many periods in which a key had all of its items, it has
    followed every sequence of that length.  ``period`` must not decrease in the order of events.
    """
    spark = events.sparkSession
    slim = events.select(F.col(key).alias("key"), F.col(item).alias("item"), F.struct(*order_by).alias("at"), period.alias("period"))
    frequent = slim.groupBy("item").agg(F.count_distinct("key").alias("keys")).where(F.col("keys") >= min_count)
    slim = slim.join(frequent.select("item"), "item", "left_semi")
    sizes = slim.groupBy("key").agg(F.count("*").alias("n"))
    as_long = F.sum("keys").over(Window.orderBy(F.desc("n")))
    longest = sizes.groupBy("n").agg(F.count("*").alias("keys")).withColumn("as_long", as_long)
    longest = longest.where(F.col("as_long") >= min_count).agg(F.max("n")).first()[0]
    if longest is None:
        return spark.createDataFrame([], "items array<string>, support bigint")

    # There are few keys with many events.  Joins with them sort no events, so tasks need little memory.
    many = slim.join(F.broadcast(sizes.where(F.col("n") > MANY_EVENTS)), "key", "left_semi")
    own = many.groupBy("key").agg(F.count_distinct("item").alias("own"))
    had = many.groupBy("key", "period").agg(F.count_distinct("item").alias("had")).join(F.broadcast(own), "key")
    so_far = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rounds = had.withColumn("rounds", F.count_if(F.col("had") == F.col("own")).over(so_far))
    ends = rounds.where(F.col("rounds") >= longest).groupBy("key").agg(F.min("period").alias("end"))
    needed = slim.join(F.broadcast(ends), "key", "left").where(F.col("end").isNull() | (F.col("period") <= F.col("end")))

    ordered = F.sort_array(F.collect_list(F.struct("at", "item")))
    sequences = needed.groupBy("key").agg(F.transform(ordered, lambda e: F.array(e["item"])).alias("sequence"))
    sequences = materialize(spark, sequences.select("sequence"), "event-sequences")
    # Half a key less than needed, so that rounding can't ask for one more.
    share = (max(min_count, 1) - 0.5) / sequences.count()
    miner = PrefixSpan(minSupport=share, maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(sequences)
    return found.select(F.flatten("sequence").alias("items"), F.col("freq").alias("support"))
