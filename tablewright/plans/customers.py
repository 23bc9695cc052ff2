"""Customer jobs over purchases and cards: overview, weekly retention, groups sharing card numbers, and the
demand that purchases let expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.cards import card_digits, is_well_formed
from tablewright.functions.timestamps import epoch_micros
from tablewright.operators.asof import join_as_of
from tablewright.operators.components import connected_components
from tablewright.operators.ranking import score_by_rank
from tablewright.sinks.files import materialize
from tablewright.sources.tables import read_table

FORECAST_WEEKS = 4
# Each week counts this much less than the one after it.
WEEKLY_DECAY = 0.7


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per customer over purchases and cards; what a customer lacks is 0."""
    bought = read_table(spark, data_dir, "purchases").where(F.col("customer").isNotNull())
    spend = F.col("quantity").cast("bigint") * F.col("unit_price_cents")
    bought = bought.groupBy("customer").agg(
        F.count("*").alias("purchases"),
        F.sum(spend).alias("spend_cents"),
        F.max("purchased_at").alias("last_purchase_at"),
    )
    held = read_table(spark, data_dir, "card_accounts").where(F.col("customer").isNotNull())
    held = held.groupBy("customer").agg(
        F.count("*").alias("cards"), F.count_if(is_well_formed(card_digits("card_number"))).alias("usable_cards")
    )
    counts = ["purchases", "spend_cents", "cards", "usable_cards"]
    return (
        bought.join(held, "customer", "full_outer")
        .fillna(0, counts)
        .select("customer", "purchases", "spend_cents", "last_purchase_at", "cards", "usable_cards")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's score from 1 to 5 for how recently, how often and for how much they bought."""
    spend = F.sum(F.col("quantity").cast("bigint") * F.col("unit_price_cents"))
    bought = read_table(spark, data_dir, "purchases").where(F.col("customer").isNotNull())
    totals = bought.groupBy("customer").agg(
        F.max("purchased_at").alias("last_purchase_at"), F.count("*").alias("purchases"), spend.alias("spend_cents")
    )
    totals = totals.withColumn("last_micros", epoch_micros("last_purchase_at"))
    totals = materialize(spark, totals, "customer-totals")
    return totals.select(
        *totals.drop("last_micros").columns,
        score_by_rank(totals, "last_micros", 5).alias("recency_score"),
        score_by_rank(totals, "purchases", 5).alias("frequency_score"),
        score_by_rank(totals, "spend_cents", 5).alias("spend_score"),
    )


def _monday(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def customer_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a week, how many bought in each later week, and their share.

    A customer is reduced to the set of weeks in which they bought before the only large shuffle.
    """
    bought = read_table(spark, data_dir, "purchases").where("customer IS NOT NULL AND purchased_at IS NOT NULL")
    weeks = bought.groupBy("customer").agg(F.collect_set(_monday(F.col("purchased_at").cast("date"))).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count("*").alias("customers"))
    # Everybody in a cohort bought in its first week.
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "week", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def customers_linked_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers connected through shared card numbers, directly or through others.

    All holders of a number are linked to the smallest of them, so a number held by many adds as many links.
    """
    cards = read_table(spark, data_dir, "card_accounts").select("customer", card_digits("card_number").alias("digits"))
    held = cards.where(is_well_formed(F.col("digits")) & F.col("customer").isNotNull()).distinct()
    numbers = held.groupBy("digits").agg(F.min("customer").alias("first"), F.max("customer").alias("last"))
    numbers = materialize(spark, numbers.where("first < last"), "shared-card-numbers")
    links = held.join(numbers, "digits").select("customer", "first")
    members = materialize(spark, connected_components(spark, links, "customer", "first"), "card-groups")
    sizes = members.groupBy("component").agg(F.count("*").alias("group_customers"))
    shared = (
        numbers.join(members, numbers["first"] == members["node"])
        .groupBy("component")
        .agg(F.count("*").alias("shared_numbers"))
    )
    return (
        members.join(sizes, "component")
        .join(shared, "component")
        .select(F.col("node").alias("customer"), F.col("component").alias("group_id"), "group_customers", "shared_numbers")
    )


def forecast_units(purchases: DataFrame, weeks: int = FORECAST_WEEKS, decay: float = WEEKLY_DECAY) -> DataFrame:
    """(product_model, week, expected_units) for the ``weeks`` after the last whole week of ``purchases``.

    The expected units are the mean of the weeks since the model's first sale, each counting ``decay`` times
    as much as the next; weeks without a sale count as 0.  Rows without a model or a time are ignored, and
    so is a last week that isn't over.
    """
    sold = purchases.where("product_model IS NOT NULL AND purchased_at IS NOT NULL").select(
        "product_model", F.col("purchased_at").cast("date").alias("day"), "quantity"
    )
    # The week that the day after the last sale lies in is the first one to forecast.
    upcoming = sold.agg(_monday(F.date_add(F.max("day"), 1)).alias("upcoming"))
    weekly = sold.groupBy("product_model", _monday(F.col("day")).alias("week")).agg(F.sum("quantity").alias("units"))
    aged = weekly.join(F.broadcast(upcoming), F.col("week") < F.col("upcoming")).withColumn(
        "age", F.datediff("upcoming", "week") / 7 - 1
    )
    weight = F.pow(F.lit(decay), F.col("age"))
    all_weights = (1 - F.pow(F.lit(decay), F.max("age") + 1)) / (1 - decay)
    level = aged.groupBy("product_model", "upcoming").agg((F.sum(F.col("units") * weight) / all_weights).alias("expected_units"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead")
    return level.select("*", ahead).select(
        "product_model", F.expr("date_add(upcoming, 7 * ahead)").alias("week"), "expected_units"
    )


def model_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product model expected to sell in each of the coming four weeks."""
    return forecast_units(read_table(spark, data_dir, "purchases"))


def purchase_card_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the card that its customer had most recently been issued by then, if any."""
    bought = read_table(spark, data_dir, "purchases").select("purchase_id", "customer", "purchased_at")
    cards = read_table(spark, data_dir, "card_accounts").select("customer", "card_id", "issued_at")
    found = join_as_of(bought, cards, "customer", "purchased_at", "issued_at", ["card_id"])
    return found.select("purchase_id", "customer", "purchased_at", "card_id", F.col("issued_at").alias("card_issued_at"))
