"""Purchase jobs: who bought what, model sets, upgrades and transitions, sales figures.

Models compare exactly as stored ('orbit 13', 'Orbit 13' and ' orbit 13' are three models).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import baskets, mining, sequences
from tablewright.operators.aggregates import top_n, totals_at_every_level
from tablewright.sources import schemas
from tablewright.sources.tables import read_declared, read_table
from tablewright.session import new_run_dir, table_path, work_root

# Models the segment and upgrade jobs look for.
OLD_MODEL = "orbit 13"
NEW_MODEL = "orbit 14"
# Purchases are ordered per customer by time, then id; rows are bucketed by hour for the ordered jobs.
ORDER = ["purchased_at", "purchase_id"]
BUCKET_SECONDS = 3600


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def customers_with_whole_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational division: customers who bought every model of the product catalog."""
    return baskets.bought_entire_catalog(
        _purchases(spark, data_dir), _catalog(spark, data_dir), "customer", "product_model"
    )


def customers_only_model(spark: SparkSession, data_dir: str, model: str = OLD_MODEL) -> DataFrame:
    """Customers whose only distinct non-NULL model is ``model``."""
    return baskets.bought_only(_purchases(spark, data_dir), "customer", "product_model", model)


def customers_with_both_models(
    spark: SparkSession, data_dir: str, models: tuple[str, ...] = (OLD_MODEL, NEW_MODEL)
) -> DataFrame:
    """Customers who bought each of ``models``, in any order and alongside anything else."""
    return baskets.bought_all_of(_purchases(spark, data_dir), "customer", "product_model", models)


def customer_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL models per customer (0 when all are NULL)."""
    return baskets.distinct_item_counts(
        _purchases(spark, data_dir), "customer", "product_model", out="distinct_models"
    )


def customer_model_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's distinct models as a list sorted by code point."""
    return baskets.item_sets(_purchases(spark, data_dir), "customer", "product_model", out="models")


def customer_model_set_probes(spark: SparkSession, data_dir: str, model: str = OLD_MODEL) -> DataFrame:
    """Per customer: first model of the sorted set, whether it holds ``model``, and the set size."""
    probes = baskets.item_set_probes(customer_model_sets(spark, data_dir), "models", model)
    return probes.select(
        "customer",
        F.col("first_item").alias("first_model"),
        F.col("has_item").alias("has_model"),
        "set_size",
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct catalog models bought, catalog size and the covered share."""
    purchases = _purchases(spark, data_dir).where(F.col("customer").isNotNull())
    catalog = baskets.catalog_items(_catalog(spark, data_dir), "product_model")
    size = catalog.agg(F.count("*")).scalar()
    flagged = purchases.select("customer", "product_model").join(
        catalog.select("product_model", F.lit(True).alias("_in_catalog")), "product_model", "left"
    )
    bought = F.count_distinct(F.when(F.col("_in_catalog"), F.col("product_model")))
    return (
        flagged.groupBy("customer")
        .agg(bought.alias("catalog_models_bought"))
        .select(
            "customer",
            "catalog_models_bought",
            size.alias("catalog_size"),
            F.when(size > 0, F.col("catalog_models_bought") / size).alias("coverage"),
        )
    )


def model_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: distinct buyers, purchases, units and revenue in cents."""
    p = _purchases(spark, data_dir).where(F.col("product_model").isNotNull())
    return p.groupBy("product_model").agg(
        F.count_distinct("customer").alias("buyers"),
        F.count("*").alias("purchases"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("quantity").cast("bigint") * F.col("unit_price_cents")).alias("revenue_cents"),
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and estimated distinct buyers by week and model, per week, per model and overall."""
    day = F.col("purchased_at").cast("date")
    sales = _purchases(spark, data_dir).select(
        F.date_sub(day, F.weekday(day)).alias("week"),
        "product_model",
        (F.col("quantity").cast("bigint") * F.col("unit_price_cents")).alias("cents"),
        "customer",
    )
    levels = totals_at_every_level(sales, ["week", "product_model"], "cents", "customer")
    name = F.array_join(F.transform("levels", lambda d: F.replace(d, F.lit("product_"), F.lit(""))), "_")
    return levels.select(
        F.when(F.size("levels") == 0, "all").otherwise(name).alias("level"),
        "week",
        "product_model",
        F.col("total").alias("revenue_cents"),
        F.col("distinct").alias("buyers"),
    )


def top_customers_by_spend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest spend, ties to the smaller id."""
    spend = (
        _purchases(spark, data_dir)
        .where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.sum(F.col("quantity").cast("bigint") * F.col("unit_price_cents")).alias("spend_cents"))
    )
    return top_n(spend, n, [F.col("spend_cents").desc(), F.col("customer").asc()]).select(
        "rank", "customer", "spend_cents"
    )


def _ordered_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _purchases(spark, data_dir).where(
        F.col("customer").isNotNull() & F.col("product_model").isNotNull() & F.col("purchased_at").isNotNull()
    )


def model_upgrades(
    spark: SparkSession, data_dir: str, before: str = OLD_MODEL, after: str = NEW_MODEL
) -> DataFrame:
    """Purchases of ``after`` directly following the same customer's purchase of ``before``."""
    pairs = sequences.transitions(
        _ordered_purchases(spark, data_dir).select("customer", "product_model", *ORDER),
        "customer",
        "product_model",
        ORDER,
        sequences.time_bucket("purchased_at", BUCKET_SECONDS),
        carry=["purchase_id"],
    )
    return pairs.where((F.col("prev_product_model") == before) & (F.col("product_model") == after)).select(
        "customer",
        F.col("prev_purchase_id").alias("from_purchase_id"),
        F.col("purchase_id").alias("to_purchase_id"),
        F.col("purchased_at").alias("upgraded_at"),
    )


def model_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every (from, to) pair of consecutive purchases: occurrences and distinct customers."""
    pairs = sequences.transitions(
        _ordered_purchases(spark, data_dir).select("customer", "product_model", *ORDER),
        "customer",
        "product_model",
        ORDER,
        sequences.time_bucket("purchased_at", BUCKET_SECONDS),
    )
    return pairs.groupBy(
        F.col("prev_product_model").alias("from_model"), F.col("product_model").alias("to_model")
    ).agg(F.count("*").alias("transitions"), F.count_distinct("customer").alias("customers"))


SEGMENT_ONLY_OLD = "only_orbit_13"
SEGMENT_BOTH = "orbit_13_and_14"
SEGMENT_CATALOG = "whole_catalog"


def purchase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole purchase job: label customers 'only_orbit_13', 'orbit_13_and_14' and 'whole_catalog'.

    Both inputs are loaded under their declared schemas and rejected when the files disagree.  All three
    labels come out of one group-by over purchases joined with the (small) distinct catalog.
    """
    purchases = read_declared(spark, table_path(data_dir, "purchases"), schemas.PURCHASES, strict=True)
    catalog_raw = read_declared(
        spark, table_path(data_dir, "product_catalog"), schemas.PRODUCT_CATALOG, strict=True
    )
    catalog = baskets.catalog_items(catalog_raw, "product_model")
    size = catalog.agg(F.count("*")).scalar()
    known = purchases.where(F.col("customer").isNotNull() & F.col("product_model").isNotNull())
    flagged = known.select("customer", "product_model").join(
        catalog.select("product_model", F.lit(True).alias("_in_catalog")), "product_model", "left"
    )
    model = F.col("product_model")
    per_customer = flagged.groupBy("customer").agg(
        F.bool_and(model == OLD_MODEL).alias("_only"),
        F.bool_or(model == OLD_MODEL).alias("_old"),
        F.bool_or(model == NEW_MODEL).alias("_new"),
        F.count_distinct(F.when(F.col("_in_catalog"), model)).alias("_catalog_bought"),
    )
    labels = F.array_compact(
        F.array(
            F.when(F.col("_only"), F.lit(SEGMENT_ONLY_OLD)),
            F.when(F.col("_old") & F.col("_new"), F.lit(SEGMENT_BOTH)),
            F.when((size > 0) & (F.col("_catalog_bought") == size), F.lit(SEGMENT_CATALOG)),
        )
    )
    return per_customer.select("customer", F.explode(labels).alias("segment"))




# Share of customers a model set must reach to be frequent, and the confidence a rule must reach.
FREQUENT_SHARE = 0.05
RULE_CONFIDENCE = 0.3
RECOMMENDATIONS = 5


def _customer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's set of distinct models (rows with NULL customer or model ignored)."""
    known = _purchases(spark, data_dir).where(F.col("customer").isNotNull() & F.col("product_model").isNotNull())
    return baskets.item_sets(known, "customer", "product_model", out="models")


def approx_distinct_models_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct models per customer (0 when all its models are NULL).  Sketches of
    few values stay small, so a table of many customers needs little memory."""
    p = _purchases(spark, data_dir).where(F.col("customer").isNotNull())
    return p.groupBy("customer").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_model")).cast("double").alias("distinct_models_estimate")
    )


def model_co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of different models bought by a common customer: the number of such customers."""
    pairs = mining.pair_counts(_customer_sets(spark, data_dir), "models")
    return pairs.select(
        F.col("item_a").alias("model_a"), F.col("item_b").alias("model_b"), F.col("sets").alias("customers")
    )


def _frequent_sets(spark: SparkSession, data_dir: str, share: float) -> tuple[DataFrame, int]:
    # The sets are read by the count, by FP-growth's passes and again when its itemsets are read; they
    # are checkpointed once (one row per customer) instead of being re-aggregated from purchases each time.
    work_root(spark)
    sets = _customer_sets(spark, data_dir).checkpoint(eager=True)
    n = sets.count()
    return mining.frequent_itemsets(sets, "models", mining.min_support_count(n, share), n), n


def frequent_model_sets(spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """All model sets bought together by at least ``share`` of customers (any size)."""
    found, _ = _frequent_sets(spark, data_dir, share)
    return found.select(F.col("items").alias("models"), "set_size", F.col("support").alias("customers"))


def frequent_purchase_sequences(spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """All orders of two or more models that at least ``share`` of customers followed in their purchases."""
    bought = _ordered_purchases(spark, data_dir)
    min_count = mining.min_support_count(bought.select("customer").distinct().count(), share)
    hour = sequences.time_bucket("purchased_at", BUCKET_SECONDS)
    found = mining.frequent_sequences(bought, "customer", "product_model", ORDER, hour, max(min_count, 1))
    return found.where(F.size("items") > 1).select(
        F.col("items").alias("models"), F.size("items").alias("length"), F.col("support").alias("customers")
    )


def model_association_rules(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE, min_confidence: float = RULE_CONFIDENCE
) -> DataFrame:
    """Rules 'customers who bought these models also bought that one' from the frequent model sets.

    The itemsets are read three times by the rule joins, so they are checkpointed once (they are few:
    one row per frequent set) instead of being recomputed by FP-growth for each read.
    """
    found, n = _frequent_sets(spark, data_dir, share)
    work_root(spark)
    return mining.association_rules(found.checkpoint(eager=True), n, min_confidence)


def model_recommendations(spark: SparkSession, data_dir: str, k: int = RECOMMENDATIONS) -> DataFrame:
    """For each customer, the ``k`` models they have not bought that buyers of their models bought most.
    Columns: customer, rank, product_model, score."""
    bought = _purchases(spark, data_dir).where(F.col("customer").isNotNull())
    sets = baskets.item_sets(bought, "customer", "product_model", out="models")
    work_root(spark)
    found = mining.recommend_unseen(sets.checkpoint(eager=True), "customer", "models", k)
    return found.select(F.col("user").alias("customer"), "rank", F.col("other").alias("product_model"), "score")


def purchases_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases as Parquet (twice, in overwrite mode: one copy remains) and read them back under
    the declared schema."""
    out = f"{new_run_dir(spark, 'purchases-parquet')}/purchases"
    purchases = _purchases(spark, data_dir)
    for _ in range(2):
        purchases.write.mode("overwrite").parquet(out)
    return read_declared(spark, out, schemas.PURCHASES, strict=True)
