"""Reference SQL (DuckDB dialect) for the purchase jobs, over tables registered as views by name.

Each constant states in plain SQL what the job of the same name returns; tests compare the two.
"""

CATALOG_CTE = """
cat AS (SELECT DISTINCT product_model FROM product_catalog WHERE product_model IS NOT NULL),
cat_size AS (SELECT count(*) AS n FROM cat)
"""

CUSTOMERS_WITH_WHOLE_CATALOG = f"""
WITH {CATALOG_CTE},
bought AS (
  SELECT DISTINCT p.customer, p.product_model
  FROM purchases p JOIN cat ON p.product_model = cat.product_model
  WHERE p.customer IS NOT NULL)
SELECT customer FROM bought GROUP BY customer
HAVING count(*) = (SELECT n FROM cat_size) AND (SELECT n FROM cat_size) > 0
"""

CUSTOMERS_ONLY_MODEL = """
SELECT customer FROM purchases
WHERE customer IS NOT NULL AND product_model IS NOT NULL
GROUP BY customer HAVING bool_and(product_model = 'orbit 13')
"""

CUSTOMERS_WITH_BOTH_MODELS = """
SELECT customer FROM purchases
WHERE customer IS NOT NULL AND product_model IN ('orbit 13', 'orbit 14')
GROUP BY customer HAVING count(DISTINCT product_model) = 2
"""

CUSTOMER_DISTINCT_MODELS = """
SELECT customer, count(DISTINCT product_model) AS distinct_models
FROM purchases WHERE customer IS NOT NULL GROUP BY customer
"""

CUSTOMER_MODEL_SETS = """
SELECT customer,
       coalesce(list_sort(list(DISTINCT product_model) FILTER (WHERE product_model IS NOT NULL)), []) AS models
FROM purchases WHERE customer IS NOT NULL GROUP BY customer
"""

CUSTOMER_MODEL_SET_PROBES = f"""
WITH s AS ({CUSTOMER_MODEL_SETS})
SELECT customer, models[1] AS first_model, list_contains(models, 'orbit 13') AS has_model,
       CAST(len(models) AS BIGINT) AS set_size
FROM s
"""

CATALOG_COVERAGE = f"""
WITH {CATALOG_CTE},
cust AS (SELECT DISTINCT customer FROM purchases WHERE customer IS NOT NULL),
b AS (
  SELECT p.customer, count(DISTINCT p.product_model) AS k
  FROM purchases p JOIN cat ON p.product_model = cat.product_model
  WHERE p.customer IS NOT NULL GROUP BY p.customer)
SELECT c.customer, coalesce(b.k, 0) AS catalog_models_bought, cat_size.n AS catalog_size,
       CASE WHEN cat_size.n > 0 THEN coalesce(b.k, 0) / cat_size.n END AS coverage
FROM cust c LEFT JOIN b ON c.customer = b.customer CROSS JOIN cat_size
"""

MODEL_SALES_SUMMARY = """
SELECT product_model, count(DISTINCT customer) AS buyers, count(*) AS purchases,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS BIGINT) * unit_price_cents) AS BIGINT) AS revenue_cents
FROM purchases WHERE product_model IS NOT NULL GROUP BY product_model
"""

TOP_CUSTOMERS_BY_SPEND = """
WITH s AS (
  SELECT customer, CAST(sum(CAST(quantity AS BIGINT) * unit_price_cents) AS BIGINT) AS spend_cents
  FROM purchases WHERE customer IS NOT NULL GROUP BY customer),
r AS (SELECT CAST(row_number() OVER (ORDER BY spend_cents DESC, customer) AS INTEGER) AS rank, * FROM s)
SELECT rank, customer, spend_cents FROM r WHERE rank <= 10
"""

ORDERED_PAIRS_CTE = """
o AS (
  SELECT customer, purchase_id, product_model, purchased_at,
         lag(product_model) OVER w AS prev_model, lag(purchase_id) OVER w AS prev_id
  FROM purchases
  WHERE customer IS NOT NULL AND product_model IS NOT NULL AND purchased_at IS NOT NULL
  WINDOW w AS (PARTITION BY customer ORDER BY purchased_at, purchase_id))
"""

MODEL_UPGRADES = f"""
WITH {ORDERED_PAIRS_CTE}
SELECT customer, prev_id AS from_purchase_id, purchase_id AS to_purchase_id, purchased_at AS upgraded_at
FROM o WHERE prev_model = 'orbit 13' AND product_model = 'orbit 14'
"""

MODEL_TRANSITION_COUNTS = f"""
WITH {ORDERED_PAIRS_CTE}
SELECT prev_model AS from_model, product_model AS to_model, count(*) AS transitions,
       count(DISTINCT customer) AS customers
FROM o WHERE prev_model IS NOT NULL GROUP BY prev_model, product_model
"""

MODEL_CO_PURCHASE_PAIRS = """
WITH cm AS (
  SELECT DISTINCT customer, product_model FROM purchases
  WHERE customer IS NOT NULL AND product_model IS NOT NULL)
SELECT a.product_model AS model_a, b.product_model AS model_b, count(*) AS customers
FROM cm a JOIN cm b ON a.customer = b.customer AND a.product_model < b.product_model
GROUP BY a.product_model, b.product_model
"""

PURCHASE_SEGMENTS = f"""
SELECT customer, 'only_orbit_13' AS segment FROM ({CUSTOMERS_ONLY_MODEL})
UNION ALL
SELECT customer, 'orbit_13_and_14' AS segment FROM ({CUSTOMERS_WITH_BOTH_MODELS})
UNION ALL
SELECT customer, 'whole_catalog' AS segment FROM ({CUSTOMERS_WITH_WHOLE_CATALOG})
"""

PURCHASES_PARQUET_ROUNDTRIP = "SELECT * FROM purchases"
