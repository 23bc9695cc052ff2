"""Reference SQL (DuckDB dialect) for the customer jobs, over tables registered as views by name."""

HELD_CARDS = """
held AS (
  SELECT customer, regexp_replace(card_number, '[ -]', '', 'g') AS digits FROM card_accounts
  WHERE regexp_full_match(regexp_replace(card_number, '[ -]', '', 'g'), '[0-9]{12,19}'))"""

CUSTOMER_OVERVIEW = f"""
WITH {HELD_CARDS},
p AS (
  SELECT customer, count(*) AS purchases, CAST(sum(quantity * unit_price_cents) AS BIGINT) AS spend_cents,
         max(purchased_at) AS last_purchase_at
  FROM purchases WHERE customer IS NOT NULL GROUP BY customer),
c AS (SELECT customer, count(*) AS cards FROM card_accounts GROUP BY customer),
u AS (SELECT customer, count(*) AS usable_cards FROM held GROUP BY customer)
SELECT customer, coalesce(purchases, 0), coalesce(spend_cents, 0), last_purchase_at, coalesce(cards, 0),
       coalesce(usable_cards, 0)
FROM p FULL JOIN c USING (customer) LEFT JOIN u USING (customer)
"""

CUSTOMER_WEEKLY_RETENTION = """
WITH w AS (
  SELECT DISTINCT customer, CAST(date_trunc('week', purchased_at) AS DATE) AS week
  FROM purchases WHERE customer IS NOT NULL AND purchased_at IS NOT NULL),
f AS (SELECT customer, min(week) AS cohort_week FROM w GROUP BY customer),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, week, cohort_size, count(*) AS customers, count(*) / cohort_size AS retention
FROM w JOIN f USING (customer) JOIN s USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""

CUSTOMERS_LINKED_BY_CARD = f"""
WITH RECURSIVE {HELD_CARDS},
links AS (SELECT DISTINCT a.customer AS a, b.customer AS b FROM held a JOIN held b USING (digits) WHERE a.customer != b.customer),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
groups AS (SELECT a AS customer, min(b) AS group_id FROM reach GROUP BY a),
sizes AS (SELECT group_id, count(*) AS group_customers FROM groups GROUP BY group_id),
numbers AS (
  SELECT digits, min(customer) AS customer FROM held GROUP BY digits HAVING count(DISTINCT customer) > 1),
shared AS (SELECT group_id, count(*) AS shared_numbers FROM numbers JOIN groups USING (customer) GROUP BY group_id)
SELECT customer, group_id, group_customers, shared_numbers
FROM groups JOIN sizes USING (group_id) JOIN shared USING (group_id)
"""

PURCHASE_CARD_AS_OF = """
SELECT purchase_id, p.customer, purchased_at, card_id, issued_at AS card_issued_at
FROM purchases p LEFT JOIN card_accounts c ON p.customer = c.customer AND issued_at <= purchased_at
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY issued_at DESC NULLS LAST, card_id DESC) = 1
"""

CUSTOMER_RFM_SCORES = """
WITH totals AS (
  SELECT customer, max(purchased_at) AS last_at, count(*) AS n, sum(quantity::BIGINT * unit_price_cents)::BIGINT AS spend
  FROM purchases WHERE customer IS NOT NULL GROUP BY customer)
SELECT customer, last_at, n, spend,
       1 + 5 * (rank() OVER (ORDER BY last_at NULLS FIRST) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ()
FROM totals
"""
