"""Reference SQL (DuckDB dialect) for the card jobs, over tables registered as views by name."""

MASKED_CARD_NUMBERS = """
SELECT card_id, card_number,
       CASE WHEN length(card_number) <= 4 THEN card_number
            ELSE repeat('*', length(card_number) - 4) || right(card_number, 4) END AS masked_card_number
FROM card_accounts
"""

CARD_PARTITION_PROFILE = """
SELECT 'repartitioned' AS stage, 5 AS partitions, (SELECT count(*) FROM card_accounts) AS rows
UNION ALL
SELECT 'coalesced', 2, (SELECT count(*) FROM card_accounts)
"""

CARD_TABLE = "SELECT card_id, customer, card_number, issued_at FROM card_accounts"

CARD_NUMBER_CHECKS = """
WITH d AS (SELECT card_id, customer, regexp_replace(card_number, '[ -]', '', 'g') AS digits FROM card_accounts)
SELECT card_id, digits, CAST(length(digits) AS INTEGER) AS digit_count,
       coalesce(regexp_full_match(digits, '[0-9]{12,19}'), false) AS well_formed
FROM d
"""

SHARED_CARD_NUMBERS = """
WITH d AS (SELECT card_id, customer, regexp_replace(card_number, '[ -]', '', 'g') AS digits FROM card_accounts)
SELECT digits, count(DISTINCT card_id) AS accounts, count(DISTINCT customer) AS customers
FROM d WHERE regexp_full_match(digits, '[0-9]{12,19}')
GROUP BY digits HAVING count(DISTINCT card_id) >= 2
"""

STREAM_MASKED_CARDS = """
SELECT card_id, customer,
       CASE WHEN length(card_number) <= 4 THEN card_number
            ELSE repeat('*', length(card_number) - 4) || right(card_number, 4) END AS masked_card_number,
       issued_at
FROM card_accounts
"""

CARD_ISSUE_RECENCY = """
WITH c AS (
  SELECT customer, card_id, issued_at,
         CASE WHEN length(card_number) <= 4 THEN card_number
              ELSE repeat('*', length(card_number) - 4) || right(card_number, 4) END AS masked_card_number
  FROM card_accounts
  WHERE regexp_full_match(regexp_replace(card_number, '[ -]', '', 'g'), '[0-9]{12,19}'))
SELECT customer, card_id, masked_card_number, issued_at, count(*) OVER (PARTITION BY customer) AS cards
FROM c QUALIFY row_number() OVER (PARTITION BY customer ORDER BY issued_at DESC, card_id DESC) = 1
"""
