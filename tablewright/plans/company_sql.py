"""Reference SQL (DuckDB dialect) for the company-document jobs, over tables registered as views by name.

``VALID_DOCS`` restates the validity rule with DuckDB's JSON functions: one JSON object, integer id,
``properties`` an object of string-or-null fields, ``employees`` an array of objects (or nulls) whose
``empId`` is an integer or null and ``empName`` a string or null.
"""

_INTEGER = "('BIGINT', 'UBIGINT')"

DOCS = f"""
j AS (SELECT feed_id, received_at, payload, CAST(payload AS JSON) AS doc FROM company_feed WHERE json_valid(payload)),
bad_elements AS (
  SELECT DISTINCT feed_id FROM (
    SELECT feed_id, unnest(CAST(json_extract(doc, '$.employees') AS JSON[])) AS e
    FROM j WHERE json_type(doc, '$.employees') = 'ARRAY')
  WHERE json_type(e) NOT IN ('OBJECT', 'NULL')
     OR coalesce(json_type(e, '$.empId'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
     OR coalesce(json_type(e, '$.empName'), 'NULL') NOT IN ('VARCHAR', 'NULL')),
valid_docs AS (
  SELECT feed_id, received_at, doc FROM j
  WHERE json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, '$.id'), 'NULL') IN {_INTEGER}
    AND coalesce(json_type(doc, '$.properties'), 'NULL') IN ('OBJECT', 'NULL')
    AND coalesce(json_type(doc, '$.properties.name'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, '$.properties.storeSize'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, '$.employees'), 'NULL') IN ('ARRAY', 'NULL')
    AND feed_id NOT IN (SELECT feed_id FROM bad_elements)),
docs AS (
  SELECT feed_id, received_at, CAST(json_extract(doc, '$.id') AS BIGINT) AS id,
         json_extract_string(doc, '$.properties.name') AS company_name,
         json_extract_string(doc, '$.properties.storeSize') AS store_size,
         CASE WHEN json_type(doc, '$.employees') = 'ARRAY'
              THEN CAST(json_extract(doc, '$.employees') AS JSON[]) END AS emps
  FROM valid_docs),
elements AS (
  SELECT feed_id, received_at, id, company_name, store_size, unnest(emps) AS e,
         CAST(generate_subscripts(emps, 1) - 1 AS INTEGER) AS pos
  FROM docs),
flat AS (
  SELECT feed_id, received_at, id, company_name, store_size, pos,
         CAST(json_extract(e, '$.empId') AS BIGINT) AS employee_id,
         json_extract_string(e, '$.empName') AS employee_name
  FROM elements)
"""

COMPANY_FEED_QUARANTINE = f"""
WITH {DOCS}
SELECT feed_id, received_at, payload FROM company_feed WHERE feed_id NOT IN (SELECT feed_id FROM valid_docs)
"""

COMPANY_PROPERTIES = f"WITH {DOCS} SELECT feed_id, id, company_name, store_size FROM docs"

COMPANY_EMPLOYEES_EXPLODED = f"WITH {DOCS} SELECT feed_id, id, employee_id, employee_name FROM flat"

COMPANY_EMPLOYEES_OUTER = f"""
WITH {DOCS}
SELECT feed_id, id, employee_id, employee_name FROM flat
UNION ALL
SELECT feed_id, id, NULL, NULL FROM docs WHERE emps IS NULL OR len(emps) = 0
"""

COMPANY_EMPLOYEE_POSITIONS = f"WITH {DOCS} SELECT feed_id, id, pos, employee_id, employee_name FROM flat"

COMPANY_DOCS_FLAT = f"""
WITH {DOCS} SELECT feed_id, id, company_name, store_size, employee_id, employee_name FROM flat
"""

COMPANY_FLATTEN_COUNTS = f"""
WITH {DOCS}
SELECT count(*) AS documents, CAST(coalesce(sum(coalesce(len(emps), 0)), 0) AS BIGINT) AS flattened_rows,
       CAST(coalesce(sum(greatest(coalesce(len(emps), 0), 1)), 0) AS BIGINT) AS outer_rows
FROM docs
"""

COMPANY_EMPLOYEES_BY_ID = f"""
WITH {DOCS}
SELECT feed_id, id, company_name, store_size, employee_id, employee_name FROM flat WHERE id = 999000001
"""

COMPANY_COLUMNS_SNAKE_CASE = f"""
WITH {DOCS}
SELECT feed_id, id, company_name AS name, store_size, employee_id AS emp_id, employee_name AS emp_name FROM flat
"""

LATEST_COMPANY_DOCS = f"""
WITH {DOCS}
SELECT id, feed_id, received_at, company_name, store_size, CAST(coalesce(len(emps), 0) AS INTEGER) AS employee_count
FROM docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, feed_id DESC) = 1
"""

COMPANY_STAFF_CHANGES = f"""
WITH {DOCS},
ordered AS (
  SELECT id, feed_id, lag(feed_id) OVER (PARTITION BY id ORDER BY received_at, feed_id) AS prev_feed_id FROM docs),
staff AS (SELECT DISTINCT feed_id, employee_id FROM flat WHERE employee_id IS NOT NULL)
SELECT o.id, o.feed_id, s.employee_id, 'joined' AS change
FROM ordered o JOIN staff s ON s.feed_id = o.feed_id
WHERE o.prev_feed_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.feed_id = o.prev_feed_id AND p.employee_id = s.employee_id)
UNION ALL
SELECT o.id, o.feed_id, p.employee_id, 'left' AS change
FROM ordered o JOIN staff p ON p.feed_id = o.prev_feed_id
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.feed_id = o.feed_id AND s.employee_id = p.employee_id)
"""

COMPANY_DOCS_PUBLISH = f"""
WITH {DOCS}
SELECT id, company_name, store_size, employee_id, employee_name, DATE '2025-03-31' AS load_date,
       2025 AS year, 3 AS month, 31 AS day
FROM flat
"""

COMPANY_DOCS_BY_ARRIVAL_DAY = f"""
WITH {DOCS}
SELECT feed_id, id, company_name, store_size, employee_id, employee_name, CAST(received_at AS DATE) AS load_date,
       CAST(year(received_at) AS INTEGER) AS year, CAST(month(received_at) AS INTEGER) AS month,
       CAST(day(received_at) AS INTEGER) AS day
FROM flat
"""
