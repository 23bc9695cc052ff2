"""Reference SQL (DuckDB dialect) for the employee directory jobs, over tables registered as views by name."""

EXPORTS = """
old AS (SELECT DISTINCT ON (employee_id) * FROM employees),
new AS (SELECT DISTINCT ON (employee_id) * FROM employees_later)"""

EMPLOYEE_DIRECTORY_CHANGES = f"""
WITH {EXPORTS}
SELECT employee_id, old.department, new.department, old.state, new.state, old.salary, new.salary, new.export_date
FROM old JOIN new USING (employee_id)
WHERE old.department IS DISTINCT FROM new.department OR old.state IS DISTINCT FROM new.state
   OR old.salary IS DISTINCT FROM new.salary
"""

EMPLOYEE_DIRECTORY_HISTORY = f"""
WITH {EXPORTS},
kept AS (
  SELECT employee_id, employee_name, department, state, salary, age FROM old
  INTERSECT SELECT employee_id, employee_name, department, state, salary, age FROM new)
SELECT employee_id, employee_name, department, state, salary, age, DATE '2025-02-28' AS valid_from,
       CASE WHEN employee_id NOT IN (SELECT employee_id FROM kept) THEN DATE '2025-03-31' END AS valid_to
FROM old
UNION ALL
SELECT employee_id, employee_name, department, state, salary, age, DATE '2025-03-31', NULL
FROM new WHERE employee_id NOT IN (SELECT employee_id FROM kept)
"""

EMPLOYEES_CLEAN_CODES = f"""
WITH {EXPORTS}
SELECT employee_id, employee_name,
       coalesce((SELECT min(dept_id) FROM departments WHERE dept_id = department),
                (SELECT min(dept_id) FROM departments WHERE lower(trim(dept_id)) = lower(trim(department)))) AS department,
       coalesce((SELECT min(country_code) FROM countries WHERE country_code = state),
                (SELECT min(country_code) FROM countries WHERE lower(trim(country_code)) = lower(trim(state)))) AS state,
       salary, age
FROM old
"""

EMPLOYEE_LIST_WITHOUT_PAY = """
SELECT employee_id, employee_name, department AS dept_id, state AS country_code FROM employees
"""

DEPARTMENT_PAYROLL_BRIDGE = f"""
WITH {EXPORTS},
codes AS (
  SELECT department AS code,
         coalesce((SELECT min(dept_id) FROM departments WHERE dept_id = department),
                  (SELECT min(dept_id) FROM departments WHERE lower(trim(dept_id)) = lower(trim(department)))) AS dept
  FROM (SELECT department FROM old UNION SELECT department FROM new)),
a AS (SELECT employee_id, dept, coalesce(salary, 0)::BIGINT AS pay FROM old LEFT JOIN codes ON code = department),
b AS (SELECT employee_id, dept, coalesce(salary, 0)::BIGINT AS pay FROM new LEFT JOIN codes ON code = department),
depts AS (SELECT dept FROM a UNION SELECT dept FROM b)
SELECT dept,
  (SELECT coalesce(sum(pay), 0) FROM a WHERE a.dept IS NOT DISTINCT FROM depts.dept)::BIGINT,
  (SELECT coalesce(sum(pay), 0) FROM a WHERE a.dept IS NOT DISTINCT FROM depts.dept
     AND employee_id NOT IN (SELECT employee_id FROM b))::BIGINT,
  (SELECT coalesce(sum(a.pay), 0) FROM a JOIN b USING (employee_id)
     WHERE a.dept IS NOT DISTINCT FROM depts.dept AND b.dept IS DISTINCT FROM a.dept)::BIGINT,
  (SELECT coalesce(sum(pay), 0) FROM b WHERE b.dept IS NOT DISTINCT FROM depts.dept
     AND employee_id NOT IN (SELECT employee_id FROM a))::BIGINT,
  (SELECT coalesce(sum(b.pay), 0) FROM a JOIN b USING (employee_id)
     WHERE b.dept IS NOT DISTINCT FROM depts.dept AND b.dept IS DISTINCT FROM a.dept)::BIGINT,
  (SELECT coalesce(sum(b.pay - a.pay), 0) FROM a JOIN b USING (employee_id)
     WHERE b.dept IS NOT DISTINCT FROM depts.dept AND b.dept IS NOT DISTINCT FROM a.dept)::BIGINT,
  (SELECT coalesce(sum(pay), 0) FROM b WHERE b.dept IS NOT DISTINCT FROM depts.dept)::BIGINT
FROM depts
"""

# DuckDB's levenshtein counts bytes, so names are recoded to one byte a letter first.
EMPLOYEES_REHIRED = f"""
WITH {EXPORTS},
a AS (SELECT *, lower(trim(employee_name)) AS n FROM old WHERE employee_id NOT IN (SELECT employee_id FROM new)),
b AS (SELECT *, lower(trim(employee_name)) AS n FROM new WHERE employee_id NOT IN (SELECT employee_id FROM old)),
letters AS (
  SELECT string_agg(c, '' ORDER BY c) AS found, left('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', count(*)::INT) AS codes
  FROM (SELECT DISTINCT unnest(string_split(n, '')) AS c FROM (SELECT n FROM a UNION SELECT n FROM b))
  WHERE unicode(c) > 127),
pairs AS (
  SELECT b.employee_id, a.employee_id AS former_id, b.employee_name, a.employee_name AS former_name,
         levenshtein(translate(a.n, found, codes), translate(b.n, found, codes)) AS edits
  FROM a JOIN b ON b.age IN (a.age, a.age + 1), letters)
SELECT employee_id, former_id, employee_name, former_name, edits FROM pairs WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY edits, former_id) = 1
"""
