"""Reference SQL (DuckDB dialect) for the employee jobs, over tables registered as views by name."""

STAFF = "staff AS (SELECT DISTINCT ON (employee_id) * FROM employees)"

DEPARTMENT_AVERAGE_SALARY = f"""
WITH {STAFF}
SELECT department, avg(salary) AS avg_salary FROM staff GROUP BY department
"""

DEPARTMENT_SALARY_SUMMARY = f"""
WITH {STAFF}, d AS (SELECT DISTINCT dept_id, dept_name FROM departments)
SELECT d.dept_id, d.dept_name, count(DISTINCT s.employee_id) AS employees, min(s.salary) AS min_salary,
       max(s.salary) AS max_salary, avg(s.salary) AS avg_salary, CAST(sum(s.salary) AS BIGINT) AS total_salary
FROM staff s JOIN d ON s.department = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""

SALARY_RANK_IN_DEPARTMENT = f"""
WITH {STAFF}
SELECT employee_id, department, salary,
       CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC) AS INTEGER) AS salary_rank
FROM staff WHERE department IS NOT NULL AND salary IS NOT NULL
"""

EMPLOYEES_NAME_PREFIX = "SELECT * FROM employees WHERE starts_with(employee_name, 'm')"

PREFIX_EMPLOYEE_DEPARTMENT_NAMES = """
SELECT e.employee_name, d.dept_name
FROM employees e JOIN departments d ON e.department = d.dept_id
WHERE starts_with(e.employee_name, 'm')
"""

EMPLOYEE_DEPARTMENTS_INNER = "SELECT e.*, d.dept_id, d.dept_name FROM employees e JOIN departments d ON e.department = d.dept_id"
EMPLOYEE_DEPARTMENTS_LEFT = "SELECT e.*, d.dept_id, d.dept_name FROM employees e LEFT JOIN departments d ON e.department = d.dept_id"
EMPLOYEE_DEPARTMENTS_RIGHT = "SELECT e.*, d.dept_id, d.dept_name FROM employees e RIGHT JOIN departments d ON e.department = d.dept_id"

EMPLOYEES_WITHOUT_DEPARTMENT = """
SELECT DISTINCT employee_id, department FROM employees e
WHERE department IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.department)
"""

DEPARTMENTS_WITHOUT_EMPLOYEES = """
SELECT DISTINCT dept_id, dept_name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.department = d.dept_id)
"""

EMPLOYEE_STATE_DECODED = """
SELECT e.employee_id, e.employee_name, e.department, c.country_name AS state, e.salary, e.age
FROM employees e LEFT JOIN countries c ON e.state = c.country_code
"""

EMPLOYEE_BONUS = "SELECT *, CAST(salary AS BIGINT) * 2 AS bonus FROM employees"

EMPLOYEE_COLUMNS_REORDERED = "SELECT employee_id, employee_name, salary, state, age, department FROM employees"

EMPLOYEES_CSV_ROUNDTRIP = "SELECT * FROM employees"

EMPLOYEE_DIRECTORY_PUBLISH = """
SELECT e.employee_id, e.employee_name, e.salary, c.country_name AS state, e.age, e.department,
       CAST(e.salary AS BIGINT) * 2 AS bonus, DATE '2025-03-31' AS load_date
FROM employees e LEFT JOIN countries c ON e.state = c.country_code
"""

DEPARTMENT_HEADCOUNT_BY_COUNTRY = f"""
WITH {STAFF}, d AS (SELECT DISTINCT dept_id, dept_name FROM departments)
SELECT d.dept_name, c.country_name, count(DISTINCT s.employee_id) AS employees
FROM staff s JOIN d ON s.department = d.dept_id JOIN countries c ON s.state = c.country_code
GROUP BY d.dept_name, c.country_name
"""
