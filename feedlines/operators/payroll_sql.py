"""Reference SQL (DuckDB) for the payroll jobs."""

from feedlines.sources.records_sql import SALARY_PARSED, integer_sql, with_ctes

_W = with_ctes(SALARY_PARSED)

AVG_SALARY_BY_SECTOR = _W + """
SELECT sector, avg(salary) AS avg_salary FROM salary_records GROUP BY sector"""

AVG_SALARY_BY_EMPLOYEE = _W + """
SELECT employee_id, avg(salary) AS avg_salary FROM salary_records GROUP BY employee_id"""

SECTOR_COUNT_BY_EMPLOYEE = """
SELECT split_part(line, ',', 1) AS employee_id, CAST(count(*) AS BIGINT) AS n_sectors
FROM salary_lines GROUP BY 1"""

DISTINCT_SECTORS_BY_EMPLOYEE = _W + """
SELECT employee_id, CAST(count(DISTINCT sector) AS BIGINT) AS n_sectors
FROM salary_records GROUP BY employee_id"""

SALARY_SUMMARY_BY_SECTOR = _W + """
SELECT sector, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS n_employees,
       min(salary) AS min_salary, max(salary) AS max_salary,
       CAST(sum(salary) AS BIGINT) AS total_salary, avg(salary) AS avg_salary
FROM salary_records GROUP BY sector"""

AVG_SALARY_BY_SECTOR_YEAR = _W + """
SELECT sector, year, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS n_employees, avg(salary) AS avg_salary
FROM salary_records GROUP BY sector, year"""

EMPLOYEE_SALARY_BY_YEAR = _W + """
SELECT employee_id, year, CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(salary) AS BIGINT) AS total_salary, avg(salary) AS avg_salary,
       CAST(count(DISTINCT sector) AS BIGINT) AS n_sectors
FROM salary_records GROUP BY employee_id, year"""

TOP_PAID_EMPLOYEES_BY_SECTOR = _W + """,
per_employee AS (
  SELECT sector, employee_id, avg(salary) AS avg_salary
  FROM salary_records GROUP BY sector, employee_id
)
SELECT sector, CAST(rank AS INTEGER) AS rank, employee_id, avg_salary FROM (
  SELECT *, row_number() OVER (PARTITION BY sector ORDER BY avg_salary DESC, employee_id) AS rank
  FROM per_employee
) WHERE rank <= 3"""

SECTOR_SALARY_TREND = _W + f""",
per_year AS (
  SELECT sector, {integer_sql('year')} AS year,
         CAST(count(*) AS BIGINT) AS n_records, avg(salary) AS avg_salary
  FROM salary_records
  WHERE {integer_sql('year')} IS NOT NULL
  GROUP BY 1, 2
),
with_prev AS (
  SELECT *, lag(year) OVER (PARTITION BY sector ORDER BY year) AS prev_year,
         lag(avg_salary) OVER (PARTITION BY sector ORDER BY year) AS prev_avg_salary
  FROM per_year
)
SELECT sector, year, n_records, avg_salary, prev_year, prev_avg_salary,
       avg_salary - prev_avg_salary AS change,
       CASE WHEN prev_avg_salary <> 0
            THEN (avg_salary - prev_avg_salary) / prev_avg_salary END AS pct_change
FROM with_prev"""
