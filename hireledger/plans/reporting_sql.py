"""DuckDB reference queries for the plans in ``reporting``."""

from hireledger.plans.shared_sql import (
    HIRE_COLUMNS,
    WITH_EXTRACT,
    above_mean_sql,
    quarterly_sql,
)

_JOINED_HIRES = "hired_employees h JOIN departments d ON d.id = h.department_id JOIN jobs j ON j.id = h.job_id"
_QUARTER_COUNTS = ", ".join(
    f"count(*) FILTER (quarter(hired_at) = {n}) AS q{n}" for n in range(1, 5)
)

HIRES_BY_QUARTER = f"{quarterly_sql('hired_employees')} ORDER BY department, job"

DEPARTMENTS_ABOVE_MEAN = (
    f"{above_mean_sql('hired_employees')} ORDER BY hired DESC, id, department"
)

PUBLISHED_REPORTS = f"""
SELECT report, row_no, id, department, job, q1, q2, q3, q4, hired FROM (
    SELECT 'hires_by_quarter' AS report, row_number() OVER (ORDER BY department, job) AS row_no, *
    FROM ({HIRES_BY_QUARTER})
    UNION ALL BY NAME
    SELECT 'departments_above_mean' AS report, row_number() OVER (ORDER BY hired DESC, id, department) AS row_no, *
    FROM ({DEPARTMENTS_ABOVE_MEAN}))
"""

HIRES_OF_YEAR = f"""
SELECT h.id, h.name, h.hired_at, quarter(h.hired_at)::INT AS hire_quarter, d.department, j.job
FROM {_JOINED_HIRES} WHERE year(h.hired_at) = 2021
"""

HIRES_PER_DEPARTMENT = """
SELECT department_id, department_id IN (SELECT id FROM departments) AS known, hires,
       avg(hires) OVER () AS mean_hires, hires > avg(hires) OVER () AS above_mean
FROM (SELECT department_id, count(*) AS hires FROM hired_employees WHERE year(hired_at) = 2021 GROUP BY ALL)
"""

HIRES_BY_QUARTER_ALL_YEARS = f"""
SELECT year(hired_at)::INT AS hire_year, department, job, {_QUARTER_COUNTS} FROM {_JOINED_HIRES} GROUP BY ALL
"""

REFRESHED_QUARTERLY_REPORT = f"""
{WITH_EXTRACT},
all_hires AS (
    SELECT {HIRE_COLUMNS}, false AS is_new FROM hired_employees
    UNION ALL SELECT {HIRE_COLUMNS}, true FROM accepted_hires)
{quarterly_sql("all_hires", more=", count(*) FILTER (is_new) AS added")}
"""

DEPARTMENTS_ABOVE_MEAN_ALL_YEARS = """
WITH RECURSIVE means AS (
    SELECT year(hired_at)::INT AS hire_year, count(*) / count(DISTINCT department_id) AS mean_hires
    FROM hired_employees GROUP BY ALL),
paired AS (
    SELECT year(hired_at)::INT AS hire_year, d.id, d.department, count(*) AS hired
    FROM hired_employees h JOIN departments d ON d.id = h.department_id GROUP BY ALL),
above AS (SELECT * FROM paired JOIN means USING (hire_year) WHERE hired > mean_hires),
runs AS (
    SELECT *, 1 AS streak FROM above
    UNION ALL
    SELECT a.*, r.streak + 1
    FROM runs r JOIN above a ON a.id = r.id AND a.department = r.department AND a.hire_year = r.hire_year + 1)
SELECT hire_year, id, department, hired, mean_hires, max(streak) AS streak FROM runs GROUP BY ALL
"""

HIRING_SUBTOTALS = f"""
SELECT CASE WHEN department IS NULL AND job IS NULL THEN 'total'
            WHEN department IS NULL THEN 'job'
            WHEN job IS NULL THEN 'department'
            ELSE 'detail'
       END AS grain,
       department, job, {_QUARTER_COUNTS}, count(*) AS hires
FROM {_JOINED_HIRES} WHERE year(hired_at) = 2021
GROUP BY CUBE (department, job) HAVING count(*) > 0
"""

TOP_JOBS_PER_DEPARTMENT = f"""
SELECT department, row_number() OVER (PARTITION BY department ORDER BY hires DESC, job)::INT AS place, job, hires,
       hires / sum(hires) OVER (PARTITION BY department) AS share
FROM (SELECT department, job, count(*) AS hires FROM {_JOINED_HIRES} WHERE year(hired_at) = 2021 GROUP BY ALL)
QUALIFY place <= 3
"""

MONTHLY_HIRING_TREND = """
WITH counts AS (
    SELECT department_id, month(hired_at) AS hire_month,
           count(*) FILTER (year(hired_at) = 2021) AS this_year, count(*) FILTER (year(hired_at) = 2020) AS last_year
    FROM hired_employees WHERE year(hired_at) IN (2020, 2021) GROUP BY ALL),
months AS (SELECT department_id, unnest(range(1, 13)) AS hire_month FROM (SELECT DISTINCT department_id FROM counts))
SELECT department_id, hire_month::INT AS hire_month, coalesce(this_year, 0) AS hires,
       sum(hires) OVER (PARTITION BY department_id ORDER BY hire_month)::BIGINT AS year_to_date,
       coalesce(last_year, 0) AS prior_year_hires, (hires - last_year) / nullif(last_year, 0) AS growth
FROM months LEFT JOIN counts USING (department_id, hire_month)
"""

HIRING_SPIKES = """
WITH daily AS (SELECT department_id, hired_at::DATE AS hire_date, count(*) AS hires FROM hired_employees GROUP BY ALL)
SELECT d.department_id, d.hire_date, d.hires, coalesce(sum(p.hires), 0)::BIGINT AS prior_hires
FROM daily d
LEFT JOIN daily p ON p.department_id = d.department_id AND p.hire_date BETWEEN d.hire_date - 28 AND d.hire_date - 1
WHERE d.hires >= 5
GROUP BY ALL HAVING 28 * d.hires > 5 * prior_hires
"""
