"""DuckDB reference queries for the plans in ``integrity``."""

from hireledger.plans.shared_sql import WITH_EXTRACT

_WITH_LOOKUP_REFERENCES = f"""
{WITH_EXTRACT},
uses AS (
    SELECT 'departments' AS table_name, department_id AS id, id AS employee, hired_at FROM hired_employees
    UNION ALL SELECT 'jobs', job_id, id, hired_at FROM hired_employees)
"""

DUPLICATE_IDS = f"""
{WITH_EXTRACT}
SELECT table_name, id, count(*) AS copies, count(DISTINCT s) AS variants
FROM stored_rows s GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_KEYS = f"""
{_WITH_LOOKUP_REFERENCES}
SELECT table_name AS lookup_name, id AS missing_id, count(*) AS hires, count(DISTINCT employee) AS employees,
       min(hired_at) AS first_hired_at, max(hired_at) AS last_hired_at
FROM uses ANTI JOIN stored_lookups USING (table_name, id)
GROUP BY ALL
"""

LOOKUPS_WITHOUT_HIRES = f"""
{_WITH_LOOKUP_REFERENCES}
SELECT table_name, id, name, count(*) FILTER (year(hired_at) < 2021) AS earlier_hires,
       max(hired_at) FILTER (year(hired_at) < 2021) AS last_hired_at
FROM (SELECT DISTINCT * FROM stored_lookups) LEFT JOIN uses USING (table_name, id)
GROUP BY ALL HAVING count(*) FILTER (year(hired_at) = 2021) = 0
"""

REPORT_RECONCILIATION = """
SELECT department_id, count(*) AS hires, count(*) FILTER (d = 0) AS unknown_department,
       count(*) FILTER (d > 0 AND j = 0) AS unknown_job,
       coalesce(sum(d * j - 1) FILTER (d > 0 AND j > 0), 0)::BIGINT AS overcounted,
       sum(d * j)::BIGINT AS quarterly_count, sum(d)::BIGINT AS department_count
FROM (
    SELECT department_id, (SELECT count(*) FROM departments WHERE id = h.department_id) AS d,
           (SELECT count(*) FROM jobs WHERE id = h.job_id) AS j
    FROM hired_employees h WHERE year(hired_at) = 2021)
GROUP BY ALL
"""

# Exact counts used to test the approximate distinct counts.
EXACT_EMPLOYEES = """
SELECT department_id, year(hired_at)::INT AS hire_year, count(*) AS hire_rows, count(DISTINCT id) AS employees
FROM hired_employees GROUP BY ALL
"""
