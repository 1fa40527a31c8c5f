"""DuckDB reference queries for the plans in ``life_cycle``."""

from hireledger.plans.shared_sql import WITH_EXTRACT, above_mean_sql, quarterly_sql

_WITH_LOADED = f"""
{WITH_EXTRACT},
loaded_departments AS (SELECT id, name AS department FROM accepted_lookups WHERE table_name = 'departments'),
loaded_jobs AS (SELECT id, name AS job FROM accepted_lookups WHERE table_name = 'jobs')
"""

DELIVERED_HIRES_BY_QUARTER = f"""
{_WITH_LOADED} {quarterly_sql("accepted_hires", "loaded_departments", "loaded_jobs")} ORDER BY department, job
"""

DELIVERED_DEPARTMENTS_ABOVE_MEAN = f"""
{_WITH_LOADED}
SELECT * FROM ({above_mean_sql("accepted_hires", "loaded_departments")}) ORDER BY hired DESC, id, department
"""

TABLE_SIZES_PER_CALL = f"""
{_WITH_LOADED}
SELECT call_no, action_name, wrote,
       lookup_loads * (SELECT count(*) FROM loaded_jobs) AS job_rows,
       lookup_loads * (SELECT count(*) FROM loaded_departments) AS department_rows,
       hire_loads * (SELECT count(*) FROM accepted_hires) AS hire_rows
FROM (VALUES (1, 'BACKUP', false, NULL, NULL), (2, 'LOAD', false, NULL, NULL), (3, 'LOAD', true, 1, 1),
             (4, 'BACKUP', true, 1, 1), (5, 'LOAD', true, 2, 2), (6, 'RESTORE', false, 2, 2),
             (7, 'RESTORE', true, 2, 1), (8, 'PURGE', false, 2, 1))
     AS calls (call_no, action_name, wrote, lookup_loads, hire_loads)
"""
