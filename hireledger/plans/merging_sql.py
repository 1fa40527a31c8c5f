"""DuckDB reference queries for the plans in ``merging``."""

from hireledger.plans.shared_sql import HIRE_COLUMNS, WITH_EXTRACT

HIRES_WITH_NEW_IDS = f"""
{WITH_EXTRACT}
SELECT {HIRE_COLUMNS} FROM hired_employees
UNION ALL
SELECT {HIRE_COLUMNS} FROM accepted_hires ANTI JOIN hired_employees USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at, record_id) = 1
"""

UPSERTED_HIRES = f"""
{WITH_EXTRACT},
winners AS (
    SELECT {HIRE_COLUMNS} FROM accepted_hires
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, record_id DESC) = 1)
SELECT w.*,
       CASE WHEN count(s.id) = 0 THEN 'inserted'
            WHEN count(s.id) = 1 AND bool_and(s = w) THEN 'unchanged'
            ELSE 'updated'
       END AS outcome
FROM winners w LEFT JOIN hired_employees s ON s.id = w.id
GROUP BY ALL
UNION ALL
SELECT {HIRE_COLUMNS}, 'kept' FROM hired_employees ANTI JOIN winners USING (id)
"""

UPSERTED_LOOKUPS = f"""
{WITH_EXTRACT},
winners AS (
    SELECT table_name, id, name FROM accepted_lookups
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY delivered_at DESC, record_id DESC) = 1)
SELECT w.*,
       CASE WHEN count(s.id) = 0 THEN 'inserted'
            WHEN count(s.id) = 1 AND bool_and(s.name = w.name) THEN 'unchanged'
            ELSE 'updated'
       END AS outcome
FROM winners w LEFT JOIN stored_lookups s ON s.table_name = w.table_name AND s.id = w.id
GROUP BY ALL
UNION ALL
SELECT *, 'kept' FROM stored_lookups ANTI JOIN winners USING (table_name, id)
"""

NAME_HISTORY = f"""
{WITH_EXTRACT},
deliveries AS (
    SELECT table_name, id, name, delivered_at FROM accepted_lookups
    QUALIFY row_number() OVER (PARTITION BY table_name, id, delivered_at ORDER BY record_id DESC) = 1),
changes AS (
    SELECT * FROM deliveries
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY table_name, id ORDER BY delivered_at))
SELECT table_name, id, (row_number() OVER in_order)::INT AS version_no, name,
       delivered_at AS valid_from, lead(delivered_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY table_name, id ORDER BY delivered_at)
"""

NAMES_AT_HIRE_TIME = f"""
WITH versions AS (
    SELECT *, if(version_no = 1, TIMESTAMP '0001-01-01', valid_from) AS since FROM ({NAME_HISTORY}))
SELECT h.*, d.name AS department, d.version_no AS department_version, j.name AS job, j.version_no AS job_version
FROM hired_employees h
ASOF LEFT JOIN (FROM versions WHERE table_name = 'departments') d ON d.id = h.department_id AND h.hired_at >= d.since
ASOF LEFT JOIN (FROM versions WHERE table_name = 'jobs') j ON j.id = h.job_id AND h.hired_at >= j.since
"""

DISTINCT_STORED_HIRES = f"SELECT DISTINCT {HIRE_COLUMNS} FROM hired_employees"
