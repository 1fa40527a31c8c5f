"""DuckDB reference queries for the plans in ``recovery``."""

from hireledger.plans.shared_sql import HIRE_COLUMNS, WITH_EXTRACT

BACKUP_RECORDS = f"""
{WITH_EXTRACT}
SELECT 'hired_employees' AS table_name, * FROM hires_in_backup_form UNION ALL BY NAME SELECT * FROM stored_lookups
"""

EXPORTED_HIRES = f"SELECT {HIRE_COLUMNS} FROM hired_employees"

LINEITEM_BACKUP = "SELECT * REPLACE (strftime(l_shipdate, '%Y-%m-%d %H:%M:%S') AS l_shipdate) FROM lineitem"

CHANGES_SINCE_BACKUP = f"""
{WITH_EXTRACT}
SELECT *, count(*) AS copies_change
FROM (FROM hires_in_backup_form EXCEPT ALL FROM hired_employees_backup) GROUP BY ALL
UNION ALL
SELECT *, -count(*) FROM (FROM hired_employees_backup EXCEPT ALL FROM hires_in_backup_form) GROUP BY ALL
"""

HIRES_TRUNCATED_TO_SECONDS = (
    "SELECT * REPLACE (date_trunc('second', hired_at) AS hired_at) FROM hired_employees"
)

RESTORED_TABLES = f"{WITH_EXTRACT} SELECT * FROM restorable_rows"

SELECTIVE_RESTORE_SUMMARY = f"""
{WITH_EXTRACT}
SELECT 'jobs' AS table_name, 'no_backup' AS status, count(*) AS rows_before, count(*) AS rows_after,
       count(DISTINCT id) AS ids_after, 0 AS set_aside
FROM jobs
UNION ALL
SELECT 'departments', 'not_requested', count(*), count(*), count(DISTINCT id), 0 FROM departments
UNION ALL
SELECT 'hired_employees', 'restored', (SELECT count(*) FROM hired_employees), count(*), count(DISTINCT id),
       (SELECT count(*) FROM hired_employees_backup) - count(*)
FROM restorable_hires
"""

HIRES_WITH_YEAR_RESTORED = f"""
{WITH_EXTRACT}
SELECT {HIRE_COLUMNS} FROM hired_employees WHERE year(hired_at) <> 2021
UNION ALL
SELECT {HIRE_COLUMNS} FROM restorable_hires WHERE year(hired_at) = 2021
"""

HIRES_AT_RECOVERY_POINT = f"""
{WITH_EXTRACT}
SELECT {HIRE_COLUMNS} FROM restorable_hires
UNION ALL
SELECT {HIRE_COLUMNS} FROM accepted_hires
WHERE delivered_at >= TIMESTAMP '2022-07-01' AND delivered_at < TIMESTAMP '2022-12-01'
"""

EXPECTED_DRILL_RESULT = f"""
{WITH_EXTRACT}
SELECT table_name, count(id) AS source_rows, count(id) AS restored_rows,
       count(*) FILTER (hired_at <> date_trunc('second', hired_at)) AS missing_exactly, 0::BIGINT AS missing_to_second
FROM table_names LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name
"""
