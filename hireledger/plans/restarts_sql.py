"""DuckDB reference queries for the plans in ``restarts``."""

from hireledger.plans.shared_sql import WITH_EXTRACT

_STAGES = (
    "(SELECT unnest(['stopped', 'finished']) AS stage, table_name FROM table_names)"
)

TABLES_AFTER_LOAD = (
    f"{WITH_EXTRACT} SELECT * FROM stored_rows UNION ALL SELECT * FROM accepted_rows"
)

BACKUPS_PER_STAGE = f"""
{WITH_EXTRACT},
held AS (
    SELECT 'stopped' AS stage, 'hired_employees' AS table_name, id FROM hired_employees_backup
    UNION ALL SELECT 'stopped', table_name, id FROM stored_lookups
    UNION ALL SELECT 'finished', table_name, id FROM stored_rows)
SELECT stage, table_name, count(held.stage) AS records, count(DISTINCT id) AS distinct_ids
FROM {_STAGES} LEFT JOIN held USING (stage, table_name)
GROUP BY ALL
"""

TABLES_PER_STAGE = f"""
{WITH_EXTRACT},
held AS (
    SELECT 'stopped' AS stage, 'hired_employees' AS table_name, id FROM hired_employees
    UNION ALL SELECT 'stopped', table_name, id FROM restorable_rows WHERE table_name <> 'hired_employees'
    UNION ALL SELECT 'finished', table_name, id FROM restorable_rows)
SELECT stage, table_name, count(id) AS table_rows, count(DISTINCT id) AS distinct_ids
FROM {_STAGES} LEFT JOIN held USING (stage, table_name)
GROUP BY ALL
"""
