"""DuckDB reference queries for the plans in ``loading``."""

from hireledger.plans.shared_sql import (
    HIRE_COLUMNS,
    WITH_EXTRACT,
    validated_hires_sql,
    truncate_sql,
)

HIRES_AFTER_LOAD = f"""
{WITH_EXTRACT}
SELECT {HIRE_COLUMNS} FROM hired_employees UNION ALL SELECT {HIRE_COLUMNS} FROM accepted_hires
"""

LOAD_SUMMARY = f"""
{WITH_EXTRACT},
counts AS (
    SELECT table_name, (SELECT count(*) FROM stored_rows s WHERE s.table_name = t.table_name) AS rows_before,
           count(record_id) AS records, count(reason) AS rejected, count(record_id) - count(reason) AS loaded,
           count(*) FILTER (reason IS NULL AND strlen(name) > 255) AS names_cut
    FROM table_names t LEFT JOIN checked_records USING (table_name)
    GROUP BY table_name)
SELECT *, rows_before + loaded AS rows_after FROM counts
"""

ACCEPTED_ROWS = f"{WITH_EXTRACT} SELECT * FROM accepted_rows"

HIRES_FROM_CLEAN_FILES = (
    f"SELECT * REPLACE ({truncate_sql('name')} AS name) FROM hired_employees"
)

LOADED_FILES = f"""
{WITH_EXTRACT},
files AS (
    SELECT file_name, if(min(delivered_at) < TIMESTAMP '2022-01-01', 1, 2) AS run_no
    FROM hired_employees_csv GROUP BY file_name)
SELECT file_name, run_no, count(record_id) - count(reason) AS loaded, count(reason) AS rejected
FROM files LEFT JOIN checked_hires USING (file_name)
GROUP BY ALL
"""

REFERENCE_CHECK_STATUSES = f"""
{WITH_EXTRACT},
all_lookups AS (SELECT table_name, id FROM stored_lookups UNION SELECT table_name, id FROM accepted_lookups)
SELECT record_id, id, department_id, job_id,
       CASE WHEN department_id IN (SELECT id FROM departments) AND job_id IN (SELECT id FROM jobs) THEN 'loaded'
            WHEN department_id IN (SELECT id FROM all_lookups WHERE table_name = 'departments')
                 AND job_id IN (SELECT id FROM all_lookups WHERE table_name = 'jobs') THEN 'released'
            ELSE 'held'
       END AS status
FROM accepted_hires
"""

REPAIRED_HIRES = f"""
{WITH_EXTRACT},
rejects AS (
    SELECT record_id, raw_text AS text, string_split(raw_text, ',') AS parts
    FROM checked_hires WHERE reason IS NOT NULL AND NOT contains(raw_text, '"')),
attempts AS (
    SELECT record_id, 1 AS attempt, 'semicolons' AS repair, replace(text, ';', ',') AS raw_text
    FROM rejects WHERE len(parts) = 1
    UNION ALL
    SELECT record_id, 2, 'trailing_commas', rtrim(text, ',') FROM rejects
    UNION ALL
    SELECT record_id, 3, 'comma_in_name',
           parts[1] || ',"' || array_to_string(parts[2:-4], ',') || '",' || array_to_string(parts[-3:], ',')
    FROM rejects WHERE len(parts) > 5)
SELECT record_id, repair, id, {truncate_sql("name")} AS name, hired_at, department_id, job_id
FROM ({validated_hires_sql("attempts")})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY attempt) = 1
"""

HIRES_AND_WITHDRAWN_ROWS = f"""
{WITH_EXTRACT},
faulty AS (SELECT file_name FROM checked_hires GROUP BY file_name HAVING 10 * count(reason) > count(*))
SELECT {HIRE_COLUMNS}, faulty.file_name AS withdrawn_from FROM accepted_hires LEFT JOIN faulty USING (file_name)
UNION ALL
SELECT {HIRE_COLUMNS}, NULL FROM hired_employees
"""
