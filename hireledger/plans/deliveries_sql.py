"""DuckDB reference queries for the plans in ``deliveries``."""

from hireledger.plans.shared_sql import WITH_EXTRACT

SCANNED_HIRES = f"""
{WITH_EXTRACT}
SELECT record_id, id_text AS id, name_text AS name, hired_at_text AS hired_at,
       department_id_text AS department_id, job_id_text AS job_id, malformed
FROM checked_hires
"""

HIRE_VALIDATION_RESULTS = f"""
{WITH_EXTRACT}
SELECT record_id, reason, id, name, hired_at, department_id, job_id FROM checked_hires WHERE reason IS NULL
UNION ALL BY NAME
SELECT record_id, reason, raw_text FROM checked_hires WHERE reason IS NOT NULL
"""

LOOKUP_VALIDATION_RESULTS = f"""
{WITH_EXTRACT}
SELECT table_name, record_id, reason, id, name FROM checked_lookups WHERE reason IS NULL
UNION ALL BY NAME
SELECT table_name, record_id, reason, raw_text FROM checked_lookups WHERE reason IS NOT NULL
"""

REJECTS_PER_FILE = f"""
{WITH_EXTRACT},
files AS (
    SELECT table_name, file_name FROM lookup_records UNION SELECT 'hired_employees', file_name FROM hired_employees_csv)
SELECT table_name, file_name, count(record_id) AS records, count(record_id) - count(reason) AS accepted,
       count(*) FILTER (reason = 'malformed') AS malformed, count(*) FILTER (reason = 'missing') AS missing,
       count(*) FILTER (reason = 'bad_number') AS bad_number, count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(reason) / nullif(count(record_id), 0) AS reject_share
FROM files LEFT JOIN checked_records USING (table_name, file_name)
GROUP BY table_name, file_name
"""

FIELD_PROFILE = f"""
{WITH_EXTRACT},
fields AS (
    SELECT table_name,
           unnest(if(table_name = 'hired_employees', ['id', 'name', 'hired_at', 'department_id', 'job_id'],
                     ['id', 'name'])) AS field_name
    FROM table_names),
field_values AS (
    SELECT table_name, record_id,
           unnest(['id', 'name', 'hired_at', 'department_id', 'job_id']) AS field_name,
           unnest([id_text, name_text, hired_at_text, department_id_text, job_id_text]) AS text,
           unnest([id IS NULL, false, hired_at IS NULL, department_id IS NULL, job_id IS NULL]) AS unreadable
    FROM checked_records WHERE NOT malformed)
SELECT table_name, field_name, count(record_id) - count(text) AS missing, count(text) AS present,
       count(text) FILTER (unreadable) AS invalid,
       count(text) FILTER (field_name = 'name' AND strlen(text) > 255) AS too_long,
       count(DISTINCT text) AS distinct_texts, max(strlen(text))::INT AS max_bytes
FROM fields LEFT JOIN field_values USING (table_name, field_name)
GROUP BY ALL
"""

OUTSTANDING_REJECTS = f"""
{WITH_EXTRACT}
SELECT id, count(*) OVER of_id AS attempts, min(delivered_at) OVER of_id AS first_delivered_at, reason, raw_text
FROM checked_hires
WHERE reason <> 'malformed' AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM hired_employees UNION SELECT id FROM accepted_hires)
WINDOW of_id AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, record_id DESC) = 1
"""

LATE_HIRES_BY_QUARTER = f"""
{WITH_EXTRACT},
firsts AS (
    SELECT hired_at, delivered_at, date_trunc('quarter', hired_at) + INTERVAL 3 MONTH AS closed_at
    FROM accepted_hires QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at, record_id) = 1)
SELECT year(hired_at)::INT AS hire_year, quarter(hired_at)::INT AS hire_quarter, count(*) AS hires,
       count(*) FILTER (delivered_at >= closed_at) AS late,
       count(*) FILTER (delivered_at >= closed_at + INTERVAL 30 DAY) AS very_late,
       max(delivered_at) AS complete_at
FROM firsts GROUP BY ALL
"""

# Exact per-record lags, used to test the approximate quantiles.
DELIVERY_LAGS = f"""
{WITH_EXTRACT}
SELECT date_trunc('month', delivered_at)::DATE AS delivery_month, delivered_at::DATE - hired_at::DATE AS days
FROM accepted_hires
"""

RESENT_FILES = """
WITH records AS (
    SELECT file_name, if(trim(raw_text, ' ' || chr(9)) = '', NULL, raw_text) AS text,
           min(delivered_at) OVER (PARTITION BY file_name) AS arrived_at
    FROM hired_employees_csv),
placed AS (SELECT *, rank() OVER (PARTITION BY text ORDER BY arrived_at, file_name) AS place FROM records),
files AS (
    SELECT file_name, arrived_at, count(text) AS records, count(text) FILTER (place > 1) AS seen_before,
           list(text ORDER BY text) FILTER (text IS NOT NULL) AS texts
    FROM placed GROUP BY ALL)
SELECT file_name, arrived_at, records, seen_before,
       if(records > 0, nullif(first(file_name) OVER alike, file_name), NULL) AS copy_of
FROM files
WINDOW alike AS (PARTITION BY texts ORDER BY arrived_at, file_name)
"""
