"""SQL fragments shared by several plans: the record validation rules and the two reports."""

from __future__ import annotations

from hireledger.tables import NULL_MARKERS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))

HIRE_COLUMNS = "id, name, hired_at, department_id, job_id"


def split_sql(source: str, fields: list[str]) -> str:
    """Build a query that parses non-blank CSV records into ``<field>_text`` columns and a ``malformed`` flag."""
    pattern = (
        f"^({_CSV_FIELD_PATTERN})"
        + f"(?:,({_CSV_FIELD_PATTERN}))?" * (len(fields) - 1)
        + "$"
    )
    unquote_exprs = ", ".join(
        f"""if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}) AS {name}_text"""
        for name in fields
    )
    null_exprs = ", ".join(
        f"if({name}_text IN ({_NULL_MARKERS_SQL}), NULL, {name}_text) AS {name}_text"
        for name in fields
    )
    return f"""
        SELECT * REPLACE ({null_exprs}) FROM (
            SELECT * EXCLUDE (f), {unquote_exprs} FROM (
                SELECT *, NOT regexp_matches(raw_text, '{pattern}') AS malformed,
                       regexp_extract(raw_text, '{pattern}', {fields}) AS f
                FROM {source} WHERE trim(raw_text, ' ' || chr(9)) <> ''))"""


def parse_number_sql(column: str, allow_fraction: bool = False) -> str:
    """Build an expression that parses a string column as BIGINT, or null if invalid."""
    pattern = r"^ *([+-]?\d+)(\.\d+)? *$" if allow_fraction else r"^ *([+-]?\d+) *$"
    return f"try_cast(regexp_extract({column}, '{pattern}', 1) AS BIGINT)"


def parse_time_sql(column: str) -> str:
    """Build an expression that parses a string column as a timestamp, or null if invalid."""
    date_pattern = r"(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})"
    time_pattern = r"((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    pattern = rf"^ *{date_pattern}(?:[T ]{time_pattern}(?:Z|[+-]\d\d:\d\d)?)? *$"
    date_expr = f"regexp_extract({column}, '{pattern}', 1)"
    return f"""
        if(contains({date_expr}, '0000'), NULL,
           try_strptime({date_expr}, ['%Y-%m-%d', '%m/%d/%Y'])::DATE
           + coalesce(try_cast(regexp_extract({column}, '{pattern}', 2) AS TIME), TIME '00:00:00'))"""


def truncate_sql(column: str) -> str:
    """Build an expression that truncates a string column to at most 255 bytes."""
    max_chars = f"len([n FOR n IN range(1, 256) IF strlen(left({column}, n)) <= 255])"
    return f"CASE WHEN strlen({column}) <= 255 THEN {column} ELSE left({column}, {max_chars}) END"


def validated_hires_sql(source: str) -> str:
    """Build a query that returns non-blank hire records with raw fields, typed values and a rejection ``reason``."""
    return f"""
        SELECT *,
               CASE WHEN malformed THEN 'malformed'
                    WHEN id_text || name_text || hired_at_text || department_id_text || job_id_text IS NULL
                        THEN 'missing'
                    WHEN id IS NULL OR department_id IS NULL OR job_id IS NULL THEN 'bad_number'
                    WHEN hired_at IS NULL THEN 'bad_time'
               END AS reason
        FROM (
            SELECT *, {parse_number_sql("id_text")} AS id, name_text AS name, {parse_time_sql("hired_at_text")} AS hired_at,
                   {parse_number_sql("department_id_text", True)} AS department_id,
                   {parse_number_sql("job_id_text", True)} AS job_id
            FROM ({split_sql(source, ["id", "name", "hired_at", "department_id", "job_id"])}))"""


def quarterly_sql(
    hires: str, departments: str = "departments", jobs: str = "jobs", more: str = ""
) -> str:
    """Build the 2021 quarterly report query using plain joins, appending any extra aggregates in ``more``."""
    quarter_counts = ", ".join(
        f"count(*) FILTER (quarter(h.hired_at) = {n}) AS q{n}" for n in range(1, 5)
    )
    return f"""
        SELECT d.department, j.job, {quarter_counts} {more}
        FROM {hires} h JOIN {departments} d ON d.id = h.department_id JOIN {jobs} j ON j.id = h.job_id
        WHERE year(h.hired_at) = 2021
        GROUP BY ALL"""


def above_mean_sql(hires: str, departments: str = "departments") -> str:
    """Build the query for departments whose 2021 hire count exceeds the mean, using a plain join."""
    return f"""
        WITH of_year AS (SELECT * FROM {hires} WHERE year(hired_at) = 2021),
        paired AS (
            SELECT d.id, d.department, count(*) AS hired
            FROM of_year h JOIN {departments} d ON d.id = h.department_id
            GROUP BY ALL)
        SELECT * FROM paired WHERE hired > (SELECT count(*) / count(DISTINCT department_id) FROM of_year)"""


# Shared WITH clause for most queries. Each uses the CTEs it needs and may append its own after a comma.
WITH_EXTRACT = f"""
WITH checked_hires AS ({validated_hires_sql("hired_employees_csv")}),
accepted_hires AS (SELECT * REPLACE ({truncate_sql("name")} AS name) FROM checked_hires WHERE reason IS NULL),
lookup_records AS (
    SELECT 'departments' AS table_name, * FROM departments_csv UNION ALL SELECT 'jobs', * FROM jobs_csv),
checked_lookups AS (
    SELECT *,
           CASE WHEN malformed THEN 'malformed'
                WHEN id_text || name_text IS NULL THEN 'missing'
                WHEN id IS NULL THEN 'bad_number'
           END AS reason
    FROM (
        SELECT *, {parse_number_sql("id_text")} AS id, name_text AS name
        FROM ({split_sql("lookup_records", ["id", "name"])}))),
accepted_lookups AS (SELECT * REPLACE ({truncate_sql("name")} AS name) FROM checked_lookups WHERE reason IS NULL),
checked_records AS (
    SELECT 'hired_employees' AS table_name, * FROM checked_hires UNION ALL BY NAME SELECT * FROM checked_lookups),
accepted_rows AS (
    SELECT 'hired_employees' AS table_name, {HIRE_COLUMNS} FROM accepted_hires
    UNION ALL BY NAME SELECT table_name, id, name FROM accepted_lookups),
stored_lookups AS (
    SELECT 'departments' AS table_name, id, department AS name FROM departments
    UNION ALL SELECT 'jobs', id, job FROM jobs),
stored_rows AS (
    SELECT 'hired_employees' AS table_name, {HIRE_COLUMNS} FROM hired_employees
    UNION ALL BY NAME SELECT * FROM stored_lookups),
hires_in_backup_form AS (
    SELECT id, name, strftime(hired_at, '%Y-%m-%d %H:%M:%S') AS fecha, department_id AS departament_id, job_id
    FROM hired_employees),
backed_up_lookups AS (
    SELECT 'departments' AS table_name, id, departament AS name FROM departments_backup
    UNION ALL SELECT 'jobs', id, job FROM jobs_backup),
restorable_hires AS (
    SELECT id, name, try_strptime(fecha, '%Y-%m-%d %H:%M:%S') AS hired_at, departament_id AS department_id, job_id
    FROM hired_employees_backup
    WHERE COLUMNS(*) IS NOT NULL AND strftime(hired_at, '%Y-%m-%d %H:%M:%S') = fecha AND year(hired_at) > 0),
restorable_rows AS (
    SELECT 'hired_employees' AS table_name, * FROM restorable_hires
    UNION ALL BY NAME SELECT * FROM backed_up_lookups WHERE COLUMNS(*) IS NOT NULL),
table_names AS (SELECT unnest(['jobs', 'departments', 'hired_employees']) AS table_name)
"""
