"""DuckDB SQL equivalents of the plans in ``streams``."""

from hireledger.plans.shared_sql import (
    HIRE_COLUMNS,
    WITH_EXTRACT,
    above_mean_sql,
    quarterly_sql,
)

LOADED_AND_REJECTED = f"""
{WITH_EXTRACT}
SELECT record_id, reason, {HIRE_COLUMNS} FROM accepted_hires
UNION ALL BY NAME
SELECT record_id, reason, raw_text FROM checked_hires WHERE reason IS NOT NULL
"""

DISTINCT_DELIVERED_HIRES = (
    f"{WITH_EXTRACT} SELECT DISTINCT {HIRE_COLUMNS} FROM accepted_hires"
)

CURRENT_HIRES = f"""
{WITH_EXTRACT}
SELECT {HIRE_COLUMNS}, record_id, delivered_at, count(*) OVER (PARTITION BY id) AS records
FROM accepted_hires
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, record_id DESC) = 1
"""

FINAL_HIRES_BY_QUARTER = f"{WITH_EXTRACT} {quarterly_sql('accepted_hires')}"

FINAL_DEPARTMENTS_ABOVE_MEAN = above_mean_sql("hired_employees")

WEEKLY_REJECTS = f"""
{WITH_EXTRACT}
SELECT date_trunc('week', delivered_at)::DATE AS week_start, count(*) AS records, count(reason) AS rejected,
       count(reason) / count(*) AS reject_share, 10 * count(reason) > count(*) AS alert
FROM checked_hires GROUP BY ALL
"""
