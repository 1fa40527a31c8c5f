"""Checks for violations of the warehouse's unenforced key constraints, and their effect on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.functions.times import in_years, up_to_year
from hireledger.operators.reports import REPORT_YEAR
from hireledger.scaling.joins import lookup_join
from hireledger.tables import Lookup

# 2**14 HyperLogLog registers give a standard error of about 0.8%, using at most 16 KB per group.
_SKETCH_BITS = 14


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count (``copies``) and distinct row count (``variants``).

    Identical rows are pre-aggregated before the shuffle, and an id's distinct rows are spread across tasks.
    """
    return (
        df.groupBy(*df.columns)
        .agg(*exprs("count(*) AS equal_rows"))
        .groupBy("id")
        .agg(*exprs("sum(equal_rows) AS copies", "count(*) AS variants"))
        .filter("copies > 1")
    )


def find_orphan_keys(
    hires: DataFrame, lookup_df: DataFrame, lookup: Lookup
) -> DataFrame:
    """Return the foreign keys missing from the lookup, with a summary of the hires each drops from the reports."""
    lookup_keys = lookup_df.selectExpr(f"id AS {lookup.key}").distinct()
    return (
        lookup_join(
            hires.selectExpr(lookup.key, "id", "hired_at"),
            lookup_keys,
            lookup.key,
            "left_anti",
        )
        .groupBy(*exprs(f"{lookup.key} AS missing_id"))
        .agg(
            *exprs(
                "count(*) AS hires",
                "count(DISTINCT id) AS employees",
                "min(hired_at) AS first_hired_at",
                "max(hired_at) AS last_hired_at",
            )
        )
    )


def find_lookups_without_hires(
    hires: DataFrame, lookup_df: DataFrame, lookup: Lookup, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the lookup ids and names with no hires in ``year``, with their earlier hire count and last hire time."""
    hire_stats = (
        hires.filter(up_to_year("hired_at", year))
        .groupBy(*exprs(f"{lookup.key} AS id"))
        .agg(*exprs("count(*) AS hires", "max(hired_at) AS last_hired_at"))
    )
    return (
        lookup_df.selectExpr("id", f"{lookup.name_column} AS name")
        .distinct()
        .join(hire_stats, "id", "left")
        .filter(f"last_hired_at IS NULL OR {up_to_year('last_hired_at', year - 1)}")
        .selectExpr(
            "id", "name", "coalesce(hires, 0) AS earlier_hires", "last_hired_at"
        )
    )


def reconcile_reports(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile hires per department id with each report's count, accounting for missing and duplicate lookup ids.

    ``quarterly_count = hires - unknown_department - unknown_job + overcounted``.
    """
    hire_counts = (
        hires.filter(in_years("hired_at", year))
        .groupBy("department_id", "job_id")
        .agg(*exprs("count(*) AS n"))
    )
    department_counts = departments.groupBy(*exprs("id AS department_id")).agg(
        *exprs("count(*) AS d")
    )
    job_counts = jobs.groupBy(*exprs("id AS job_id")).agg(*exprs("count(*) AS j"))
    return (
        hire_counts.join(department_counts, "department_id", "left")
        .join(job_counts, "job_id", "left")
        .selectExpr("department_id", "n", "coalesce(d, 0) AS d", "coalesce(j, 0) AS j")
        .groupBy("department_id")
        .agg(
            *exprs(
                "sum(n) AS hires",
                "sum(if(d = 0, n, 0)) AS unknown_department",
                "sum(if(d > 0 AND j = 0, n, 0)) AS unknown_job",
                "sum(n * greatest(d * j - 1, 0)) AS overcounted",
                "sum(n * d * j) AS quarterly_count",
                "sum(n * d) AS department_count",
            )
        )
    )


def estimate_distinct_employees(hires: DataFrame) -> DataFrame:
    """Return the exact ``hire_rows`` and approximate distinct ``employees`` per department and year.

    Only one HyperLogLog sketch per group and task is shuffled, whereas an exact count would shuffle every id.
    """
    return hires.groupBy(*exprs("department_id", "year(hired_at) AS hire_year")).agg(
        *exprs(
            "count(*) AS hire_rows",
            f"hll_sketch_estimate(hll_sketch_agg(id, {_SKETCH_BITS})) AS employees",
        )
    )
