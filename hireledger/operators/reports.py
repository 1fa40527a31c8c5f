"""The two hiring reports, and the views of them that explain or extend them.

The warehouse enforces no keys, so a hire pairs with every lookup row that has its id: unknown ids
drop out and repeated ones multiply. Hires are counted per key first and lookups are collapsed to
their number of copies, so those pairings are multiplied rather than produced, and the joins see
one row per key however many hires a single department has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from hireledger.functions.sql import exprs
from hireledger.functions.times import in_years
from hireledger.scaling.joins import lookup_join
from hireledger.tables import DEPARTMENT_LOOKUP, JOB_LOOKUP, Lookup

REPORT_YEAR = 2021
QUARTERS = ("q1", "q2", "q3", "q4")

_YEAR_TOTAL_EXPR = " + ".join(QUARTERS)


def hires_by_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The year's hires per department name and job name as ``q1`` to ``q4``, ordered by the names."""
    return quarterly_counts(hires, departments, jobs, year).orderBy("department", "job")


def quarterly_counts(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The rows of ``hires_by_quarter``, unordered. Ids that share a name are merged."""
    return _count_by_quarter(
        hires.filter(in_years("hired_at", year)), departments, jobs
    )


def quarterly_counts_by_year(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """``quarterly_counts`` for every ``hire_year``, from one pass over the hires."""
    return _count_by_quarter(_with_year(hires), departments, jobs, "hire_year")


def add_quarterly_counts(report: DataFrame, addition: DataFrame) -> DataFrame:
    """The sum of two quarterly reports; ``added`` is each row's part that came from the second."""
    columns = ["department", "job", *QUARTERS]
    return (
        report.selectExpr(*columns, "0L AS added")
        .union(addition.selectExpr(*columns, f"{_YEAR_TOTAL_EXPR} AS added"))
        .groupBy("department", "job")
        .agg(*exprs(*(f"sum({count}) AS {count}" for count in (*QUARTERS, "added"))))
    )


def departments_above_mean(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The departments that hired strictly more than the year's mean, most hires first."""
    return filter_above_mean(count_per_department(hires, year), departments).orderBy(
        desc("hired"), "id", "department"
    )


def count_per_department(hires: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """The year's ``hires`` per ``department_id``, known or not. Works on streams too."""
    return _count_per_department(hires.filter(in_years("hired_at", year)))


def filter_above_mean(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """The ``id``, ``department`` and ``hired`` of departments above the mean of ``count_per_department``.

    The mean is taken before the join: ids that ``departments`` lacks count, departments without
    hires do not, and a department stored twice doubles its own ``hired`` but not the mean.
    """
    # For whole numbers, exceeding the mean is the same as exceeding its whole part.
    whole_mean = counts.selectExpr("sum(hires) DIV nullif(count(*), 0)").scalar()
    return _join_department_names(counts, departments).filter(
        expr("hired") > whole_mean
    )


def hires_per_department(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Every department id's hires beside the mean, including the ids that the reports hide."""
    counts = count_per_department(hires, year)
    known = departments.selectExpr("id AS department_id", "true AS known").distinct()
    return (
        counts.join(known, "department_id", "left")
        .withColumn("mean_hires", counts.selectExpr("avg(hires)").scalar())
        .selectExpr(
            "department_id",
            "known IS NOT NULL AS known",
            "hires",
            "mean_hires",
            "hires > mean_hires AS above_mean",
        )
    )


def departments_above_mean_by_year(
    hires: DataFrame, departments: DataFrame
) -> DataFrame:
    """The departments above each year's mean; ``streak`` counts the years in a row they have been."""
    counts = _count_per_department(_with_year(hires), "hire_year")
    means = counts.groupBy("hire_year").agg(*exprs("avg(hires) AS mean_hires"))
    above = _join_department_names(
        counts.join(means, "hire_year"), departments, "hire_year", "mean_hires"
    ).filter("hired > mean_hires")
    # Year minus position stays the same for as long as no year is skipped.
    return above.selectExpr(
        "*",
        "hire_year - row_number() OVER (PARTITION BY id, department ORDER BY hire_year) AS run",
    ).selectExpr(
        "hire_year",
        "id",
        "department",
        "hired",
        "mean_hires",
        "row_number() OVER (PARTITION BY id, department, run ORDER BY hire_year) AS streak",
    )


def hires_of_year(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The year's individual hires with department and job names: the detail behind the quarterly report."""
    detail = hires.filter(in_years("hired_at", year))
    detail = lookup_join(
        detail, _count_lookup_rows(departments, DEPARTMENT_LOOKUP), "department_id"
    )
    detail = lookup_join(detail, _count_lookup_rows(jobs, JOB_LOOKUP), "job_id")
    return detail.selectExpr(
        "id",
        "name",
        "hired_at",
        "quarter(hired_at) AS hire_quarter",
        "department",
        "job",
        "explode(sequence(1, department_copies)) AS department_copy",
        "explode(sequence(1, job_copies)) AS job_copy",
    ).drop("department_copy", "job_copy")


def add_subtotals(quarterly: DataFrame) -> DataFrame:
    """A quarterly report with its subtotals per department, per job and overall, told apart by ``grain``."""
    grain = "element_at(array('detail', 'department', 'job', 'total'), int(grouping_id()) + 1) AS grain"
    return (
        quarterly.cube("department", "job")
        .agg(*exprs(grain, *(f"sum({quarter}) AS {quarter}" for quarter in QUARTERS)))
        .selectExpr(
            "grain", "department", "job", *QUARTERS, f"{_YEAR_TOTAL_EXPR} AS hires"
        )
        .filter("hires > 0")
    )


def top_jobs(quarterly: DataFrame, places: int = 3) -> DataFrame:
    """Each department's most hired jobs in a quarterly report, with their share of all its hires.

    The windows hold one row per job name, whatever the number of hires.
    """
    return (
        quarterly.selectExpr("department", "job", f"{_YEAR_TOTAL_EXPR} AS hires")
        .selectExpr(
            "department",
            "row_number() OVER (PARTITION BY department ORDER BY hires DESC, job) AS place",
            "job",
            "hires",
            "hires / sum(hires) OVER (PARTITION BY department) AS share",
        )
        .filter(f"place <= {places:d}")
    )


def _with_year(hires: DataFrame) -> DataFrame:
    return hires.selectExpr("*", "year(hired_at) AS hire_year")


def _count_per_department(hires: DataFrame, *within: str) -> DataFrame:
    # No stored id is null. Joins add this filter on their own, and with it already in place a mean
    # and a join over these counts share one scan of the hires.
    keyed = hires.filter("department_id IS NOT NULL")
    return keyed.groupBy(*within, "department_id").agg(*exprs("count(*) AS hires"))


def _count_lookup_rows(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """One row per id and name of a lookup, with the number of times it is stored."""
    name = lookup.name_column
    return rows.groupBy(*exprs(f"id AS {lookup.key}", name)).agg(
        *exprs(f"count(*) AS {name}_copies")
    )


def _count_by_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, *within: str
) -> DataFrame:
    per_key = hires.groupBy(*within, "department_id", "job_id").agg(
        *exprs(
            *(
                f"count_if(quarter(hired_at) = {number}) AS {name}"
                for number, name in enumerate(QUARTERS, 1)
            )
        )
    )
    return (
        per_key.join(
            _count_lookup_rows(departments, DEPARTMENT_LOOKUP), "department_id"
        )
        .join(_count_lookup_rows(jobs, JOB_LOOKUP), "job_id")
        .groupBy(*within, "department", "job")
        .agg(
            *exprs(
                *(
                    f"sum({name} * department_copies * job_copies) AS {name}"
                    for name in QUARTERS
                )
            )
        )
    )


def _join_department_names(
    counts: DataFrame, departments: DataFrame, *kept: str
) -> DataFrame:
    return counts.join(
        _count_lookup_rows(departments, DEPARTMENT_LOOKUP), "department_id"
    ).selectExpr(
        "department_id AS id", "department", "hires * department_copies AS hired", *kept
    )
