"""Hiring trends per department id, including ids missing from the lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.functions.times import in_years
from hireledger.operators.reports import REPORT_YEAR


def compute_monthly_trend(hires: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compare monthly hires with the prior year, returning twelve rows per department that hired in either."""
    months = range(1, 13)

    def build_monthly_counts_expr(month_offset: int) -> str:
        return f"array({', '.join(f'count_if(month_no = {month_offset + month})' for month in months)})"

    monthly_counts = (
        hires.filter(in_years("hired_at", year - 1, year))
        .selectExpr(
            "department_id",
            f"(year(hired_at) - {year - 1}) * 12 + month(hired_at) AS month_no",
        )
        .groupBy("department_id")
        .agg(
            *exprs(
                f"{build_monthly_counts_expr(0)} AS prior_year",
                f"{build_monthly_counts_expr(12)} AS this_year",
            )
        )
    )
    return monthly_counts.selectExpr(
        "*", "posexplode(this_year) AS (month_index, hires)"
    ).selectExpr(
        "department_id",
        "month_index + 1 AS hire_month",
        "hires",
        "aggregate(slice(this_year, 1, month_index + 1), 0L, (total, n) -> total + n) AS year_to_date",
        "prior_year[month_index] AS prior_year_hires",
        "try_divide(hires - prior_year[month_index], prior_year[month_index]) AS growth",
    )


def count_daily_hires(hires: DataFrame) -> DataFrame:
    """Count ``hires`` per ``department_id`` and ``hire_date``."""
    return hires.groupBy(
        *exprs("department_id", "CAST(hired_at AS date) AS hire_date")
    ).agg(*exprs("count(*) AS hires"))


def detect_hiring_spikes(
    hires: DataFrame, lookback_days: int = 28, spike_factor: int = 5, min_hires: int = 5
) -> DataFrame:
    """Find the days on which a department hired more than ``spike_factor`` times its trailing daily mean.

    The mean covers the preceding ``lookback_days``. The window runs over daily counts, so its size is
    bounded by the number of days rather than the department's number of hires.
    """
    lookback_window = f"""
        PARTITION BY department_id ORDER BY unix_date(hire_date) RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING"""
    return (
        count_daily_hires(hires)
        .selectExpr(
            "*", f"coalesce(sum(hires) OVER ({lookback_window}), 0) AS prior_hires"
        )
        .filter(
            f"hires >= {min_hires:d} AND {lookback_days:d} * hires > {spike_factor:d} * prior_hires"
        )
    )
