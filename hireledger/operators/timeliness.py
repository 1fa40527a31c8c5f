"""Metrics for late-arriving hires, showing when a quarter's figures stop changing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.operators.merging import get_earliest_per_id

# Limits the relative rank error of percentile_approx to 1/10,000.
_QUANTILE_ACCURACY = 10_000


def late_hires_by_quarter(
    accepted_hires: DataFrame, very_late_days: int = 30
) -> DataFrame:
    """Count, per hire quarter, the employees whose first record arrived after the quarter closed."""
    quarter_close_expr = "add_months(trunc(CAST(hired_at AS date), 'QUARTER'), 3)"
    return (
        get_earliest_per_id(accepted_hires, ["hired_at"])
        .selectExpr(
            "year(hired_at) AS hire_year",
            "quarter(hired_at) AS hire_quarter",
            "delivered_at",
            f"datediff(CAST(delivered_at AS date), {quarter_close_expr}) AS days_after_close",
        )
        .groupBy("hire_year", "hire_quarter")
        .agg(
            *exprs(
                "count(*) AS hires",
                "count_if(days_after_close >= 0) AS late",
                f"count_if(days_after_close >= {very_late_days:d}) AS very_late",
                "max(delivered_at) AS complete_at",
            )
        )
    )


def compute_delivery_lag(accepted_hires: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the days from hire to delivery, per delivery month."""
    lag_days_expr = "datediff(CAST(delivered_at AS date), CAST(hired_at AS date))"
    return (
        accepted_hires.groupBy(
            *exprs("trunc(CAST(delivered_at AS date), 'MONTH') AS delivery_month")
        )
        .agg(
            *exprs(
                "count(*) AS records",
                f"percentile_approx({lag_days_expr}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS days",
            )
        )
        .selectExpr(
            "delivery_month",
            "records",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )
