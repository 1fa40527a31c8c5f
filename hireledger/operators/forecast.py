"""Quarterly hiring forecasts from each department's level, growth and seasonality.

A small department's history is mostly noise, so its growth and seasonality are shrunk towards the
company-wide estimates; fewer hires mean stronger shrinkage. The model uses only quarterly totals, not
individual start dates. A quarter far above both its neighbours and the same quarter of the adjacent years
is treated as a one-off spike, and quarters before a department opened or closed are excluded. The model
has a closed-form solution over a few rows per department, so all departments are fitted at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.functions.times import in_years
from hireledger.scaling.checkpoints import checkpoint

# Tuned by backtesting on 2020 and 2021, training on the preceding years.
_GROWTH_PRIOR_HIRES = 150
_SEASON_PRIOR_HIRES = 15
_YEARLY_DECAY = 0.7
_SPIKE_FACTOR = 1.5
_SPIKE_STDDEVS = 3

# A department is considered active in quarters whose hires exceed this fraction of its peak quarter.
_MIN_ACTIVE_SHARE = 0.05

_DEPARTMENT_WINDOW = "OVER (PARTITION BY department_id)"


def forecast_quarterly_hires(
    hires: DataFrame, first_year: int = 2018, last_year: int = 2021
) -> DataFrame:
    """Return the ``forecast`` for the four quarters after ``last_year``, per department with hiring history.

    For comparison, ``actual`` and ``prior_year`` hold the hires in that quarter and one year earlier.
    Only the years from ``first_year`` to ``last_year`` affect the forecast.
    """
    num_train_quarters = 4 * (last_year - first_year + 1)
    series = _build_quarterly_series(
        hires.filter(in_years("hired_at", first_year, last_year + 1)), first_year
    )
    history = checkpoint(
        _build_training_quarters(series, num_train_quarters),
        later="sum(later)",
        earlier="sum(earlier)",
        **{
            f"q{quarter}": f"sum(if(since = 0 AND hire_quarter = {quarter}, steady, 0))"
            for quarter in range(1, 5)
        },
    )
    company_totals = {
        name: (total or 0) + 1 for name, total in history.aggregates.items()
    }
    company_growth = company_totals["later"] / company_totals["earlier"]
    company_seasonality = f"array({', '.join(f'{company_totals[q]}D' for q in ('q1', 'q2', 'q3', 'q4'))})[hire_quarter - 1]"

    growth = (
        f"(sum(later) {_DEPARTMENT_WINDOW} + {_GROWTH_PRIOR_HIRES * company_growth}D)"
        f" / (sum(earlier) {_DEPARTMENT_WINDOW} + {_GROWTH_PRIOR_HIRES})"
    )
    weight = f"if(steady IS NULL, 0, pow({_YEARLY_DECAY}, years_back))"
    # For a rate of r hires in the forecast quarter, the expected value of ``seen`` is ``r * exposure``.
    quarterly_stats = (
        history.frame.selectExpr("*", f"{growth} AS growth", f"{weight} AS weight")
        .groupBy("department_id", "hire_quarter")
        .agg(
            *exprs(
                "coalesce(sum(weight * steady), 0) AS seen",
                "sum(weight * pow(growth, -years_back)) AS exposure",
                "sum(if(years_back = 0, hires, 0)) AS actual",
                "sum(if(years_back = 1, hires, 0)) AS prior_year",
            )
        )
    )
    prior_rate = f"{company_seasonality} * sum(seen) {_DEPARTMENT_WINDOW} / sum(exposure * {company_seasonality}) {_DEPARTMENT_WINDOW}"
    forecast = f"typical * (seen + {_SEASON_PRIOR_HIRES}) / (typical * exposure + {_SEASON_PRIOR_HIRES})"
    return quarterly_stats.selectExpr("*", f"{prior_rate} AS typical").selectExpr(
        "department_id",
        "hire_quarter",
        f"round({forecast}, 3) AS forecast",
        "actual",
        "prior_year",
    )


def _build_quarterly_series(hires: DataFrame, first_year: int) -> DataFrame:
    """Build a map from quarter number to hire count for each department."""
    quarter_no = (
        f"(year(hired_at) - {first_year}) * 4 + quarter(hired_at) - 1 AS quarter_no"
    )
    return (
        hires.groupBy(*exprs("department_id", quarter_no))
        .agg(*exprs("count(*) AS hires"))
        .groupBy("department_id")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(quarter_no, hires))) AS series"
            )
        )
    )


def _smoothed_hires_expr(num_train_quarters: int) -> str:
    """Return SQL for a training quarter's hires, replacing spikes with that quarter's mean in the adjacent years."""

    def hires_at(offset: int) -> str:
        return f"if(quarter_no + {offset} < {num_train_quarters}, series[quarter_no + {offset}], NULL)"

    neighbour_max = f"greatest({', '.join(map(hires_at, (-4, -1, 1, 4)))})"
    seasonal_baseline = f"coalesce(({hires_at(-4)} + {hires_at(4)}) DIV 2, {hires_at(-4)}, {hires_at(4)}, {neighbour_max})"
    is_spike = f"hires > {_SPIKE_FACTOR} * {neighbour_max} + {_SPIKE_STDDEVS} * sqrt({neighbour_max})"
    return f"CASE WHEN quarter_no >= {num_train_quarters} THEN NULL WHEN {is_spike} THEN {seasonal_baseline} ELSE hires END"


def _build_training_quarters(series: DataFrame, num_train_quarters: int) -> DataFrame:
    """Return one row per department and quarter, with ``steady`` null for quarters excluded from training.

    ``later`` and ``earlier`` pair up training quarters one year apart to estimate year-over-year growth.
    """
    quarters = (
        series.filter(f"array_min(map_keys(series)) < {num_train_quarters}")
        .selectExpr(
            "*", f"explode(sequence(0, {num_train_quarters + 3})) AS quarter_no"
        )
        .selectExpr("*", "coalesce(series[quarter_no], 0) AS hires")
        .selectExpr(
            "department_id",
            "quarter_no",
            "hires",
            f"{_smoothed_hires_expr(num_train_quarters)} AS steady",
        )
        .selectExpr(
            "*",
            f"if(steady > {_MIN_ACTIVE_SHARE} * max(steady) {_DEPARTMENT_WINDOW}, quarter_no, NULL) AS open_in",
        )
    )
    with_active_range = quarters.selectExpr(
        "*",
        f"min(open_in) {_DEPARTMENT_WINDOW} AS first_open",
        f"max(open_in) {_DEPARTMENT_WINDOW} AS last_open",
        f"bit_or(shiftleft(1, pmod(open_in, 4))) {_DEPARTMENT_WINDOW} AS seasons",
    )

    def missed_seasons_expr(is_inactive: str) -> str:
        """Return SQL testing if the inactive quarters include two of a department's hiring seasons, or its only one."""
        in_season = "bit_get(seasons, pmod(quarter_no, 4)) = 1"
        return f"count_if({is_inactive} AND {in_season}) {_DEPARTMENT_WINDOW} >= least(bit_count(seasons), 2)"

    # Trailing missed seasons mean that the department closed; leading ones mean that it is new.
    train_start = f"""
        CASE WHEN {missed_seasons_expr(f"quarter_no > last_open AND quarter_no < {num_train_quarters}")} THEN last_open + 1
             WHEN {missed_seasons_expr("quarter_no < first_open")} THEN first_open
             ELSE 0
        END"""
    return with_active_range.selectExpr("*", f"{train_start} AS since").selectExpr(
        "department_id",
        "pmod(quarter_no, 4) + 1 AS hire_quarter",
        f"{num_train_quarters // 4} - quarter_no DIV 4 AS years_back",
        "since",
        "hires",
        "if(quarter_no >= since, steady, NULL) AS steady",
        "if(quarter_no >= since + 4, coalesce(steady, 0), 0) AS later",
        f"if(quarter_no >= since AND quarter_no < {num_train_quarters - 4}, steady, 0) AS earlier",
    )
