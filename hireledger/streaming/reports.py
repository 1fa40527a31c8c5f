"""Streams that keep report tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.jobs.derived_tables import refresh_running_report
from hireledger.operators.rejects import compute_weekly_reject_rate
from hireledger.operators.reports import (
    REPORT_YEAR,
    filter_above_mean,
    count_per_department,
)
from hireledger.operators.validation import select_accepted, validate_records
from hireledger.sources.warehouse import Warehouse
from hireledger.streaming.running import SMALL_STATE_CONF, Stream
from hireledger.tables import DEPARTMENTS, HIRES, Table

WEEKLY_REJECTS = Table.of(
    "weekly_rejects",
    week_start="date",
    records="bigint",
    rejected="bigint",
    reject_share="double",
    alert="boolean",
)


def above_mean_table(year: int = REPORT_YEAR) -> Table:
    """Return the table definition for departments with more hires than the year's mean."""
    return Table.of(
        f"departments_above_mean_{year:d}",
        id="bigint",
        department="string",
        hired="bigint",
    )


def maintain_quarterly_report(
    records_df: DataFrame, warehouse: Warehouse, year: int = REPORT_YEAR
) -> Stream:
    """Incrementally update the year's running report, treating each micro-batch of hire records as a delivery."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        refresh_running_report(warehouse, batch_df, label, year)

    hires_df = select_accepted(validate_records(records_df, HIRES), HIRES)
    return Stream(
        hires_df.selectExpr("hired_at", "department_id", "job_id"), process_batch
    )


def maintain_departments_above_mean(
    hires_df: DataFrame, warehouse: Warehouse, year: int = REPORT_YEAR
) -> Stream:
    """Maintain the table of departments with more hires than the mean.

    Any hire changes the mean, so each batch overwrites the whole table. The state is one count per department id.
    """
    counts_table = Table.of(
        f"hires_per_department_{year:d}", department_id="bigint", hires="bigint"
    )

    def process_batch(counts_df: DataFrame, _label: str) -> None:
        warehouse.replace(counts_table, counts_df)
        above_mean_df = filter_above_mean(
            warehouse.read(counts_table), warehouse.read(DEPARTMENTS)
        )
        warehouse.replace(above_mean_table(year), above_mean_df)

    return Stream(
        count_per_department(hires_df, year),
        process_batch,
        "complete",
        SMALL_STATE_CONF,
    )


def maintain_weekly_rejects(
    records_df: DataFrame, warehouse: Warehouse, alert_percent: int = 10
) -> Stream:
    """Maintain the reject rate of hire records per delivery week in ``WEEKLY_REJECTS``."""

    def process_batch(weekly_rates_df: DataFrame, _label: str) -> None:
        warehouse.replace(WEEKLY_REJECTS, weekly_rates_df)

    return Stream(
        compute_weekly_reject_rate(validate_records(records_df, HIRES), alert_percent),
        process_batch,
        "complete",
        SMALL_STATE_CONF,
    )
