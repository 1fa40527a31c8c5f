"""Tables derived from the hiring data: materialized quarterly reports and name histories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.operators import reports
from hireledger.operators.history import build_name_history
from hireledger.operators.reports import REPORT_YEAR
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, Lookup, Table

_QUARTERLY_COLUMNS = {"department": "string", "job": "string"} | dict.fromkeys(
    reports.QUARTERS, "bigint"
)

QUARTERLY_REPORTS = Table.of(
    "hires_by_quarter", hire_year="int", **_QUARTERLY_COLUMNS
).stored_by("hire_year")


def store_quarterly_reports(
    warehouse: Warehouse, years: list[int] | None = None
) -> int:
    """Rebuild the materialized quarterly reports for ``years``, or for all years by default."""
    report_df = reports.quarterly_counts_by_year(
        warehouse.read(HIRES, years), warehouse.read(DEPARTMENTS), warehouse.read(JOBS)
    )
    return warehouse.replace(QUARTERLY_REPORTS, report_df, years=years)


def running_report_table(year: int = REPORT_YEAR) -> Table:
    """Return the table for a year's incremental quarterly report. ``added`` counts the latest delivery's hires."""
    return Table.of(f"hires_by_quarter_{year:d}", **_QUARTERLY_COLUMNS, added="bigint")


def init_running_report(warehouse: Warehouse, year: int = REPORT_YEAR) -> int:
    """Aggregate the stored hires once, as the baseline for ``refresh_running_report``."""
    counts_df = _quarterly_counts(warehouse, warehouse.read(HIRES, [year]), year)
    return warehouse.replace(
        running_report_table(year), counts_df.selectExpr("*", "0L AS added")
    )


def refresh_running_report(
    warehouse: Warehouse,
    new_hires: DataFrame,
    delivery_id: str,
    year: int = REPORT_YEAR,
) -> int:
    """Incrementally add a delivery's hires to the running report, without scanning the hires table.

    Idempotent: a ``delivery_id`` that has already been applied is a no-op.
    """
    table = running_report_table(year)
    if receipt := warehouse.receipt(table, delivery_id):
        return receipt["rows"]
    warehouse.create(table)
    totals_df = reports.add_quarterly_counts(
        warehouse.read(table), _quarterly_counts(warehouse, new_hires, year)
    )
    return warehouse.replace(table, totals_df, delivery_id)


def history_table(lookup: Lookup) -> Table:
    """Return the SCD Type 2 table that tracks the name history of each lookup id."""
    return Table.of(
        f"{lookup.table.name}_history",
        id="bigint",
        version_no="int",
        name="string",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
    )


def store_name_history(
    warehouse: Warehouse, lookup: Lookup, accepted_records: DataFrame
) -> int:
    """Rebuild the lookup's name history from all its accepted records and return the number of versions."""
    return warehouse.replace(
        history_table(lookup), build_name_history(accepted_records, lookup.name_column)
    )


def _quarterly_counts(warehouse: Warehouse, hires: DataFrame, year: int) -> DataFrame:
    return reports.quarterly_counts(
        hires, warehouse.read(DEPARTMENTS), warehouse.read(JOBS), year
    )
