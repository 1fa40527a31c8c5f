"""Jobs that publish the two reports as JSON and expose the tables as SQL views."""

from __future__ import annotations

from hireledger.operators import reports
from hireledger.operators.backup_form import with_backup_names
from hireledger.operators.reports import REPORT_YEAR
from hireledger.scaling.parallel import map_concurrently
from hireledger.sources.json_reports import JsonReports
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import DEPARTMENTS, HIRES, HIRING_TABLES, JOBS, Table

# Schemas of the published reports. The JSON keys use the spelling that downstream consumers expect.
QUARTERLY_JSON = Table.of(
    "hires_by_quarter",
    departament="string",
    job="string",
    Q1="bigint",
    Q2="bigint",
    Q3="bigint",
    Q4="bigint",
)
ABOVE_MEAN_JSON = Table.of(
    "departments_above_mean", id="bigint", department="string", hired="bigint"
)


def publish_reports(
    warehouse: Warehouse,
    output: JsonReports,
    year: int = REPORT_YEAR,
    write_arrays: bool = False,
) -> dict[str, int]:
    """Overwrite both published reports with the given year's results. Return the row count of each report.

    Args:
        write_arrays: Also publish each as ``<report>_array``, a single JSON array that can be served as is.
    """
    hires_df = warehouse.read(HIRES, [year])
    departments_df = warehouse.read(DEPARTMENTS)
    report_dfs = {
        QUARTERLY_JSON: reports.hires_by_quarter(
            hires_df, departments_df, warehouse.read(JOBS), year
        ),
        ABOVE_MEAN_JSON: reports.departments_above_mean(hires_df, departments_df, year),
    }

    def publish_report(report: Table) -> tuple[str, int]:
        row_count = output.write(report.name, report_dfs[report].toDF(*report.columns))
        if write_arrays:
            output.write_array(
                f"{report.name}_array", output.read(report.name, report.ddl)
            )
        return report.name, row_count

    return dict(map_concurrently(warehouse.spark, publish_report, report_dfs))


def register_views(warehouse: Warehouse, backup_names: bool = False) -> None:
    """Register the current snapshot of each hiring table as a temp view of the same name.

    With ``backup_names``, the views use the backup column names, such as ``fecha`` for ``hired_at``,
    to support SQL written against that schema.
    """
    for table in filter(warehouse.exists, HIRING_TABLES):
        df = warehouse.read(table)
        (with_backup_names(df, table) if backup_names else df).createOrReplaceTempView(
            table.name
        )
