"""End-to-end pipelines that run several jobs in sequence, starting from an empty warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from hireledger.jobs.actions import run_action
from hireledger.jobs.backup import back_up
from hireledger.jobs.load import load
from hireledger.jobs.restore import restore
from hireledger.operators import reports
from hireledger.operators.reports import REPORT_YEAR
from hireledger.plans.workspace import Workspace
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, Table

_ROW_COUNTS = {"job_rows": JOBS, "department_rows": DEPARTMENTS, "hire_rows": HIRES}


def files_to_quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three deliveries and report the loaded hires by quarter."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse
    load(warehouse, workspace.side_files, workspace.landing)
    return reports.hires_by_quarter(
        warehouse.read(HIRES, [REPORT_YEAR]),
        warehouse.read(DEPARTMENTS),
        warehouse.read(JOBS),
    )


def files_to_above_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, back up, drop and restore departments and hires, then report departments that hired above the mean."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse
    tables = (DEPARTMENTS, HIRES)
    load(warehouse, workspace.side_files, workspace.landing, tables)
    back_up(warehouse, workspace.backups, tables)
    for table in tables:
        warehouse.drop(table)
    restore(warehouse, workspace.side_files, workspace.backups, tables)
    return reports.departments_above_mean(
        warehouse.read(HIRES, [REPORT_YEAR]), warehouse.read(DEPARTMENTS)
    )


def run_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight actions through the entry point, four of them no-ops, and return table row counts after each."""
    workspace = Workspace(spark, data_dir)
    calls = [
        ("BACKUP", [], data_dir),
        ("LOAD", [], f"{workspace.root}/absent"),
        ("LOAD", [], data_dir),
        ("BACKUP", [], data_dir),
        ("LOAD", [], data_dir),
        ("RESTORE", [], data_dir),
        ("RESTORE", [HIRES.name], data_dir),
        ("PURGE", [], data_dir),
    ]
    results = []
    for call_no, (action, table_names, source_dir) in enumerate(calls, 1):
        outcomes = run_action(
            workspace.warehouse,
            workspace.side_files,
            action,
            table_names,
            source_dir,
            workspace.backups.root,
        )
        wrote = any(outcome.wrote for outcome in outcomes)
        call_df = spark.sql(
            f"SELECT {call_no} AS call_no, '{action}' AS action_name, {wrote} AS wrote"
        )
        counts = {
            name: _row_count(workspace.warehouse, table)
            for name, table in _ROW_COUNTS.items()
        }
        results.append(call_df.withColumns(counts))
    return reduce(lambda acc, df: acc.union(df), results)


def _row_count(warehouse: Warehouse, table: Table) -> Column:
    """Return the table's current row count as a scalar subquery, or null if the table does not exist.

    Spark counts an unchanged table only once.
    """
    if not warehouse.exists(table):
        return expr("CAST(NULL AS bigint)")
    return warehouse.read(table).selectExpr("count(*)").scalar()
