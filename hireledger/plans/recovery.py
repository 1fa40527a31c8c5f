"""Plans that back up and restore the stored tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs import backup, restore
from hireledger.jobs.outcomes import Outcome, Status
from hireledger.operators.reports import REPORT_YEAR
from hireledger.plans.workspace import Workspace, union_tables, union_with_label
from hireledger.scaling.parallel import map_concurrently
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import DEPARTMENTS, HIRES, HIRING_TABLES, JOBS, Table


def backup_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the three tables and return the backup records."""
    workspace = Workspace(spark, data_dir).with_stored(*HIRING_TABLES)
    backup.back_up(workspace.warehouse, workspace.backups)
    return union_tables(
        lambda table: workspace.backups.latest(table.name).records.withColumnRenamed(
            "departament", "name"
        )
    )


def export_avro_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hires to Avro with native column types and return the exported records."""
    workspace = Workspace(spark, data_dir).with_stored(HIRES)
    backup.back_up(workspace.warehouse, workspace.backups, [HIRES], native=True)
    return workspace.backups.latest(HIRES.name).records


def backup_any_table(
    spark: SparkSession, data_dir: str, name: str = "lineitem"
) -> DataFrame:
    """Back up a flat, non-hiring table from the extract and return the backup records."""
    workspace = Workspace(spark, data_dir)
    backup.back_up_rows(
        workspace.backups, name, spark.read.parquet(workspace.extract.path_of(name))
    )
    return workspace.backups.latest(name).records


def backup_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a differential backup of the hires and return the changes since the last full backup."""
    workspace = Workspace(spark, data_dir).with_stored(HIRES).with_backups(HIRES)
    backup.back_up_changes(workspace.warehouse, workspace.backups, HIRES)
    return workspace.backups.latest(backup.differential_backup_name(HIRES)).records


def restore_from_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a differential backup, drop the hires table, restore it from the full and differential backups, and return it."""
    workspace = Workspace(spark, data_dir).with_stored(HIRES).with_backups(HIRES)
    backup.back_up_changes(workspace.warehouse, workspace.backups, HIRES)
    workspace.warehouse.drop(HIRES)
    restore.restore_with_changes(
        workspace.warehouse, workspace.side_files, workspace.backups, HIRES
    )
    return workspace.warehouse.read(HIRES)


def restore_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the three tables with their backups and return all rows."""
    workspace = (
        Workspace(spark, data_dir)
        .with_stored(*HIRING_TABLES)
        .with_backups(*HIRING_TABLES)
    )
    restore.restore(
        workspace.warehouse, workspace.side_files, workspace.backups, HIRING_TABLES
    )
    return workspace.all_rows()


def restore_chosen_tables(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = (JOBS.name, HIRES.name),
) -> DataFrame:
    """Restore the listed tables with the jobs backup missing, and return the status and counts of all three tables."""
    workspace = (
        Workspace(spark, data_dir)
        .with_stored(*HIRING_TABLES)
        .with_backups(DEPARTMENTS, HIRES)
    )
    before_dfs = {table: workspace.warehouse.read(table) for table in HIRING_TABLES}
    outcomes = {
        outcome.table: outcome
        for outcome in restore.restore(
            workspace.warehouse, workspace.side_files, workspace.backups, tables
        )
    }

    def summarize_restore(table: Table) -> DataFrame:
        outcome = outcomes.get(table.name, Outcome(table.name, Status.NOT_REQUESTED))
        return (
            workspace.warehouse.read(table)
            .selectExpr("false AS is_before", "id")
            .union(before_dfs[table].selectExpr("true", "NULL"))
            .selectExpr(
                f"'{outcome.status.value}' AS status",
                "count_if(is_before) AS rows_before",
                "count_if(NOT is_before) AS rows_after",
                "count(DISTINCT id) AS ids_after",
                f"{outcome.counts.get('set_aside', 0)}L AS set_aside",
            )
        )

    return union_tables(summarize_restore)


def restore_one_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Restore one year of hires from the backup and return the table."""
    workspace = Workspace(spark, data_dir).with_stored(HIRES).with_backups(HIRES)
    restore.restore_year(
        workspace.warehouse, workspace.side_files, workspace.backups, HIRES, year
    )
    return workspace.warehouse.read(HIRES)


def restore_and_replay(
    spark: SparkSession,
    data_dir: str,
    backed_up_at: datetime = datetime(2022, 7, 1),
    recover_to: datetime = datetime(2022, 12, 1),
) -> DataFrame:
    """Restore a lost hires table from its backup, replay later deliveries up to a point in time, and return it."""
    workspace = Workspace(spark, data_dir).with_backups(HIRES)
    records = workspace.extract.delivered(HIRES)
    restore.restore_and_replay(
        workspace.warehouse,
        workspace.side_files,
        workspace.backups,
        HIRES,
        records,
        backed_up_at,
        recover_to,
    )
    return workspace.warehouse.read(HIRES)


def recovery_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the tables, restore them into a second warehouse, and compare the two row by row."""
    workspace = Workspace(spark, data_dir).with_stored(*HIRING_TABLES)
    target_warehouse = Warehouse(spark, f"{workspace.root}/spare")
    backup.back_up(workspace.warehouse, workspace.backups)
    verify_table = partial(
        restore.verify_restore,
        workspace.warehouse,
        target_warehouse,
        workspace.side_files,
        workspace.backups,
    )
    results = map_concurrently(spark, verify_table, HIRING_TABLES)
    return union_with_label(
        "table_name",
        {table.name: result for table, result in zip(HIRING_TABLES, results)},
    )
