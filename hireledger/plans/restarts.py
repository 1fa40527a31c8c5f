"""Plans that simulate a mid-run job failure and restart.

The failure is injected at the worst-case point: the lookup tables are committed, and all new hires
files are staged on disk but not yet committed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs.backup import back_up
from hireledger.jobs.load import load
from hireledger.jobs.restore import restore
from hireledger.plans.workspace import Workspace, union_tables, union_with_label
from hireledger.sources.batches import StagedBatch
from hireledger.tables import HIRES, HIRING_TABLES, Table

_RUN_ID = "rehearsal"


class SimulatedFailure(Exception):
    """Raised deliberately to interrupt a job before it commits."""


def fail_on_hires_write(batch: StagedBatch) -> None:
    """Pre-commit hook that raises ``SimulatedFailure`` for hires writes and allows all others."""
    if batch.folder.name == HIRES.name:
        raise SimulatedFailure(f"stopped before committing {batch.path}")


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load, restart it twice, and return the tables. Each accepted record is loaded exactly once."""
    workspace = Workspace(spark, data_dir).with_stored(*HIRING_TABLES)
    with suppress(SimulatedFailure):
        load(
            replace(workspace.warehouse, gate=fail_on_hires_write),
            workspace.side_files,
            workspace.landing,
            run_id=_RUN_ID,
        )
    for _ in range(2):
        load(
            workspace.warehouse, workspace.side_files, workspace.landing, run_id=_RUN_ID
        )
    return workspace.all_rows()


def backup_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a backup, and count the records in the latest backups at both stages."""
    workspace = (
        Workspace(spark, data_dir)
        .with_stored(*HIRING_TABLES)
        .with_backups(*HIRING_TABLES)
    )

    def count_backup_records() -> DataFrame:
        return _snapshot_counts(
            lambda table: workspace.backups.latest(table.name).records, "records"
        )

    with suppress(SimulatedFailure):
        back_up(
            workspace.warehouse,
            replace(workspace.backups, gate=fail_on_hires_write),
            run_id=_RUN_ID,
        )
    counts_after_failure = count_backup_records()
    back_up(workspace.warehouse, workspace.backups, run_id=_RUN_ID)
    return union_with_label(
        "stage", {"stopped": counts_after_failure, "finished": count_backup_records()}
    )


def restore_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a restore, and count the rows visible to readers at both stages."""
    workspace = (
        Workspace(spark, data_dir)
        .with_stored(*HIRING_TABLES)
        .with_backups(*HIRING_TABLES)
    )
    with suppress(SimulatedFailure):
        failing_warehouse = replace(workspace.warehouse, gate=fail_on_hires_write)
        restore(
            failing_warehouse,
            workspace.side_files,
            workspace.backups,
            HIRING_TABLES,
            run_id=_RUN_ID,
        )
    counts_after_failure = _snapshot_counts(workspace.warehouse.read, "table_rows")
    restore(
        workspace.warehouse,
        workspace.side_files,
        workspace.backups,
        HIRING_TABLES,
        run_id=_RUN_ID,
    )
    return union_with_label(
        "stage",
        {
            "stopped": counts_after_failure,
            "finished": _snapshot_counts(workspace.warehouse.read, "table_rows"),
        },
    )


def _snapshot_counts(
    read_table: Callable[[Table], DataFrame], count_column: str
) -> DataFrame:
    """Count rows and distinct ids per table over the files current at call time, even if evaluated later."""
    return union_tables(
        lambda table: read_table(table).selectExpr(
            f"count(*) AS {count_column}", "count(DISTINCT id) AS distinct_ids"
        )
    )
