"""Jobs that restore tables from their Avro backups.

A table is replaced only after its backup has been checked for completeness and fully read. Until then,
or if anything fails, readers see the old table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from hireledger.functions.sql import timestamp_literal
from hireledger.jobs.backup import differential_backup_name
from hireledger.jobs.outcomes import Outcome, Status, run_label
from hireledger.operators.backup_form import split_restorable
from hireledger.operators.comparison import apply_diff, compare_restored
from hireledger.operators.validation import (
    select_accepted,
    validate_records,
    checkpoint_validated,
    rejected,
)
from hireledger.scaling.checkpoints import scratch_scope
from hireledger.scaling.parallel import map_concurrently
from hireledger.sources.backups import BackupStore
from hireledger.sources.side_files import SideFiles
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import Table, resolve_tables


def restore(
    warehouse: Warehouse,
    side_files: SideFiles,
    backups: BackupStore,
    tables: Iterable[str | Table],
    *,
    run_id: str | None = None,
) -> list[Outcome]:
    """Overwrite each listed table with its backup's restorable records, skipping tables with no backup.

    Unknown table names are rejected before any table is modified.

    Args:
        run_id: Identifies the run. Retrying an interrupted run with the same id restores only the
            remaining tables.
    """
    label = run_label("restore", run_id)

    def restore_table(table: Table) -> Outcome:
        if receipt := warehouse.receipt(table, label):
            return Outcome(table.name, Status.ALREADY_DONE, receipt)
        backup = backups.latest(table.name)
        if backup is None:
            return Outcome(table.name, Status.NO_BACKUP)
        valid_df, invalid_df = split_restorable(backup.records, table)
        return _overwrite_table(
            warehouse,
            side_files,
            table,
            valid_df,
            invalid_df,
            label,
            records=backup.notes.get("rows"),
        )

    return map_concurrently(warehouse.spark, restore_table, resolve_tables(tables))


def restore_year(
    warehouse: Warehouse,
    side_files: SideFiles,
    backups: BackupStore,
    table: Table,
    year: int,
) -> Outcome:
    """Restore one year partition from backup without reading or rewriting the table's other partitions."""
    if not table.year:
        raise ValueError(f"table {table.name} is not stored by year")
    backup = backups.latest(table.name)
    if backup is None:
        return Outcome(table.name, Status.NO_BACKUP)
    valid_df, invalid_df = split_restorable(backup.records, table)
    valid_df = valid_df.filter(f"{table.year} = {year:d}")
    return _overwrite_table(
        warehouse, side_files, table, valid_df, invalid_df, years=[year]
    )


def restore_with_changes(
    warehouse: Warehouse, side_files: SideFiles, backups: BackupStore, table: Table
) -> Outcome:
    """Restore the table as of its differential backup, or its full backup if that is newer."""
    full_backup = backups.latest(table.name)
    diff_backup = backups.latest(differential_backup_name(table))
    if (
        full_backup is None
        or diff_backup is None
        or diff_backup.notes.get("since") != full_backup.version()
    ):
        return restore(warehouse, side_files, backups, [table])[0]
    valid_df, invalid_df = split_restorable(
        apply_diff(full_backup.records, diff_backup.records), table
    )
    return _overwrite_table(warehouse, side_files, table, valid_df, invalid_df)


@scratch_scope()
def restore_and_replay(
    warehouse: Warehouse,
    side_files: SideFiles,
    backups: BackupStore,
    table: Table,
    records: DataFrame,
    backed_up_at: datetime,
    recover_to: datetime,
) -> Outcome:
    """Recover to a point in time by restoring the backup and replaying later records up to ``recover_to``.

    Both are committed atomically, so readers never see the backup without the replayed records.
    """
    backup = backups.latest(table.name)
    if backup is None:
        return Outcome(table.name, Status.NO_BACKUP)
    valid_df, invalid_df = split_restorable(backup.records, table)
    replay_filter = f"delivered_at >= {timestamp_literal(backed_up_at)} AND delivered_at < {timestamp_literal(recover_to)}"
    validated = checkpoint_validated(
        validate_records(records.filter(replay_filter), table)
    )
    replayed_df = select_accepted(validated.frame, table).selectExpr(*table.columns)
    rejected_count = side_files.write_rejected(table, rejected(validated.frame))
    outcome = _overwrite_table(
        warehouse, side_files, table, valid_df.union(replayed_df), invalid_df
    )
    return Outcome(
        table.name, outcome.status, outcome.counts | {"rejected": rejected_count}
    )


def verify_restore(
    warehouse: Warehouse,
    spare: Warehouse,
    side_files: SideFiles,
    backups: BackupStore,
    table: Table,
) -> DataFrame:
    """Verify a backup by restoring it into a ``spare`` warehouse and comparing the result with the live table."""
    if restore(spare, side_files, backups, [table])[0].status is Status.NO_BACKUP:
        raise FileNotFoundError(f"table {table.name} has no backup in {backups.root}")
    return compare_restored(warehouse.read(table), spare.read(table))


def _overwrite_table(
    warehouse: Warehouse,
    side_files: SideFiles,
    table: Table,
    valid_df: DataFrame,
    invalid_df: DataFrame,
    label: str | None = None,
    years: list[int] | None = None,
    records: int | None = None,
) -> Outcome:
    """Stage the valid rows, quarantine the unrestorable records, then commit.

    If the staged row count matches ``records``, the backup's record count, a second scan is skipped.
    """
    staged = warehouse.stage(table, valid_df, replace=True, label=label, years=years)
    if staged.notes["rows"] == records:
        invalid_df = invalid_df.filter("false")
    counts = {
        "rows": staged.notes["rows"],
        "set_aside": side_files.write_unrestorable(table, invalid_df),
    }
    staged.commit(**counts)
    return Outcome(table.name, Status.RESTORED, counts)
