"""Rollback of rows loaded from bad files, without restoring the table from backup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.errors import NotLoadedError
from hireledger.operators.comparison import apply_diff
from hireledger.operators.validation import (
    RecordValidator,
    select_accepted,
    validate_records,
)
from hireledger.scaling.checkpoints import checkpoint, scratch_scope
from hireledger.scaling.joins import lookup_join
from hireledger.sources.batches import StagedBatch
from hireledger.sources.landing import Delivery
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import Table


def withdrawn_rows_table(table: Table) -> Table:
    """Return the archive table for withdrawn rows, with each row's source file in ``withdrawn_from``."""
    return table.extended(f"{table.name}_withdrawn", withdrawn_from="string").stored_by(
        None
    )


@scratch_scope()
def withdraw_files(
    warehouse: Warehouse,
    table: Table,
    delivery: Delivery,
    files_df: DataFrame,
    check: RecordValidator = validate_records,
) -> int:
    """Delete and archive one table row per valid record in the given files. Return the number of rows deleted.

    Identical rows from other sources are retained, and previously withdrawn files are skipped. Only
    affected year partitions are rewritten. The rows go to a write-ahead log before the table changes,
    so the next run can complete an interrupted withdrawal.

    Args:
        files_df: The files to withdraw, identified by ``file_name``.
        check: The validator that was used to load the files.

    Raises:
        NotLoadedError: Some of the rows are missing from the table. Nothing is changed.
    """
    archive_table = withdrawn_rows_table(table)
    wal_table = _last_withdrawal_table(table)
    warehouse.create(archive_table)
    if warehouse.exists(wal_table):
        _complete_withdrawal(warehouse, table)

    pending_df = files_df.select("file_name").subtract(
        warehouse.read(archive_table).select("withdrawn_from").distinct()
    )
    matched_files = checkpoint(
        delivery.files().join(pending_df, "file_name", "left_semi")
    )
    if not matched_files.rows:
        return 0
    accepted_df = select_accepted(
        check(delivery.records(matched_files.frame), table), table
    )
    deletes = checkpoint(
        accepted_df.selectExpr(*table.columns, "file_name AS withdrawn_from")
    )
    label = f"withdrawal-{len(warehouse.folder(wal_table).history()) + 1}"
    staged = _stage_without_rows(warehouse, table, deletes.frame, label)
    warehouse.replace(wal_table, deletes.frame, label)
    staged.commit()
    _complete_withdrawal(warehouse, table)
    return deletes.rows


def _complete_withdrawal(warehouse: Warehouse, table: Table) -> None:
    """Apply the last withdrawal's delete and archive writes, skipping any that are already committed."""
    wal_table = _last_withdrawal_table(table)
    deletes_df = warehouse.read(wal_table)
    label = warehouse.folder(wal_table).current()[-1].label
    if not warehouse.receipt(table, label):
        _stage_without_rows(warehouse, table, deletes_df, label).commit()
    warehouse.append(withdrawn_rows_table(table), deletes_df, label)


def _stage_without_rows(
    warehouse: Warehouse, table: Table, deletes_df: DataFrame, label: str
) -> StagedBatch:
    """Stage a rewrite that drops one occurrence of each given row. Only rows with matching ids are shuffled."""
    delete_count, years = deletes_df.selectExpr(
        "count(*)", f"collect_set({table.year or 0})"
    ).first()
    years = years if table.year else None
    existing_df = warehouse.read(table, years)
    ids = checkpoint(deletes_df.select("id").distinct())
    affected = checkpoint(
        lookup_join(existing_df, ids.frame, "id", "left_semi", ids.size)
    )
    remaining = checkpoint(
        apply_diff(affected.frame, deletes_df.selectExpr("*", "-1L AS copies_change"))
    )
    if missing_count := delete_count - (affected.rows - remaining.rows):
        raise NotLoadedError(
            f"{missing_count} of the {delete_count} rows to be withdrawn are not in {table.name}"
        )
    unaffected_df = lookup_join(existing_df, ids.frame, "id", "left_anti", ids.size)
    return warehouse.stage(
        table,
        unaffected_df.unionByName(remaining.frame),
        replace=True,
        label=label,
        years=years,
    )


def _last_withdrawal_table(table: Table) -> Table:
    return withdrawn_rows_table(table).extended(f"{table.name}_last_withdrawal")
