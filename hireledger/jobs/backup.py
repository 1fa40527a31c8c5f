"""Full and differential table backups in Avro format."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from hireledger.jobs.outcomes import Outcome, Status
from hireledger.operators.backup_form import (
    to_backup_format,
    to_native_format,
    with_backup_names,
)
from hireledger.operators.comparison import diff_rows
from hireledger.scaling.parallel import map_concurrently
from hireledger.sources.backups import BackupStore
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRING_TABLES, Table, resolve_tables


def back_up(
    warehouse: Warehouse,
    backups: BackupStore,
    tables: Iterable[str | Table] = HIRING_TABLES,
    *,
    native: bool = False,
    run_id: str | None = None,
) -> list[Outcome]:
    """Replace each table's backup. The previous backup stays usable until the new one is complete.

    Args:
        native: Preserve the table's column names and types, including microsecond timestamps, instead
            of using the backup field names and string timestamps.
        run_id: Run identifier. Rerunning an interrupted run with the same id writes only the
            unfinished backups.
    """

    def back_up_table(table: Table) -> Outcome:
        if receipt := backups.folder(table.name).receipt(run_id):
            return Outcome(table.name, Status.ALREADY_DONE, {"rows": receipt["rows"]})
        if not warehouse.exists(table):
            return Outcome(table.name, Status.NO_TABLE)
        df = warehouse.read(table)
        backup_df = (
            to_native_format(df)
            if native
            else to_backup_format(with_backup_names(df, table))
        )
        return Outcome(
            table.name,
            Status.BACKED_UP,
            {"rows": backups.write(table.name, backup_df, run_id)},
        )

    return map_concurrently(warehouse.spark, back_up_table, resolve_tables(tables))


def back_up_rows(
    backups: BackupStore, name: str, df: DataFrame, text_times: Collection[str] = ()
) -> Outcome:
    """Back up a flat DataFrame from any source, deriving the Avro schema from its column types."""
    return Outcome(
        name,
        Status.BACKED_UP,
        {"rows": backups.write(name, to_backup_format(df, text_times))},
    )


def back_up_changes(
    warehouse: Warehouse, backups: BackupStore, table: Table
) -> Outcome:
    """Write a differential backup against the table's latest full backup, which is left unchanged."""
    if not warehouse.exists(table):
        return Outcome(table.name, Status.NO_TABLE)
    base = backups.latest(table.name)
    if base is None:
        return Outcome(table.name, Status.NO_BACKUP)
    current = to_native_format(warehouse.read(table))
    if current.dtypes != base.records.dtypes:
        current = to_backup_format(with_backup_names(warehouse.read(table), table))
    row_count = backups.write(
        differential_backup_name(table),
        diff_rows(current, base.records),
        since=base.version(),
    )
    return Outcome(table.name, Status.BACKED_UP, {"rows": row_count})


def differential_backup_name(table: Table) -> str:
    """Return the name of the table's differential backup."""
    return f"{table.name}_changes"
