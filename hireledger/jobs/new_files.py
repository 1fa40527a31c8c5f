"""Incremental, exactly-once ingestion of files from a landing folder.

Each run records the files it claims before loading them, so an interrupted run resumes with the
same files even if more have arrived since.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs, timestamp_literal
from hireledger.operators.validation import (
    RecordValidator,
    select_accepted,
    validate_records,
    checkpoint_validated,
    rejected,
)
from hireledger.scaling.checkpoints import scratch_scope
from hireledger.scaling.parallel import run_concurrently
from hireledger.sources.landing import Delivery
from hireledger.sources.side_files import SideFiles
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import Table


def file_log_table(table: Table) -> Table:
    """Return the log table that lists each loaded file with its run number and record counts."""
    return Table.of(
        f"{table.name}_loaded_files",
        file_name="string",
        run_no="int",
        loaded="bigint",
        rejected="bigint",
    )


def load_new_files(
    warehouse: Warehouse,
    side_files: SideFiles,
    table: Table,
    delivery: Delivery,
    arrived_before: datetime | None = None,
    check: RecordValidator = validate_records,
) -> int:
    """Append valid records from files that no earlier run claimed. Return the number of new files.

    Files are identified by name. Rejected records are retained across runs.

    Args:
        arrived_before: Defer files that arrived at or after this time to a later run.
        check: The record validator, such as ``check_records_detecting_times``.
    """
    claims_table = _claimed_files_table(table)
    last_run_no = len(warehouse.folder(claims_table).history())
    if last_run_no:
        _finish_run(warehouse, side_files, table, delivery, last_run_no, check)
    warehouse.create(file_log_table(table))

    files_df = delivery.files()
    if arrived_before is not None:
        files_df = files_df.filter(f"arrived_at < {timestamp_literal(arrived_before)}")
    new_files_df = files_df.join(
        warehouse.read(file_log_table(table)), "file_name", "left_anti"
    )
    file_count = warehouse.replace(
        claims_table, new_files_df, _format_run_label(last_run_no + 1)
    )
    _finish_run(warehouse, side_files, table, delivery, last_run_no + 1, check)
    return file_count


@scratch_scope()
def _finish_run(
    warehouse: Warehouse,
    side_files: SideFiles,
    table: Table,
    delivery: Delivery,
    run_no: int,
    check: RecordValidator,
) -> None:
    """Load the run's claimed files idempotently, skipping writes that are already committed."""
    label = _format_run_label(run_no)
    warehouse.create(table)
    if (
        warehouse.receipt(file_log_table(table), label)
        or not warehouse.receipt(_claimed_files_table(table), label)["rows"]
    ):
        return
    files_df = warehouse.read(_claimed_files_table(table))
    validated = checkpoint_validated(
        check(delivery.records(files_df), table), keep=["file_name"]
    )
    staged_log, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(
            file_log_table(table),
            _build_log_entries(files_df, validated.frame, run_no),
            label=label,
        ),
        lambda: warehouse.append(table, select_accepted(validated.frame, table), label),
        lambda: side_files.add_rejected(table, rejected(validated.frame), label),
    )
    staged_log.commit()


def _build_log_entries(
    files_df: DataFrame, validated_df: DataFrame, run_no: int
) -> DataFrame:
    return (
        validated_df.selectExpr("file_name", "reason IS NULL AS is_loaded")
        .union(files_df.selectExpr("file_name", "NULL"))
        .groupBy("file_name")
        .agg(
            *exprs(
                f"{run_no} AS run_no",
                "count_if(is_loaded) AS loaded",
                "count_if(NOT is_loaded) AS rejected",
            )
        )
    )


def _claimed_files_table(table: Table) -> Table:
    return Table.of(
        f"{table.name}_taken_files", file_name="string", arrived_at="timestamp_ntz"
    )


def _format_run_label(run_no: int) -> str:
    return f"new-files-{run_no}"
