"""Jobs that validate deliveries and load them into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from hireledger.jobs.outcomes import Outcome, Status, build_load_outcome, run_label
from hireledger.operators.repair import repair_hires
from hireledger.operators.validation import (
    RecordValidator,
    select_accepted,
    validate_records,
    truncate_text_columns,
    rejected,
)
from hireledger.scaling.checkpoints import scratch_scope
from hireledger.scaling.parallel import map_concurrently, run_concurrently
from hireledger.sources.landing import LandingFolder, warn_hidden_files
from hireledger.sources.side_files import (
    REJECTED_RECORDS,
    RejectFolder,
    SideFiles,
    read_delimited,
)
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRES, HIRING_TABLES, Table, resolve_tables

log = logging.getLogger(__name__)


def load(
    warehouse: Warehouse,
    side_files: SideFiles,
    landing: LandingFolder,
    tables: Iterable[str | Table] = HIRING_TABLES,
    *,
    replace: bool = False,
    run_id: str | None = None,
    check: RecordValidator = validate_records,
) -> list[Outcome]:
    """Validate and load each table's delivery. Each table is loaded atomically and independently.

    Args:
        replace: Overwrite the tables instead of appending to them.
        run_id: Run identifier. Rerunning an interrupted run with the same id loads only the
            unfinished tables.
        check: Record validator, such as ``check_records_detecting_times``.
    """
    selected_tables = resolve_tables(tables)
    if not landing.is_reachable():
        return [
            Outcome(table.name, Status.SOURCE_UNREACHABLE) for table in selected_tables
        ]

    @scratch_scope()
    def load_table(table: Table) -> Outcome:
        if receipt := warehouse.receipt(table, run_label("load", run_id)):
            return Outcome(table.name, Status.ALREADY_DONE, receipt)
        delivery = landing.delivery(table)
        if delivery is None:
            warehouse.create(table)
            return Outcome(table.name, Status.NO_FILES)
        validated_df = check(delivery.records(), table)
        outcome = load_validated(
            warehouse, side_files, table, validated_df, replace=replace, run_id=run_id
        )
        return build_load_outcome(
            table.name, outcome.counts, warn_hidden_files(delivery)
        )

    return map_concurrently(warehouse.spark, load_table, selected_tables)


def load_validated(
    warehouse: Warehouse,
    side_files: SideFiles,
    table: Table,
    validated_df: DataFrame,
    *,
    replace: bool = False,
    run_id: str | None = None,
) -> Outcome:
    """Load one table's validated records, creating the table if it does not exist.

    Records are parsed once, directly into the table's staged files, and the side files are derived from
    those. The table is updated last, in an atomic commit that also marks this part of the run as complete.
    """
    label = run_label("load", run_id)
    if receipt := warehouse.receipt(table, label):
        return Outcome(table.name, Status.ALREADY_DONE, receipt)
    warehouse.create(table)
    widths = {field.name: field.max_bytes for field in table.fields if field.max_bytes}
    parsed = validated_df.selectExpr(
        *table.columns,
        *(
            f"if(reason IS NULL, NULL, {c}) AS {c}"
            for c in REJECTED_RECORDS.columns
            if c not in table.columns
        ),
        *(
            f"if(octet_length({name}) > {width}, {name}, NULL) AS uncut_{name}"
            for name, width in widths.items()
        ),
    )
    staging = warehouse.stage_some(
        table,
        truncate_text_columns(parsed, table),
        "reason IS NULL",
        replace=replace,
        label=label,
    )
    with staging as (pending_write, staged, rejects):
        clean = staged.selectExpr(
            *(
                f"coalesce(uncut_{c}, {c}) AS {c}" if c in widths else c
                for c in table.columns
            )
        )
        counts = _write_side_files(side_files, table, clean, rejects)
    return Outcome(table.name, Status.LOADED, pending_write.commit(**counts))


def write_clean_and_rejected(
    side_files: SideFiles, table: Table, validated_df: DataFrame
) -> dict[str, int]:
    """Overwrite the table's clean and rejected files, even if there are no rows to write.

    Returns the counts of all ``records``, ``rejected`` records and accepted records with a value that is
    ``too_long`` for its column. Such values are kept in full in the clean files and truncated on load.
    """
    return _write_side_files(
        side_files, table, validated_df.filter("reason IS NULL"), rejected(validated_df)
    )


def _write_side_files(
    side_files: SideFiles, table: Table, clean: DataFrame, rejects: DataFrame
) -> dict[str, int]:
    too_long_exprs = [
        f"octet_length({f.clean_name}) > {f.max_bytes}"
        for f in table.fields
        if f.max_bytes
    ]
    clean_counts, rejected_count = run_concurrently(
        side_files.spark,
        lambda: side_files.write_clean(
            table, clean, too_long=f"count_if({' OR '.join(too_long_exprs) or 'false'})"
        ),
        lambda: side_files.write_rejected(table, rejects),
    )
    total_count = clean_counts["rows"] + rejected_count
    log.info("%s: %d of %d records rejected", table.name, rejected_count, total_count)
    return {
        "records": total_count,
        "rejected": rejected_count,
        "too_long": clean_counts["too_long"],
    }


def load_clean_files(
    warehouse: Warehouse,
    table: Table,
    paths: str | list[str],
    *,
    quoted_line_breaks: bool = True,
    run_id: str | None = None,
) -> int:
    """Append pipe-delimited files that are known to be valid and return the row count."""
    df = truncate_text_columns(
        read_delimited(warehouse.spark, paths, table, quoted_line_breaks), table
    )
    return warehouse.append(table, df, run_label("load-clean", run_id))


def load_repaired_hires(warehouse: Warehouse, side_files: SideFiles) -> DataFrame:
    """Repair rejected hire records where possible, move the repaired ones into the hires table and return them.

    The append is labelled with the latest batch of rejected files it covers. A job interrupted before it
    rewrites those files can therefore be rerun without appending duplicates, even if new rejects have arrived.
    """

    def read_and_repair(paths: list[str]) -> DataFrame:
        return repair_hires(read_delimited(warehouse.spark, paths, REJECTED_RECORDS))

    paths_by_folder = {
        folder: paths
        for folder in RejectFolder
        if (paths := side_files.rejected_paths(HIRES, folder))
    }
    for folder, paths in paths_by_folder.items():
        labels = [f"repair-{folder.value}-{path.rpartition('=')[2]}" for path in paths]
        resume_index = max(
            (
                i + 1
                for i, label in enumerate(labels)
                if warehouse.receipt(HIRES, label)
            ),
            default=0,
        )
        if paths[resume_index:]:
            warehouse.append(
                HIRES,
                select_accepted(read_and_repair(paths[resume_index:]), HIRES),
                labels[-1],
            )
        side_files.write_rejected(HIRES, rejected(read_and_repair(paths)), folder)
    return select_accepted(
        read_and_repair([path for paths in paths_by_folder.values() for path in paths]),
        HIRES,
    )
