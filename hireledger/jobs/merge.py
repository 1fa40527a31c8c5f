"""Jobs that merge incoming records into a table by id, deduplicate it and compact it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from hireledger.operators.merging import (
    DELIVERY_ORDER,
    get_earliest_per_id,
    get_latest_per_id,
    with_upsert_outcome,
)
from hireledger.operators.validation import (
    select_accepted,
    checkpoint_validated,
    rejected,
)
from hireledger.scaling.checkpoints import Checkpoint, checkpoint, scratch_scope
from hireledger.scaling.joins import distinct_keys, lookup_join
from hireledger.scaling.measures import fixed_width_bytes
from hireledger.scaling.parallel import run_concurrently
from hireledger.sources.batches import Batch, WriteMode
from hireledger.sources.side_files import SideFiles
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import Table

log = logging.getLogger(__name__)

_MAX_IN_LIST_IDS = 1000


@scratch_scope()
def insert_new_ids(
    warehouse: Warehouse, side_files: SideFiles, table: Table, validated_df: DataFrame
) -> int:
    """Append the earliest valid record for each id not yet in the table. Return the number of rows inserted."""
    warehouse.create(table)
    validated = checkpoint_validated(validated_df, keep=DELIVERY_ORDER)
    accepted_df = select_accepted(validated.frame, table)
    existing_ids_df = distinct_keys(
        warehouse.read(table), "id", accepted_df, validated.rows
    )
    new_rows_df = get_earliest_per_id(accepted_df, table.columns).join(
        existing_ids_df, "id", "left_anti"
    )
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(table, new_rows_df),
        lambda: side_files.write_rejected(table, rejected(validated.frame)),
    )
    return staged.commit()["rows"]


@scratch_scope()
def upsert(
    warehouse: Warehouse,
    side_files: SideFiles,
    table: Table,
    validated_df: DataFrame,
    compact_after: int = 50,
) -> dict[str, int]:
    """Upsert the latest valid record for each id, replacing all existing rows with that id.

    Only the upserted rows are written, each tagged with its outcome for ``read_with_outcomes``. Returns
    the counts of ``merged`` ids, ``replaced`` rows and ``rejected`` records.

    Args:
        compact_after: Compact the table first once it has this many merge batches, since each one adds
            a little read overhead.
    """
    warehouse.create(table)
    if len(_get_merge_batches(warehouse, table)) >= compact_after:
        compact(warehouse, table)
    validated = checkpoint_validated(validated_df, keep=DELIVERY_ORDER)
    latest_df = get_latest_per_id(
        select_accepted(validated.frame, table), table.columns
    ).selectExpr(*table.columns)
    updates, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            latest_df, first_id="coalesce(min(id), 1)", last_id="coalesce(max(id), 0)"
        ),
        lambda: side_files.write_rejected(table, rejected(validated.frame)),
    )
    pruned_df = warehouse.read(table).filter(_build_pruning_predicate(updates))
    ids_size = fixed_width_bytes(updates.rows, 1)
    matched = checkpoint(
        lookup_join(
            pruned_df, updates.frame.selectExpr("id"), "id", "left_semi", ids_size
        )
    )
    warehouse.merge(
        _with_outcome_column(table), with_upsert_outcome(updates.frame, matched.frame)
    )
    return {
        "merged": updates.rows,
        "replaced": matched.rows,
        "rejected": rejected_count,
    }


def read_with_outcomes(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table with each row's ``outcome`` from the latest upsert. Rewriting the table resets outcomes.

    The outcome is ``inserted``, ``updated`` or ``unchanged``, or ``kept`` for rows the upsert did not touch.
    """
    latest_batch = max(_get_merge_batches(warehouse, table), default=None)
    outcome = (
        f"if(batch = '{latest_batch.name}', outcome, 'kept')"
        if latest_batch
        else "'kept'"
    )
    return warehouse.read_with_batch(_with_outcome_column(table)).selectExpr(
        *table.columns, f"{outcome} AS outcome"
    )


def deduplicate_table(warehouse: Warehouse, table: Table) -> int:
    """Rewrite the table without exact duplicate rows. Return the number of rows removed."""
    df = warehouse.read(table)
    original_count, staged = run_concurrently(
        warehouse.spark,
        df.count,
        lambda: warehouse.stage(table, df.distinct(), replace=True),
    )
    removed_count = original_count - staged.commit()["rows"]
    log.info("%s: %d repeated rows removed", table.name, removed_count)
    return removed_count


def compact(warehouse: Warehouse, table: Table) -> int:
    """Compact the table's small files into a single batch of well-sized files, each sorted by id."""
    df = warehouse.read(table)
    if table.year:
        df = df.selectExpr("*", f"{table.year} AS _year").hint("rebalance", "_year")
        sort_columns = ["_year"]
    else:
        df, sort_columns = df.hint("rebalance"), []
    return warehouse.replace(
        table, df.sortWithinPartitions(*sort_columns, table.columns[0])
    )


def _build_pruning_predicate(updates: Checkpoint) -> str:
    """Build a predicate covering the upserted ids, so scans can skip files and pages using their statistics."""
    if 0 < updates.rows <= _MAX_IN_LIST_IDS:
        return f"id IN ({', '.join(f'{row.id}L' for row in updates.frame.select('id').collect())})"
    return "id BETWEEN {first_id}L AND {last_id}L".format(**updates.aggregates)


def _get_merge_batches(warehouse: Warehouse, table: Table) -> list[Batch]:
    return [
        batch
        for batch in warehouse.folder(table).current()
        if batch.mode is WriteMode.MERGE
    ]


def _with_outcome_column(table: Table) -> Table:
    """Extend the table's schema with an ``outcome`` column, which is null in files written without it."""
    return table.extended(table.name, outcome="string")
