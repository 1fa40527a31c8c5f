"""Late-arriving dimension handling: hires stay pending until their department and job are in the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.scaling.joins import lookup_join
from hireledger.scaling.parallel import run_concurrently
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRES, LOOKUPS

PENDING_HIRES = HIRES.extended("held_hires", record_id="bigint")
_DECISIONS = PENDING_HIRES.extended("held_hire_decisions", status="string")


def load_or_hold_hires(
    warehouse: Warehouse, incoming: DataFrame | None = None, run_id: str | None = None
) -> DataFrame:
    """Append hires whose department and job both exist in the lookup tables, and keep the rest pending.

    The accepted records in ``incoming`` are checked together with all pending hires. Without ``incoming``,
    only pending hires are rechecked. Returns all checked records with their ``status``: ``loaded``,
    ``released`` or ``held``. These decisions are persisted before either table is modified, so if a run is
    interrupted between the two writes, the next run completes it without losing or duplicating hires.

    Args:
        run_id: Run identifier that makes retrying the same records after an interruption idempotent.
    """
    if warehouse.exists(_DECISIONS):
        _apply_decisions(warehouse)
    warehouse.create(PENDING_HIRES)

    candidates = warehouse.read(PENDING_HIRES).selectExpr("*", "'released' AS status")
    if incoming is not None:
        candidates = candidates.union(
            incoming.selectExpr(*PENDING_HIRES.columns, "'loaded'")
        )
    for lookup in LOOKUPS:
        lookup_keys = (
            warehouse.read(lookup.table)
            .selectExpr(f"id AS {lookup.key}", "true AS known")
            .distinct()
        )
        candidates = lookup_join(
            candidates, lookup_keys, lookup.key, "left"
        ).selectExpr(*PENDING_HIRES.columns, "if(known, status, 'held') AS status")
    warehouse.replace(_DECISIONS, candidates, run_id)
    return _apply_decisions(warehouse)


def _apply_decisions(warehouse: Warehouse) -> DataFrame:
    label = f"admitted-{warehouse.folder(_DECISIONS).current()[-1].label}"
    decisions = warehouse.read(_DECISIONS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(HIRES, decisions.filter("status <> 'held'"), label),
        lambda: warehouse.replace(
            PENDING_HIRES, decisions.filter("status = 'held'"), label
        ),
    )
    return decisions
