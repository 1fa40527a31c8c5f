"""Deduplication of delivered records by id.

Uses an aggregate rather than a window so that each task partially aggregates its records before the
shuffle. An id that was redelivered millions of times then shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs

# Sort key for records; the unique record_id breaks ties.
DELIVERY_ORDER = ("delivered_at", "record_id")


def get_earliest_per_id(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the earliest record for each id."""
    return _deduplicate_by_id(records, columns, "min")


def get_latest_per_id(
    records: DataFrame, columns: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return ``columns`` from the latest record for each id, plus named SQL aggregates over all its records."""
    return _deduplicate_by_id(records, columns, "max", **aggregates)


def with_upsert_outcome(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add each incoming row's upsert ``outcome``: ``inserted``, ``updated`` or ``unchanged``."""
    row_struct = f"struct({', '.join(existing.columns)})"
    existing_by_id = existing.groupBy("id").agg(
        *exprs("count(*) AS _copies", f"min({row_struct}) AS _row")
    )
    outcome = f"""
        CASE WHEN _copies IS NULL THEN 'inserted'
             WHEN _copies = 1 AND _row = {row_struct} THEN 'unchanged'
             ELSE 'updated'
        END"""
    return incoming.join(existing_by_id, "id", "left").selectExpr(
        *incoming.columns, f"{outcome} AS outcome"
    )


def _deduplicate_by_id(
    records: DataFrame, columns: Sequence[str], agg_func: str, /, **aggregates: str
) -> DataFrame:
    struct_fields = ", ".join(
        name for name in dict.fromkeys([*DELIVERY_ORDER, *columns]) if name != "id"
    )
    agg_exprs = (f"{sql} AS {name}" for name, sql in aggregates.items())
    return (
        records.groupBy("id")
        .agg(*exprs(f"{agg_func}(struct({struct_fields})) AS chosen", *agg_exprs))
        .selectExpr("id", "chosen.*", *aggregates)
    )
