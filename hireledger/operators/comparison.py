"""Null-safe comparison of tables as multisets of rows, so duplicates count.

Both sides are unioned and aggregated into a signed count. Unlike a join or ``exceptAll``, this
shuffles once and never expands heavily duplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.functions.times import truncate_to_second

_COPIES_PER_CHUNK = 100_000


def diff_rows(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with the delta (current minus previous) in ``copies_change``."""
    deltas = previous.select(*current.columns).selectExpr("*", "-1L AS copies_change")
    return _sum_count_deltas(current, deltas).filter("copies_change <> 0")


def apply_diff(previous: DataFrame, deltas: DataFrame) -> DataFrame:
    """Reconstruct the current rows by applying ``deltas`` from ``diff_rows`` to ``previous``.

    Heavily duplicated rows are expanded in chunks spread across tasks.
    """
    columns = previous.columns
    row_counts = _sum_count_deltas(previous, deltas.select(*columns, "copies_change"))
    remainders = row_counts.selectExpr(
        *columns, f"mod(copies_change, {_COPIES_PER_CHUNK}) AS copies"
    )
    full_chunks = (
        row_counts.filter(f"copies_change >= {_COPIES_PER_CHUNK}")
        .selectExpr(
            *columns,
            f"explode(sequence(1, copies_change DIV {_COPIES_PER_CHUNK})) AS piece",
        )
        .repartition(
            previous.sparkSession.sparkContext.defaultParallelism, *columns, "piece"
        )
        .selectExpr(*columns, f"{_COPIES_PER_CHUNK}L AS copies")
    )
    return (
        remainders.union(full_chunks)
        .selectExpr(*columns, "explode(array_repeat(true, int(copies))) AS copy")
        .drop("copy")
    )


def compare_restored(source: DataFrame, restored: DataFrame) -> DataFrame:
    """Return a single-row summary of how much of ``source`` a restore recovered.

    ``missing_exactly`` counts the source rows without a matching restored row. ``missing_to_second``
    counts those still unmatched after truncating timestamps on both sides to whole seconds.
    """
    columns = source.columns
    timestamp_columns = [
        name for name, sql_type in source.dtypes if sql_type == "timestamp_ntz"
    ]
    truncated_exprs = (
        f"{truncate_to_second(name)} AS {name}" if name in timestamp_columns else name
        for name in columns
    )
    row_counts = (
        source.selectExpr("*", "true AS is_source")
        .union(restored.selectExpr(*columns, "false"))
        .groupBy(*columns)
        .agg(
            *exprs(
                "count_if(is_source) AS in_source",
                "count_if(NOT is_source) AS in_restored",
            )
        )
        .groupBy(*exprs(*truncated_exprs))
        .agg(
            *exprs(
                "sum(in_source) AS source_rows",
                "sum(in_restored) AS restored_rows",
                "sum(greatest(in_source - in_restored, 0)) AS missing_exactly",
                "greatest(sum(in_source - in_restored), 0) AS missing_to_second",
            )
        )
    )
    metric_columns = row_counts.columns[len(columns) :]
    return row_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_columns)
    )


def _sum_count_deltas(df: DataFrame, deltas: DataFrame) -> DataFrame:
    return (
        df.selectExpr("*", "1L AS copies_change")
        .union(deltas)
        .groupBy(*df.columns)
        .agg(*exprs("sum(copies_change) AS copies_change"))
    )
