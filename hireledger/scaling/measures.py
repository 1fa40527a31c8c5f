"""Row counts and other metrics collected during a write to avoid a second pass."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation

from hireledger.functions.sql import exprs, quote_identifier

_ROW_OVERHEAD_BYTES = 16
_SLOT_BYTES = 8
_CONTENT_BYTES = {
    "string": "octet_length({})",
    "binary": "octet_length({})",
    "array<int>": "16 + 4L * array_size({})",
}


def write_with_metrics(
    df: DataFrame, save: Callable[[DataFrameWriter], None], **aggregates: str
) -> dict[str, Any]:
    """Write ``df`` with ``save`` and return its row count (``rows``) and the named SQL aggregates.

    Metrics are observed in the write stage, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    metric_exprs = (
        f"{sql} AS {name}" for name, sql in {"rows": "count(*)", **aggregates}.items()
    )
    save(df.observe(observation, *exprs(*metric_exprs)).write)
    return observation.get


def size_in_bytes_expr(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates the in-memory size of ``df``. Supports scalars and integer arrays."""
    nested_cols = [
        name
        for name, sql_type in df.dtypes
        if "<" in sql_type and sql_type not in _CONTENT_BYTES
    ]
    if nested_cols:
        raise ValueError(f"cannot measure nested columns: {', '.join(nested_cols)}")
    length_exprs = [
        f"coalesce({_CONTENT_BYTES[sql_type].format(quote_identifier(name))}, 0)"
        for name, sql_type in df.dtypes
        if sql_type in _CONTENT_BYTES
    ]
    row_size_expr = " + ".join(
        [f"{fixed_width_bytes(1, len(df.columns))}L", *length_exprs]
    )
    return f"coalesce(sum({row_size_expr}), 0)"


def fixed_width_bytes(num_rows: int, num_columns: int) -> int:
    """Estimate the in-memory size in bytes of rows with fixed-width columns, such as numbers or timestamps."""
    return num_rows * (_ROW_OVERHEAD_BYTES + _SLOT_BYTES * num_columns)
