"""Lag and lead over a global sort order, without sorting the table in a single partition."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lag,
    lead,
    lit,
    lpad,
    spark_partition_id,
    xxhash64,
)

from hireledger.llm.tasks import arrow_function, get_shuffle_partitions


def with_neighbours(
    df: DataFrame,
    keys: DataFrame,
    lag_expr: Column,
    lead_expr: Column | None = None,
    circular: bool = False,
) -> DataFrame:
    """Add ``before`` (``lag_expr`` of the previous row by ``key``) and optionally ``after`` (``lead_expr`` of the next).

    Rows are range-partitioned evenly, and the boundary rows of each range are replicated to the
    adjacent range. The rows are shuffled once, and only two keys per range are collected.

    Args:
        df: Must have a non-null string column ``key``. Ties are broken by a hash of ``lag_expr``.
        keys: The same keys as ``df``, from whichever source is cheapest to read.
        circular: Whether the order wraps around. Otherwise the first and last rows have null neighbours.
    """
    range_bounds = (
        keys.repartitionByRange(get_shuffle_partitions(df.sparkSession), "key")
        .groupBy(spark_partition_id())
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .collect()
    )
    min_keys = sorted(row.first for row in range_bounds)
    max_keys = sorted(row.last for row in range_bounds)
    assign_ranges_udf = arrow_function(
        partial(_assign_ranges, min_keys, max_keys, circular),
        "array<struct<range: int, side: int>>",
    )
    window = Window.partitionBy("range").orderBy(
        "place.side", "key", xxhash64(lag_expr)
    )
    neighbours = [lag(lag_expr).over(window).alias("before")]
    if lead_expr is not None:
        neighbours.append(lead(lead_expr).over(window).alias("after"))
    with_ranges = df.withColumn(
        "place", explode_outer(assign_ranges_udf("key"))
    ).withColumn("range", col("place.range"))
    with_ranges = with_ranges.repartitionById(max(len(range_bounds), 1), "range")
    return (
        with_ranges.select("*", *neighbours)
        .filter("place.side = 0")
        .drop("place", "range")
    )


def integer_sort_key(column: Column) -> Column:
    """Encode a 64-bit integer as an order-preserving string, with nulls first."""
    return coalesce(
        lpad(F.hex(column.cast("bigint").bitwiseXOR(lit(-(2**63)))), 16, "0"), lit("")
    )


def _assign_ranges(
    min_keys: list[str], max_keys: list[str], circular: bool, keys: pa.Array
) -> pa.Array:
    """Assign each key to its own range (side 0) and to any range that it directly precedes (-1) or follows (1)."""
    keys = keys.to_numpy(zero_copy_only=False)
    assignments = []
    for key, range_id in zip(
        keys, np.searchsorted(np.array(max_keys, object), keys).tolist()
    ):
        targets = (
            [(range_id, 0)]
            + [(range_id - 1, 1)] * (key == min_keys[range_id])
            + [(range_id + 1, -1)] * (key == max_keys[range_id])
        )
        assignments.append(
            [
                (target_id % len(max_keys), side)
                for target_id, side in targets
                if circular or 0 <= target_id < len(max_keys)
            ]
        )
    return pa.array(
        assignments, pa.list_(pa.struct([("range", pa.int32()), ("side", pa.int32())]))
    )
