"""Running totals over an entire DataFrame without a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame

from hireledger.scaling.checkpoints import checkpoint


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` over all preceding rows. ``order_by`` must be a unique key.

    Each range partition is summed by its own task; only one total per partition is collected to the driver.
    """
    ranges = checkpoint(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    totals = dict(ranges.frame.groupBy("_range").sum(value_col).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    local_sum_expr = f"sum({value_col}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)}) - {value_col}"
    return ranges.frame.selectExpr(
        *df.columns, f"{offset_expr} + {local_sum_expr} AS {output_col}"
    )
