"""Joins between a large, possibly skewed DataFrame and a lookup table of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.measures import fixed_width_bytes

BROADCAST_LIMIT_CONF = "spark.hireledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Keys with fewer than about 20,000 rows, or under 0.1% of all rows, do not cause significant skew.
_SKEW_SAMPLE_FRACTION = 0.001
_HOT_KEY_MIN_HITS = 20
_MAX_HOT_KEYS = 1000
_MIN_SALT_BUCKETS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, avoiding skew from hot keys.

    A lookup within ``spark.hireledger.broadcastBytes`` is broadcast, so ``df`` is not shuffled.
    Otherwise, the hot keys of ``df`` are salted. Both strategies return the same result as a plain join.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        size: Upper bound on the lookup's size in bytes, if known. If omitted, the lookup is
            checkpointed once to measure it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    join_keys = [on] if isinstance(on, str) else on
    if size is None:
        lookup_checkpoint = checkpoint(lookup_df)
        lookup_df = lookup_checkpoint.frame
        size = lookup_checkpoint.size
    if _can_broadcast(df.sparkSession, size):
        return df.join(broadcast(lookup_df), join_keys, how)
    return _salted_join(df, lookup_df, join_keys, how)


def distinct_keys(
    df: DataFrame, key: str, left_df: DataFrame, max_left_rows: int
) -> DataFrame:
    """Return the distinct values of an integer ``key``, as the right side of a semi or anti join from ``left_df``.

    If ``left_df``, which has at most ``max_left_rows`` rows, can be broadcast, keys absent from it are
    filtered out before the shuffle. This checks a small delivery against a large table in a single scan.
    """
    keys_df = df.selectExpr(key)
    if _can_broadcast(df.sparkSession, fixed_width_bytes(max_left_rows, 1)):
        keys_df = keys_df.join(broadcast(left_df.selectExpr(key)), key, "left_semi")
    return keys_df.distinct()


def _can_broadcast(spark: SparkSession, size: int) -> bool:
    return size <= int(
        spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with salted hot keys, replicating their lookup rows to every salt bucket.

    The salt is derived from a row's values and input partition ID, so duplicate rows are also distributed
    and a retried task assigns the same salts regardless of row order.
    """
    dtypes = dict(df.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in join_keys)})"
    )
    hot_hashes = _sample_frequent_values(df, key_hash)
    if not hot_hashes:
        return df.join(lookup_df, join_keys, how)

    num_buckets = max(
        _MIN_SALT_BUCKETS, df.sparkSession.sparkContext.defaultParallelism
    )
    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    row_salt = f"if({is_hot}, pmod(hash(spark_partition_id(), *), {num_buckets}), 0)"
    lookup_salts = f"explode(sequence(0, if({is_hot}, {num_buckets - 1}, 0)))"
    return (
        df.selectExpr("*", f"{row_salt} AS _salt")
        .join(
            lookup_df.selectExpr("*", f"{lookup_salts} AS _salt"),
            [*join_keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _sample_frequent_values(df: DataFrame, value_expr: str) -> list[int]:
    """Return the most frequent values in a sample of ``df``. Sampling only affects salting, never the join result."""
    frequent_df = (
        df.selectExpr(f"{value_expr} AS value")
        .sample(fraction=_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("value")
        .count()
        .filter(f"count >= {_HOT_KEY_MIN_HITS}")
        .orderBy("count", ascending=False)
    )
    return [row.value for row in frequent_df.take(_MAX_HOT_KEYS)]
