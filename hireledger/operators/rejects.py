"""Data quality diagnostics for deliveries, by file, week, field and employee."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.csv_fields import is_blank
from hireledger.functions.sql import exprs
from hireledger.functions.times import week_start
from hireledger.operators.merging import DELIVERY_ORDER
from hireledger.operators.validation import (
    REJECT_REASONS,
    validate_fields,
    rejected,
    scan_records,
    split_fields,
    typed_value_expr,
)
from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.joins import distinct_keys
from hireledger.tables import Table

_MAX_SINGLE_STAGE_SAMPLE_SIZE = 1000
_NUM_SAMPLE_BUCKETS = 1024


def count_rejects_per_file(records: DataFrame, table: Table) -> DataFrame:
    """Count each file's non-blank records by validation status. Files with only blank records also get a row."""
    validated = validate_fields(split_fields(records, table), table)
    status_expr = (
        f"if({is_blank('raw_text')}, NULL, coalesce(reason, 'accepted')) AS verdict"
    )
    count_exprs = (
        f"count_if(verdict = '{status}') AS {status}"
        for status in ("accepted", *REJECT_REASONS)
    )
    return (
        validated.selectExpr("file_name", status_expr)
        .groupBy("file_name")
        .agg(*exprs("count(verdict) AS records", *count_exprs))
        .selectExpr("*", "try_divide(records - accepted, records) AS reject_share")
    )


def compute_weekly_reject_rate(
    validated: DataFrame, alert_percent: int = 10
) -> DataFrame:
    """Compute the reject rate per delivery week, setting ``alert`` when it exceeds ``alert_percent``.

    Also supports streaming DataFrames, keeping one row of state per week.
    """
    return (
        validated.groupBy(*exprs(f"{week_start('delivered_at')} AS week_start"))
        .agg(*exprs("count(*) AS records", "count(reason) AS rejected"))
        .selectExpr(
            "*",
            "rejected / records AS reject_share",
            f"100 * rejected > {alert_percent:d} * records AS alert",
        )
    )


def profile_fields(records: DataFrame, table: Table) -> DataFrame:
    """Count the missing, invalid and oversized values in well-formed records, with one row per field.

    Values are pre-aggregated by distinct text, so each is validated only once and frequent values
    do not cause skew.
    """
    value_counts = (
        scan_records(records, table)
        .selectExpr(
            f"posexplode(if(malformed, NULL, array({', '.join(table.columns)}))) AS (place, text)"
        )
        .groupBy("place", "text")
        .agg(*exprs("count(*) AS n"))
    )
    field_placeholders = records.sparkSession.range(
        0, len(table.fields), numPartitions=1
    ).selectExpr("int(id) AS place", "CAST(NULL AS string) AS text", "0L AS n")
    indexed_fields = list(enumerate(table.fields))
    invalid_cases = " ".join(
        f"WHEN {index} THEN {typed_value_expr(field, 'text')} IS NULL"
        for index, field in indexed_fields
    )
    byte_limits = ", ".join(
        str(field.max_bytes or "NULL") for _, field in indexed_fields
    )
    field_names = ", ".join(f"'{field.name}'" for _, field in indexed_fields)
    return (
        value_counts.union(field_placeholders)
        .groupBy(*exprs(f"array({field_names})[place] AS field_name"))
        .agg(
            *exprs(
                "sum(if(text IS NULL, n, 0)) AS missing",
                "sum(if(text IS NULL, 0, n)) AS present",
                f"sum(if(text IS NOT NULL AND CASE place {invalid_cases} END, n, 0)) AS invalid",
                f"sum(if(octet_length(text) > array({byte_limits})[place], n, 0)) AS too_long",
                "count(text) AS distinct_texts",
                "max(octet_length(text)) AS max_bytes",
            )
        )
    )


def find_outstanding_rejects(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Find ids that need redelivery: those that appear only in rejected records and are not stored.

    ``reason`` and ``raw_text`` come from the latest record for each id.
    """
    keyed_checkpoint = checkpoint(
        validated.filter("id IS NOT NULL").selectExpr(
            "id",
            "reason",
            *(
                f"if(reason IS NULL, NULL, {name}) AS {name}"
                for name in (*DELIVERY_ORDER, "raw_text")
            ),
        ),
        rejects="count(reason)",
    )
    rejects = rejected(keyed_checkpoint.frame)
    valid_ids = (
        keyed_checkpoint.frame.filter("reason IS NULL")
        .selectExpr("id")
        .union(stored.selectExpr("id"))
    )
    distinct_valid_ids = distinct_keys(
        valid_ids, "id", rejects, keyed_checkpoint.aggregates["rejects"]
    )
    return (
        rejects.groupBy("id")
        .agg(
            *exprs(
                "count(*) AS attempts",
                "min(delivered_at) AS first_delivered_at",
                f"max(struct({', '.join(DELIVERY_ORDER)}, reason, raw_text)) AS latest",
            )
        )
        .join(distinct_valid_ids, "id", "left_anti")
        .selectExpr(
            "id", "attempts", "first_delivered_at", "latest.reason", "latest.raw_text"
        )
    )


def sample_rejects(
    validated: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rejected records per reason, adding each reason's ``population``.

    The records with the smallest seeded hashes are selected, so the result is independent of row order
    and partitioning. Frequent reasons do not cause skew: for samples of up to 1,000 rows, Spark applies
    the limit within each task before the shuffle, and larger samples are first drawn per hash bucket.
    """
    rejects = checkpoint(
        rejected(validated).selectExpr("reason", "record_id", "file_name", "raw_text")
    ).frame
    population_sizes = rejects.groupBy("reason").agg(*exprs("count(*) AS population"))

    def sample_per_group(df: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY xxhash64({seed:d}L, record_id), record_id)"
        return (
            df.selectExpr("*", f"{rank_expr} AS ticket")
            .filter(f"ticket <= {sample_size:d}")
            .drop("ticket")
        )

    if sample_size > _MAX_SINGLE_STAGE_SAMPLE_SIZE:
        rejects = sample_per_group(
            rejects, f"reason, pmod(hash(record_id), {_NUM_SAMPLE_BUCKETS})"
        )
    return (
        sample_per_group(rejects, "reason")
        .join(population_sizes, "reason")
        .selectExpr(
            "reason",
            "row_number() OVER (PARTITION BY reason ORDER BY record_id) AS draw_no",
            "record_id",
            "file_name",
            "raw_text",
            "population",
        )
    )
