"""Plans that replay the extract through the streaming queries, stopping and restarting them midway."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.functions.sql import timestamp_literal
from hireledger.jobs.derived_tables import running_report_table
from hireledger.plans.workspace import Workspace
from hireledger.streaming import loading, reports
from hireledger.streaming.running import Stream, read_parquet_stream
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, RECORDS, Table

# Midway through the report year, so that both runs of a stream contribute to its report.
_RESTART_AT = datetime(2021, 7, 1)


def stream_load_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hire records from a stream and return the union of loaded and rejected records."""
    workspace = Workspace(spark, data_dir)
    _replay_deliveries(
        workspace,
        lambda records: loading.load_hires_stream(
            records, workspace.warehouse, workspace.side_files
        ),
    )
    return (
        workspace.warehouse.read(loading.STREAMED_HIRES)
        .unionByName(
            workspace.side_files.read_rejected(HIRES), allowMissingColumns=True
        )
        .selectExpr("record_id", "reason", *HIRES.columns, "raw_text")
    )


def stream_distinct_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of hires and return the distinct rows."""
    workspace = Workspace(spark, data_dir)
    _replay_deliveries(
        workspace,
        lambda records: loading.load_distinct_hires(records, workspace.warehouse),
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return workspace.warehouse.read(loading.DISTINCT_HIRES)


def stream_upsert_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of hires and corrections and return the latest record for each employee."""
    workspace = Workspace(spark, data_dir)
    _replay_deliveries(
        workspace,
        lambda records: loading.maintain_current_hires(records, workspace.warehouse),
    )
    return loading.read_current_hires(workspace.warehouse)


def stream_hires_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the quarterly report from a stream of hire records and return the final result."""
    workspace = Workspace(spark, data_dir).with_stored(DEPARTMENTS, JOBS)
    _replay_deliveries(
        workspace,
        lambda records: reports.maintain_quarterly_report(records, workspace.warehouse),
    )
    return workspace.warehouse.read(running_report_table()).drop("added")


def stream_departments_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the above-mean departments report from a stream of stored hires and return the final result."""
    workspace = Workspace(spark, data_dir).with_stored(DEPARTMENTS)
    _replay(
        workspace,
        workspace.extract.stored(HIRES),
        HIRES,
        "hired_at",
        lambda hires: reports.maintain_departments_above_mean(
            hires, workspace.warehouse
        ),
    )
    return workspace.warehouse.read(reports.above_mean_table())


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly rejection rate from a stream of hire records and return the final result."""
    workspace = Workspace(spark, data_dir)
    _replay_deliveries(
        workspace,
        lambda records: reports.maintain_weekly_rejects(records, workspace.warehouse),
    )
    return workspace.warehouse.read(reports.WEEKLY_REJECTS)


def _replay_deliveries(
    workspace: Workspace,
    build_stream: Callable[[DataFrame], Stream],
    state_partitions: int | None = None,
) -> None:
    _replay(
        workspace,
        workspace.extract.delivered(HIRES),
        RECORDS,
        "delivered_at",
        build_stream,
        state_partitions,
    )


def _replay(
    workspace: Workspace,
    df: DataFrame,
    table: Table,
    timestamp_col: str,
    build_stream: Callable[[DataFrame], Stream],
    state_partitions: int | None = None,
) -> None:
    """Replay all rows in two batches, restarting the stream between them."""
    input_path = f"{workspace.root}/inbox"
    before_restart = f"{timestamp_col} < {timestamp_literal(_RESTART_AT)}"
    for predicate in (before_restart, f"({before_restart}) IS NOT TRUE"):
        df.filter(predicate).write.parquet(input_path, mode="append")
        build_stream(read_parquet_stream(workspace.spark, input_path, table)).catch_up(
            f"{workspace.root}/progress", state_partitions
        )
