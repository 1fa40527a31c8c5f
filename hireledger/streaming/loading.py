"""Streaming ingestion of records and files into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.operators.merging import get_latest_per_id
from hireledger.operators.validation import (
    RecordValidator,
    select_accepted,
    validate_records,
    checkpoint_validated,
    rejected,
)
from hireledger.scaling.parallel import run_concurrently
from hireledger.sources.landing import CsvFiles, warn_hidden_files
from hireledger.sources.side_files import SideFiles
from hireledger.sources.warehouse import Warehouse
from hireledger.streaming.running import LARGE_STATE_CONF, Stream
from hireledger.tables import HIRES, Table

STREAMED_HIRES = HIRES.extended("streamed_hires", record_id="bigint")
DISTINCT_HIRES = HIRES.extended("distinct_hires")
HIRE_VERSIONS = HIRES.extended(
    "hire_versions", record_id="bigint", delivered_at="timestamp_ntz", records="bigint"
).stored_by(None)


def load_hires_stream(
    records_df: DataFrame,
    warehouse: Warehouse,
    side_files: SideFiles,
    target: Table = STREAMED_HIRES,
    validator: RecordValidator = validate_records,
) -> Stream:
    """Append accepted records to ``target`` and rejected records to the hires table's accumulated rejects.

    ``validator`` runs per micro-batch, so one that detects timestamp formats needs each file in a single batch.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _append_validated_batch(
            warehouse, side_files, HIRES, target, validator(batch_df, HIRES), label
        )

    return Stream(records_df, process_batch)


def load_csv_files(
    files: CsvFiles,
    table: Table,
    warehouse: Warehouse,
    side_files: SideFiles,
    validator: RecordValidator = validate_records,
) -> Stream:
    """Load each raw CSV file once, as it arrives. Producers must finish writing a file before moving it into place.

    Only the file listing is streamed, so a micro-batch can read even a single large file in parallel.
    """

    def process_batch(files_df: DataFrame, label: str) -> None:
        _append_validated_batch(
            warehouse,
            side_files,
            table,
            table,
            validator(files.records(files_df), table),
            label,
        )
        warn_hidden_files(files)

    return Stream(files.arrivals(), process_batch)


def load_distinct_hires(
    records_df: DataFrame, warehouse: Warehouse, target: Table = DISTINCT_HIRES
) -> Stream:
    """Deduplicate and append hires, regardless of how late a duplicate arrives or how its raw text is formatted.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a hire to one task, whereas partial
    aggregation combines them before the shuffle. The aggregate tracks the timestamps of the first and last
    micro-batch containing each hire, which are equal only in the batch where it first appears.
    """

    def process_batch(new_hires_df: DataFrame, label: str) -> None:
        if warehouse.receipt(target, label):
            # A replayed batch must still be evaluated so that Spark commits the stream's state.
            new_hires_df.count()
        else:
            warehouse.append(target, new_hires_df, label)

    deduplicated_df = (
        select_accepted(validate_records(records_df, HIRES), HIRES)
        .selectExpr(*HIRES.columns, "current_timestamp() AS batch_time")
        .groupBy(*HIRES.columns)
        .agg(*exprs("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
    )
    return Stream(deduplicated_df, process_batch, "update", LARGE_STATE_CONF)


def maintain_current_hires(
    records_df: DataFrame,
    warehouse: Warehouse,
    validator: RecordValidator = validate_records,
    compact_after: int = 200,
) -> Stream:
    """Maintain each employee's latest record and record count (``records``) for ``read_current_hires``.

    Each micro-batch appends its own latest records to ``HIRE_VERSIONS`` without reading the table.
    Versions are resolved on read, so a late-arriving older record only affects the count.

    Args:
        compact_after: Number of micro-batches after which the table is compacted to the latest versions.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if len(warehouse.folder(HIRE_VERSIONS).current()) > compact_after:
            warehouse.replace(HIRE_VERSIONS, read_current_hires(warehouse))
        latest_df = get_latest_per_id(
            select_accepted(validator(batch_df, HIRES), HIRES),
            HIRES.columns,
            records="count(*)",
        )
        warehouse.append(HIRE_VERSIONS, latest_df, label)

    return Stream(records_df, process_batch)


def read_current_hires(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each employee processed so far by ``maintain_current_hires``."""
    latest_df = get_latest_per_id(
        warehouse.read(HIRE_VERSIONS), HIRES.columns, records="sum(records)"
    )
    return latest_df.selectExpr(*HIRE_VERSIONS.columns)


def _append_validated_batch(
    warehouse: Warehouse,
    side_files: SideFiles,
    table: Table,
    target: Table,
    validated_df: DataFrame,
    label: str,
) -> None:
    checkpointed = checkpoint_validated(validated_df, keep=target.columns)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            target, select_accepted(checkpointed.frame, table), label
        ),
        lambda: side_files.add_rejected(table, rejected(checkpointed.frame), label),
    )
