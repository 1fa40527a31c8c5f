"""Helpers for reading file streams and running checkpointed streaming queries that recover after a restart."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hireledger.scaling.checkpoints import scratch_scope
from hireledger.sources.landing import _NO_FILE_AGE_LIMIT_OPTIONS
from hireledger.tables import Table

# For state that grows with the data: keep it on disk in RocksDB and checkpoint changelogs, not full snapshots.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For a few counters that each task has already pre-aggregated. Each state partition costs a task and a
# file per micro-batch, so the session's thousands of shuffle partitions would be far too many.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_STREAM_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in ``path`` as a stream with the table's schema."""
    reader = spark.readStream.schema(table.ddl).options(**_NO_FILE_AGE_LIMIT_OPTIONS)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and the handler for its micro-batches.

    Attributes:
        rows: The streaming DataFrame.
        store: Called with each micro-batch and its label, an idempotency key. After a restart, Spark
            replays an unfinished batch with the same label, so writes using it happen exactly once.
        output_mode: Whether a batch contains new rows (``append``), changed rows (``update``)
            or all rows (``complete``).
        settings: Spark config overrides for this stream only, such as ``LARGE_STATE_CONF``.
    """

    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self,
        checkpoint_location: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream.

        Args:
            checkpoint_location: Where Spark stores offsets and state. Must be on shared, durable storage.
            every: A trigger interval such as ``"1 minute"``. If omitted, the stream processes all
                available data and then stops.
            state_partitions: Number of state store partitions, fixed on the first start. Defaults
                to the session's number of shuffle partitions.
        """
        overrides = dict(self.settings)
        if state_partitions is not None:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.foreachBatch(self._store_labelled).outputMode(
            self.output_mode
        )
        with _STREAM_START_LOCK, _temporary_spark_conf(
            self.rows.sparkSession, overrides
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_location)
                .start()
            )

    def catch_up(
        self, checkpoint_location: str, state_partitions: int | None = None
    ) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(
            checkpoint_location, state_partitions=state_partitions
        ).awaitTermination()

    @scratch_scope()
    def _store_labelled(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a stream with a new checkpoint gets new labels.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.store(batch_df, f"{query_id}-{batch_id}")


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, overrides: dict[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A stream copies it at startup, so it can be restored right after."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
