"""Helpers for running NumPy and Arrow code in Spark tasks and managing their intermediate output."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hireledger.llm.arrays import SLICE_BYTES, changes, factorize, iter_slices
from hireledger.locations import Location
from hireledger.scaling.checkpoints import create_application_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _configure_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield result
            _release_unused_memory()
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices containing about ``slice_bytes`` bytes of ``text`` each."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"], slice_bytes)
        )

    return map_partitions(df, apply_to_slices, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``key`` group. ``df`` must be partitioned by ``key``, and each group must fit in memory."""

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, key):
            if results := [
                result
                for start, end in zip(offsets, offsets[1:])
                for result in func(batch[start:end])
            ]:
                yield pa.concat_batches(results)

    return map_partitions(df.sortWithinPartitions(key), apply_to_groups, schema)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans two batches. Yield each batch with its group offsets."""
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_starts = np.flatnonzero(changes(factorize(combined[key])[0]))
        if len(group_starts) > 1:
            yield combined[: group_starts[-1]], group_starts
        pending_group = combined[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def arrow_function(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in slices of about ``slice_bytes`` bytes of its first argument."""
    _configure_session(SparkSession.active())

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0], slice_bytes)
        ]
        _release_unused_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_to_slices, return_type)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files as soon as its checkpoint is written, instead of deferring cleanup."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _release_unused_memory() -> None:
    """Release memory that the Arrow and NumPy allocators would each hold at peak usage in Spark's reused Python workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, and ship the library to the executors."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8000000b")
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors once per application, so it need not be installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_location = (
            Location(spark, create_application_folder(spark).path)
            / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        zip_location.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.qualified())
        _shipped_contexts.add(spark.sparkContext)
