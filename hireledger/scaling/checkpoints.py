"""Checkpoints that persist intermediate results to the cluster's shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hireledger.locations import Location, TemporaryFolder
from hireledger.scaling.measures import size_in_bytes_expr, write_with_metrics

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame backed by checkpoint files, with the metrics collected while writing them.

    The files are kept until the enclosing ``scratch_scope`` exits or, without one, until the application ends.
    """

    frame: DataFrame
    rows: int
    size: int
    aggregates: dict[str, Any]
    folder: TemporaryFolder


def checkpoint(df: DataFrame, **aggregates: str) -> Checkpoint:
    """Materialize a flat DataFrame and truncate its lineage, collecting its row count, size and SQL aggregates.

    Uses Parquet rather than ``DataFrame.checkpoint`` so that downstream steps benefit from column
    pruning and the optimizer has size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    path = f"{folder.path}/rows"
    metrics = write_with_metrics(
        df,
        lambda writer: writer.parquet(path),
        size=size_in_bytes_expr(df),
        **aggregates,
    )
    return Checkpoint(
        spark.read.schema(df.schema).parquet(path),
        metrics["rows"],
        metrics["size"],
        {name: metrics[name] for name in aggregates},
        folder,
    )


def create_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder under ``spark.checkpoint.dir`` that is kept until the application ends."""
    return TemporaryFolder(Location(spark, _shared_folder(spark)))


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder under ``spark.checkpoint.dir`` that is removed when the enclosing ``scratch_scope`` exits."""
    folder = create_application_folder(spark)
    if (scope := _SCOPE.get()) is not None:
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Context manager or decorator that removes the checkpoints created within it on exit.

    Use it for jobs that return counts, but not for jobs that return a lazily evaluated DataFrame.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireledger-"))
    return sc.getCheckpointDir()
