"""Persistent typed tables, each stored as a folder of Parquet batches and optionally partitioned by year."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hireledger.errors import MissingTableError
from hireledger.functions.sql import exprs
from hireledger.functions.times import in_years
from hireledger.locations import Location, TemporaryFolder
from hireledger.scaling.joins import lookup_join
from hireledger.scaling.measures import fixed_width_bytes, write_with_metrics
from hireledger.sources.batches import (
    Batch,
    BatchFolder,
    StagedBatch,
    PreCommitHook,
    WriteMode,
)
from hireledger.tables import Table

_YEAR_PARTITION_COLUMN = "stored_year"
_BATCH_NUMBER_EXPR = "int(substring_index(batch, '.', 1))"

# On an object store, an empty batch folder exists only through its _SUCCESS marker, which some clusters disable.
_KEEP_EMPTY_FOLDER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables under ``root``, which persist across Spark sessions without a metastore.

    Writes are atomic. A write with a ``label`` is also idempotent:
    retrying it changes nothing and returns the original result.
    """

    spark: SparkSession
    root: str
    gate: PreCommitHook | None = None

    def folder(self, table: Table) -> BatchFolder:
        return BatchFolder(self.spark, self.root, table.name, self.gate)

    def exists(self, table: Table) -> bool:
        folder = self.folder(table)
        return _is_live(folder, folder.current())

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.folder(table).begin(WriteMode.REPLACE).commit(rows=0)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table's contents. They are never copied or modified."""
        self.folder(table).begin(WriteMode.REPLACE).commit(adopted=path)

    def drop(self, table: Table) -> None:
        """Drop the table if it exists."""
        if self.exists(table):
            self.folder(table).begin(WriteMode.REPLACE).commit(dropped=True)

    def read(self, table: Table, years: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. ``years`` limits it to those partitions."""
        return self.read_with_batch(table, years).selectExpr(*table.columns)

    def read_with_batch(
        self, table: Table, years: Collection[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the name of the ``batch`` that wrote each row."""
        folder = self.folder(table)
        batches = folder.current()
        if not _is_live(folder, batches):
            raise MissingTableError(f"table {table.name} does not exist in {self.root}")
        df = self._scan(table, folder, batches)

        # These filters use partition columns, so partition pruning skips the excluded files.
        patches = [batch for batch in batches if batch.mode is WriteMode.PATCH]
        latest_patch_by_year = {
            year: patch.number
            for patch in patches
            for year in folder.notes_of(patch)["years"]
        }
        if latest_patch_by_year:
            min_batch_cases = " ".join(
                f"WHEN {year} THEN {number}"
                for year, number in latest_patch_by_year.items()
            )
            df = df.filter(
                f"{_BATCH_NUMBER_EXPR} >= CASE {_YEAR_PARTITION_COLUMN} {min_batch_cases} ELSE 0 END"
            )
        if years is not None:
            df = _filter_years(df, table, years)

        if merges := [batch for batch in batches if batch.mode is WriteMode.MERGE]:
            latest_merge_df = (
                self._written(table, folder, merges)
                .groupBy("id")
                .agg(*exprs(f"max({_BATCH_NUMBER_EXPR}) AS _merge"))
            )
            size_bytes = fixed_width_bytes(
                sum(folder.notes_of(batch)["rows"] for batch in merges), 2
            )
            df = lookup_join(df, latest_merge_df, "id", "left", size_bytes).filter(
                f"{_BATCH_NUMBER_EXPR} >= coalesce(_merge, 0)"
            )
        return df

    def append(self, table: Table, rows: DataFrame, label: str | None = None) -> int:
        """Append rows, creating the table if it does not exist. Return the number of rows written."""
        return (
            self.receipt(table, label) or self.stage(table, rows, label=label).commit()
        )["rows"]

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        label: str | None = None,
        years: Collection[int] | None = None,
    ) -> int:
        """Overwrite the table, or only the partitions in ``years``. Return the number of rows written."""
        commit_metadata = self.receipt(table, label)
        return (
            commit_metadata
            or self.stage(table, rows, replace=True, label=label, years=years).commit()
        )["rows"]

    def merge(self, table: Table, rows: DataFrame) -> int:
        """Upsert rows, replacing all stored rows with the same ``id``. Return the number of rows written.

        Uses merge-on-read: only the new rows are written, and reads filter out superseded rows until the next rewrite.
        """
        self.create(table)
        return self._write(
            self.folder(table).begin(WriteMode.MERGE), table, rows
        ).commit()["rows"]

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        *,
        replace: bool = False,
        label: str | None = None,
        years: Collection[int] | None = None,
    ) -> StagedBatch:
        """Write rows to a staged batch that becomes visible on commit. Columns are matched by name."""
        mode = (
            WriteMode.APPEND
            if not replace
            else WriteMode.REPLACE if years is None else WriteMode.PATCH
        )
        staged_batch = self.folder(table).begin(mode, label)
        if mode is WriteMode.PATCH:
            _require_year_partitioning(table)
            staged_batch.notes["years"] = sorted(years)
        return self._write(staged_batch, table, rows)

    @contextmanager
    def stage_some(
        self,
        table: Table,
        rows: DataFrame,
        condition: str,
        *,
        replace: bool = False,
        label: str | None = None,
    ) -> Iterator[tuple[StagedBatch, DataFrame, DataFrame]]:
        """Like ``stage``, but stage only the rows matching ``condition``, in a single pass over the input.

        Yields the staged batch, the matching rows and the remaining rows. Both DataFrames are read back from
        storage with all input columns. The remaining rows are only available until the context exits.
        """
        staged_batch = self.folder(table).begin(
            WriteMode.REPLACE if replace else WriteMode.APPEND, label
        )
        rows = _to_storage_schema(
            rows, table, *(name for name in rows.columns if name not in table.columns)
        )
        temp_folder = TemporaryFolder(staged_batch.folder.location)
        target = Location(self.spark, staged_batch.path)
        try:
            staged_batch.notes["rows"] = write_with_metrics(
                rows.selectExpr("*", f"({condition}) IS TRUE AS staged"),
                lambda writer: _write_parquet(
                    writer, f"{temp_folder.path}/rows", table, "staged"
                ),
                staged="count_if(staged)",
            )["staged"]
            if staged_batch.notes["rows"]:
                Location(self.spark, f"{temp_folder.path}/rows/staged=true").move_to(
                    target
                )
            (target / "_SUCCESS").create(b"")
            reader = self.spark.read.schema(rows.schema)
            yield staged_batch, reader.parquet(staged_batch.path), reader.parquet(
                f"{temp_folder.path}/rows"
            )
        finally:
            temp_folder.remove()

    def receipt(self, table: Table, label: str | None) -> dict[str, Any] | None:
        """Return the commit metadata (such as ``rows``) for ``label``, or ``None`` if it has not been committed."""
        return None if label is None else self.folder(table).receipt(label)

    def _write(
        self, staged_batch: StagedBatch, table: Table, rows: DataFrame
    ) -> StagedBatch:
        staged_batch.notes |= write_with_metrics(
            _to_storage_schema(rows, table),
            lambda writer: _write_parquet(writer, staged_batch.path, table),
        )
        return staged_batch

    def _scan(
        self, table: Table, folder: BatchFolder, batches: list[Batch]
    ) -> DataFrame:
        """Read all rows in the batches, including each row's ``batch`` name and partition year."""
        base_metadata = folder.notes_of(batches[0])
        scans = []
        if "adopted" in base_metadata:
            partition_exprs = [
                f"'{batches[0].name}' AS batch",
                f"int({table.year or 'NULL'}) AS {_YEAR_PARTITION_COLUMN}",
            ]
            scans.append(
                self.spark.read.schema(table.ddl)
                .parquet(base_metadata["adopted"])
                .selectExpr("*", *partition_exprs)
            )
        # Batches committed by create, adopt and drop have no data files of their own.
        if data_batches := batches if base_metadata.get("rows") else batches[1:]:
            scans.append(self._written(table, folder, data_batches))
        if not scans:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{_stored_ddl(table)}>>))"
            )
        return reduce(DataFrame.unionByName, scans)

    def _written(
        self, table: Table, folder: BatchFolder, batches: list[Batch]
    ) -> DataFrame:
        reader = self.spark.read.schema(_stored_ddl(table)).option(
            "basePath", folder.location.path
        )
        return reader.parquet(*map(folder.path_of, batches))


def _stored_ddl(table: Table) -> str:
    return f"{table.ddl}, batch string, {_YEAR_PARTITION_COLUMN} int"


def _write_parquet(
    writer: DataFrameWriter, path: str, table: Table, *partition_columns: str
) -> None:
    year_columns = [_YEAR_PARTITION_COLUMN] if table.year else []
    writer.options(**_KEEP_EMPTY_FOLDER).parquet(
        path, partitionBy=[*partition_columns, *year_columns]
    )


def _to_storage_schema(rows: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    typed_df = rows.selectExpr(
        *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields),
        *extra_columns,
    )
    return (
        typed_df.selectExpr("*", f"{table.year} AS {_YEAR_PARTITION_COLUMN}")
        if table.year
        else typed_df
    )


def _filter_years(rows: DataFrame, table: Table, years: Collection[int]) -> DataFrame:
    _require_year_partitioning(table)
    if not years:
        return rows.filter("false")
    rows = rows.filter(
        f"{_YEAR_PARTITION_COLUMN} IN ({', '.join(f'{year:d}' for year in years)})"
    )
    # Adopted files are not partitioned by year, but a timestamp range filter is pushed down to their scan.
    if table.year_source and 0 < min(years) <= max(years) < 9999:
        return rows.filter(in_years(table.year_source, min(years), max(years)))
    return rows


def _is_live(folder: BatchFolder, batches: list[Batch]) -> bool:
    return bool(batches) and "dropped" not in folder.notes_of(batches[-1])


def _require_year_partitioning(table: Table) -> None:
    if not table.year:
        raise ValueError(f"table {table.name} is not stored by year")
