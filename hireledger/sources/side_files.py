"""Pipe-delimited side outputs for clean rows, rejected records and unrestorable records."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hireledger.functions.times import parse_source_timestamp
from hireledger.scaling.measures import write_with_metrics
from hireledger.sources.batches import BatchFolder, WriteMode
from hireledger.tables import RECORDS, Field, Table

REJECTED_RECORDS = RECORDS.extended("rejected_records", reason="string")

# Escape quotes by doubling them and preserve whitespace; Spark defaults to backslash escapes and trimming.
_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are read by a single task, so cap their size.
_MAX_RECORDS_PER_FILE = 2_000_000


class RejectFolder(str, Enum):
    """The two output folders for rejected records.

    A load or merge can be rerun, so it overwrites the previous run's rejects. Jobs that process each file
    only once append their rejects to a separate folder that other loads do not overwrite.
    """

    LATEST = "rejected"
    ACCUMULATED = "accumulated_rejects"


@dataclass(frozen=True)
class SideFiles:
    """Stores clean, rejected and unrestorable records under ``root``, with one output per table."""

    spark: SparkSession
    root: str

    def write_clean(
        self, table: Table, df: DataFrame, **aggregates: str
    ) -> dict[str, Any]:
        """Overwrite the table's clean files. Return ``rows`` and the aggregates, which use the clean column names."""
        aliased_df = df.selectExpr(
            *(f"CAST({f.name} AS string) AS {f.clean_name}" for f in table.fields)
        )
        return self._write("clean", table, aliased_df, aggregates=aggregates)

    def clean_paths(self, table: Table) -> list[str]:
        """Return the paths of the table's current clean files."""
        return self._paths("clean", table)

    def write_rejected(
        self, table: Table, df: DataFrame, output: RejectFolder = RejectFolder.LATEST
    ) -> int:
        """Overwrite the table's rejected records in ``output`` and return the record count."""
        return self._write(output.value, table, _cast_to_strings(df))["rows"]

    def add_rejected(
        self, table: Table, df: DataFrame, label: str | None = None
    ) -> int:
        """Append to the table's accumulated rejects and return the number added. Idempotent per ``label``."""
        return self._write(
            RejectFolder.ACCUMULATED.value,
            table,
            _cast_to_strings(df),
            WriteMode.APPEND,
            label,
        )["rows"]

    def rejected_paths(self, table: Table, output: RejectFolder) -> list[str]:
        """Return the batch paths of the table's rejected records in ``output``, oldest first."""
        return self._paths(output.value, table)

    def read_rejected(self, table: Table) -> DataFrame:
        """Read the table's rejected records from both folders, in a format that can be reingested."""
        paths = [
            path
            for output in RejectFolder
            for path in self.rejected_paths(table, output)
        ]
        return read_delimited(self.spark, paths, REJECTED_RECORDS)

    def write_unrestorable(self, table: Table, df: DataFrame) -> int:
        """Overwrite the backup records quarantined by the table's last restore and return the record count."""
        return self._write("unrestorable", table, df)["rows"]

    def read_unrestorable(self, table: Table) -> DataFrame:
        """Read the quarantined backup records as strings, using the backup's field names."""
        ddl = ", ".join(f"{field.backup_name} string" for field in table.fields)
        return self.spark.read.csv(
            self._paths("unrestorable", table), ddl, multiLine=True, **_CSV_OPTIONS
        )

    def folder(self, kind: str, table: Table) -> BatchFolder:
        return BatchFolder(self.spark, f"{self.root}/{kind}", table.name)

    def _paths(self, kind: str, table: Table) -> list[str]:
        folder = self.folder(kind, table)
        return [folder.path_of(batch) for batch in folder.current()]

    def _write(
        self,
        kind: str,
        table: Table,
        df: DataFrame,
        mode: WriteMode = WriteMode.REPLACE,
        label: str | None = None,
        aggregates: dict[str, str] | None = None,
    ) -> dict[str, Any]:
        folder = self.folder(kind, table)
        if commit_metadata := folder.receipt(label):
            return commit_metadata
        staged_batch = folder.begin(mode, label)
        options = {"maxRecordsPerFile": _MAX_RECORDS_PER_FILE, **_CSV_OPTIONS}
        metrics = write_with_metrics(
            df,
            lambda writer: writer.options(**options).csv(staged_batch.path),
            **(aggregates or {}),
        )
        return staged_batch.commit(**metrics)


def read_delimited(
    spark: SparkSession, paths: str | list[str], table: Table, multiline: bool = True
) -> DataFrame:
    """Read pipe-delimited files with the table's schema, matching columns by position rather than by header.

    These files contain no nulls: an empty string field is read as an empty string, and a row that does
    not match the schema fails the read instead of being partially loaded.

    Args:
        multiline: Allow quoted line breaks. Disable for a very large file without any, so it can be read in parallel.
    """
    # Read timestamps as strings first, because external files may still use the source timestamp format.
    ddl = ", ".join(
        f"{f.name} {'string' if f.type == 'timestamp_ntz' else f.type}"
        for f in table.fields
    )
    df = spark.read.csv(
        paths, ddl, multiLine=multiline, mode="FAILFAST", **_CSV_OPTIONS
    )
    return df.selectExpr(
        *(f"{_required_value_expr(field)} AS {field.name}" for field in table.fields)
    )


def _cast_to_strings(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS string) AS {name}" for name in REJECTED_RECORDS.columns)
    )


def _required_value_expr(field: Field) -> str:
    if field.type == "string":
        return f"coalesce({field.name}, '')"
    value_expr = f"try_cast({field.name} AS {field.type})"
    if field.type == "timestamp_ntz":
        value_expr = f"coalesce({value_expr}, {parse_source_timestamp(field.name)})"
    return f"coalesce({value_expr}, raise_error('a delimited row has no valid {field.name}'))"
