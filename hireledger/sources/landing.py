"""Readers for the landing folder, where source deliveries arrive for ingestion.

A table's delivery is the first of these sources that exists, read as one row per CSV record:

* ``<table>_csv.parquet``, written by an upstream collector with one record per row;
* the folder ``<table>``, with headerless CSV files of any name at any depth;
* the headerless CSV files named ``<table>.csv`` or ``<table>.csv.gz``, optionally including subfolders.

Spark cannot read files or folders whose names start with ``_`` or ``.``. Jobs report those as hidden.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from itertools import count, takewhile
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hireledger.functions.sql import exprs, string_literal
from hireledger.functions.times import to_utc_ntz
from hireledger.locations import Location
from hireledger.scaling.joins import lookup_join
from hireledger.sources.csv_files import records_from_lines
from hireledger.tables import RECORDS, Table

log = logging.getLogger(__name__)

# By default a file stream silently skips files that are a week older than the newest it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_MODIFIED_AT = to_utc_ntz("_metadata.file_modification_time")

# Marker and metadata files that writers and file managers create alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_.*|\..*\.crc|\.DS_Store"
)


class Delivery(Protocol):
    """All source data delivered for one table."""

    def files(self) -> DataFrame:
        """Return one row per delivered file, with ``file_name`` and ``arrived_at``."""

    def records(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return the records of all files, or only of those in ``files_df``, a subset of ``files()``."""

    def hidden(self) -> list[str]:
        """List files and folders that appear to belong to the delivery but are skipped because of their names."""


@dataclass(frozen=True)
class CollectedRecords:
    """A delivery that already has one row per record."""

    frame: DataFrame

    def files(self) -> DataFrame:
        return self.frame.groupBy("file_name").agg(
            *exprs("min(delivered_at) AS arrived_at")
        )

    def records(self, files_df: DataFrame | None = None) -> DataFrame:
        if files_df is None:
            return self.frame
        # Unlike the join, a literal predicate is pushed down, so the scan skips data older than these files.
        min_arrived_at = files_df.selectExpr("CAST(min(arrived_at) AS string)").first()[
            0
        ]
        recent_df = self.frame.filter(
            f"delivered_at >= TIMESTAMP_NTZ '{min_arrived_at}'"
            if min_arrived_at
            else "false"
        )
        return lookup_join(
            recent_df, files_df.selectExpr("file_name"), "file_name", "left_semi"
        )

    def hidden(self) -> list[str]:
        return []


@dataclass(frozen=True)
class CsvFiles:
    """A delivery of raw CSV files under ``root`` whose names match the glob ``pattern``.

    Each file is identified by its path relative to ``root``. Its delivery time is its modification time in UTC.
    """

    root: Location
    pattern: str = "*"
    recursive: bool = True

    def any_exist(self) -> bool:
        return bool(
            self.files().inputFiles()
            if self.recursive
            else self.root.matches(self.pattern)
        )

    def hidden(self) -> list[str]:
        paths_by_depth = takewhile(
            bool, (self.root.matches("*/" * depth + "*") for depth in count())
        )
        return [
            path
            for depth, paths in enumerate(paths_by_depth if self.recursive else ())
            for path in (
                paths
                if self.pattern == "*"
                else self.root.matches("*/" * depth + self.pattern)
            )
            if _is_hidden_data(path.split("/"))
        ]

    def files(self) -> DataFrame:
        return self._listing(self.root.spark.read)

    def arrivals(self) -> DataFrame:
        """Return the ``files`` listing as a stream that emits each file once."""
        return self._listing(
            self.root.spark.readStream.options(**_NO_FILE_AGE_LIMIT_OPTIONS)
        )

    def records(self, files_df: DataFrame | None = None) -> DataFrame:
        lines_df = self._scan(
            self.root.spark.read.option("lineSep", "\n"), "text"
        ).selectExpr(
            f"{self._file_name()} AS file_name",
            f"{_MODIFIED_AT} AS delivered_at",
            "_metadata.file_block_start AS block_start",
            "value AS text",
        )
        if files_df is not None:
            # Spark prunes its file listing, which already holds these names, so no other files are opened.
            name_literals = [
                string_literal(row.file_name)
                for row in files_df.select("file_name").collect()
            ]
            lines_df = lines_df.filter(
                f"file_name IN ({', '.join(name_literals)})"
                if name_literals
                else "false"
            )
        return records_from_lines(lines_df)

    def _listing(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """List file names and arrival times. No file is opened because ``content`` is not selected."""
        reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._scan(reader, "binaryFile").selectExpr(
            f"{self._file_name()} AS file_name", f"{_MODIFIED_AT} AS arrived_at"
        )

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, file_format: str
    ) -> DataFrame:
        df = reader.load(
            self.root.path,
            file_format,
            recursiveFileLookup=True,
            pathGlobFilter=self.pattern,
        )
        return (
            df
            if self.recursive
            else df.filter(f"NOT contains({self._file_name()}, '/')")
        )

    def _file_name(self) -> str:
        uri = "_metadata.file_path"
        path = (
            f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
        )
        return f"substring({path}, {len(self.root.qualified().rstrip('/')) + 2})"


@dataclass(frozen=True)
class LandingFolder:
    """Read-only access to the landing folder at ``path``.

    Attributes:
        recursive: Whether to also match ``<table>.csv`` in subfolders, which often contain archived copies.
    """

    spark: SparkSession
    path: str | None
    recursive: bool = False

    def is_reachable(self) -> bool:
        """Return False if the folder is missing or inaccessible, or its path is unset or too short, such as ``/``."""
        try:
            return len(self.path or "") > 1 and Location(self.spark, self.path).exists()
        except (Py4JJavaError, IllegalArgumentException):
            return False

    def delivery(self, table: Table) -> Delivery | None:
        """Return the table's delivery, or ``None`` if nothing has been delivered."""
        root = Location(self.spark, self.path)
        parquet_location = root / f"{table.name}_csv.parquet"
        if parquet_location.exists():
            return CollectedRecords(
                self.spark.read.schema(RECORDS.ddl).parquet(parquet_location.path)
            )
        table_folder = root / table.name
        named_files = CsvFiles(root, f"{table.name}.{{csv,csv.gz}}", self.recursive)
        files = CsvFiles(table_folder) if table_folder.exists() else named_files
        return files if files.any_exist() or files.hidden() else None


def warn_hidden_files(delivery: Delivery) -> int:
    """Log a warning for each hidden file or folder in the delivery and return the count."""
    hidden_paths = delivery.hidden()
    for path in hidden_paths:
        log.warning(
            "%s is not loaded, because a name in its path starts with _ or .", path
        )
    return len(hidden_paths)


def _is_hidden_data(parts: list[str]) -> bool:
    return any(part.startswith(("_", ".")) for part in parts) and not any(
        map(_METADATA_FILE_PATTERN.fullmatch, parts)
    )
