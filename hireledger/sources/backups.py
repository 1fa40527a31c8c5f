"""Avro backups, stored in one folder per table. Restores read the latest complete backup."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hireledger.errors import DamagedBackupError
from hireledger.locations import Location
from hireledger.scaling.measures import write_with_metrics
from hireledger.sources.batches import BatchFolder, PreCommitHook, WriteMode
from hireledger.tables import validate_identifier

# The class name works without the separate package that registers the short name "avro".
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {
    "boolean": "boolean",
    "tinyint": "int",
    "smallint": "int",
    "int": "int",
    "bigint": "long",
    "float": "float",
    "double": "double",
    "string": "string",
    "binary": "bytes",
    "date": {"type": "int", "logicalType": "date"},
    "timestamp": {"type": "long", "logicalType": "timestamp-micros"},
    "timestamp_ntz": {"type": "long", "logicalType": "local-timestamp-micros"},
}
AVRO_STORABLE_TYPES = frozenset(_AVRO_TYPES)


@dataclass(frozen=True)
class Backup:
    """A backup's records and the metadata recorded when it was written."""

    path: str
    records: DataFrame
    notes: dict[str, Any]

    def version(self) -> str:
        """Return an identifier for this backup that stays the same if the backup folder is copied.

        Backups written by this library have a random ID. An external file keeps its name when it is
        overwritten, so it is identified by an order-independent checksum of its records.
        """
        if "version" in self.notes:
            return self.notes["version"]
        checksum_expr = "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38, 0)))"
        return self.records.selectExpr(
            f"concat_ws(':', count(*), {checksum_expr})"
        ).first()[0]


@dataclass(frozen=True)
class BackupStore:
    """Reads and writes backups under ``root``. A new backup replaces the previous one only once it is complete."""

    spark: SparkSession
    root: str
    gate: PreCommitHook | None = None

    def folder(self, table_name: str) -> BatchFolder:
        validate_identifier(table_name)
        return BatchFolder(self.spark, self.root, table_name, self.gate)

    def write(
        self, table_name: str, df: DataFrame, label: str | None = None, **metadata: Any
    ) -> int:
        """Write ``df`` as the backup of ``table_name`` and return the row count."""
        staged = self.folder(table_name).begin(WriteMode.REPLACE, label)
        schema = json.dumps(build_avro_schema(table_name, df))
        metrics = write_with_metrics(
            df, lambda writer: writer.save(staged.path, AVRO_FORMAT, avroSchema=schema)
        )
        return staged.commit(
            **metrics,
            bytes=self._bytes_in(staged.path),
            version=uuid.uuid4().hex,
            **metadata,
        )["rows"]

    def latest(self, table_name: str) -> Backup | None:
        """Return the table's latest backup, or ``None`` if there is none.

        Falls back to the file ``<table_name>.avro`` if the folder has no backups written by this library.

        Raises:
            DamagedBackupError: A file is missing or truncated, which Avro readers silently ignore.
        """
        folder = self.folder(table_name)
        if batches := folder.current():
            path = folder.path_of(batches[-1])
            metadata = folder.notes_of(batches[-1])
            if (actual_bytes := self._bytes_in(path)) != metadata["bytes"]:
                raise DamagedBackupError(
                    f"{path} holds {actual_bytes} bytes instead of {metadata['bytes']}"
                )
        elif (single_file := folder.location / f"{table_name}.avro").exists():
            path, metadata = single_file.path, {}
        else:
            return None
        return Backup(path, self.spark.read.load(path, AVRO_FORMAT), metadata)

    def _bytes_in(self, path: str) -> int:
        return Location(self.spark, path).data_bytes()


def build_avro_schema(table_name: str, df: DataFrame) -> dict[str, Any]:
    """Build the Avro schema for ``df``: a record named after the table, with every field nullable."""
    return {
        "type": "record",
        "name": table_name,
        "fields": [
            {"name": column, "type": [_AVRO_TYPES[sql_type], "null"]}
            for column, sql_type in df.dtypes
        ],
    }
