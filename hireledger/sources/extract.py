"""Reader for an extract: a read-only Parquet copy of the hiring tables, raw CSV records and backups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hireledger.tables import DEPARTMENTS, HIRES, JOBS, RECORDS, Table


@dataclass(frozen=True)
class Extract:
    """Reads the ``<table>``, ``<table>_csv`` and ``<table>_backup`` Parquet datasets under ``path``."""

    spark: SparkSession
    path: str

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}.parquet"

    def stored(self, table: Table) -> DataFrame:
        """Read the table's rows as stored in the warehouse."""
        return self._read(table.name, table.ddl)

    def stored_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the stored hires, departments and jobs."""
        return self.stored(HIRES), self.stored(DEPARTMENTS), self.stored(JOBS)

    def delivered(self, table: Table) -> DataFrame:
        """Read the table's raw CSV records pending ingestion."""
        return self._read(f"{table.name}_csv", RECORDS.ddl)

    def branch_deliveries(self) -> DataFrame:
        """Read additional hire records from branches that use mixed timestamp formats."""
        return self._read("branch_deliveries", RECORDS.ddl)

    def backed_up(self, table: Table) -> DataFrame:
        """Read the records of the table's latest backup, with timestamps as strings."""
        ddl = ", ".join(
            f"{field.backup_name} {'string' if field.type == 'timestamp_ntz' else field.type}"
            for field in table.fields
        )
        return self._read(f"{table.name}_backup", ddl)

    def _read(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(self.path_of(name))
