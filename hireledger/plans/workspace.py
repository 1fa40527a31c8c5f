"""Temporary warehouse for running a plan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hireledger.functions.sql import string_literal
from hireledger.operators.validation import (
    select_accepted,
    validate_records,
    checkpoint_validated,
    rejected,
)
from hireledger.scaling.checkpoints import create_scratch_folder
from hireledger.scaling.parallel import map_concurrently
from hireledger.sources.backups import BackupStore
from hireledger.sources.extract import Extract
from hireledger.sources.landing import LandingFolder
from hireledger.sources.side_files import SideFiles
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRING_TABLES, LOOKUPS, Table

_NAME_COLUMNS = {lookup.name_column: "name" for lookup in LOOKUPS}


class Workspace:
    """An initially empty warehouse with side files and backups, using the extract as its landing folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.extract = Extract(spark, data_dir)
        self.landing = LandingFolder(spark, data_dir)
        self.root = create_scratch_folder(spark).path
        self.warehouse = Warehouse(spark, f"{self.root}/tables")
        self.side_files = SideFiles(spark, self.root)
        self.backups = BackupStore(spark, f"{self.root}/backups")

    def with_stored(self, *tables: Table) -> Workspace:
        """Seed the given tables with the extract's stored rows."""
        for table in tables:
            self.warehouse.adopt(table, self.extract.path_of(table.name))
        return self

    def with_backups(self, *tables: Table) -> Workspace:
        """Seed the given tables' Avro backups with the extract's backup records."""
        map_concurrently(
            self.spark,
            lambda table: self.backups.write(table.name, self.extract.backed_up(table)),
            tables,
        )
        return self

    def checked(self, table: Table) -> DataFrame:
        """Return the table's delivered records with their validation results."""
        return validate_records(self.extract.delivered(table), table)

    def validated(self, table: Table) -> DataFrame:
        """Write the table's rejected records to side files and return the accepted rows with their ``record_id``."""
        validated_df = checkpoint_validated(
            self.checked(table), keep=["record_id"]
        ).frame
        self.side_files.write_rejected(table, rejected(validated_df))
        return select_accepted(validated_df, table)

    def all_rows(self) -> DataFrame:
        """Return the union of the rows currently stored in the three hiring tables."""
        return union_tables(self.warehouse.read)


def union_tables(
    get_df: Callable[[Table], DataFrame],
    tables: Iterable[Table] = HIRING_TABLES,
    label_col: str = "table_name",
) -> DataFrame:
    """Union one DataFrame per table, renaming the department name and job title columns to ``name``."""
    return union_with_label(
        label_col,
        {
            table.name: get_df(table).withColumnsRenamed(_NAME_COLUMNS)
            for table in tables
        },
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, with each one's key in a leading ``label_col`` column. Missing columns are null."""
    labelled_dfs = (
        df.selectExpr(f"{string_literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
