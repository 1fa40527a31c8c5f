"""Plans that merge deliveries into the stored tables by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs import derived_tables, merge
from hireledger.operators.history import build_name_history, with_name_at_hire_time
from hireledger.operators.validation import select_accepted
from hireledger.plans.workspace import Workspace, union_tables, union_with_label
from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.parallel import map_concurrently
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, LOOKUPS, Lookup


def load_new_ids_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the delivered employees whose ids are not yet stored and return the table."""
    workspace = Workspace(spark, data_dir).with_stored(HIRES)
    merge.insert_new_ids(
        workspace.warehouse, workspace.side_files, HIRES, workspace.checked(HIRES)
    )
    return workspace.warehouse.read(HIRES)


def upsert_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivered hire for each id and return the table with merge outcomes."""
    workspace = Workspace(spark, data_dir).with_stored(HIRES)
    merge.upsert(
        workspace.warehouse, workspace.side_files, HIRES, workspace.checked(HIRES)
    )
    return merge.read_with_outcomes(workspace.warehouse, HIRES)


def upsert_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and renamed departments and jobs, and return both tables with merge outcomes."""
    tables = (DEPARTMENTS, JOBS)
    workspace = Workspace(spark, data_dir).with_stored(*tables)
    map_concurrently(
        spark,
        lambda table: merge.upsert(
            workspace.warehouse, workspace.side_files, table, workspace.checked(table)
        ),
        tables,
    )
    return union_tables(
        lambda table: merge.read_with_outcomes(workspace.warehouse, table), tables
    )


def lookup_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of department and job names across deliveries."""
    workspace = Workspace(spark, data_dir)

    def store_and_read_history(lookup: Lookup) -> tuple[str, DataFrame]:
        records = select_accepted(workspace.checked(lookup.table), lookup.table)
        derived_tables.store_name_history(workspace.warehouse, lookup, records)
        return lookup.table.name, workspace.warehouse.read(
            derived_tables.history_table(lookup)
        )

    return union_with_label(
        "table_name", dict(map_concurrently(spark, store_and_read_history, LOOKUPS))
    )


def names_at_hire_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored hire, with the department and job names as of the hire time."""
    workspace = Workspace(spark, data_dir)

    def build_checkpointed_history(lookup: Lookup) -> DataFrame:
        return checkpoint(
            build_name_history(
                select_accepted(workspace.checked(lookup.table), lookup.table),
                lookup.name_column,
            )
        ).frame

    hires = workspace.extract.stored(HIRES)
    for lookup, history in zip(
        LOOKUPS, map_concurrently(spark, build_checkpointed_history, LOOKUPS)
    ):
        hires = with_name_at_hire_time(hires, history, lookup)
    return hires


def remove_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the hires table without exact duplicate rows and return it."""
    warehouse = Workspace(spark, data_dir).with_stored(HIRES).warehouse
    merge.deduplicate_table(warehouse, HIRES)
    return warehouse.read(HIRES)
