"""Plans that load deliveries into the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs import holding, load, new_files, withdrawal
from hireledger.operators.rejects import count_rejects_per_file
from hireledger.operators.time_detection import check_records_detecting_times
from hireledger.operators.validation import rejected
from hireledger.plans.workspace import Workspace, union_tables
from hireledger.scaling.parallel import map_concurrently
from hireledger.sources.landing import LandingFolder
from hireledger.tables import DEPARTMENTS, HIRES, HIRING_TABLES, JOBS, Table


def load_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted hires to the stored table and return it."""
    workspace = Workspace(spark, data_dir).with_stored(HIRES)
    load.load(workspace.warehouse, workspace.side_files, workspace.landing, [HIRES])
    return workspace.warehouse.read(HIRES)


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all three deliveries to the stored tables and return reconciliation counts per table."""
    workspace = Workspace(spark, data_dir).with_stored(*HIRING_TABLES)
    before_dfs = {table: workspace.warehouse.read(table) for table in HIRING_TABLES}
    outcomes = dict(
        zip(
            HIRING_TABLES,
            load.load(workspace.warehouse, workspace.side_files, workspace.landing),
        )
    )

    def summarize_load(table: Table) -> DataFrame:
        counts = outcomes[table].counts
        return (
            before_dfs[table]
            .selectExpr("true AS is_before")
            .union(workspace.warehouse.read(table).selectExpr("false"))
            .selectExpr(
                "count_if(is_before) AS rows_before",
                f"{counts['records']}L AS records",
                f"{counts['rejected']}L AS rejected",
                f"{counts['rows']}L AS loaded",
                f"{counts['too_long']}L AS names_cut",
                "count_if(NOT is_before) AS rows_after",
            )
        )

    return union_tables(summarize_load)


def reload_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored tables with the deliveries and return all rows."""
    workspace = Workspace(spark, data_dir).with_stored(*HIRING_TABLES)
    load.load(
        workspace.warehouse, workspace.side_files, workspace.landing, replace=True
    )
    return workspace.all_rows()


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deliveries as raw CSV files, load them into empty tables, and return the tables.

    The files are parsed like any source file, so quoted line breaks and truncated records must be detected again.
    """
    workspace = Workspace(spark, data_dir)
    landing = LandingFolder(spark, f"{workspace.root}/landing")

    def write_raw_files(table: Table) -> None:
        # Partition by source file so a truncated last record cannot merge with lines from another file.
        records = workspace.extract.delivered(table).selectExpr(
            "md5(file_name) AS file", "record_id", "raw_text"
        )
        sorted_records = records.sortWithinPartitions("file", "record_id").drop(
            "record_id"
        )
        sorted_records.write.partitionBy("file").text(f"{landing.path}/{table.name}")

    map_concurrently(spark, write_raw_files, HIRING_TABLES)
    load.load(workspace.warehouse, workspace.side_files, landing)
    return workspace.all_rows()


def load_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored hires as clean files, bulk-load them into an empty table, and return it."""
    workspace = Workspace(spark, data_dir)
    workspace.side_files.write_clean(HIRES, workspace.extract.stored(HIRES))
    load.load_clean_files(
        workspace.warehouse, HIRES, workspace.side_files.clean_paths(HIRES)
    )
    return workspace.warehouse.read(HIRES)


def load_new_files_only(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2022, 1, 1)
) -> DataFrame:
    """Run one incremental load as of ``first_run_at`` and two with no cutoff, then return the log of loaded files."""
    workspace = Workspace(spark, data_dir)
    delivery = workspace.landing.delivery(HIRES)
    for arrived_before in (first_run_at, None, None):
        new_files.load_new_files(
            workspace.warehouse, workspace.side_files, HIRES, delivery, arrived_before
        )
    return workspace.warehouse.read(new_files.file_log_table(HIRES))


def load_with_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hires with valid foreign keys, then the lookups, then the pending hires whose keys now resolve."""
    workspace = Workspace(spark, data_dir).with_stored(DEPARTMENTS, JOBS)
    validated_dfs = dict(
        zip(HIRING_TABLES, map_concurrently(spark, workspace.validated, HIRING_TABLES))
    )
    initial_result = holding.load_or_hold_hires(
        workspace.warehouse, validated_dfs[HIRES]
    )
    map_concurrently(
        spark,
        lambda table: workspace.warehouse.append(table, validated_dfs[table]),
        (DEPARTMENTS, JOBS),
    )
    retry_result = holding.load_or_hold_hires(workspace.warehouse)
    return (
        initial_result.filter("status = 'loaded'")
        .union(retry_result.filter("status = 'released'"))
        .union(
            workspace.warehouse.read(holding.PENDING_HIRES).selectExpr("*", "'held'")
        )
        .selectExpr("record_id", "id", "department_id", "job_id", "status")
    )


def repair_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the rejected hire records that pass validation after delimiter repair."""
    workspace = Workspace(spark, data_dir)
    workspace.side_files.write_rejected(HIRES, rejected(workspace.checked(HIRES)))
    return load.load_repaired_hires(
        workspace.warehouse, workspace.side_files
    ).selectExpr("record_id", "repair", *HIRES.columns)


def load_with_detected_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hires into an empty table, auto-detecting common timestamp formats, and return it.

    Each row keeps its ``record_id``, and ``hired_at_read_as`` records how its timestamp was parsed.
    """
    workspace = Workspace(spark, data_dir)
    return _load_detecting_times(workspace, workspace.extract.delivered(HIRES))


def load_branch_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch files, each with its own timestamp format, as in ``load_with_detected_time_formats``."""
    workspace = Workspace(spark, data_dir)
    return _load_detecting_times(workspace, workspace.extract.branch_deliveries())


def withdraw_faulty_files(
    spark: SparkSession, data_dir: str, file_names: list[str] | None = None
) -> DataFrame:
    """Load the hires, roll back selected files, and return both the remaining and the withdrawn rows.

    If ``file_names`` is omitted, roll back the files with a rejection rate above 10%.
    """
    workspace = Workspace(spark, data_dir).with_stored(HIRES)
    load.load(workspace.warehouse, workspace.side_files, workspace.landing, [HIRES])
    if file_names is None:
        faulty_files = count_rejects_per_file(
            workspace.extract.delivered(HIRES), HIRES
        ).filter("10 * (records - accepted) > records")
    else:
        faulty_files = spark.createDataFrame(
            [(name,) for name in file_names], "file_name string"
        )
    withdrawal.withdraw_files(
        workspace.warehouse, HIRES, workspace.landing.delivery(HIRES), faulty_files
    )
    withdrawn_rows = workspace.warehouse.read(withdrawal.withdrawn_rows_table(HIRES))
    return workspace.warehouse.read(HIRES).unionByName(
        withdrawn_rows, allowMissingColumns=True
    )


def _load_detecting_times(workspace: Workspace, records: DataFrame) -> DataFrame:
    audited_table = HIRES.extended(
        HIRES.name, record_id="bigint", hired_at_read_as="string"
    )
    load.load_validated(
        workspace.warehouse,
        workspace.side_files,
        audited_table,
        check_records_detecting_times(records, HIRES),
    )
    return workspace.warehouse.read(audited_table)
