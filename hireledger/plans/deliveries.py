"""Plans that profile and validate deliveries without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs.load import write_clean_and_rejected
from hireledger.operators import rejects, resends, timeliness
from hireledger.operators.validation import (
    select_accepted,
    validate_records,
    checkpoint_validated,
    scan_records,
    select_validation_results,
)
from hireledger.plans.workspace import Workspace, union_tables
from hireledger.scaling.parallel import map_concurrently
from hireledger.sources.extract import Extract
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, LOOKUPS


def scan_hires_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered hires into named string columns, converting null markers to nulls."""
    scanned = scan_records(Extract(spark, data_dir).delivered(HIRES), HIRES)
    return scanned.selectExpr("record_id", *HIRES.columns, "malformed")


def validate_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered hires to the clean and rejected folders, and return each record's validation result."""
    workspace = Workspace(spark, data_dir)
    validated = checkpoint_validated(workspace.checked(HIRES), keep=["record_id"]).frame
    write_clean_and_rejected(workspace.side_files, HIRES, validated)
    return select_validation_results(validated, HIRES)


def validate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered departments and jobs to the clean and rejected folders, and return validation results."""
    workspace = Workspace(spark, data_dir)
    validated = {table: workspace.checked(table) for table in (DEPARTMENTS, JOBS)}
    map_concurrently(
        spark,
        lambda table: write_clean_and_rejected(
            workspace.side_files, table, validated[table]
        ),
        validated,
    )
    return union_tables(
        lambda table: select_validation_results(validated[table], table), validated
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected records per delivered file and reason."""
    extract = Extract(spark, data_dir)
    return union_tables(
        lambda table: rejects.count_rejects_per_file(extract.delivered(table), table)
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the previously seen records in each hires file and identify duplicates of earlier files."""
    return resends.find_resent_files(Extract(spark, data_dir).delivered(HIRES))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, invalid and oversized values for each delivered field."""
    extract = Extract(spark, data_dir)
    profiles = union_tables(
        lambda table: rejects.profile_fields(extract.delivered(table), table)
    )
    return profiles.replace(
        {lookup.name_column: "name" for lookup in LOOKUPS}, subset=["field_name"]
    )


def rejects_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the employees that have rejected records but no accepted or stored record."""
    return rejects.find_outstanding_rejects(
        _read_validated_hires(spark, data_dir), Extract(spark, data_dir).stored(HIRES)
    )


def sample_rejects_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 50 rejected hire records per reason."""
    return rejects.sample_rejects(_read_validated_hires(spark, data_dir))


def late_hires_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each quarter's hires that were first delivered after the quarter closed."""
    return timeliness.late_hires_by_quarter(
        select_accepted(_read_validated_hires(spark, data_dir), HIRES)
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the days from hire to delivery, per delivery month."""
    return timeliness.compute_delivery_lag(
        select_accepted(_read_validated_hires(spark, data_dir), HIRES)
    )


def _read_validated_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_records(Extract(spark, data_dir).delivered(HIRES), HIRES)
