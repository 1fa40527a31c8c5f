"""Data integrity checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import integrity, linkage
from hireledger.plans.workspace import union_tables, union_with_label
from hireledger.sources.extract import Extract
from hireledger.tables import HIRES, LOOKUPS


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that occur more than once in their table."""
    extract = Extract(spark, data_dir)
    return union_tables(
        lambda table: integrity.find_duplicate_ids(extract.stored(table))
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department and job ids referenced by hires but missing from the lookup tables."""
    extract = Extract(spark, data_dir)
    hires = extract.stored(HIRES)
    return union_with_label(
        "lookup_name",
        {
            lookup.table.name: integrity.find_orphan_keys(
                hires, extract.stored(lookup.table), lookup
            )
            for lookup in LOOKUPS
        },
    )


def lookups_without_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments and jobs with no hires in 2021."""
    extract = Extract(spark, data_dir)
    hires = extract.stored(HIRES)
    return union_with_label(
        "table_name",
        {
            lookup.table.name: integrity.find_lookups_without_hires(
                hires, extract.stored(lookup.table), lookup
            )
            for lookup in LOOKUPS
        },
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both reports' totals with the stored hires per department, breaking differences down by cause."""
    return integrity.reconcile_reports(*Extract(spark, data_dir).stored_tables())


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with approximate distinct employee counts per department and year.

    The difference shows how much repeated loads inflate the counts.
    """
    return integrity.estimate_distinct_employees(Extract(spark, data_dir).stored(HIRES))


def link_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employee id to a person using record linkage."""
    return linkage.link_employee_ids(Extract(spark, data_dir).stored(HIRES))
