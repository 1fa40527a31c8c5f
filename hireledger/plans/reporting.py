"""Reports on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs import derived_tables, publish
from hireledger.operators import reports, trends
from hireledger.plans.workspace import Workspace, union_with_label
from hireledger.scaling.parallel import run_concurrently
from hireledger.sources.extract import Extract
from hireledger.sources.json_reports import JsonReports
from hireledger.tables import DEPARTMENTS, HIRES, HIRING_TABLES


def hires_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 2021 hires per department and job, pivoted by quarter."""
    return reports.hires_by_quarter(*Extract(spark, data_dir).stored_tables())


def departments_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments whose 2021 hire count exceeds the mean across departments."""
    extract = Extract(spark, data_dir)
    return reports.departments_above_mean(
        extract.stored(HIRES), extract.stored(DEPARTMENTS)
    )


def publish_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports as JSON, read them back, and return the records with their row numbers."""
    workspace = Workspace(spark, data_dir).with_stored(*HIRING_TABLES)
    json_reports = JsonReports(spark, f"{workspace.root}/reports")
    publish.publish_reports(workspace.warehouse, json_reports)
    report_dfs = {
        report.name: json_reports.read(report.name, report.ddl).withColumnRenamed(
            "departament", "department"
        )
        for report in (publish.QUARTERLY_JSON, publish.ABOVE_MEAN_JSON)
    }
    quarter_exprs = (f"{quarter.upper()} AS {quarter}" for quarter in reports.QUARTERS)
    return union_with_label("report", report_dfs).selectExpr(
        "report", "row_no", "id", "department", "job", *quarter_exprs, "hired"
    )


def hires_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual hires counted in the quarterly report."""
    return reports.hires_of_year(*Extract(spark, data_dir).stored_tables())


def hires_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department id's 2021 hire count with the mean, including ids missing from the lookup table."""
    extract = Extract(spark, data_dir)
    return reports.hires_per_department(
        extract.stored(HIRES), extract.stored(DEPARTMENTS)
    )


def hires_by_quarter_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the quarterly report for all years, partitioned by year."""
    warehouse = Workspace(spark, data_dir).with_stored(*HIRING_TABLES).warehouse
    derived_tables.store_quarterly_reports(warehouse)
    return warehouse.read(derived_tables.QUARTERLY_REPORTS)


def refresh_quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the quarterly report, then apply the same delivery twice. The incremental refresh is idempotent."""
    workspace = Workspace(spark, data_dir).with_stored(*HIRING_TABLES)
    new_hires, _ = run_concurrently(
        spark,
        lambda: workspace.validated(HIRES),
        lambda: derived_tables.init_running_report(workspace.warehouse),
    )
    for _ in range(2):
        derived_tables.refresh_running_report(
            workspace.warehouse, new_hires, delivery_id="extract"
        )
    return workspace.warehouse.read(derived_tables.running_report_table())


def departments_above_mean_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments that hired above each year's mean, with their streak of consecutive years."""
    extract = Extract(spark, data_dir)
    return reports.departments_above_mean_by_year(
        extract.stored(HIRES), extract.stored(DEPARTMENTS)
    )


def hiring_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly report with department subtotals, job subtotals and a grand total."""
    return reports.add_subtotals(
        reports.quarterly_counts(*Extract(spark, data_dir).stored_tables())
    )


def top_jobs_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top three jobs by 2021 hire count."""
    return reports.top_jobs(
        reports.quarterly_counts(*Extract(spark, data_dir).stored_tables())
    )


def monthly_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly hires for 2021 with a year-over-year comparison."""
    return trends.compute_monthly_trend(Extract(spark, data_dir).stored(HIRES))


def hiring_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a department's hires far exceeded its daily average over the preceding four weeks."""
    return trends.detect_hiring_spikes(Extract(spark, data_dir).stored(HIRES))
