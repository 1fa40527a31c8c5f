"""Compare each job with its reference SQL on real, edge-case and empty extracts."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from hireledger.plans import (
    deliveries,
    deliveries_sql,
    integrity,
    integrity_sql,
    life_cycle,
    life_cycle_sql,
    loading,
    loading_sql,
    merging,
    merging_sql,
    models,
    recovery,
    recovery_sql,
    reporting,
    reporting_sql,
    restarts,
    restarts_sql,
    streams,
    streams_sql,
)
from tests.made_up_extracts import write_empty_extract, write_edge_case_extract
from tests.support import row_multiset, rows, run_sql

SQL_BY_JOB = {
    reporting.hires_by_quarter: reporting_sql.HIRES_BY_QUARTER,
    reporting.departments_above_mean: reporting_sql.DEPARTMENTS_ABOVE_MEAN,
    reporting.publish_reports_json: reporting_sql.PUBLISHED_REPORTS,
    reporting.hires_of_year: reporting_sql.HIRES_OF_YEAR,
    reporting.hires_per_department: reporting_sql.HIRES_PER_DEPARTMENT,
    reporting.hires_by_quarter_all_years: reporting_sql.HIRES_BY_QUARTER_ALL_YEARS,
    reporting.refresh_quarterly_report: reporting_sql.REFRESHED_QUARTERLY_REPORT,
    reporting.departments_above_mean_all_years: reporting_sql.DEPARTMENTS_ABOVE_MEAN_ALL_YEARS,
    reporting.hiring_subtotals: reporting_sql.HIRING_SUBTOTALS,
    reporting.top_jobs_per_department: reporting_sql.TOP_JOBS_PER_DEPARTMENT,
    reporting.monthly_hiring_trend: reporting_sql.MONTHLY_HIRING_TREND,
    reporting.hiring_spikes: reporting_sql.HIRING_SPIKES,
    deliveries.scan_hires_csv: deliveries_sql.SCANNED_HIRES,
    deliveries.validate_hires: deliveries_sql.HIRE_VALIDATION_RESULTS,
    deliveries.validate_lookups: deliveries_sql.LOOKUP_VALIDATION_RESULTS,
    deliveries.reject_summary: deliveries_sql.REJECTS_PER_FILE,
    deliveries.field_profile: deliveries_sql.FIELD_PROFILE,
    deliveries.rejects_outstanding: deliveries_sql.OUTSTANDING_REJECTS,
    deliveries.late_hires_by_quarter: deliveries_sql.LATE_HIRES_BY_QUARTER,
    loading.load_hires: loading_sql.HIRES_AFTER_LOAD,
    loading.load_all_tables: loading_sql.LOAD_SUMMARY,
    loading.reload_overwrite: loading_sql.ACCEPTED_ROWS,
    loading.load_raw_files: loading_sql.ACCEPTED_ROWS,
    loading.load_clean_files: loading_sql.HIRES_FROM_CLEAN_FILES,
    loading.load_new_files_only: loading_sql.LOADED_FILES,
    loading.load_with_reference_check: loading_sql.REFERENCE_CHECK_STATUSES,
    loading.repair_rejected_records: loading_sql.REPAIRED_HIRES,
    loading.withdraw_faulty_files: loading_sql.HIRES_AND_WITHDRAWN_ROWS,
    deliveries.find_resent_files: deliveries_sql.RESENT_FILES,
    merging.names_at_hire_time: merging_sql.NAMES_AT_HIRE_TIME,
    merging.load_new_ids_only: merging_sql.HIRES_WITH_NEW_IDS,
    merging.upsert_hires: merging_sql.UPSERTED_HIRES,
    merging.upsert_lookups: merging_sql.UPSERTED_LOOKUPS,
    merging.lookup_name_history: merging_sql.NAME_HISTORY,
    merging.remove_repeated_rows: merging_sql.DISTINCT_STORED_HIRES,
    recovery.backup_all_tables: recovery_sql.BACKUP_RECORDS,
    recovery.export_avro_native: recovery_sql.EXPORTED_HIRES,
    recovery.backup_any_table: recovery_sql.LINEITEM_BACKUP,
    recovery.backup_differential: recovery_sql.CHANGES_SINCE_BACKUP,
    recovery.restore_from_differential: recovery_sql.HIRES_TRUNCATED_TO_SECONDS,
    recovery.restore_all_tables: recovery_sql.RESTORED_TABLES,
    recovery.restore_chosen_tables: recovery_sql.SELECTIVE_RESTORE_SUMMARY,
    recovery.restore_one_year: recovery_sql.HIRES_WITH_YEAR_RESTORED,
    recovery.restore_and_replay: recovery_sql.HIRES_AT_RECOVERY_POINT,
    recovery.recovery_drill: recovery_sql.EXPECTED_DRILL_RESULT,
    restarts.load_resume_after_stop: restarts_sql.TABLES_AFTER_LOAD,
    restarts.backup_resume_after_stop: restarts_sql.BACKUPS_PER_STAGE,
    restarts.restore_resume_after_stop: restarts_sql.TABLES_PER_STAGE,
    life_cycle.files_to_quarterly_report: life_cycle_sql.DELIVERED_HIRES_BY_QUARTER,
    life_cycle.files_to_above_mean_report: life_cycle_sql.DELIVERED_DEPARTMENTS_ABOVE_MEAN,
    life_cycle.run_actions: life_cycle_sql.TABLE_SIZES_PER_CALL,
    integrity.duplicate_ids: integrity_sql.DUPLICATE_IDS,
    integrity.orphan_keys: integrity_sql.ORPHAN_KEYS,
    integrity.lookups_without_hires: integrity_sql.LOOKUPS_WITHOUT_HIRES,
    integrity.report_reconciliation: integrity_sql.REPORT_RECONCILIATION,
    streams.stream_load_hires: streams_sql.LOADED_AND_REJECTED,
    streams.stream_distinct_hires: streams_sql.DISTINCT_DELIVERED_HIRES,
    streams.stream_upsert_hires: streams_sql.CURRENT_HIRES,
    streams.stream_hires_by_quarter: streams_sql.FINAL_HIRES_BY_QUARTER,
    streams.stream_departments_above_mean: streams_sql.FINAL_DEPARTMENTS_ABOVE_MEAN,
    streams.stream_reject_rate: streams_sql.WEEKLY_REJECTS,
}

# These jobs have approximate results or no single correct result, so they are tested separately.
JOBS_WITHOUT_SQL = [
    deliveries.sample_rejects_for_review,
    deliveries.approx_delivery_lag,
    loading.load_with_detected_time_formats,
    loading.load_branch_deliveries,
    integrity.approx_distinct_employees,
    integrity.link_employee_ids,
    models.cluster_departments,
    models.forecast_quarterly_hires,
    models.suggest_missing_department,
]

ORDERED_OUTPUT_JOBS = [
    reporting.hires_by_quarter,
    reporting.departments_above_mean,
    life_cycle.files_to_quarterly_report,
    life_cycle.files_to_above_mean_report,
]


@pytest.fixture(scope="module")
def extracts(data_root, tmp_path_factory) -> dict[str, Path]:
    return {
        "real": data_root / "sf0.01",
        "odd": write_edge_case_extract(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_extract(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, extracts) -> dict[tuple, Future]:
    """Run the jobs for the selected tests concurrently, since each is mostly idle on inputs this small."""
    cases = [
        (item.callspec.params["plan"], item.callspec.params["extract"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(plan, extract):
        return plan(spark, str(extracts[extract])).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_job, *case) for case in cases}


@pytest.mark.parametrize("extract", ["real", "odd", "empty"])
@pytest.mark.parametrize("plan", SQL_BY_JOB)
def test_job_matches_reference_sql(plan, extract, extracts, results):
    result = results[plan, extract].result()
    expected = run_sql(extracts[extract], SQL_BY_JOB[plan])

    assert result.column_names == expected.column_names
    assert row_multiset(result) == row_multiset(expected)
    if plan in ORDERED_OUTPUT_JOBS:
        assert rows(result) == rows(expected)


@pytest.mark.parametrize("extract", ["odd", "empty"])
@pytest.mark.parametrize("plan", JOBS_WITHOUT_SQL)
def test_job_without_sql_has_no_nulls_and_is_empty_only_for_empty_input(
    plan, extract, results
):
    result = rows(results[plan, extract].result())

    assert bool(result) == (extract != "empty")
    assert not any(None in row for row in result)
