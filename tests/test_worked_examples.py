"""Edge-case tests for reports and data quality checks, using small synthetic extracts and hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from hireledger.plans import deliveries, integrity, merging, recovery, reporting
from tests.made_up_extracts import write_extract
from tests.support import at, row_multiset, make_hire


@pytest.fixture
def gives(spark, tmp_path):
    """Return a helper that runs a plan on the given tables and asserts it yields the expected rows, in any order."""

    def assert_plan_output(plan, expected, **tables):
        assert row_multiset(
            plan(spark, str(write_extract(tmp_path, **tables)))
        ) == Counter(expected)

    return assert_plan_output


def make_hires(
    count: int, hired_at: str = "2021-05-01", department_id: int = 1, job_id: int = 1
) -> list[tuple]:
    return [make_hire(id, hired_at, department_id, job_id) for id in range(count)]


def make_delivered_records(
    *records: tuple[str, str], file_name: str = "a.csv", first_id: int = 1
) -> list[tuple]:
    return [
        (record_id, file_name, at(timestamp), text)
        for record_id, (timestamp, text) in enumerate(records, first_id)
    ]


def make_records_from_files(**files: list[str]) -> list[tuple]:
    file_records = [
        (file_name, text) for file_name, texts in files.items() for text in texts
    ]
    return [
        (record_id, file_name, at("2021-06-01"), text)
        for record_id, (file_name, text) in enumerate(file_records)
    ]


def test_hires_of_year_inner_joins_both_lookups_and_fans_out_on_duplicate_keys(gives):
    year_start = "2021-01-01"
    year_end = "2021-12-31 23:59:59.999999"
    excluded_hires = [
        make_hire(3, "2020-12-31 23:59:59.999999"),
        make_hire(4, "2022-01-01"),
        make_hire(5, job_id=9),
        make_hire(6, year_start, 9),
    ]

    gives(
        reporting.hires_of_year,
        [
            (1, "Ana", at(year_start), 1, "A", "X"),
            (2, "Ana", at(year_end), 4, "B", "X"),
            (2, "Ana", at(year_end), 4, "b", "X"),
        ],
        hired_employees=[
            make_hire(1, year_start),
            make_hire(2, year_end, 2),
            *excluded_hires,
        ],
        departments=[(1, "A"), (2, "B"), (2, "b")],
        jobs=[(1, "X")],
    )


def test_mean_includes_unknown_departments_and_excludes_those_without_hires(gives):
    gives(
        reporting.hires_per_department,
        [(1, True, 1, 2.0, False), (2, True, 2, 2.0, False), (9, False, 3, 2.0, True)],
        hired_employees=make_hires(1)
        + make_hires(2, department_id=2)
        + make_hires(3, department_id=9)
        + make_hires(5, "2020-05-01", 3),
        departments=[(1, "A"), (2, "B"), (2, "B"), (3, "Idle")],
    )


def test_streak_resets_after_year_at_mean_or_without_hires(gives):
    hires_per_year = {2016: 3, 2017: 3, 2018: 1, 2019: 2, 2021: 3}

    gives(
        reporting.departments_above_mean_all_years,
        [
            (2016, 1, "A", 3, 2.0, 1),
            (2017, 1, "A", 3, 2.0, 2),
            (2019, 1, "A", 2, 1.5, 1),
            (2021, 1, "A", 3, 2.0, 1),
        ],
        hired_employees=[
            row
            for year, count in hires_per_year.items()
            for row in make_hires(count, f"{year}-05-01")
            + make_hires(1, f"{year}-05-01", 2)
        ],
        departments=[(1, "A"), (2, "B")],
    )


def test_subtotals_add_up_at_every_grain(gives):
    gives(
        reporting.hiring_subtotals,
        [
            ("detail", "A", "X", 2, 0, 0, 0, 2),
            ("detail", "A", "Y", 0, 2, 0, 0, 2),
            ("detail", "B", "X", 0, 0, 0, 1, 1),
            ("department", "A", None, 2, 2, 0, 0, 4),
            ("department", "B", None, 0, 0, 0, 1, 1),
            ("job", None, "X", 2, 0, 0, 1, 3),
            ("job", None, "Y", 0, 2, 0, 0, 2),
            ("total", None, None, 2, 2, 0, 1, 5),
        ],
        hired_employees=make_hires(2, "2021-03-31")
        + [
            make_hire(3, "2021-04-01", 1, 2),
            make_hire(4, "2021-10-01", 2),
            make_hire(5, job_id=9),
        ],
        departments=[(1, "A"), (2, "B")],
        jobs=[(1, "X"), (2, "Y"), (2, "Y")],
    )


def test_top_jobs_breaks_ties_by_name_in_byte_order(gives):
    gives(
        reporting.top_jobs_per_department,
        [("A", 1, "Most", 5, 0.5), ("A", 2, "Many", 3, 0.3), ("A", 3, "Zebra", 1, 0.1)],
        hired_employees=[
            row
            for job_id, count in enumerate((1, 1, 3, 5))
            for row in make_hires(count, job_id=job_id)
        ],
        departments=[(1, "A")],
        jobs=list(enumerate(["apple", "Zebra", "Many", "Most"])),
    )


def test_trend_fills_missing_months_and_has_null_growth_for_zero_baseline(gives):
    gives(
        reporting.monthly_hiring_trend,
        [(1, 1, 3, 3, 2, 0.5), (1, 2, 0, 3, 1, -1.0), (1, 3, 1, 4, 0, None)]
        + [(1, month, 0, 4, 0, None) for month in range(4, 13)],
        hired_employees=[
            *make_hires(3, "2021-01-31"),
            *make_hires(2, "2020-01-01"),
            *(
                make_hire(1, "2020-02-29"),
                make_hire(1, "2021-03-01"),
                make_hire(1, "2019-12-31", 2),
            ),
        ],
    )


def test_spike_must_exceed_five_times_trailing_28_day_mean(gives):
    prior_hires = (
        make_hires(28, "2021-02-01", 1)
        + make_hires(28, "2021-01-31", 2)
        + make_hires(27, "2021-02-28", 3)
    )
    target_day_hires = [
        row
        for id, count in enumerate((5, 5, 5, 4), 1)
        for row in make_hires(count, "2021-03-01", id)
    ]

    gives(
        reporting.hiring_spikes,
        [
            (1, date(2021, 2, 1), 28, 0),
            (2, date(2021, 1, 31), 28, 0),
            (3, date(2021, 2, 28), 27, 0),
        ]
        + [(2, date(2021, 3, 1), 5, 0), (3, date(2021, 3, 1), 5, 27)],
        hired_employees=prior_hires + target_day_hires,
    )


def test_reject_summary_counts_each_reject_under_first_reason(gives):
    gives(
        deliveries.reject_summary,
        [
            ("hired_employees", "mixed", 5, 1, 1, 1, 1, 1, 0.8),
            ("hired_employees", "blank", 0, 0, 0, 0, 0, 0, None),
            ("jobs", "mixed", 2, 2, 0, 0, 0, 0, 0.0),
        ],
        hired_employees_csv=make_records_from_files(
            mixed=[
                "1,A,2021-01-01,1,1",
                "x,,no,1,1,1",
                "x,NA,no,1,1",
                "x,A,no,1,1",
                "1,A,no,1,1",
                "",
            ],
            blank=[" \t"],
        ),
        jobs_csv=make_records_from_files(mixed=["1,Clerk", "1,Clerk"]),
    )


def test_fields_are_profiled_independently_as_exact_strings(gives):
    texts = [
        f"1,{'a' * 255},2021-02-30,2.0,1",
        f'"1",{"ñ" * 128},2021-02-28,x',
        "1.0,NA,,2.0, 1",
        "1,a,b,c,d,e",
    ]

    gives(
        deliveries.field_profile,
        [
            ("hired_employees", "id", 0, 3, 1, 0, 2, 3),
            ("hired_employees", "name", 1, 2, 0, 1, 2, 256),
            ("hired_employees", "hired_at", 1, 2, 1, 0, 2, 10),
            ("hired_employees", "department_id", 0, 3, 1, 0, 2, 3),
            ("hired_employees", "job_id", 1, 2, 0, 0, 2, 2),
            *(
                (table, field, 0, 0, 0, 0, 0, None)
                for table in ("departments", "jobs")
                for field in ("id", "name")
            ),
        ],
        hired_employees_csv=make_records_from_files(a=texts),
    )


def test_outstanding_rejects_exclude_stored_or_accepted_ids(gives):
    gives(
        deliveries.rejects_outstanding,
        [(7, 3, at("2021-01-01"), "bad_time", "007,A,soon,1,1")],
        hired_employees=[make_hire(8)],
        hired_employees_csv=make_delivered_records(
            ("2021-02-01", "7,,2021-01-01,1,1"),
            ("2021-02-01", "007,A,soon,1,1"),
            ("2021-01-01", "7,A,2021-01-01,x,1"),
            ("2021-03-01", "7,A,2021-01-01,1,1,malformed"),
            ("2021-01-01", "8,,2021-01-01,1,1"),
            ("2021-01-01", "9,A,2021-01-01,1,1"),
            ("2021-02-01", "9,,2021-01-01,1,1"),
            ("2021-01-01", "x,,2021-01-01,1,1"),
        ),
    )


def test_hires_are_late_from_quarter_close_and_very_late_from_30_days_after(gives):
    arrival_times = [
        "2021-03-31 23:59:59.999999",
        "2021-04-01",
        "2021-04-30 23:59:59.999999",
        "2021-05-01",
    ]
    first_deliveries = [
        (timestamp, f"{id},A,2021-03-01,1,1")
        for id, timestamp in enumerate(arrival_times)
    ]

    gives(
        deliveries.late_hires_by_quarter,
        [(2021, 1, 4, 3, 1, at("2021-05-01"))],
        hired_employees_csv=make_delivered_records(
            ("2021-09-01", "0,Corrected,2021-08-01,1,1"), *first_deliveries
        ),
    )


def test_duplicate_files_require_identical_record_multisets(gives):
    arrived_at = at("2021-06-01")

    gives(
        deliveries.find_resent_files,
        [
            ("a", arrived_at, 3, 0, None),
            ("b", arrived_at, 3, 3, "a"),
            ("c", arrived_at, 3, 3, None),
            ("d", arrived_at, 3, 1, None),
            *((file_name, arrived_at, 0, 0, None) for file_name in "ef"),
        ],
        hired_employees_csv=make_records_from_files(
            b=[*"yxx", ""], a=[*"xxy"], c=[*"xyy"], d=["x", "X", "X"], e=[""], f=[" "]
        ),
    )


RENAME_RECORDS = make_delivered_records(
    ("2021-01-10", "1,Old"),
    ("2021-01-31", "1,Overruled"),
    ("2021-01-31", "1,New"),
    ("2021-02-01", "1,New"),
    ("2021-04-01", "1,Old"),
    ("2021-05-01", "1,"),
)


def test_reverting_to_previous_name_creates_new_version(gives):
    gives(
        merging.lookup_name_history,
        [
            ("departments", 1, 1, "Old", at("2021-01-10"), at("2021-01-31")),
            ("departments", 1, 2, "New", at("2021-01-31"), at("2021-04-01")),
            ("departments", 1, 3, "Old", at("2021-04-01"), None),
        ],
        departments_csv=RENAME_RECORDS,
    )


def test_point_in_time_name_lookup_has_microsecond_precision(gives):
    versions_by_hire_time = {
        "1970-01-01": ("Old", 1),
        "2021-01-30 23:59:59.999999": ("Old", 1),
    }
    versions_by_hire_time |= {"2021-01-31": ("New", 2), "2099-01-01": ("Old", 3)}

    gives(
        merging.names_at_hire_time,
        [
            (*make_hire(1, hired_at), *name_version, None, None)
            for hired_at, name_version in versions_by_hire_time.items()
        ]
        * 2,
        hired_employees=[make_hire(1, hired_at) for hired_at in versions_by_hire_time]
        * 2,
        departments_csv=RENAME_RECORDS,
    )


def test_duplicate_ids_counts_microsecond_and_case_differences_as_variants(gives):
    gives(
        integrity.duplicate_ids,
        [("hired_employees", 1, 3, 2), ("departments", 1, 2, 1), ("jobs", 1, 2, 2)],
        hired_employees=[
            make_hire(1),
            make_hire(1),
            make_hire(1, "2021-05-01 00:00:00.000001"),
            make_hire(2),
        ],
        departments=[(1, "A"), (1, "A"), (2, "A")],
        jobs=[(1, "X"), (1, "x")],
    )


def test_orphan_keys_counts_hire_under_each_unmatched_lookup(gives):
    gives(
        integrity.orphan_keys,
        [
            ("departments", 0, 3, 2, at("1970-01-01"), at("2099-01-01")),
            ("jobs", -1, 1, 1, at("2099-01-01"), at("2099-01-01")),
        ],
        hired_employees=[
            make_hire(1, "1970-01-01", 0),
            make_hire(1, "1970-01-01", 0),
            make_hire(2, "2099-01-01", 0, -1),
            make_hire(3),
        ],
        departments=[(1, "A"), (1, "A")],
        jobs=[(1, "X")],
    )


def test_lookups_without_hires_counts_only_hires_before_report_year(gives):
    last_hired_at = "2020-12-31 23:59:59"

    gives(
        integrity.lookups_without_hires,
        [
            ("departments", 2, "B", 2, at(last_hired_at)),
            ("departments", 2, "b", 2, at(last_hired_at)),
            ("jobs", 2, "Y", 0, None),
        ],
        hired_employees=[make_hire(1, job_id=9), make_hire(2, last_hired_at, 2, 9)]
        + [make_hire(3, "2019-01-01", 2, 9), make_hire(4, "2022-01-01", 2, 2)],
        departments=[(1, "A"), (2, "B"), (2, "B"), (2, "b")],
        jobs=[(2, "Y")],
    )


def test_reconciliation_accounts_for_dropped_hires_and_join_fan_out(gives):
    gives(
        integrity.report_reconciliation,
        [(1, 3, 0, 1, 10, 12, 6), (9, 1, 1, 0, 0, 0, 0)],
        hired_employees=[
            *make_hires(2),
            make_hire(3, job_id=9),
            make_hire(4, department_id=9, job_id=9),
            make_hire(5, "2020-01-01"),
        ],
        departments=[(1, "A")] * 2,
        jobs=[(1, "X")] * 3,
    )


def test_replay_includes_backup_time_and_excludes_recovery_point(gives):
    arrival_times = [
        "2022-06-30 23:59:59.999999",
        "2022-07-01",
        "2022-11-30 23:59:59.999999",
        "2022-12-01",
    ]

    gives(
        recovery.restore_and_replay,
        [make_hire(1), make_hire(1), make_hire(2)],
        hired_employees_backup=[
            (1, "Ana", "2021-05-01 00:00:00", 1, 1),
            (8, "Ana", "2021-05-01", 1, 1),
        ],
        hired_employees_csv=make_delivered_records(
            *(
                (timestamp, f"{id},Ana,2021-05-01,1,1")
                for id, timestamp in enumerate(arrival_times)
            )
        )
        + make_delivered_records((arrival_times[1], "9,rejected"), first_id=9),
    )
