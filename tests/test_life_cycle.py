"""End-to-end tests that run small synthetic raw files through every job and check hand-computed results."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from hireledger import cli
from hireledger.errors import UnknownTableError
from hireledger.jobs.actions import run_action
from hireledger.jobs.outcomes import Outcome, Status
from hireledger.jobs.publish import register_views
from hireledger.operators import reports
from hireledger.operators.time_detection import check_records_detecting_times
from hireledger.sources.json_reports import JsonReports
from hireledger.sources.landing import LandingFolder
from hireledger.streaming.loading import load_csv_files
from hireledger.tables import DEPARTMENTS, HIRES, JOBS
from tests.support import at, row_multiset, sorted_column_values, rows, write_files

FILES = {
    "departments.csv": "1,Sales\n2,Legal\n3,Sales\n4,accounts\n5,Idle\n6,\n",
    "jobs.csv": "1,Analyst\n2,Clerk\n",
    "hired_employees.csv": """\
1,Ana,2021-01-01T00:00:00Z,1,1
2,Bo,2021-03-31T23:59:59Z,1,1
3,Cy,2021-04-01T00:00:00Z,1,77
4,"Díaz, Eli",2021-07-01T08:00:00Z,2,2
5,Fa|y,2021-12-31T23:59:59Z,2.0,2
6,Gus,2021-04-01T00:00:00Z,3,1
7,Hal,2021-10-01T00:00:00.750Z,4,2
8,Io,2021-02-02T09:00:00Z,99,1
9,Jo,2021-06-02T09:00:00Z,99,1
10,Kit,2021-08-02T09:00:00Z,99,2
11,Lee,2020-12-31T23:59:59Z,2,1
12,Mo,2022-01-01T00:00:00Z,2,1
13,,2021-05-01T09:00:00Z,2,1
14,NA,2021-05-01T09:00:00Z,2,1
15,Pat,,2,1
16,Quin,2021-05-01T09:00:00Z,,1
17,Ray,2021-05-01T09:00:00Z,2
""",
}

# Both Sales departments are grouped together, unmatched job 77 and department 99 are dropped, and lowercase sorts last.
EXPECTED_QUARTERLY_REPORT = [
    ("Legal", "Clerk", 0, 0, 1, 1),
    ("Sales", "Analyst", 2, 1, 0, 0),
    ("accounts", "Clerk", 0, 0, 0, 1),
]


def collect_reports(warehouse, year=2021):
    hires, departments, jobs = (
        warehouse.read(table) for table in (HIRES, DEPARTMENTS, JOBS)
    )
    return (
        rows(reports.hires_by_quarter(hires, departments, jobs, year)),
        rows(reports.departments_above_mean(hires, departments, year)),
    )


def read_folder_text(folder: str, suffix: str) -> str:
    return "".join(
        path.read_text(encoding="utf-8")
        for path in sorted(Path(folder).glob(f"*{suffix}"))
    )


def test_load_backup_reload_and_restore(
    spark, warehouse, side_files, backups, tmp_path
):
    source = write_files(tmp_path / "landing", FILES)

    def run(action, tables=()):
        return run_action(warehouse, side_files, action, tables, source, backups.root)

    assert [
        (outcome.table, outcome.counts["rows"], outcome.counts["rejected"])
        for outcome in run("LOAD")
    ] == [
        ("jobs", 2, 0),
        ("departments", 5, 1),
        ("hired_employees", 12, 5),
    ]
    assert sorted_column_values(side_files.read_rejected(HIRES), "record_id") == [
        13,
        14,
        15,
        16,
        17,
    ]
    clean_lines = read_folder_text(
        side_files.clean_paths(HIRES)[0], ".csv"
    ).splitlines()
    assert clean_lines[0] == "id|name|datetime|deparment_id|job_id"
    assert '5|"Fa|y"|2021-12-31 23:59:59|2|2' in clean_lines
    # The mean is 10 hires over 5 department ids, including 99 (unknown) but not 5 (no hires). Legal equals the mean.
    assert collect_reports(warehouse) == (EXPECTED_QUARTERLY_REPORT, [(1, "Sales", 3)])
    assert collect_reports(warehouse, 1999) == ([], [])

    run("BACKUP")
    run("LOAD")
    expected_after_reload = [
        (*row[:2], *(8 * count for count in row[2:]))
        for row in EXPECTED_QUARTERLY_REPORT
    ]
    assert collect_reports(warehouse) == (
        expected_after_reload,
        [(1, "Sales", 12), (2, "Legal", 8)],
    )

    run("RESTORE", ["jobs", "departments", "hired_employees"])
    assert collect_reports(warehouse) == (EXPECTED_QUARTERLY_REPORT, [(1, "Sales", 3)])
    register_views(warehouse, backup_names=True)
    assert rows(
        spark.sql("SELECT fecha, departament_id FROM hired_employees WHERE id = 7")
    ) == [(at("2021-10-01"), 4)]


def test_skipped_or_invalid_actions_report_reason_and_write_nothing(
    warehouse, side_files, backups, tmp_path
):
    def run(action, tables=()):
        return run_action(
            warehouse,
            side_files,
            action,
            tables,
            str(tmp_path / "absent"),
            backups.root,
        )

    assert {outcome.status for outcome in run("LOAD")} == {Status.SOURCE_UNREACHABLE}
    assert {outcome.status for outcome in run("BACKUP")} == {Status.NO_TABLE}
    assert run("RESTORE") == [Outcome(None, Status.NOT_REQUESTED)]
    assert run("RESTORE", ["jobs"]) == [Outcome("jobs", Status.NO_BACKUP)]
    assert run("PURGE") == [Outcome(None, Status.UNKNOWN_ACTION)]
    for action in ("LOAD", "BACKUP", "RESTORE"):
        with pytest.raises(UnknownTableError):
            run(action, ["jobs", "salaries"])
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("path", ["LOAD", "stream", "load", "merge", "load-new-files"])
def test_all_load_paths_support_timestamp_format_detection(
    spark, warehouse, side_files, tmp_path, path
):
    source = write_files(
        tmp_path / "in",
        {"hired_employees.csv": "1,Ana,13/01/2021,1,1\n2,Bo,05/01/2021 3pm,1,1\n"},
    )

    if path == "LOAD":
        run_action(
            warehouse,
            side_files,
            path,
            [HIRES.name],
            source,
            check=check_records_detecting_times,
        )
    elif path == "stream":
        files = LandingFolder(spark, source).delivery(HIRES)
        load_csv_files(
            files, HIRES, warehouse, side_files, check_records_detecting_times
        ).catch_up(f"{tmp_path}/at")
    else:
        cli.main(
            [
                "--home",
                str(tmp_path),
                path,
                "--source",
                source,
                "--tables",
                HIRES.name,
                "--detect-times",
            ]
        )

    assert sorted_column_values(warehouse.read(HIRES), "hired_at") == [
        at("2021-01-05 15:00"),
        at("2021-01-13"),
    ]


def test_cli_end_to_end(spark, warehouse, backups, tmp_path, capsys):
    source = write_files(tmp_path / "landing", FILES)
    corrections = write_files(
        tmp_path / "corrections", {"jobs.csv": "2,Senior clerk\n3,Cook\n"}
    )

    def run(*args):
        exit_code = cli.main(["--home", str(tmp_path), *args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    def read_report(name):
        output = JsonReports(spark, str(tmp_path / "reports"))
        records = [
            json.loads(line)
            for line in read_folder_text(output.path(name), ".json").splitlines()
        ]
        assert (
            json.loads(read_folder_text(output.path(f"{name}_array"), ".txt"))
            == records
        )
        return records

    assert run("backup", "--backups", backups.root, "--tables", "jobs") == (
        cli.SKIPPED,
        [{"table": "jobs", "status": "no_table", "counts": {}}],
    )
    assert run("load", "--source", source, "--run-id", "monday")[0] == 0
    assert {
        line["status"]
        for line in run("load", "--source", source, "--run-id", "monday")[1]
    } == {"already_done"}

    assert run("publish", "--arrays")[0] == 0
    keys = ("departament", "job", "Q1", "Q2", "Q3", "Q4")
    assert read_report("hires_by_quarter") == [
        dict(zip(keys, row)) for row in EXPECTED_QUARTERLY_REPORT
    ]
    assert read_report("departments_above_mean") == [
        {"id": 1, "department": "Sales", "hired": 3}
    ]
    run("publish", "--arrays", "--year", "1999")
    assert (
        read_report("hires_by_quarter") == read_report("departments_above_mean") == []
    )

    run("backup", "--backups", backups.root)
    merge_outcomes = run("merge", "--source", corrections, "--tables", "jobs")[1]
    assert merge_outcomes[0]["counts"] == {"merged": 2, "replaced": 1, "rejected": 0}
    run("backup", "--backups", backups.root, "--tables", "jobs", "--changes")
    run("restore", "--backups", backups.root, "--tables", "jobs")
    assert sorted_column_values(warehouse.read(JOBS), "job") == ["Analyst", "Clerk"]
    run("restore", "--backups", backups.root, "--tables", "jobs", "--changes")
    assert sorted_column_values(warehouse.read(JOBS), "job") == [
        "Analyst",
        "Cook",
        "Senior clerk",
    ]

    rows_before = row_multiset(warehouse.read(HIRES))
    assert run("compact")[0] == 0
    assert row_multiset(warehouse.read(HIRES)) == rows_before

    unused_paths = [line["unused"] for line in run("list-unused")[1]]
    assert any("tables/hired_employees" in path for path in unused_paths)
    assert not any(
        path in file
        for path in unused_paths
        for file in warehouse.read(HIRES).inputFiles()
    )
