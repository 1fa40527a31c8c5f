"""Idempotency tests: jobs must not lose or duplicate rows when rerun or interrupted at any write."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hireledger.errors import NotLoadedError
from hireledger.jobs import derived_tables, merge
from hireledger.jobs.holding import PENDING_HIRES, load_or_hold_hires
from hireledger.jobs.load import (
    load_validated,
    load_repaired_hires,
    write_clean_and_rejected,
)
from hireledger.jobs.new_files import file_log_table, load_new_files
from hireledger.jobs.outcomes import Status
from hireledger.jobs.withdrawal import withdraw_files, withdrawn_rows_table
from hireledger.operators.validation import select_accepted
from hireledger.sources.landing import CollectedRecords
from hireledger.sources.side_files import SideFiles
from hireledger.tables import DEPARTMENTS, HIRES, JOBS
from tests.support import (
    Stop,
    row_multiset,
    checked,
    sorted_column_values,
    frame,
    make_hire,
    records,
    rows,
    fail_before_commit,
)


@pytest.fixture
def lookups(spark, warehouse):
    warehouse.append(
        DEPARTMENTS, frame(spark, DEPARTMENTS, [(1, "Sales"), (1, "Sales")])
    )
    warehouse.append(JOBS, frame(spark, JOBS, [(1, "Clerk")]))


def test_restarted_load_writes_each_record_once(spark, warehouse, side_files):
    validated_df = checked(
        spark, ["1,Ana,2021-01-01,1,1", "1,Ana,2021-01-01,1,1", "2,,2021-01-01,1,1"]
    )
    with pytest.raises(Stop):
        load_validated(
            replace(warehouse, gate=fail_before_commit("hired_employees")),
            side_files,
            HIRES,
            validated_df,
            run_id="a",
        )

    outcomes = [
        load_validated(warehouse, side_files, HIRES, validated_df, run_id="a")
        for _ in range(2)
    ]

    assert [outcome.status for outcome in outcomes] == [
        Status.LOADED,
        Status.ALREADY_DONE,
    ]
    assert (
        outcomes[0].counts
        == outcomes[1].counts
        == {"records": 3, "rejected": 1, "rows": 2, "too_long": 0}
    )
    assert sorted_column_values(warehouse.read(HIRES), "id") == [1, 1]
    assert sorted_column_values(side_files.read_rejected(HIRES), "record_id") == [3]


def test_valid_delivery_clears_previous_rejects(spark, side_files):
    assert (
        write_clean_and_rejected(side_files, JOBS, checked(spark, ["1,"], JOBS))[
            "rejected"
        ]
        == 1
    )
    assert (
        write_clean_and_rejected(side_files, JOBS, checked(spark, ["1,Clerk"], JOBS))[
            "rejected"
        ]
        == 0
    )
    assert rows(side_files.read_rejected(JOBS)) == []


@pytest.mark.parametrize(
    "stopped_at", ["jobs_taken_files", "jobs", "jobs_loaded_files"]
)
def test_files_load_once_when_new_files_arrive_before_restart(
    spark, warehouse, side_files, stopped_at
):
    first_df = records(spark, ["1,Clerk", "2,"], "first.csv")
    second_df = first_df.union(
        records(spark, ["3,Cook", "4,"], "second.csv", first_id=10)
    )
    third_df = second_df.union(
        records(spark, ["3,Cook", "4,"], "resent.csv", first_id=20)
    )
    load_new_files(warehouse, side_files, JOBS, CollectedRecords(first_df))
    with pytest.raises(Stop):
        load_new_files(
            replace(warehouse, gate=fail_before_commit(stopped_at)),
            side_files,
            JOBS,
            CollectedRecords(second_df),
        )

    load_new_files(warehouse, side_files, JOBS, CollectedRecords(third_df))

    assert load_new_files(warehouse, side_files, JOBS, CollectedRecords(third_df)) == 0
    assert sorted_column_values(warehouse.read(JOBS), "id") == [1, 3, 3]
    assert sorted_column_values(side_files.read_rejected(JOBS), "record_id") == [
        2,
        11,
        21,
    ]
    assert sorted(rows(warehouse.read(file_log_table(JOBS)).drop("run_no"))) == [
        (file_name, 1, 1) for file_name in ("first.csv", "resent.csv", "second.csv")
    ]


@pytest.mark.parametrize(
    "stopped_at", ["held_hire_decisions", "hired_employees", "held_hires"]
)
def test_pending_hires_load_once_when_lookups_change_before_restart(
    spark, warehouse, lookups, stopped_at
):
    csv_lines = [f"{job_id},Ana,2021-01-01,1,{job_id}" for job_id in (1, 2, 3, 4)]
    for _ in range(2):
        load_or_hold_hires(
            warehouse,
            select_accepted(checked(spark, csv_lines), HIRES),
            run_id="monday",
        )
    warehouse.append(JOBS, frame(spark, JOBS, [(2, "Cook")]))
    with pytest.raises(Stop):
        load_or_hold_hires(replace(warehouse, gate=fail_before_commit(stopped_at)))
    warehouse.append(JOBS, frame(spark, JOBS, [(3, "Guard")]))

    load_or_hold_hires(warehouse)

    assert sorted_column_values(warehouse.read(HIRES), "id") == [1, 2, 3]
    assert sorted_column_values(warehouse.read(PENDING_HIRES), "id") == [4]


def test_repaired_hires_load_once_when_job_fails_after_append(
    spark, warehouse, side_files
):
    class FailingSideFiles(SideFiles):
        def write_rejected(self, *_args, **_kwargs):
            raise Stop

    write_clean_and_rejected(
        side_files, HIRES, checked(spark, ["1;Ana;2021-01-01;1;1", "2,,2021-01-01,1,1"])
    )
    with pytest.raises(Stop):
        load_repaired_hires(warehouse, FailingSideFiles(spark, side_files.root))
    side_files.add_rejected(HIRES, checked(spark, ["3,Cy,2021-01-01,1,1,"]))

    for _ in range(2):
        load_repaired_hires(warehouse, side_files)
        assert sorted_column_values(warehouse.read(HIRES), "id") == [1, 3]
        assert sorted_column_values(side_files.read_rejected(HIRES), "raw_text") == [
            "2,,2021-01-01,1,1"
        ]


def test_upsert_writes_only_latest_record_per_id_and_is_idempotent(
    spark, warehouse, side_files
):
    existing_hires = [
        make_hire(1, "2018-01-01"),
        make_hire(2, "2019-01-01"),
        make_hire(2, "2019-01-01"),
        make_hire(3, "2021-01-01"),
    ]
    warehouse.append(HIRES, frame(spark, HIRES, existing_hires))
    validated_df = checked(
        spark, ["2,Ana,2022-01-01,1,1", "02,Ana,2020-01-01,1,1", "4,Ana,2020-01-01,1,1"]
    )
    with pytest.raises(Stop):
        merge.upsert(
            replace(warehouse, gate=fail_before_commit("hired_employees")),
            side_files,
            HIRES,
            validated_df,
        )
    assert sorted(rows(warehouse.read(HIRES))) == existing_hires

    assert merge.upsert(warehouse, side_files, HIRES, validated_df) == {
        "merged": 2,
        "replaced": 2,
        "rejected": 0,
    }
    first_run_df = merge.read_with_outcomes(warehouse, HIRES)
    folder = warehouse.folder(HIRES)
    assert folder.notes_of(folder.current()[-1]) == {"rows": 2}
    merge.upsert(warehouse, side_files, HIRES, validated_df)
    rerun_df = merge.read_with_outcomes(warehouse, HIRES)

    assert dict(rows(first_run_df.select("id", "outcome"))) == {
        1: "kept",
        2: "updated",
        3: "kept",
        4: "inserted",
    }
    assert dict(rows(rerun_df.select("id", "outcome"))) == {
        1: "kept",
        2: "unchanged",
        3: "kept",
        4: "unchanged",
    }
    assert row_multiset(rerun_df.drop("outcome")) == row_multiset(
        first_run_df.drop("outcome")
    )


def test_upsert_writes_only_incoming_rows_and_resets_earlier_outcomes_to_kept(
    spark, warehouse, side_files
):
    def count_parquet_rows() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(warehouse.root).rglob("*.parquet")
        )

    def upsert_and_get_outcomes(ids, **options):
        merge.upsert(
            warehouse,
            side_files,
            HIRES,
            checked(spark, [f"{id},Bo,2021-01-01,1,1" for id in ids]),
            **options,
        )
        return dict(
            rows(
                merge.read_with_outcomes(warehouse, HIRES)
                .filter("outcome <> 'kept'")
                .select("id", "outcome")
            )
        )

    warehouse.append(
        HIRES,
        frame(
            spark,
            HIRES,
            [make_hire(id, f"{2018 + id % 5}-06-01") for id in range(5000)],
        ),
    )

    assert upsert_and_get_outcomes(range(0, 5000, 1001)) == dict.fromkeys(
        range(0, 5000, 1001), "updated"
    )
    assert count_parquet_rows() == 5005
    assert upsert_and_get_outcomes([0, 9000]) == {0: "unchanged", 9000: "inserted"}
    assert upsert_and_get_outcomes([1], compact_after=2) == {1: "updated"}
    assert len(warehouse.folder(HIRES).current()) == 2
    assert warehouse.read(HIRES).count() == 5001


def test_accumulated_rejects_are_preserved_by_later_merges_and_loads(
    spark, warehouse, side_files
):
    load_new_files(
        warehouse, side_files, JOBS, CollectedRecords(records(spark, ["1,"]))
    )

    merge.upsert(warehouse, side_files, JOBS, checked(spark, ["2,"], JOBS))
    load_validated(warehouse, side_files, JOBS, checked(spark, ["3,"], JOBS))

    assert sorted_column_values(side_files.read_rejected(JOBS), "raw_text") == [
        "1,",
        "3,",
    ]


@pytest.mark.parametrize(
    "stopped_at", ["jobs_last_withdrawal", "jobs", "jobs_withdrawn"]
)
def test_restarted_withdrawal_removes_each_row_once(spark, warehouse, stopped_at):
    faulty_df = records(spark, ["1,Clerk", "2,Cook", "3,"], "faulty.csv")
    delivery = CollectedRecords(
        faulty_df.union(records(spark, ["1,Clerk"], "good.csv", first_id=10))
    )
    warehouse.append(
        JOBS, frame(spark, JOBS, [(1, "Clerk")] * 3 + [(2, "Cook"), (2, "Chef")])
    )
    warehouse.create(withdrawn_rows_table(JOBS))
    with pytest.raises(Stop):
        withdraw_files(
            replace(warehouse, gate=fail_before_commit(stopped_at)),
            JOBS,
            delivery,
            faulty_df,
        )
    assert warehouse.read(JOBS).count() == (3 if stopped_at == "jobs_withdrawn" else 5)

    withdraw_files(warehouse, JOBS, delivery, faulty_df)

    assert withdraw_files(warehouse, JOBS, delivery, faulty_df) == 0
    assert sorted_column_values(warehouse.read(JOBS), "job") == [
        "Chef",
        "Clerk",
        "Clerk",
    ]
    assert sorted(rows(warehouse.read(withdrawn_rows_table(JOBS)))) == [
        (1, "Clerk", "faulty.csv"),
        (2, "Cook", "faulty.csv"),
    ]


def test_withdrawal_raises_if_file_was_never_loaded(spark, warehouse, lookups):
    unloaded_df = records(spark, ["1,Clerk", "2,Cook"])

    with pytest.raises(NotLoadedError, match="1 of the 2 rows"):
        withdraw_files(warehouse, JOBS, CollectedRecords(unloaded_df), unloaded_df)
    assert sorted_column_values(warehouse.read(JOBS), "id") == [1]


def test_insert_new_ids_and_deduplicate_table_are_idempotent(
    spark, warehouse, side_files
):
    warehouse.append(
        HIRES,
        frame(spark, HIRES, [make_hire(7), make_hire(7), make_hire(7, name="ana")]),
    )
    validated_df = checked(
        spark,
        [
            f"{id_and_name},2021-01-01,1,1"
            for id_and_name in ("007,Bo", "8,", "8,Cy", "8,Di")
        ],
    )

    assert [
        merge.insert_new_ids(warehouse, side_files, HIRES, validated_df)
        for _ in range(2)
    ] == [1, 0]
    assert [merge.deduplicate_table(warehouse, HIRES) for _ in range(2)] == [1, 0]
    assert sorted_column_values(warehouse.read(HIRES), "name") == ["Ana", "Cy", "ana"]


def test_quarterly_report_refresh_rebuilds_only_requested_year(
    spark, warehouse, lookups
):
    hires_df = frame(
        spark, HIRES, [make_hire(1, "2020-01-01"), make_hire(2, "2021-12-31")]
    )
    warehouse.append(HIRES, hires_df)
    derived_tables.store_quarterly_reports(warehouse)
    warehouse.append(HIRES, hires_df)

    derived_tables.store_quarterly_reports(warehouse, [2021])

    assert sorted(rows(warehouse.read(derived_tables.QUARTERLY_REPORTS))) == [
        (2020, "Sales", "Clerk", 2, 0, 0, 0),
        (2021, "Sales", "Clerk", 0, 0, 0, 4),
    ]
