"""Tests that table and auxiliary file writes are atomic, idempotent and never delete files."""

from __future__ import annotations

import json
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Barrier

import pytest

from hireledger.errors import ConcurrentWriteError, MissingTableError
from hireledger.jobs.load import load_clean_files
from hireledger.jobs.merge import compact
from hireledger.locations import Location
from hireledger.sources.batches import BatchFolder, WriteMode
from hireledger.sources.json_reports import JsonReports
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRES, JOBS
from tests.support import (
    Stop,
    at,
    sorted_column_values,
    frame,
    make_hire,
    get_query_plan,
    rows,
    fail_before_commit,
    write_files,
)


def make_jobs_df(spark, *ids):
    return frame(spark, JOBS, [(id, f"job {id}") for id in ids])


def test_create_is_idempotent_and_drop_removes_table(spark, warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(JOBS)
    warehouse.create(JOBS)
    assert warehouse.read(JOBS).dtypes == [("id", "bigint"), ("job", "string")]

    warehouse.append(JOBS, make_jobs_df(spark, 1))
    warehouse.create(JOBS)
    assert sorted_column_values(
        Warehouse(spark.newSession(), warehouse.root).read(JOBS), "id"
    ) == [1]

    warehouse.drop(JOBS)
    assert not warehouse.exists(JOBS)
    warehouse.append(JOBS, make_jobs_df(spark, 2))
    assert sorted_column_values(warehouse.read(JOBS), "id") == [2]


@pytest.mark.parametrize("label", ["monday", "../run_1 at 2021-01-01T00:00:00+00:00*"])
def test_labelled_write_is_idempotent_after_compaction(spark, warehouse, label):
    assert warehouse.append(JOBS, make_jobs_df(spark, 1, 2), label) == 2
    compact(warehouse, JOBS)

    assert warehouse.append(JOBS, make_jobs_df(spark, 3), label) == 2
    assert sorted_column_values(warehouse.read(JOBS), "id") == [1, 2]


@pytest.mark.parametrize("root", ["{}/a b,ñ%20/", "file://{}/env=test", "{}/./x/../y"])
def test_root_path_supports_special_characters_uris_and_dot_segments(
    spark, tmp_path, root
):
    warehouse = Warehouse(spark, root.format(tmp_path))
    for id in (1, 2):
        warehouse.append(HIRES, frame(spark, HIRES, [make_hire(id)]))

    assert sorted_column_values(warehouse.read(HIRES, [2021]), "id") == [1, 2]


def test_conflicting_write_fails_without_losing_committed_rows(spark, warehouse):
    staged_append = warehouse.stage(JOBS, make_jobs_df(spark, 1))
    staged_replace = warehouse.stage(JOBS, make_jobs_df(spark, 2), replace=True)
    staged_append.commit()

    with pytest.raises(ConcurrentWriteError):
        staged_replace.commit()
    assert sorted_column_values(warehouse.read(JOBS), "id") == [1]


def test_exactly_one_of_two_concurrent_commits_succeeds(spark, tmp_path):
    commit_barrier = Barrier(2)
    folder = BatchFolder(
        spark, str(tmp_path), "jobs", gate=lambda _staged: commit_barrier.wait(30)
    )
    committed_batches = []

    with ThreadPoolExecutor(2) as pool:
        for _ in range(20):
            staged_writes = [
                folder.begin(WriteMode.APPEND),
                folder.begin(WriteMode.REPLACE),
            ]
            errors = [
                future.exception()
                for future in [pool.submit(staged.commit) for staged in staged_writes]
            ]
            assert set(map(type, errors)) == {type(None), ConcurrentWriteError}
            committed_batches.append(staged_writes[errors.index(None)].batch)

    assert folder.history() == committed_batches


def test_commit_is_durable_when_writer_fails_before_done_marker(
    spark, warehouse, monkeypatch
):
    original_create = Location.create

    def fail_on_done_marker(location, content):
        if location.path.endswith("stops.done"):
            raise Stop
        original_create(location, content)

    monkeypatch.setattr(Location, "create", fail_on_done_marker)
    for id in (1, 3):
        warehouse.append(JOBS, make_jobs_df(spark, id))
        with pytest.raises(Stop):
            warehouse.append(JOBS, make_jobs_df(spark, id + 1), f"{id}-stops")

    assert warehouse.append(JOBS, make_jobs_df(spark, 8, 9), "1-stops") == 1
    assert sorted_column_values(warehouse.read(JOBS), "id") == [1, 2, 3, 4]


def test_merge_supersedes_only_earlier_rows_and_respects_partition_overwrite(
    spark, warehouse
):
    warehouse.append(
        HIRES,
        frame(
            spark,
            HIRES,
            [
                make_hire(1, "2019-01-01"),
                make_hire(2, "2019-01-01"),
                make_hire(3, "2019-01-01"),
            ],
        ),
    )
    warehouse.merge(
        HIRES,
        frame(spark, HIRES, [make_hire(1, "2020-01-01"), make_hire(2, "2021-01-01")]),
    )
    warehouse.append(HIRES, frame(spark, HIRES, [make_hire(1, "2018-01-01")]))
    warehouse.replace(HIRES, frame(spark, HIRES, []), years=[2021])

    assert sorted(rows(warehouse.read(HIRES))) == [
        make_hire(1, "2018-01-01"),
        make_hire(1, "2020-01-01"),
        make_hire(3, "2019-01-01"),
    ]
    assert sorted_column_values(warehouse.read(HIRES, [2019]), "id") == [3]


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_failed_and_interrupted_writes_leave_table_unchanged(spark, warehouse, write):
    warehouse.append(JOBS, make_jobs_df(spark, 1))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "if(id = 99, raise_error('lost'), 'job') AS job"
    )

    with pytest.raises(Exception, match="lost"):
        write(warehouse, JOBS, failing_df, "run")
    with pytest.raises(Stop):
        write(
            replace(warehouse, gate=fail_before_commit("jobs")),
            JOBS,
            make_jobs_df(spark, 2),
            "run",
        )
    assert sorted_column_values(warehouse.read(JOBS), "id") == [1]

    write(warehouse, JOBS, make_jobs_df(spark, 2), "run")
    assert sorted_column_values(warehouse.read(JOBS), "id") == (
        [1, 2] if write is Warehouse.append else [2]
    )


def test_replaced_files_are_retained_for_active_readers_and_listed_as_unused(
    spark, warehouse
):
    warehouse.append(JOBS, make_jobs_df(spark, 1), "old")
    snapshot_df = warehouse.read(JOBS)

    warehouse.replace(JOBS, snapshot_df.selectExpr("id + 1 AS id", "job"))

    assert sorted_column_values(snapshot_df, "id") == [1]
    assert sorted_column_values(warehouse.read(JOBS), "id") == [2]
    assert [Path(path).name for path in warehouse.folder(JOBS).unused_paths()] == [
        "batch=000001.append.old"
    ]


@pytest.mark.parametrize("adopted", [False, True])
def test_replace_overwrites_only_given_years_even_without_new_rows(
    spark, warehouse, tmp_path, adopted
):
    initial_df = frame(
        spark,
        HIRES,
        [
            make_hire(1, "2019-01-01"),
            make_hire(2, "2020-01-01"),
            make_hire(3, "2021-01-01"),
        ],
    )
    if adopted:
        initial_df.write.parquet(str(tmp_path / "existing"))
        warehouse.adopt(HIRES, str(tmp_path / "existing"))
    else:
        warehouse.append(HIRES, initial_df)

    warehouse.replace(
        HIRES, frame(spark, HIRES, [make_hire(4, "2021-06-01")]), years=[2020, 2021]
    )
    warehouse.append(HIRES, frame(spark, HIRES, [make_hire(5, "2020-06-01")]))

    assert sorted_column_values(warehouse.read(HIRES), "id") == [1, 4, 5]
    assert sorted_column_values(warehouse.read(HIRES, [2020]), "id") == [5]
    assert sorted_column_values(warehouse.read(HIRES, []), "id") == []


def test_overwritten_partitions_are_pruned_from_scan(spark, warehouse):
    warehouse.append(
        HIRES,
        frame(spark, HIRES, [make_hire(1, "2020-01-01"), make_hire(2, "2021-01-01")]),
        "old",
    )
    warehouse.replace(HIRES, frame(spark, HIRES, []), years=[2021])
    for path in Path(warehouse.root).glob("*/*.old/stored_year=2021/*.parquet"):
        path.write_text("made unreadable for the test")

    assert sorted_column_values(warehouse.read(HIRES), "id") == [1]


def test_year_filter_prunes_partitions(spark, warehouse):
    warehouse.append(
        HIRES,
        frame(spark, HIRES, [make_hire(1, "2020-01-01"), make_hire(2, "2021-01-01")]),
    )

    assert re.search(
        r"PartitionFilters: .*= 2021", get_query_plan(warehouse.read(HIRES, [2021]))
    )


def test_year_filter_uses_predicate_pushdown_on_external_files(warehouse, data_root):
    warehouse.adopt(HIRES, str(data_root / "sf0.001" / "hired_employees.parquet"))

    assert "GreaterThanOrEqual(hired_at,2021-01-01T00:00)" in get_query_plan(
        warehouse.read(HIRES, [2021])
    )


def test_load_clean_files_maps_columns_by_position(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "foreign",
        {
            "a.csv": "job_id|x|y|z|id\n1|NA|03/14/2021 02:30:00|2|3\n",
            "b.csv": 'a|b|c|d|e\n4||2021-01-01 00:00:00.000001|5|6\n7|" a|""b""\n"|2021-01-02T10:00:00Z|8|9\n',
        },
    )

    assert load_clean_files(warehouse, HIRES, input_dir) == 3
    assert sorted(rows(warehouse.read(HIRES))) == [
        (1, "NA", at("2021-03-14 02:30:00"), 2, 3),
        (4, "", at("2021-01-01 00:00:00.000001"), 5, 6),
        (7, ' a|"b"\n', at("2021-01-02 10:00:00"), 8, 9),
    ]


# Synthetic lines that are deliberately invalid.
@pytest.mark.parametrize(
    "line",
    ["x|Ana|2021-01-01|1|1", "1|Ana||1|1", "1|Ana|2021-01-01|1", "1|Ana|soon|1|1"],
)
def test_load_clean_files_aborts_on_invalid_row(warehouse, tmp_path, line):
    input_dir = write_files(
        tmp_path / "foreign", {"a.csv": f"a|b|c|d|e\n1|Bo|2021-01-01|1|1\n{line}\n"}
    )

    with pytest.raises(Exception, match="FAILED_READ_FILE|delimited row"):
        load_clean_files(warehouse, HIRES, input_dir)
    assert not warehouse.exists(HIRES)


def test_report_preserves_row_order_across_part_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    reports = JsonReports(spark, str(tmp_path), objects_per_file=7)

    reports.write(
        "countdown",
        spark.range(200)
        .selectExpr("id", r"'a\n\"b' AS text")
        .orderBy("id", ascending=False),
    )

    assert len(list(Path(reports.path("countdown")).glob("*.json"))) > 28
    assert sorted(rows(reports.read("countdown", "id bigint, text string"))) == [
        (row_no, 200 - row_no, 'a\n"b') for row_no in range(1, 201)
    ]

    assert reports.write_array("array", reports.read("countdown", "id bigint")) == 200
    part_files = sorted(Path(reports.path("array")).glob("*.txt"))
    assert len(part_files) > 1
    assert json.loads("".join(part.read_text() for part in part_files)) == [
        {"id": id} for id in reversed(range(200))
    ]
