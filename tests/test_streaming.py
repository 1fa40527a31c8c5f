"""Streaming tests for micro-batch failures and out-of-order records."""

from __future__ import annotations

import gzip
import os
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from hireledger.jobs.derived_tables import running_report_table
from hireledger.scaling import checkpoints
from hireledger.sources.landing import LandingFolder
from hireledger.streaming import loading, reports
from hireledger.streaming.running import Stream, read_parquet_stream
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, RECORDS
from tests.support import (
    Stop,
    at,
    sorted_column_values,
    frame,
    make_hire,
    records,
    rows,
    write_files,
)

# Batches arrive in reverse order of their delivery timestamps.
RECORDS_BY_DELIVERY_DATE = {
    "2021-09-06": ["1,Corrected,2021-01-01,1,1", "2,Bo,2021-04-01,1,1"],
    "2021-06-07": [
        "1,Original,2021-01-01,1,1",
        '2,"Bo",04/01/2021,1.0,1',
        "3,,2021-01-01,1,1",
    ],
    "2021-06-06 23:59:59": [
        "1,Original,2021-01-01T00:00:00Z,1,1",
        "4,Di,2020-01-01,1,1",
    ],
}


@pytest.fixture
def replay(spark, tmp_path):
    """Return a stream runner that fails after writing the second test batch, before Spark commits it."""
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")

    def inject_failure(stream: Stream) -> Stream:
        def store_and_fail(batch_df, label):
            stream.store(batch_df, label)
            raise Stop

        return replace(stream, store=store_and_fail)

    def run_stream(build_stream):
        for batch_index, (delivered_at, csv_lines) in enumerate(
            RECORDS_BY_DELIVERY_DATE.items()
        ):
            records(
                spark, csv_lines, delivered_at=delivered_at, first_id=10 * batch_index
            ).write.parquet(input_dir, "append")
            stream = build_stream(read_parquet_stream(spark, input_dir, RECORDS))
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="Stop"):
                    inject_failure(stream).catch_up(checkpoint_dir)
            else:
                stream.catch_up(checkpoint_dir)

    return run_stream


def test_stream_loads_each_record_exactly_once(warehouse, side_files, replay):
    replay(
        lambda stream_df: loading.load_hires_stream(stream_df, warehouse, side_files)
    )

    assert sorted_column_values(
        warehouse.read(loading.STREAMED_HIRES), "record_id"
    ) == [0, 1, 10, 11, 20, 21]
    assert sorted_column_values(side_files.read_rejected(HIRES), "record_id") == [12]


def test_csv_files_load_once_regardless_of_age_and_leave_no_scratch_files(
    spark, warehouse, side_files, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        checkpoints, "_shared_folder", lambda _spark: str(tmp_path / "scratch")
    )
    landing_dir = tmp_path / "landing"

    def write_and_load_file(file_name, text, days_old):
        write_files(landing_dir / "jobs", {file_name: ""})
        (landing_dir / "jobs" / file_name).write_bytes(gzip.compress(text.encode()))
        os.utime(landing_dir / "jobs" / file_name, (0, time.time() - days_old * 86400))
        stream = loading.load_csv_files(
            LandingFolder(spark, str(landing_dir)).delivery(JOBS),
            JOBS,
            warehouse,
            side_files,
        )
        stream.catch_up(str(tmp_path / "progress"))
        write_files(
            landing_dir / "jobs",
            {file_name: "made unreadable for the test, as it must not be opened again"},
        )

    write_and_load_file("new/jobs.csv.gz", '1,"Night\nclerk"\n2,\n', days_old=0)
    write_and_load_file("found late/jobs.csv.gz", "3,Cook\n", days_old=400)

    assert sorted_column_values(warehouse.read(JOBS), "job") == ["Cook", "Night\nclerk"]
    assert rows(side_files.read_rejected(JOBS).select("file_name", "raw_text")) == [
        ("new/jobs.csv.gz", "2,")
    ]
    assert list((tmp_path / "scratch").iterdir()) == []


def test_deduplication_state_survives_batch_replay(spark, warehouse, replay):
    original_conf = spark.conf.getAll

    replay(lambda stream_df: loading.load_distinct_hires(stream_df, warehouse))

    assert sorted_column_values(warehouse.read(loading.DISTINCT_HIRES), "name") == [
        "Bo",
        "Corrected",
        "Di",
        "Original",
    ]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("compact_after", "written"), [(100, [2, 2, 2]), (1, [2, 2, 2, 2])]
)
def test_late_records_are_counted_but_do_not_overwrite_newer_records(
    warehouse, replay, compact_after, written
):
    replay(
        lambda stream_df: loading.maintain_current_hires(
            stream_df, warehouse, compact_after=compact_after
        )
    )

    folder = warehouse.folder(loading.HIRE_VERSIONS)
    assert [folder.notes_of(batch)["rows"] for batch in folder.history()] == written
    current_df = loading.read_current_hires(warehouse).select(
        "id", "name", "record_id", "records"
    )
    assert sorted(rows(current_df)) == [
        (1, "Corrected", 0, 3),
        (2, "Bo", 1, 2),
        (4, "Di", 21, 1),
    ]


def test_quarterly_report_counts_each_record_once(spark, warehouse, replay):
    warehouse.append(DEPARTMENTS, frame(spark, DEPARTMENTS, [(1, "Sales")]))
    warehouse.append(JOBS, frame(spark, JOBS, [(1, "Clerk")]))

    replay(lambda stream_df: reports.maintain_quarterly_report(stream_df, warehouse))

    assert rows(warehouse.read(running_report_table()).drop("added")) == [
        ("Sales", "Clerk", 3, 2, 0, 0)
    ]


def test_late_records_are_counted_in_their_delivery_week(warehouse, replay):
    replay(lambda stream_df: reports.maintain_weekly_rejects(stream_df, warehouse))

    assert sorted(rows(warehouse.read(reports.WEEKLY_REJECTS))) == [
        (at("2021-05-31").date(), 2, 0, 0.0, False),
        (at("2021-06-07").date(), 3, 1, 1 / 3, True),
        (at("2021-09-06").date(), 2, 0, 0.0, False),
    ]


def test_streaming_report_drops_department_that_falls_below_mean(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    warehouse.append(
        DEPARTMENTS, frame(spark, DEPARTMENTS, [(1, "Sales"), (2, "Legal")])
    )
    stream = reports.maintain_departments_above_mean(
        read_parquet_stream(spark, str(input_dir), HIRES), warehouse
    )
    query = stream.start(str(tmp_path / "progress"), every="100 milliseconds")

    def append_hires_and_read_report(*department_ids):
        hires_df = frame(
            spark, HIRES, [make_hire(1, department_id=id) for id in department_ids]
        )
        hires_df.coalesce(1).write.parquet(str(input_dir), "append")
        query.processAllAvailable()
        return rows(warehouse.read(reports.above_mean_table()))

    try:
        assert append_hires_and_read_report(1, 1, 2) == [(1, "Sales", 2)]
        assert append_hires_and_read_report(2, 2, 2) == [(2, "Legal", 4)]
    finally:
        query.stop()
