"""Tests for reading raw CSV files. The malformed records here are synthetic."""

from __future__ import annotations

import gzip
import os
import random
from datetime import timezone

import pytest

from hireledger.errors import OversizedRecordError
from hireledger.jobs.load import load
from hireledger.jobs.new_files import load_new_files
from hireledger.jobs.outcomes import Status
from hireledger.plans.loading import load_raw_files
from hireledger.sources import csv_files
from hireledger.sources.csv_files import records_from_lines
from hireledger.sources.landing import LandingFolder
from hireledger.tables import HIRES, JOBS, Table
from tests.made_up_extracts import write_extract
from tests.support import at, sorted_column_values, frame, rows, write_files

_LINES = Table.of(
    "lines",
    file_name="string",
    delivered_at="timestamp_ntz",
    block_start="bigint",
    text="string",
)


def delivered(spark, folder, files=None) -> list[tuple[str, str]]:
    records = (
        LandingFolder(spark, str(folder), recursive=True).delivery(JOBS).records(files)
    )
    return rows(records.orderBy("record_id").select("file_name", "raw_text"))


def reassemble_records(
    spark, files: dict[str, list[str]], chunk_lines: int
) -> list[str]:
    file_lines = [
        (name, line)
        for name, texts in files.items()
        for text in texts
        for line in text.split("\n")
    ]
    lines = frame(
        spark,
        _LINES,
        [
            (name, at("2021-01-01"), n, line)
            for n, (name, line) in enumerate(file_lines)
        ],
    )
    return [
        text
        for (text,) in rows(
            records_from_lines(lines, chunk_lines)
            .orderBy("record_id")
            .select("raw_text")
        )
    ]


def generate_well_formed_records(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)

    def generate_field() -> str:
        content = "".join(rng.choices(['""', ",", "\n", "a"], k=rng.randrange(4)))
        return rng.choice([f'"{content}"', f'"{content}"', "plain", 'stray"quote', ""])

    return [
        ",".join(generate_field() for _ in range(rng.randint(1, 3)))
        for _ in range(count)
    ]


def test_reassembles_records_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 997)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        f"week {n}/jobs.csv": generate_well_formed_records(700, seed=n)
        for n in range(3)
    }
    write_files(
        tmp_path,
        {name: "".join(f"{text}\n" for text in texts) for name, texts in files.items()},
    )

    assert delivered(spark, tmp_path) == [
        (name, text) for name, texts in files.items() for text in texts
    ]


def test_reassembles_records_across_chunks_with_ambiguous_quotes(spark):
    files = {
        "a": generate_well_formed_records(2000, seed=9),
        "b": ['1,"\n",2'] * 200,
        "c": ['"\n"'] * 201,
    }

    assert reassemble_records(spark, files, chunk_lines=11) == [
        text for texts in files.values() for text in texts
    ]


def test_unclosed_quote_does_not_affect_other_records(spark):
    files = {
        "a": [
            '1,"torn',
            "2,plain",
            '3,"Díaz, Eli"',
            '4,"torn',
            '5,"two\nlines"',
            '6,"torn at the end',
        ],
        "b": ['no opening",7', '8,"fine"'],
    }

    assert reassemble_records(spark, files, chunk_lines=100) == files["a"] + files["b"]


@pytest.mark.parametrize("chunk_lines", [1, 3, 1000])
def test_reassembles_multiline_records_for_any_chunk_size(spark, chunk_lines):
    texts = [
        '1,"a\nb\nc"',
        '2,"torn',
        '3,"' + "7,Ana\n" * 40 + '","' + "\n" * 9 + '"',
        "4,plain",
        '5,"torn',
        "6,end",
    ]

    assert reassemble_records(spark, {"a": texts}, chunk_lines) == texts


def test_oversized_record_raises_error(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGEST_RECORD_BYTES", 8)

    with pytest.raises(OversizedRecordError, match="b has a quoted record of 9 bytes"):
        reassemble_records(spark, {"a": ['1,"a\nbc"'], "b": ['2,"a\nbcd"']}, 10)


def test_unclosed_quote_does_not_continue_into_next_file(spark, tmp_path):
    texts = [
        ("a.csv", '1,"Ana'),
        ("b.csv", "2,Bo,2021-01-01,1,1"),
        ("b.csv", '3,Di 5ft 9",2021-01-01,1,1'),
    ]
    records = [
        (record_id, name, at("2021-01-01"), text)
        for record_id, (name, text) in enumerate(texts)
    ]

    loaded = load_raw_files(
        spark, str(write_extract(tmp_path, hired_employees_csv=records))
    )

    assert sorted_column_values(loaded, "name") == ["Bo", 'Di 5ft 9"']


def test_reports_hidden_files_and_ignores_hadoop_internal_files(
    spark, warehouse, side_files, tmp_path
):
    names = [
        "a.csv",
        "_north.csv",
        "x/.south.csv",
        "_west/a.csv",
        "_SUCCESS",
        ".b.csv.crc",
        "_temporary/0/a.csv",
    ]
    landing = LandingFolder(
        spark,
        write_files(tmp_path / "in", {f"jobs/{name}": "1,Clerk\n" for name in names}),
    )

    (outcome,) = load(warehouse, side_files, landing, [JOBS])

    assert sorted(landing.delivery(JOBS).hidden()) == [
        "_north.csv",
        "_west",
        "_west/a.csv",
        "x/.south.csv",
    ]
    assert (outcome.status, outcome.counts["rows"], outcome.counts["hidden"]) == (
        Status.PARTLY_LOADED,
        1,
        4,
    )


def test_archived_copies_are_read_only_in_recursive_mode(spark, tmp_path):
    files = {
        "jobs.csv": "1,Clerk\n",
        "archive/jobs.csv": "1,Old\n",
        "archive/hired_employees.csv": "1\n",
    }
    landing = LandingFolder(spark, write_files(tmp_path, files))

    assert sorted_column_values(landing.delivery(JOBS).records(), "raw_text") == [
        "1,Clerk"
    ]
    assert sorted_column_values(landing.delivery(JOBS).files(), "file_name") == [
        "jobs.csv"
    ]
    assert landing.delivery(HIRES) is None
    assert delivered(spark, tmp_path) == [
        ("archive/jobs.csv", "1,Old"),
        ("jobs.csv", "1,Clerk"),
    ]


def test_late_arriving_file_loads_without_rereading_newer_files(
    spark, warehouse, side_files, tmp_path
):
    folder = tmp_path / "landing" / "jobs"
    folder.mkdir(parents=True)
    (folder / "new.csv.gz").write_bytes(gzip.compress(b"1,Clerk\n2,\n"))
    delivery = LandingFolder(spark, str(folder.parent)).delivery(JOBS)
    load_new_files(warehouse, side_files, JOBS, delivery)
    write_files(
        folder, {"new.csv.gz": "made unreadable for the test", "late.csv": "3,Cook\n"}
    )
    os.utime(folder / "late.csv", (0, 0))

    assert load_new_files(warehouse, side_files, JOBS, delivery) == 1
    assert sorted_column_values(warehouse.read(JOBS), "id") == [1, 3]


def test_handles_line_endings_bom_compression_and_special_characters_in_paths(
    spark, tmp_path
):
    root = tmp_path / "landing zone ñ"
    write_files(
        root,
        {
            "a+b 100%/jobs.csv": '﻿1,Clerk\r\n\r\n2,"Night\r\nshift"\r\n3,No end',
            "empty/jobs.csv": "",
            "departments.csv": "1,Sales\n",
        },
    )
    (root / "jobs.csv.gz").write_bytes(gzip.compress(b"4,Packed\n"))

    assert delivered(spark, root) == [
        ("a+b 100%/jobs.csv", "1,Clerk"),
        ("a+b 100%/jobs.csv", ""),
        ("a+b 100%/jobs.csv", '2,"Night\r\nshift"'),
        ("a+b 100%/jobs.csv", "3,No end"),
        ("jobs.csv.gz", "4,Packed"),
    ]


def test_returns_only_requested_files_without_opening_older_files(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "it's new/jobs.csv": "1,Clerk\n",
            "newer/jobs.csv": "2,Cook\n",
            "old/jobs.csv.gz": "not gzip, so unreadable",
        },
    )
    arrived_at = at("2021-03-14 02:30:00")
    os.utime(
        tmp_path / "it's new/jobs.csv",
        (0, arrived_at.replace(tzinfo=timezone.utc).timestamp()),
    )
    os.utime(
        tmp_path / "old/jobs.csv.gz",
        (0, arrived_at.replace(tzinfo=timezone.utc).timestamp() - 1),
    )
    files = LandingFolder(spark, str(tmp_path), recursive=True).delivery(JOBS).files()
    requested_files = files.filter("file_name LIKE 'it%'")

    assert sorted_column_values(files, "file_name") == [
        "it's new/jobs.csv",
        "newer/jobs.csv",
        "old/jobs.csv.gz",
    ]
    assert sorted_column_values(requested_files, "arrived_at") == [arrived_at]
    assert delivered(spark, tmp_path, requested_files) == [
        ("it's new/jobs.csv", "1,Clerk")
    ]
    assert delivered(spark, tmp_path, files.filter("false")) == []


def test_reads_all_data_files_in_table_folder(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "jobs/march/part-1.txt": "2,Cook\n",
            "jobs/first.csv": "1,Clerk\n",
            "jobs/_SUCCESS": "x",
        },
    )

    assert delivered(spark, tmp_path) == [
        ("first.csv", "1,Clerk"),
        ("march/part-1.txt", "2,Cook"),
    ]


def test_detects_unreachable_folders_and_missing_deliveries(spark, tmp_path):
    for path in (None, "", "/", str(tmp_path / "absent"), "nosuchscheme://landing"):
        assert not LandingFolder(spark, path).is_reachable()
    assert LandingFolder(spark, str(tmp_path)).is_reachable()
    assert LandingFolder(spark, str(tmp_path)).delivery(HIRES) is None
