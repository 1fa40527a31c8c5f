"""Tests for backup and restore. The corrupt files used here are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from hireledger.errors import DamagedBackupError, UnknownTableError
from hireledger.jobs.backup import back_up, back_up_changes, back_up_rows
from hireledger.jobs.outcomes import Status
from hireledger.jobs.restore import (
    verify_restore,
    restore,
    restore_with_changes,
    restore_year,
)
from hireledger.operators.backup_form import find_time_columns_by_name
from hireledger.operators.comparison import apply_diff, compare_restored, diff_rows
from hireledger.sources.backups import AVRO_FORMAT
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRES, JOBS
from tests.support import (
    row_multiset,
    sorted_column_values,
    frame,
    make_hire,
    rows,
    write_files,
)

STORED_HIRES = [
    make_hire(1, "2021-03-14 02:30:00.999999"),
    make_hire(2, "2020-01-01"),
    make_hire(2, "2020-01-01"),
]


@pytest.fixture
def stored(spark, warehouse):
    warehouse.append(HIRES, frame(spark, HIRES, STORED_HIRES))
    return Counter(STORED_HIRES)


def list_avro_files(backups, table_name):
    return sorted(Path(backups.latest(table_name).path).glob("*.avro"))


def test_backup_avro_schema_uses_table_name_and_nullable_fields(
    warehouse, backups, stored
):
    back_up(warehouse, backups, [HIRES])

    header = list_avro_files(backups, "hired_employees")[0].read_bytes()
    assert b'{"type":"record","name":"hired_employees"' in header
    assert b'{"name":"fecha","type":["string","null"]}' in header
    assert b'{"name":"departament_id","type":["long","null"]}' in header
    assert (
        sorted_column_values(backups.latest("hired_employees").records, "fecha")[-1]
        == "2021-03-14 02:30:00"
    )


def test_flat_table_backup_converts_columns_by_type_not_name(spark, backups):
    source_df = spark.sql(
        """SELECT 1Y AS tiny, 2 AS small, 3L AS big, 0.5F AS single, 0.1D AS wide, true AS flag, 1.50BD AS price,
                  'Ana' AS candidate, '2021-01-02T03:04:05.6' AS noted, 'soon' AS due, DATE '2021-01-02' AS day,
                  TIMESTAMP '2021-11-07 06:30:00.5Z' AS instant, CAST(NULL AS timestamp_ntz) AS never"""
    )

    back_up_rows(backups, "odds", source_df, text_times=["noted", "due"])

    backup_df = backups.latest("odds").records
    assert find_time_columns_by_name(source_df) == ["candidate"]
    assert [sql_type for _, sql_type in backup_df.dtypes[:6]] == [
        "int",
        "int",
        "bigint",
        "float",
        "double",
        "boolean",
    ]
    assert rows(backup_df)[0][:8] == (1, 2, 3, 0.5, 0.1, True, "1.50", "Ana")
    assert rows(backup_df)[0][8:] == (
        "2021-01-02 03:04:05",
        None,
        "2021-01-02 00:00:00",
        "2021-11-07 06:30:00",
        None,
    )


def test_native_backup_preserves_microsecond_precision(
    warehouse, side_files, backups, stored
):
    back_up(warehouse, backups, [HIRES], native=True)
    warehouse.drop(HIRES)

    restore(warehouse, side_files, backups, [HIRES])

    assert row_multiset(warehouse.read(HIRES)) == stored


def test_restores_single_file_backup_with_int_ids_and_reordered_fields(
    spark, warehouse, side_files, backups, tmp_path
):
    spark.sql(
        """SELECT * FROM VALUES (3, '2021-01-01 10:00:00', 'NA', 2, 1, 'x'), (3, '2021-01-01', 'Bo', 2, 5, 'x')
           AS t (job_id, FECHA, name, departament_id, id, unused)"""
    ).coalesce(1).write.save(str(tmp_path / "written"), AVRO_FORMAT)
    backup_path = Path(backups.root, "hired_employees", "hired_employees.avro")
    backup_path.parent.mkdir(parents=True)
    backup_path.write_bytes(next((tmp_path / "written").glob("*.avro")).read_bytes())

    (outcome,) = restore(warehouse, side_files, backups, ["hired_employees"])

    assert outcome.counts == {"rows": 1, "set_aside": 1}
    assert rows(warehouse.read(HIRES)) == [
        make_hire(1, "2021-01-01 10:00:00", 2, 3, "NA")
    ]
    assert rows(side_files.read_unrestorable(HIRES)) == [
        ("5", "Bo", "2021-01-01", "2", "3")
    ]


@pytest.mark.parametrize("damage", ["not avro", "wrong fields", "shortened"])
def test_unreadable_backup_leaves_table_unchanged(
    spark, warehouse, side_files, backups, stored, damage
):
    if damage == "not avro":
        write_files(
            Path(backups.root), {"hired_employees/hired_employees.avro": "not avro"}
        )
    elif damage == "wrong fields":
        backups.write("hired_employees", frame(spark, JOBS, [(1, "Clerk")]))
    else:
        back_up(warehouse, backups, [HIRES])
        truncated_file = list_avro_files(backups, "hired_employees")[-1]
        truncated_file.write_bytes(truncated_file.read_bytes()[:-20])
        truncated_file.with_name(f".{truncated_file.name}.crc").write_bytes(b"")
    expected_error = Exception if damage == "not avro" else DamagedBackupError

    with pytest.raises(expected_error):
        restore(warehouse, side_files, backups, [HIRES])
    with pytest.raises(expected_error):
        restore_year(warehouse, side_files, backups, HIRES, 2021)
    assert row_multiset(warehouse.read(HIRES)) == stored


def test_unknown_table_raises_before_any_table_is_restored(
    warehouse, side_files, backups, stored
):
    back_up(warehouse, backups, [HIRES])

    with pytest.raises(UnknownTableError):
        restore(warehouse, side_files, backups, ["hired_employees", "salaries"])
    assert row_multiset(warehouse.read(HIRES)) == stored


def test_restore_year_is_idempotent_and_preserves_other_years(
    spark, warehouse, side_files, backups, stored
):
    back_up(warehouse, backups, [HIRES])
    warehouse.append(
        HIRES,
        frame(spark, HIRES, [make_hire(3, "2020-06-01"), make_hire(4, "2021-06-01")]),
    )

    for _ in range(2):
        assert (
            restore_year(warehouse, side_files, backups, HIRES, 2020).status
            is Status.RESTORED
        )
        assert row_multiset(warehouse.read(HIRES)) == stored + Counter(
            [make_hire(4, "2021-06-01")]
        )


@pytest.mark.parametrize("native", [False, True])
def test_differential_applies_only_to_its_base_backup(
    spark, warehouse, side_files, backups, stored, native
):
    assert back_up_changes(warehouse, backups, HIRES).status is Status.NO_BACKUP
    back_up(warehouse, backups, [HIRES], native=native)
    warehouse.replace(HIRES, frame(spark, HIRES, [*STORED_HIRES[:2], make_hire(3)]))

    assert back_up_changes(warehouse, backups, HIRES).counts == {"rows": 2}
    restore_with_changes(warehouse, side_files, backups, HIRES)
    assert sorted_column_values(warehouse.read(HIRES), "id") == [1, 2, 3]

    back_up(warehouse, backups, [HIRES], native=native)
    restore_with_changes(warehouse, side_files, backups, HIRES)
    assert sorted_column_values(warehouse.read(HIRES), "id") == [1, 2, 3]


def test_overwritten_single_file_backup_ignores_stale_differential(
    spark, warehouse, side_files, backups, tmp_path
):
    def make_jobs_df(*ids):
        return frame(spark, JOBS, [(id, "Clerk") for id in ids])

    def overwrite_backup(*ids):
        make_jobs_df(*ids).coalesce(1).write.save(
            str(tmp_path / f"written{len(ids)}"), AVRO_FORMAT
        )
        write_files(Path(backups.root), {"jobs/jobs.avro": ""})
        Path(backups.root, "jobs/jobs.avro").write_bytes(
            next(tmp_path.glob(f"written{len(ids)}/*.avro")).read_bytes()
        )

    def restore_and_get_ids():
        restore_with_changes(warehouse, side_files, backups, JOBS)
        return sorted_column_values(warehouse.read(JOBS), "id")

    overwrite_backup(1)
    warehouse.append(JOBS, make_jobs_df(1, 2))
    back_up_changes(warehouse, backups, JOBS)
    assert restore_and_get_ids() == [1, 2]

    overwrite_backup(1, 2, 3)
    assert restore_and_get_ids() == [1, 2, 3]


@pytest.mark.parametrize(("native", "inexact"), [(True, 0), (False, 1)])
def test_valid_backup_passes_verification(
    spark, warehouse, side_files, backups, stored, tmp_path, native, inexact
):
    back_up(warehouse, backups, [HIRES], native=native)

    result = verify_restore(
        warehouse, Warehouse(spark, str(tmp_path / "spare")), side_files, backups, HIRES
    )

    assert rows(result) == [(3, 3, inexact, 0)]


def test_diff_round_trips_with_nulls_and_many_duplicates(spark):
    base_df = spark.range(150_000).selectExpr(
        "if(id < 10, id, NULL) AS id", "'a' AS name"
    )
    current_df = spark.range(350_007).selectExpr(
        "if(id BETWEEN 5 AND 14, id, NULL) AS id", "'a' AS name"
    )

    diff_df = diff_rows(current_df, base_df)

    assert diff_df.count() == 11
    assert row_multiset(apply_diff(base_df, diff_df)) == row_multiset(current_df)


def test_comparison_detects_missing_duplicates_and_changed_text(spark):
    source = [
        make_hire(1),
        make_hire(1),
        make_hire(1, "2021-05-01 00:00:00.5"),
        make_hire(2, name="Bo"),
        make_hire(3, "2021-05-01 00:00:00.5"),
    ]
    restored = [make_hire(1), make_hire(2, name="bo"), make_hire(3), make_hire(3)]

    assert rows(
        compare_restored(frame(spark, HIRES, source), frame(spark, HIRES, restored))
    ) == [(5, 4, 4, 3)]
