"""Tests for record parsing and validation, using synthetic invalid records."""

from __future__ import annotations

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.operators.repair import repair_hires
from hireledger.operators.validation import (
    REJECT_REASONS,
    select_accepted,
    rejected,
    scan_records,
    select_validation_results,
)
from hireledger.tables import DEPARTMENTS, HIRES, NULL_MARKERS, Field, Table
from tests import record_rules
from tests.support import at, checked, records, rows


def collect_ordered_by_record_id(df, *columns):
    return rows(df.orderBy("record_id").select(*columns))


def test_validation_matches_python_reference(spark):
    texts = record_rules.generate_hire_records(20_000, seed=1)
    expected = []
    for record_id, text in enumerate(texts, 1):
        if text.strip(" \t"):
            reason, values = record_rules.validate_hire_record(text)
            expected.append(
                (record_id, reason, *(values or [None] * 5), text if reason else None)
            )

    assert (
        rows(
            select_validation_results(checked(spark, texts), HIRES).orderBy("record_id")
        )
        == expected
    )
    assert {row[1] for row in expected} == {None, *REJECT_REASONS}


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text('",,a\\ \n\ré', min_size=1).filter(str.strip), min_size=60, max_size=100
    )
)
def test_csv_parsing_matches_python_reference_for_arbitrary_text(spark, texts):
    scanned_df = scan_records(records(spark, texts), HIRES)
    expected = [
        (*(fields or [None] * 5), fields is None)
        for fields in map(record_rules.parse_csv_record, texts)
    ]

    assert (
        collect_ordered_by_record_id(scanned_df, *HIRES.columns, "malformed")
        == expected
    )


def test_quoted_and_unquoted_null_markers_require_exact_match(spark):
    exact_matches = [f"1,{marker}" for marker in NULL_MARKERS] + [
        f'1,"{marker}"' for marker in NULL_MARKERS
    ]
    result = collect_ordered_by_record_id(
        checked(spark, [*exact_matches, "1, NA", "1,na", "1, "], DEPARTMENTS),
        "reason",
        "department",
    )

    assert result == [("missing", None)] * len(exact_matches) + [
        (None, " NA"),
        (None, "na"),
        (None, " "),
    ]


def test_null_markers_can_be_configured(spark):
    table = replace(DEPARTMENTS, null_markers=("it's \\N ${x}",))

    assert collect_ordered_by_record_id(
        checked(spark, ["1,NA", "2,it's \\N ${x}"], table), "reason"
    ) == [(None,), ("missing",)]


def test_reports_first_applicable_reject_reason(spark):
    texts = [
        "x,,never,1,1,extra",
        "x,,never,1,1",
        "x,Ana,never,1,1",
        "1,Ana,never,1,1",
        "1.0,Ana,2021-01-01,1,1",
    ]

    assert [
        reason
        for (reason,) in collect_ordered_by_record_id(checked(spark, texts), "reason")
    ] == [*REJECT_REASONS, "bad_number"]


def test_parsing_preserves_wall_clock_time_and_bigint_precision(spark):
    text = "+007 ,Ana,2021-12-31T23:30:00.000001-05:00,-2.9,9007199254740993.0"

    assert collect_ordered_by_record_id(checked(spark, [text]), *HIRES.columns) == [
        (7, "Ana", at("2021-12-31 23:30:00.000001"), -2, 2**53 + 1)
    ]


def test_load_truncates_names_to_255_bytes_at_code_point_boundary(spark):
    names = [
        "a" * padding + char * 130
        for char in "añ€😀�"
        for padding in (0, 1, 2, 3, 125, 126, 252, 254)
    ]
    accepted_df = select_accepted(
        checked(spark, [f"1,{name}" for name in names], DEPARTMENTS), DEPARTMENTS
    )

    assert collect_ordered_by_record_id(accepted_df, "department") == [
        (name.encode()[:255].decode(errors="ignore"),) for name in names
    ]


def test_very_long_quoted_fields_are_parsed_without_truncation(spark):
    name = 'a,"\n' * 200_000
    escaped_name = name.replace('"', '""')

    result = collect_ordered_by_record_id(
        checked(spark, [f'1,"{escaped_name}"', f'2,"{escaped_name}'], DEPARTMENTS),
        "reason",
        "department",
    )

    assert result == [(None, name), ("malformed", None)]


def test_validation_supports_custom_table_schemas(spark):
    offices = Table(
        "offices",
        (
            Field("opened", "timestamp_ntz"),
            Field("desks", "int"),
            Field("city", "string", 4),
        ),
    )
    validated_df = checked(
        spark, ["2021-01-01,12,Valdivia", "2021-01-01,3000000000,Lima"], offices
    )

    assert collect_ordered_by_record_id(
        select_accepted(validated_df, offices), *offices.columns
    ) == [(at("2021-01-01"), 12, "Vald")]
    assert collect_ordered_by_record_id(rejected(validated_df), "reason") == [
        ("bad_number",)
    ]


def test_invalid_table_name_or_unsupported_type_raises(spark):
    with pytest.raises(ValueError, match="ASCII letters"):
        Table.of("../elsewhere", id="bigint")
    with pytest.raises(ValueError, match="cannot hold values of type double"):
        checked(spark, ["1.5"], Table.of("rates", rate="double"))


def test_repair_fixes_only_delimiter_errors(spark):
    texts = [
        "1;Ana;2021-01-01;1;2",
        "2,Bo,2021-01-01,1,2,,",
        "3,Díaz, Eli, $2 \\,2021-01-01,1,2",
        '4;"Cy";2021-01-01;1;2',
        "5,Gus, Jr,2021-01-01,1,2,",
        "6;Hal;2021-02-30;1;2",
        ",,,,,,",
    ]

    result_df = repair_hires(rejected(checked(spark, texts)))

    assert collect_ordered_by_record_id(
        select_accepted(result_df, HIRES), "repair", "name"
    ) == [
        ("semicolons", "Ana"),
        ("trailing_commas", "Bo"),
        ("comma_in_name", "Díaz, Eli, $2 \\"),
    ]
    assert collect_ordered_by_record_id(
        rejected(result_df), "raw_text", "reason", "repair"
    ) == [
        (texts[3], "missing", None),
        (texts[4], "malformed", None),
        (texts[5], "missing", None),
        (texts[6], "malformed", None),
    ]
