"""Tests for parsing timestamps without an explicit format."""

from __future__ import annotations

import random
import re
from datetime import timedelta

from hireledger.operators.time_detection import (
    check_records_detecting_times,
    detect_times,
)
from hireledger.operators.validation import validate_records, scan_records
from hireledger.sources.extract import Extract
from hireledger.tables import HIRES, Table
from tests.support import at, frame, rows
from tests.time_rules import parse_timestamp_candidates

TIMESTAMP_VARIANTS = {
    "2021-05-17": [
        "2021-05-17",
        "2021/5/17",
        "2021.05.17",
        "20210517",
        "5/17/2021",
        "17/05/2021",
        "17.5.21",
        "05-17-21",
        "17-May-2021",
        "17MAY2021",
        "2021-May-17",
        "May 17, 2021",
        "Monday, May 17th, 2021",
        "17th of may 2021",
        "lunes, 17 de mayo de 2021",
        "  17 May 21 ",
        "44333",
        "J2459352",
        "2021.137",
        "2021-137",
        "5/17/2021 12:00 AM",
    ],
    "2021-05-17 14:05:00": [
        "2021-05-17 14:05",
        "5/17/2021 2:05 PM",
        "May 17, 2021 at 2:05 p.m.",
        "17.05.2021, 14:05",
    ],
    "2021-05-17 14:05:09": [
        "2021-05-17T14:05:09Z",
        "2021-05-17 14:05:09 UTC",
        "2021-05-17 14:05:09-04",
        "20210517T140509Z",
        "20210517140509",
        "Mon, 17 May 2021 14:05:09 +0200",
        "Mon May 17 14:05:09 CEST 2021",
        "1621260309",
        "17/May/2021:14:05:09 -0700",
        "2021/05/17 02:05:09pm",
        "20210517 14:05:09",
    ],
    "2021-05-17 14:05:09.123": ["2021-05-17 14:05:09,123", "1621260309123"],
    "2021-05-17 14:05:09.123456": ["2021-05-17T14:05:09.123456789+05:30"],
    "2021-05-17 12:00:00": ["44333.5", "5/17/2021 12:00 PM"],
    "2021-03-14 02:30:00": ["14 Mar 2021 02:30"],
    "1999-09-08": ["Sept. 8, 99", "936748800", "0936748800000"],
    "2021-05-05 15:00:00": [
        "May 5 2021 3pm",
        "MAY  5 2021 3 PM UTC",
        "2021-05-05T3pmZ",
        "Wed,  20210505 1500-05",
    ],
    "2021-05-01 10:30:00": [
        "20210501T1030",
        "2021-05-01 10:30:00 America/Lima",
        "2021-05-01T10:30:00+02:00[Europe/Paris]",
        "2021-05-01 10:30 -03 America/Argentina/Buenos_Aires",
    ],
    "2021-05-03 00:00:00.5": ["1620000000.5"],
    "2020-12-02 14:08:20.9184": ["44167.589131"],
    "2021-05-17 08:00:00": ["44333.3333333333"],
}

# Synthetic values that resemble timestamps but are invalid.
INVALID_TIMESTAMPS = [
    "pending",
    "########",
    "2021",
    "May 2021",
    "0000-00-00 00:00:00",
    "2021-02-29",
    "2021-13-01T10:00:00Z",
    "31/31/2021",
    "2021-06-15T25:61:00Z",
    "2021-06-15 24:00",
    "2021-06-15 10:00:61",
    "2021-06-15 10:00:001",
    "5/17/2021 14:05 PM",
    "14:05",
    "17 Maybe 2021",
    "2021-05-17 10:00 11:00",
    "2021.366",
    "2021.000",
    "1/2/3/4",
    "12",
    "2021-05-17 soon",
    "99999999999999999999/1/1",
    "17_05_2021",
    "1/1/021",
]

_TEXTS = Table.of("texts", file_name="string", text="string")


def collect_detected_times(
    spark, texts_by_file: dict[str, list[str]]
) -> dict[tuple[str, str], object]:
    input_df = frame(
        spark,
        _TEXTS,
        [
            (file_name, text)
            for file_name, texts in texts_by_file.items()
            for text in texts
        ],
    )
    return {
        (file_name, text): ts
        for file_name, text, ts, _ in rows(detect_times(input_df, "text", "time"))
    }


def test_parses_common_formats_and_returns_null_for_invalid_timestamps(spark):
    expected = {
        text: at(ts) for ts, texts in TIMESTAMP_VARIANTS.items() for text in texts
    } | dict.fromkeys(INVALID_TIMESTAMPS)

    result = collect_detected_times(spark, {"a.csv": list(expected)})

    assert {text: ts for (_, text), ts in result.items()} == expected


def test_random_timestamps_round_trip_in_each_format(spark):
    formats = [
        "%d/%m/%Y %H:%M:%S",
        "%m/%d/%Y %I:%M:%S %p",
        "%d.%m.%y %H:%M:%S",
        "%m.%d.%Y %H:%M:%S",
        "%d-%m-%Y %I:%M:%S%p",
        "%Y%m%d%H%M%S",
        "%Y/%m/%d %H:%M:%S",
        "%a, %d %b %Y %H:%M:%S GMT",
        "%A %B %d %Y %H:%M:%S",
        "%H:%M:%S %d-%b-%y",
        "%H:%M:%S %d/%m/%Y",
        "%a %d/%m/%Y %H:%M:%S",
    ]
    rng = random.Random(1)
    timestamps = [
        at("1970-01-01") + timedelta(seconds=rng.randrange(99 * 365 * 86400))
        for _ in range(400)
    ]

    result = collect_detected_times(
        spark, {fmt: [ts.strftime(fmt) for ts in timestamps] for fmt in formats}
    )

    assert result == {
        (fmt, ts.strftime(fmt)): ts for fmt in formats for ts in timestamps
    }


def test_detection_does_not_raise_on_fuzzed_input(spark):
    rng = random.Random(1)
    valid_texts = [text for texts in TIMESTAMP_VARIANTS.values() for text in texts]
    noise = [*"0099:.,/- tzpm+\n$\\İ٣", "", "99999"]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(noise)
                + text[position + rng.randrange(2) :]
            )
        return text

    fuzzed_texts = {mutate(rng.choice(valid_texts)) for _ in range(30_000)}

    assert len(collect_detected_times(spark, {"a.csv": sorted(fuzzed_texts)})) == len(
        fuzzed_texts
    )


def test_day_month_order_is_inferred_per_file(spark):
    result = collect_detected_times(
        spark,
        {
            "day first": ["03/04/2021", "25/03/2021", "26/03/2021 10:00", "03-04-2021"],
            "month first": ["03/04/2021", "03/25/2021", "03.04.2021", "03.25.2021"],
            "one witness": ["03/04/2021", "31/12/2021", "31/12/2021"],
            "contradicted": [
                "03/04/2021",
                "31/12/2021",
                "12/31/2021",
                "03-04-2021",
                "30-12-2021",
            ],
            "no evidence": [
                "03/04/2021",
                "03.04.2021",
                "25 Mar 2021",
                "26/Mar/2021",
                "27/Mar/2021",
            ],
        },
    )

    march, april = at("2021-03-04"), at("2021-04-03")
    assert result["day first", "03/04/2021"] == april
    assert result["day first", "03-04-2021"] == april
    assert (
        result["contradicted", "03/04/2021"],
        result["contradicted", "03-04-2021"],
    ) == (march, april)
    assert (
        result["month first", "03/04/2021"]
        == result["month first", "03.04.2021"]
        == march
    )
    assert result["one witness", "03/04/2021"] == april
    assert result["one witness", "31/12/2021"] == at("2021-12-31")
    assert result["no evidence", "03/04/2021"] == march
    assert result["no evidence", "03.04.2021"] == april


def test_reports_detected_format_for_each_value(spark):
    expected = {
        "2021-05-17": "year_first",
        "20210517": "year_first",
        "5/17/21": "month_first",
        "5/5/21": "month_first",
        "17 May 2021": "day_first",
        "2021.137": "counted",
        "2021-13-01": None,
        " ": None,
    }

    result = detect_times(
        frame(spark, _TEXTS, [("a.csv", text) for text in expected]), "text", "time"
    )

    assert dict(rows(result.select("text", "text_read_as"))) == expected


def test_detection_only_recovers_bad_time_rejects_and_swaps_day_month_in_day_first_files(
    spark, data_root
):
    raw_df = Extract(spark, str(data_root / "sf0.01")).delivered(HIRES)
    baseline, detected = (
        {
            row[0]: row[1:]
            for row in rows(
                validate(raw_df, HIRES).select("record_id", "reason", "hired_at")
            )
        }
        for validate in (validate_records, check_records_detecting_times)
    )
    year_last_dates = [
        (record_id, file_name, int(match[1]), int(match[2]))
        for record_id, file_name, text in rows(
            scan_records(raw_df, HIRES).select("record_id", "file_name", "hired_at")
        )
        if (match := re.match(r" *(\d\d)/(\d\d)/", text or ""))
    ]
    day_first_files = {
        file_name
        for _, file_name, first, second in year_last_dates
        if first > 12 >= second
    }
    day_first_files -= {
        file_name
        for _, file_name, first, second in year_last_dates
        if second > 12 >= first
    }
    expected = {
        record_id: result for record_id, result in baseline.items() if result[0] is None
    }
    for record_id, file_name, day, month in year_last_dates:
        if file_name in day_first_files and record_id in expected:
            expected[record_id] = None, expected[record_id][1].replace(
                day=day, month=month
            )

    assert baseline.keys() == detected.keys()
    assert {record_id: detected[record_id] for record_id in expected} == expected
    assert {
        (baseline[record_id][0], result[0])
        for record_id, result in detected.items()
        if result[0] != baseline[record_id][0]
    } == {("bad_time", None)}


def test_branch_timestamps_match_python_reference_parser(spark, data_root):
    scanned_df = scan_records(
        Extract(spark, str(data_root / "sf0.01")).branch_deliveries(), HIRES
    )
    input_df = scanned_df.select("file_name", "hired_at").dropna()
    detected = [row[:3] for row in rows(detect_times(input_df, "hired_at", "time"))]
    candidates_by_text = {
        text: parse_timestamp_candidates(text) for _, text, _ in detected
    }
    date_orders_by_file = {file_name: set() for file_name, _, _ in detected}
    for file_name, text, _ in detected:
        if candidates_by_text[text].count(None) == 1:
            date_orders_by_file[file_name].add(1 - candidates_by_text[text].index(None))

    for file_name, text, ts in detected:
        candidates = [
            candidates_by_text[text][order]
            for order in date_orders_by_file[file_name] or (0, 1)
        ]
        assert ts in (list(filter(None, candidates)) or [None]), text
