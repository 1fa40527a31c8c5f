"""Pure-Python reference implementation of record parsing and validation, used to test the Spark expressions."""

from __future__ import annotations

import random
import re
from datetime import datetime

from hireledger.tables import NULL_MARKERS

# Synthetic field values, both valid and intentionally invalid.
NUMBERS = [
    "1",
    "2",
    "3",
    "7",
    "007",
    "+4",
    "-1",
    "0",
    " 5 ",
    "2.0",
    "-2.9",
    "-0.5",
    "9007199254740993.5",
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
    "0" * 30 + "8",
    '"6"',
    '" 6"',
    "1.",
    ".5",
    "1e3",
    "inf",
    "abc",
    "1 2",
    "4.5.1",
    "-",
    "٣",
    "\t5",
    '"5\n"',
    " ",
    "0x1F",
    "1_000",
]
TIMESTAMPS = [
    "2021-01-01T00:00:00Z",
    "2021-03-31 23:59:59.999999",
    "2021-04-01",
    "12/31/2021 23:59:59",
    "07/04/2020",
    "2021-03-14 02:30:00",
    "2021-11-07T01:30:00.5",
    "2021-12-31T23:30:00-05:00",
    " 2022-02-28T10:00:00+23:59 ",
    "02/29/2020T08:00:00.25Z",
    "1970-01-01 00:00:00",
    "2099-12-31",
    "2021-02-29",
    "2021-13-01",
    "31/12/2021",
    "2021-01-01 24:00:00",
    "2021-01-01 23:59:60",
    "2021-01-01Z",
    "2021-01-01 10:00",
    "2021-1-1",
    "2021",
    "2021-01-01  10:00:00",
    "2021-01-01 10:00:00.1234567",
    "2021-01-01 10:00:00.",
    "0000-01-01",
    '"2021-01-01\n"',
    "2021-01-01t10:00:00",
    "2021-01-01 10:00:00 Z",
    "2021-01-01 10:00:00+0530",
    "2021-01-01\t",
]
NAMES = [
    "Ana",
    "Bo",
    "ANA",
    " Ana  ",
    " ",
    " NA",
    "Fa|y",
    'O"Neil',
    "back\\",
    "#1",
    "Ñandú",
    "Ñandú",
    "𠮷田",
    "a;b",
    '"Díaz, Eli"',
    '"two\nlines"',
    '"cr\r\nlf"',
    '"say ""hi"""',
    '""""',
    '"\\"',
    "tab\tbed",
    "$1",
    "﻿Bom",
    "a" * 300,
    "ñ" * 200,
    "😀" * 100,
    "a" * 252 + "�" + "b",
    '"torn',
    '"closed"tail',
    '"a" ',
    "Díaz, Eli",
]
MISSING_VALUES = ["", '""', "NA", '"null"', "#N/A N/A", "nan"]


def generate_hire_records(count: int, seed: int) -> list[str]:
    """Generate raw CSV hire records, about half of which fail validation."""
    rng = random.Random(seed)

    def sample_value(values: list[str]) -> str:
        p = rng.random()
        return rng.choice(
            MISSING_VALUES if p < 0.03 else values if p < 0.3 else values[:9]
        )

    def generate_record() -> str:
        fields = [
            sample_value(NUMBERS),
            rng.choice(NAMES + MISSING_VALUES[:2]),
            sample_value(TIMESTAMPS),
            sample_value(NUMBERS),
            sample_value(NUMBERS),
        ]
        corruption = rng.choice(
            ["short", "long", "trailing", "semicolons", "blank"] + [None] * 35
        )
        if corruption == "blank":
            return rng.choice(["", "  ", " \t"])
        fields = {
            "short": fields[:3],
            "long": [*fields, "1"],
            "trailing": [*fields, "", ""],
        }.get(corruption, fields)
        return (";" if corruption == "semicolons" else ",").join(fields)

    return [generate_record() for _ in range(count)]


def split(text: str) -> list[str] | None:
    """Split a CSV record and unquote its fields; return ``None`` for an unclosed quote or text after a closing quote."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def parse_csv_record(text: str, num_fields: int = 5) -> list[str | None] | None:
    fields = split(text)
    if fields is None or len(fields) > num_fields:
        return None
    return [
        None if field in ("", *NULL_MARKERS) else field
        for field in fields + [""] * (num_fields - len(fields))
    ]


def number(text: str, allow_fraction: bool) -> int | None:
    integer_part, point, fraction = text.strip(" ").partition(".")
    if not re.fullmatch("[+-]?[0-9]+", integer_part) or (
        point and not (allow_fraction and re.fullmatch("[0-9]+", fraction))
    ):
        return None
    return int(integer_part) if -(2**63) <= int(integer_part) < 2**63 else None


def time(text: str) -> datetime | None:
    text = text.strip(" ")
    date_part, time_part = text[:10], text[10:]
    if re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4}", date_part):
        date_part = f"{date_part[6:]}-{date_part[:2]}-{date_part[3:5]}"
    time_match = re.fullmatch(
        r"[T ]((?!24)\d\d:\d\d:\d\d)(?:\.(\d{1,6}))?(?:Z|[+-]\d\d:\d\d)?",
        time_part or "T00:00:00",
        re.A,
    )
    if not time_match or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", date_part):
        return None
    try:
        return datetime.fromisoformat(
            f"{date_part} {time_match[1]}.{(time_match[2] or '').ljust(6, '0')}"
        )
    except ValueError:
        return None


def validate_hire_record(text: str) -> tuple[str | None, tuple | None]:
    """Validate a non-blank hire record, returning ``(reject_reason, None)`` or ``(None, typed_values)``."""
    fields = parse_csv_record(text)
    if fields is None:
        return "malformed", None
    if None in fields:
        return "missing", None
    values = (
        number(fields[0], False),
        fields[1],
        time(fields[2]),
        number(fields[3], True),
        number(fields[4], True),
    )
    if None in (values[0], values[3], values[4]):
        return "bad_number", None
    return ("bad_time", None) if values[2] is None else (None, values)
