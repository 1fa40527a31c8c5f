"""Small synthetic extracts for testing the plans: one with edge-case rows and one empty."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hireledger.tables import DEPARTMENTS, HIRES, JOBS, RECORDS, Table
from tests.record_rules import MISSING_VALUES, NAMES, NUMBERS, generate_hire_records
from tests.support import arrow_table, at

_TABLES = {
    "hired_employees": HIRES,
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "hired_employees_csv": RECORDS,
    "departments_csv": RECORDS,
    "jobs_csv": RECORDS,
    "branch_deliveries": RECORDS,
    "hired_employees_backup": Table.of(
        "backup",
        id="bigint",
        name="string",
        fecha="string",
        departament_id="bigint",
        job_id="bigint",
    ),
    "departments_backup": Table.of("backup", id="bigint", departament="string"),
    "jobs_backup": JOBS,
    "lineitem": Table.of(
        "lineitem",
        l_orderkey="bigint",
        l_linenumber="int",
        l_tax="double",
        l_flag="string",
        l_shipdate="timestamp_ntz",
    ),
}

_STORED_NAMES = [
    "Sales",
    "sales",
    "Sales ",
    "",
    " ",
    "NA",
    "null",
    "a|b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
    "\n",
    "\ttab",
    "#1",
    "é",
    "é",
    "～",
    "😀",
    "ñ" * 127 + "a",
    "ñ" * 200,
    "nul\x00",
]
_STORED_TIMESTAMPS = [
    "2021-01-01 00:00:00",
    "2020-12-31 23:59:59.999999",
    "2021-03-31 23:59:59.999999",
    "2021-04-01 00:00:00",
    "2021-03-14 02:30:00",
    "2021-11-07 01:30:00.250000",
    "2021-12-31 23:59:59.999999",
    "2022-01-01 00:00:00",
    "2021-08-15 12:00:00",
    "2020-08-15 12:00:00",
    "2019-02-28 09:00:00",
    "2018-06-01 09:00:00",
    "1969-12-31 23:59:59.500000",
    "2099-12-31 00:00:00",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59",
]
# Synthetic backup timestamps that are intentionally invalid.
_INVALID_BACKUP_TIMESTAMPS = [
    None,
    "",
    "2021-02-30 00:00:00",
    "2021-01-01",
    "2021-01-01T00:00:00",
    "2021-01-01 00:00:00.5",
    " 2021-01-01 00:00:00",
    "2021-01-01 00:00:00\n",
    "2021-01-01 24:00:00",
    "0000-01-01 00:00:00",
]
_IDS = [1, 1, 1, 2, 2, 3, 4, 5, 7, 0, -1, 2**53 + 1, 2**63 - 1, -(2**63)]


def write_empty_extract(folder: Path) -> Path:
    return write_extract(folder)


def write_extract(folder: Path, **rows_by_table: list[tuple]) -> Path:
    """Write an extract with the given rows, leaving all other tables empty."""
    return _write(folder, dict.fromkeys(_TABLES, []) | rows_by_table)


def write_edge_case_extract(folder: Path) -> Path:
    rng = random.Random(1)
    choice = rng.choice
    hires = [
        (
            choice([choice(_IDS), 100 + n]),
            choice(_STORED_NAMES),
            at(choice(_STORED_TIMESTAMPS)),
            choice(_IDS),
            choice(_IDS),
        )
        for n in range(400)
    ]
    hires += [
        *hires[:30],
        (50, "Same", at("2021-05-05"), 1, 1),
        *[(51, "Twice", at("2021-05-05"), 1, 1)] * 2,
    ]
    departments, jobs = (
        [(choice(_IDS[:-3]), choice(_STORED_NAMES)) for _ in range(14)]
        for _ in range(2)
    )
    departments += [*departments[:3], (90, "Idle"), (91, "Same")]
    jobs += [*jobs[:3], (90, "Idle")]

    backup = [
        (id, name, hired_at.isoformat(" ", "seconds"), d, j)
        for id, name, hired_at, d, j in hires[20:300] + hires[:40]
    ]
    backup += [(1, "Bad", text, 1, 1) for text in _INVALID_BACKUP_TIMESTAMPS] + [
        (None,) * 5
    ] * 2
    backup += [
        (*backup[0][:index], None, *backup[0][index + 1 :]) for index in range(5)
    ]

    hire_records = generate_hire_records(900, seed=2) + [
        "50,Same,2021-05-05,1,1",
        "51,Twice,2021-05-05,1,1",
        ",,,,,,",
    ]
    hire_records += [
        "60,Late,2021-02-30,1,1",
        "060,,2021-02-01,1,1",
        "61,Only,2021-02-01,1,1,extra",
    ]
    hire_records += ["62,Far,9999-12-31,8,6"]

    def generate_lookup_records() -> list[str]:
        return [
            f"{choice(NUMBERS[:4] * 9 + NUMBERS)},{choice(NAMES[:2] * 20 + NAMES + MISSING_VALUES)}"
            for _ in range(120)
        ]

    def add_delivery_metadata(texts: list[str]) -> list[tuple]:
        day_offsets = [0, 0, 1, 6, 7, 31, 62, 181, 273, 364, 365, 546, 699, 700]
        timestamps = [at("2021-01-01") + timedelta(offset) for offset in day_offsets]
        records = [
            (n, f"file {choice(range(40))}", choice(timestamps), text)
            for n, text in enumerate(texts)
        ]
        return [*records, (-5, "blank only", at("2022-01-01"), " ")]

    return _write(
        folder,
        {
            "hired_employees": hires,
            "departments": departments,
            "jobs": jobs,
            "hired_employees_csv": add_delivery_metadata(hire_records),
            "departments_csv": add_delivery_metadata(
                [*generate_lookup_records(), "91,Same", "id,department", "7"]
            ),
            "jobs_csv": add_delivery_metadata(generate_lookup_records()),
            "branch_deliveries": add_delivery_metadata(
                [*hire_records, "70,Ana,May 5 2021 3pm,1,1"]
            ),
            "hired_employees_backup": backup,
            "departments_backup": [*departments[2:], (None, "No id"), (3, None)],
            "jobs_backup": [*jobs[2:], (None, None)],
            "lineitem": [
                (1, 1, 0.1, "", at("2021-03-14 02:30:00.999999")),
                (1, 1, 0.1, "", at("2021-03-14 02:30:00.999999")),
                (2**62, None, None, None, None),
                (3, -(2**31), 1e308, "NA", at("1969-12-31 23:59:59.500000")),
            ],
        },
    )


def _write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(_TABLES[name], rows), folder / f"{name}.parquet")
    return folder
