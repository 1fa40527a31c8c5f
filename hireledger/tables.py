"""Table definitions: one declaration drives validation, storage, backup and restore."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from hireledger.errors import UnknownTableError

# Strings that spreadsheets and DataFrame exports use to represent null in CSV fields.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MAX_NAME_BYTES = 255


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        name: The column name in the warehouse.
        type: The Spark SQL type.
        max_bytes: For strings, the length in UTF-8 bytes that values are truncated to on load.
        drops_fraction: For integers, whether a source value of ``12.0`` or ``12.9`` is truncated to 12.
        clean_alias: The column header in clean files, if different from ``name``.
        backup_alias: The field name in backups, if different from ``name``.
    """

    name: str
    type: str
    max_bytes: int | None = None
    drops_fraction: bool = False
    clean_alias: str | None = None
    backup_alias: str | None = None

    def __post_init__(self) -> None:
        for name in (self.name, self.clean_name, self.backup_name):
            validate_identifier(name)

    @property
    def clean_name(self) -> str:
        return self.clean_alias or self.name

    @property
    def backup_name(self) -> str:
        return self.backup_alias or self.name


@dataclass(frozen=True)
class Table:
    """A flat table definition. Source CSV records must contain every field, in the declared order.

    Attributes:
        name: The table name, also used for its folders and files.
        fields: The column definitions.
        year: SQL expression for a row's partition year, so that years can be read and overwritten
            independently; ``None`` for an unpartitioned table.
        null_markers: Source values treated as null, in addition to the empty string.
    """

    name: str
    fields: tuple[Field, ...]
    year: str | None = None
    null_markers: tuple[str, ...] = NULL_MARKERS

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    @classmethod
    def of(cls, name: str, /, **column_types: str) -> Table:
        """Create a table definition from ``column="sql type"`` arguments."""
        return cls(name, ()).extended(name, **column_types)

    def extended(self, name: str, /, **column_types: str) -> Table:
        """Return a copy with a new name and additional columns, given as ``column="sql type"``."""
        extra_fields = tuple(
            Field(column, sql_type) for column, sql_type in column_types.items()
        )
        return replace(self, name=name, fields=self.fields + extra_fields)

    def stored_by(self, year_expr: str | None) -> Table:
        """Return a copy partitioned by the SQL expression ``year_expr``, or unpartitioned if it is ``None``."""
        return replace(self, year=year_expr)

    @property
    def year_source(self) -> str | None:
        """The date or timestamp column whose calendar year partitions the table, if any."""
        match = re.fullmatch(r"year\((\w+)\)", self.year or "")
        return match[1] if match else None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


@dataclass(frozen=True)
class Lookup:
    """A lookup table that maps ids to names. Hires reference it through the foreign key column ``key``."""

    table: Table
    key: str
    name_column: str


def validate_identifier(name: str) -> None:
    """Raise ``ValueError`` unless the name can be used unquoted in SQL, paths and Avro schemas."""
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(
            f"{name!r} must consist of ASCII letters, digits and underscores"
        )


# The aliases preserve the spellings used by existing clean files, backups and their consumers.
JOBS = Table("jobs", (Field("id", "bigint"), Field("job", "string", MAX_NAME_BYTES)))
DEPARTMENTS = Table(
    "departments",
    (
        Field("id", "bigint"),
        Field("department", "string", MAX_NAME_BYTES, backup_alias="departament"),
    ),
)
HIRES = Table(
    "hired_employees",
    (
        Field("id", "bigint"),
        Field("name", "string", MAX_NAME_BYTES),
        Field(
            "hired_at", "timestamp_ntz", clean_alias="datetime", backup_alias="fecha"
        ),
        Field(
            "department_id",
            "bigint",
            drops_fraction=True,
            clean_alias="deparment_id",
            backup_alias="departament_id",
        ),
        Field("job_id", "bigint", drops_fraction=True),
    ),
    year="year(hired_at)",
)

HIRING_TABLES = (JOBS, DEPARTMENTS, HIRES)

DEPARTMENT_LOOKUP = Lookup(DEPARTMENTS, key="department_id", name_column="department")
JOB_LOOKUP = Lookup(JOBS, key="job_id", name_column="job")
LOOKUPS = (DEPARTMENT_LOOKUP, JOB_LOOKUP)

# The common input schema for all deliveries: one row per raw, unparsed CSV record.
RECORDS = Table.of(
    "records",
    record_id="bigint",
    file_name="string",
    delivered_at="timestamp_ntz",
    raw_text="string",
)


def resolve_tables(tables: Iterable[str | Table]) -> list[Table]:
    """Resolve names to table definitions and remove duplicates. Names must refer to hiring tables."""
    by_name = {table.name: table for table in HIRING_TABLES}
    resolved = []
    for table in tables:
        if isinstance(table, str) and table not in by_name:
            raise UnknownTableError(
                f"unknown table {table!r}; expected one of {', '.join(by_name)}"
            )
        resolved.append(by_name[table] if isinstance(table, str) else table)
    return list(dict.fromkeys(resolved))
