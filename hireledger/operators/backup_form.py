"""Conversion between table rows and backup records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from hireledger.errors import DamagedBackupError
from hireledger.functions.sql import quote_identifier
from hireledger.functions.times import (
    parse_timestamp_seconds,
    format_timestamp_seconds,
    to_utc_ntz,
)
from hireledger.sources.backups import AVRO_STORABLE_TYPES
from hireledger.tables import Field, Table


def with_backup_names(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, aliased to their backup field names."""
    return df.selectExpr(
        *(f"{field.name} AS {field.backup_name}" for field in table.fields)
    )


def to_backup_format(
    df: DataFrame, string_time_columns: Collection[str] = ()
) -> DataFrame:
    """Convert a flat DataFrame to the backup format, which is readable without Avro's logical time types.

    Numbers, booleans and strings are unchanged. Dates and timestamps are formatted as
    ``yyyy-MM-dd HH:mm:ss`` (in UTC if timezone-aware), and all other types are cast to string.

    Args:
        string_time_columns: String columns to also treat as timestamps; unparseable values become null.
            These are never inferred from names unless you pass the result of ``find_time_columns_by_name``.
    """

    def conversion_expr(name: str, sql_type: str) -> str:
        column = quote_identifier(name)
        if sql_type == "timestamp":
            return format_timestamp_seconds(to_utc_ntz(column))
        if sql_type in ("timestamp_ntz", "date") or name in string_time_columns:
            return format_timestamp_seconds(f"try_cast({column} AS timestamp_ntz)")
        return _avro_cast_expr(column, sql_type)

    return df.selectExpr(
        *(
            f"{conversion_expr(name, sql_type)} AS {quote_identifier(name)}"
            for name, sql_type in df.dtypes
        )
    )


def find_time_columns_by_name(
    df: DataFrame, keywords: Collection[str] = ("date", "fecha")
) -> list[str]:
    """Return the string columns whose names contain a keyword. Check for false positives such as ``candidate``."""
    return [
        name
        for name, sql_type in df.dtypes
        if sql_type == "string" and any(kw in name.lower() for kw in keywords)
    ]


def to_native_format(df: DataFrame) -> DataFrame:
    """Cast a flat DataFrame's non-Avro types to string, preserving other types and microsecond precision."""
    return df.selectExpr(
        *(
            f"{_avro_cast_expr(quote_identifier(name), sql_type)} AS {quote_identifier(name)}"
            for name, sql_type in df.dtypes
        )
    )


def split_restorable(records: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split backup records into valid table rows and rejected records.

    Fields are matched by name in either backup format. A record is rejected if any field is null or
    fails to convert; timestamp strings must match the backup format exactly.
    """
    types = {name.lower(): sql_type for name, sql_type in records.dtypes}
    source_columns = {
        field: _resolve_source_column(field, types, table) for field in table.fields
    }
    field_exprs = {
        field: _restore_field_expr(field, source, types[source])
        for field, source in source_columns.items()
    }
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.columns)
    # The single-row generator blocks predicate pushdown, which would parse each timestamp twice.
    projection = ", ".join(
        f"{expr} AS {field.name}" for field, expr in field_exprs.items()
    )
    valid_rows = records.selectExpr(f"inline(array(struct({projection})))").filter(
        all_not_null
    )
    rejected_records = records.filter(
        " OR ".join(f"{expr} IS NULL" for expr in field_exprs.values())
    ).selectExpr(
        *(
            f"{source} AS {field.backup_name}"
            for field, source in source_columns.items()
        )
    )
    return valid_rows, rejected_records


def _avro_cast_expr(column: str, sql_type: str) -> str:
    return column if sql_type in AVRO_STORABLE_TYPES else f"CAST({column} AS string)"


def _resolve_source_column(
    field: Field, available_columns: Collection[str], table: Table
) -> str:
    for name in (field.backup_name.lower(), field.name.lower()):
        if name in available_columns:
            return name
    raise DamagedBackupError(
        f"the backup of {table.name} has no field {field.backup_name}"
    )


def _restore_field_expr(field: Field, source: str, source_type: str) -> str:
    if field.type == "timestamp_ntz" and source_type == "string":
        return parse_timestamp_seconds(source)
    if field.type == "timestamp_ntz" and source_type == "timestamp":
        return to_utc_ntz(source)
    if field.type == "timestamp" and source_type == "string":
        return f"try_cast(concat({source}, 'Z') AS timestamp)"
    return f"try_cast({source} AS {field.type})"
