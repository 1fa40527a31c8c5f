"""Validate delivered records and assign a reject reason to those that cannot be loaded.

Every step is a projection or filter, so validation never shuffles and supports both batch and
streaming DataFrames. Columns other than ``raw_text`` pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from hireledger.functions import csv_fields
from hireledger.functions.numbers import parse_integer
from hireledger.functions.text import truncate_to_bytes
from hireledger.functions.times import parse_source_timestamp
from hireledger.scaling.checkpoints import Checkpoint, checkpoint
from hireledger.tables import RECORDS, Field, Table

# Reject reasons in order of precedence; the first match is reported.
REJECT_REASONS = ("malformed", "missing", "bad_number", "bad_time")

# A function that validates a table's raw records, such as ``validate_records``.
RecordValidator = Callable[[DataFrame, Table], DataFrame]

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def validate_records(records: DataFrame, table: Table) -> DataFrame:
    """Validate non-blank records, adding a typed column per field and a reject ``reason`` (null if accepted).

    Rejected records keep any values that parse successfully, such as the id of a hire with an
    invalid date.
    """
    return validate_fields(scan_records(records, table), table)


def scan_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the non-blank records with a string column per field and a ``malformed`` flag."""
    return split_fields(records.filter(f"NOT {csv_fields.is_blank('raw_text')}"), table)


def split_fields(records: DataFrame, table: Table) -> DataFrame:
    """Add an unquoted, untrimmed string column per field, matched by position, and a ``malformed`` flag.

    A field is null if it is absent, empty or a null marker. A record with too many fields or with
    invalid quoting is malformed, and all its fields are null.
    """
    passthrough_columns = records.columns
    return (
        records.selectExpr("*", f"{csv_fields.split_raw_fields('raw_text')} AS _fields")
        .selectExpr(
            *passthrough_columns,
            f"if(array_size(_fields) <= {len(table.fields)}, _fields, NULL) AS _fields",
        )
        .selectExpr(
            *passthrough_columns,
            *(
                f"{csv_fields.unquote(f'get(_fields, {index})')} AS {name}"
                for index, name in enumerate(table.columns)
            ),
            "_fields IS NULL AS malformed",
        )
        .selectExpr(
            *passthrough_columns,
            *(
                f"{csv_fields.null_if_marker(name, table.null_markers)} AS {name}"
                for name in table.columns
            ),
            "malformed",
        )
    )


def validate_fields(
    split_records: DataFrame, table: Table, value_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the string fields from ``split_fields`` into typed values and replace ``malformed`` with ``reason``.

    Args:
        value_exprs: SQL expressions, keyed by field name, that override the default parsing rules.
    """
    passthrough_columns = [
        name
        for name in split_records.columns
        if name not in (*table.columns, "malformed")
    ]
    value_exprs = {
        field.name: typed_value_expr(field, field.name) for field in table.fields
    } | dict(value_exprs or {})
    integer_columns = [
        field.name for field in table.fields if field.type in _INTEGER_TYPES
    ]
    timestamp_columns = [
        field.name for field in table.fields if field.type == "timestamp_ntz"
    ]
    reason_expr = f"""
        CASE WHEN malformed THEN 'malformed'
             WHEN _missing THEN 'missing'
             WHEN {_any_null_expr(integer_columns)} THEN 'bad_number'
             WHEN {_any_null_expr(timestamp_columns)} THEN 'bad_time'
        END"""
    typed_records = split_records.selectExpr(
        *passthrough_columns,
        "malformed",
        f"{_any_null_expr(table.columns)} AS _missing",
        *(f"{value_expr} AS {name}" for name, value_expr in value_exprs.items()),
    )
    # The single-row generator blocks predicate pushdown. If later filters were pushed below the parsing,
    # each of their conditions would split and parse the record again.
    return typed_records.selectExpr(
        *passthrough_columns,
        f"inline(array(struct({reason_expr} AS reason, {', '.join(table.columns)})))",
    )


def typed_value_expr(field: Field, text_expr: str) -> str:
    """Build a SQL expression that parses ``text_expr`` as the field's type, yielding null if it is invalid."""
    if field.type == "string":
        return text_expr
    if field.type == "timestamp_ntz":
        return parse_source_timestamp(text_expr)
    if field.type in _INTEGER_TYPES:
        return parse_integer(text_expr, field.type, field.drops_fraction)
    raise ValueError(
        f"field {field.name}: deliveries cannot hold values of type {field.type}"
    )


def checkpoint_validated(
    validated: DataFrame, keep: Collection[str] = ()
) -> Checkpoint:
    """Checkpoint validated records for a job with several outputs, since reparsing costs more than writing them.

    Rejected records are kept in full. For accepted records, the source metadata and raw text columns
    are set to null unless listed in ``keep``.
    """
    columns_to_null = [name for name in RECORDS.columns if name not in keep]
    return checkpoint(
        validated.selectExpr(
            *(
                (
                    f"if(reason IS NULL, NULL, {name}) AS {name}"
                    if name in columns_to_null
                    else name
                )
                for name in validated.columns
            )
        )
    )


def select_accepted(validated: DataFrame, table: Table) -> DataFrame:
    """Return the accepted records ready to load: typed, with strings truncated to their column's byte limit."""
    return truncate_text_columns(
        validated.filter("reason IS NULL").drop("reason", "raw_text"), table
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected records."""
    return validated.filter("reason IS NOT NULL")


def select_validation_results(validated: DataFrame, table: Table) -> DataFrame:
    """Return one row per record: untruncated values if accepted, or the reason and raw text if rejected."""
    return validated.selectExpr(
        "record_id",
        "reason",
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in table.columns),
        "if(reason IS NULL, NULL, raw_text) AS raw_text",
    )


def truncate_text_columns(df: DataFrame, table: Table) -> DataFrame:
    """Truncate each of the table's string columns to its declared byte limit."""
    byte_limits = {
        field.name: field.max_bytes for field in table.fields if field.max_bytes
    }
    return df.selectExpr(
        *(
            (
                f"{truncate_to_bytes(name, byte_limits[name])} AS {name}"
                if name in byte_limits
                else name
            )
            for name in df.columns
        )
    )


def _any_null_expr(columns: list[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns) or "false"
