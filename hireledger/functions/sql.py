"""Helpers for safely embedding Python values and identifiers in SQL strings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def string_literal(value: str) -> str:
    """Escape and quote the value as a SQL string literal. Use this for regex patterns too."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def timestamp_literal(value: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for DataFrame methods that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]
