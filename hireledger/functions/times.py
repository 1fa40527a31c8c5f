"""SQL expressions for parsing, formatting and filtering ``timestamp_ntz`` values.

Unlike ``date_format``, ``date_trunc`` and ``to_timestamp``, these never convert through the session
time zone, so a hire at 02:30 during a daylight saving time gap stays at 02:30.
"""

from __future__ import annotations

from hireledger.functions.sql import string_literal

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_YEAR = "(?!0000)[0-9]{4}"
_TWO_DIGITS = "[0-9][0-9]"
_CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIME_OF_DAY = rf"[T ]{_CLOCK}(?:\.[0-9]{{1,6}})?"

_PLAIN_ISO = string_literal(
    rf"\A{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}(?:{_TIME_OF_DAY}Z?)?\z"
)
_SOURCE_TIMESTAMP = string_literal(
    rf"\A *+(?:({_YEAR})-({_TWO_DIGITS})-({_TWO_DIGITS})|({_TWO_DIGITS})/({_TWO_DIGITS})/({_YEAR}))"
    rf"(?:({_TIME_OF_DAY})(?:Z|[+-]{_TWO_DIGITS}:{_TWO_DIGITS})?)? *+\z"
)
_ISO_REPLACEMENT = "'$1$6-$2$4-$3$5$7'"
_SECOND_PRECISION_TIMESTAMP = string_literal(
    rf"\A{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS} {_CLOCK}\z"
)


def parse_source_timestamp(text: str) -> str:
    """Parse a source field as a timestamp. Return null for an unsupported format or an invalid date.

    Accepts ``yyyy-MM-dd`` and ``MM/dd/yyyy``, optionally followed by ``T`` or a space, ``HH:mm:ss``,
    up to six fractional digits and a zone offset, which is ignored. The first branch is only a
    fast path that skips the regex replacement for the most common format.
    """
    return f"""
        try_cast(
            CASE WHEN {text} RLIKE {_PLAIN_ISO} THEN substring_index({text}, 'Z', 1)
                 WHEN {text} RLIKE {_SOURCE_TIMESTAMP}
                     THEN regexp_replace({text}, {_SOURCE_TIMESTAMP}, {_ISO_REPLACEMENT})
            END AS timestamp_ntz)"""


def format_timestamp_seconds(timestamp: str) -> str:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return f"substring_index(CAST({timestamp} AS string), '.', 1)"


def parse_timestamp_seconds(text: str) -> str:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format. Return null on invalid input."""
    return f"if({text} RLIKE {_SECOND_PRECISION_TIMESTAMP}, try_cast({text} AS timestamp_ntz), NULL)"


def truncate_to_second(timestamp: str) -> str:
    """Truncate the timestamp to second precision."""
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) - second({timestamp})))"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return f"({EPOCH} + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"


def in_years(timestamp: str, start_year: int, end_year: int | None = None) -> str:
    """Check whether the timestamp is in the given calendar years, using a range to allow Parquet predicate pushdown."""
    start = f"TIMESTAMP_NTZ '{start_year:04d}-01-01 00:00:00'"
    return f"({timestamp} >= {start} AND {up_to_year(timestamp, start_year if end_year is None else end_year)})"


def up_to_year(timestamp: str, end_year: int) -> str:
    """Check whether the timestamp is in or before the calendar year ``end_year``."""
    return f"{timestamp} < TIMESTAMP_NTZ '{end_year + 1:04d}-01-01 00:00:00'"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday on or before the timestamp."""
    return f"date_sub(CAST({timestamp} AS date), weekday(CAST({timestamp} AS date)))"
