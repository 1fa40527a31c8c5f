"""SQL expressions for splitting a CSV record into fields.

A field that starts with a double quote extends to its closing quote and may contain commas, line breaks
and doubled quotes. Other quotes and backslashes are treated as literals. Spark's ``from_csv`` is not used
because it silently accepts unclosed quotes and text after a closing quote, both of which must be rejected.
"""

from __future__ import annotations

from collections.abc import Iterable

from hireledger.functions.sql import string_literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",][^,]*+|)'
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'


def is_blank(record: str) -> str:
    """Check whether the record is empty or contains only spaces and tabs."""
    return rf"(trim(LEADING ' \t' FROM {record}) = '')"


def split_raw_fields(record: str) -> str:
    """Split the record into an array of fields, preserving quotes. Return null if the quoting is malformed."""
    record_pattern = string_literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    field_pattern = string_literal(f"({_FIELD}),")
    return f"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
             WHEN {record} RLIKE {record_pattern}
                 THEN regexp_extract_all(concat({record}, ','), {field_pattern}, 1)
        END"""


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a ``split_raw_fields`` element and unescape the doubled quotes inside them."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def null_if_marker(text: str, markers: Iterable[str]) -> str:
    """Convert empty strings and exact matches of a null marker to null."""
    in_list = ", ".join(string_literal(marker) for marker in ("", *markers))
    return f"if({text} IN ({in_list}), NULL, {text})"


def has_unpaired_quote(line: str) -> str:
    """Check whether the line has a quote that is not doubled. Only such quotes open or close a field."""
    return f"""(contains({line}, '"') AND contains(replace({line}, '""', ''), '"'))"""


def opens_quote(line: str) -> str:
    """Check whether the line, parsed as the start of a record, ends inside a quoted field."""
    return _matches(line, _UNCLOSED_RECORD)


def closes_quote(line: str) -> str:
    """Check whether the line, parsed from inside a quoted field, closes it and completes a well-formed record."""
    return _matches(line, rf'{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z')


def reopens_quote(line: str) -> str:
    """Check whether the line, parsed from inside a quoted field, closes it and ends inside another."""
    return _matches(line, f'{_QUOTED_CONTENT}",{_UNCLOSED_RECORD}')


def _matches(line: str, pattern: str) -> str:
    anchored = string_literal(rf"\A{pattern}")
    return f"({line} RLIKE {anchored})"
