"""SQL expressions for parsing numbers in source data."""

from __future__ import annotations

from hireledger.functions.sql import string_literal


def parse_integer(
    text: str, sql_type: str = "bigint", drop_fraction: bool = False
) -> str:
    """Parse ASCII digits with an optional sign as an integer. Return null on invalid input or overflow.

    With ``drop_fraction``, a fractional part is allowed. It is stripped from the string before the cast,
    because casting through a double would lose precision for ids above 2**53.
    """
    fraction = r"(?:\.[0-9]++)?" if drop_fraction else ""
    pattern = string_literal(rf"\A *+[+-]?[0-9]++{fraction} *+\z")
    integer_part = f"substring_index({text}, '.', 1)" if drop_fraction else text
    return f"if({text} RLIKE {pattern}, try_cast({integer_part} AS {sql_type}), NULL)"
