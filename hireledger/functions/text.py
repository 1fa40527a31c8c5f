"""SQL expressions for truncating and normalizing names."""

from __future__ import annotations


def truncate_to_bytes(text: str, max_bytes: int) -> str:
    """Truncate the text to at most ``max_bytes`` of UTF-8 without splitting a code point.

    A prefix of ``max_bytes + 1`` bytes ends in the first code point that does not fit, so the number
    of code points to keep is one less than the number in that prefix.
    """
    prefix = f"CAST(substring(CAST({text} AS binary), 1, {max_bytes + 1}) AS string)"
    max_chars = f"length(make_valid_utf8({prefix})) - 1"
    return f"if(octet_length({text}) <= {max_bytes}, {text}, substring({text}, 1, {max_chars}))"


def normalize_name(name: str) -> str:
    """Lowercase and trim the name, and collapse repeated spaces. Accents and tabs are preserved."""
    return f"lower(if(contains({name}, '  '), regexp_replace(trim({name}), ' +', ' '), trim({name})))"
