"""Pure-Python reference parser for the timestamp formats that branches send, used as a test oracle."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal

_DATE_FORMATS = "%Y-%m-%d|%Y/%m/%d|%Y.%m.%d|%Y%m%d|%b %d %Y|%B %d %Y|%b %d, %Y|%B %d, %Y|%d %b %Y|%d %B %Y|%d-%b-%Y".split(
    "|"
)
_TIME_FORMATS = "|%H:%M|%H:%M:%S|%H:%M:%S.%f|%H%M|%H%M%S|%I%p|%I:%M%p|%I:%M:%S%p|%I:%M:%S.%f%p".split(
    "|"
)
_DATE_FIELD_ORDERS = ("%m", "%d", "%Y"), ("%d", "%m", "%Y")
_DATETIME_PATTERN = re.compile(
    r"(?:[a-z]+, )?(\d{8}|\d{4}[-/.]\d+[-/.]\d+|\w+[-/. ]\w+[-/., ]+\d{4})"
    r"(?:[t ]([\d:.]+(?: ?[ap]m\b)?) ?(?:z|utc|gmt|[+-][\d:]+)?(?:\[?[a-z]+/[a-z_]+\]?)?)?"
)


def parse_timestamp_candidates(text: str) -> tuple[datetime | None, datetime | None]:
    """Parse the text as (month-first, day-first) timestamps, with None where parsing fails."""
    text = re.sub(r"^(\d{8})(\d{6})$", r"\1t\2", " ".join(text.lower().split()))
    for pattern, epoch, micros_per_unit in (
        (r"\d{5}(\.\d+)?", datetime(1899, 12, 30), 86_400_000_000),
        (r"\d{9,10}(\.\d+)?", datetime(1970, 1, 1), 1_000_000),
        (r"\d{13}", datetime(1970, 1, 1), 1000),
    ):
        if re.fullmatch(pattern, text):
            return (
                epoch + timedelta(microseconds=int(Decimal(text) * micros_per_unit)),
            ) * 2
    match = _DATETIME_PATTERN.fullmatch(text)
    parsed_time = match and _parse_datetime(
        (match[2] or "").replace(" ", ""), _TIME_FORMATS
    )
    if not parsed_time:
        return None, None
    parsed_dates = (
        _parse_datetime(
            match[1], _DATE_FORMATS + [separator.join(order) for separator in "-/."]
        )
        for order in _DATE_FIELD_ORDERS
    )
    return tuple(
        parsed_date and datetime.combine(parsed_date, parsed_time.time())
        for parsed_date in parsed_dates
    )


def _parse_datetime(text: str, formats: list[str]) -> datetime | None:
    for fmt in formats:
        with suppress(ValueError):
            parsed = datetime.strptime(text, fmt)
            if not text.isdigit() or parsed.strftime(fmt) == text:
                return parsed
    return None
