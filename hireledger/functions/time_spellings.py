"""SQL expressions for parsing timestamps of unknown format. Input must be lowercase."""

from __future__ import annotations

from hireledger.functions.sql import string_literal
from hireledger.functions.times import EPOCH

# Month and weekday names in English and Spanish. Three-letter abbreviations are also recognized.
_MONTHS = (
    "january february march april may june july august september october november december",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
)
_WEEKDAYS = (
    "monday tuesday wednesday thursday friday saturday sunday",
    "lunes martes miércoles jueves viernes sábado domingo",
)

# Two-digit years at or above the pivot map to the 1900s, and those below it to the 2000s.
_CENTURY_PIVOT = 70

_SPREADSHEET_ORIGIN = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"
_JULIAN_DAY_OF_EPOCH = 2440588

_MONTH_NUMBERS = {"sept": 9} | {
    variant: number
    for names in _MONTHS
    for number, name in enumerate(names.split(), 1)
    for variant in (name, name[:3])
}
_WEEKDAY_WORDS = sorted(
    {
        variant
        for names in _WEEKDAYS
        for name in names.split()
        for variant in (name, name[:3])
    }
    - set(_MONTH_NUMBERS)
)

_FILLER = string_literal(
    rf"\b(?:{'|'.join(_WEEKDAY_WORDS)}|of|at|de|del|a las)\b|(?<=[0-9])(?:st|nd|rd|th)\b"
)
_REGION = r"[a-z]++(?:/[a-z][a-z0-9_+-]*+){1,2}"
_CLOCK = string_literal(
    r"(?:(?<=[0-9])[t:]|(?<![0-9a-z]))"
    r"(([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9])(?:[.,]([0-9]{1,6})[0-9]{0,3})?)?(?![0-9:])"
    r"(?: ?([ap])\.? ?m(?=(?:z|utc|gmt)?\b)\.?)?)"
    r"(?: ?(?:z|utc|gmt|[cew]et|[a-z]{1,2}[sd]t)\b)?(?: ?[+-][0-9]{2}(?::?[0-9]{2})?)?"
    rf"(?: {_REGION}\z| ?\[(?:{_REGION}|utc)\])?"
)
_HOUR_ONLY = string_literal(r"(?<=[ t])([0-9]{1,2})(?= ?[ap]\.?m(?:z|utc|gmt)?\b)")
_COMPACT_MINUTE = string_literal(r"\A([0-9]{8}[t ][0-9]{2})([0-9]{2})(?![0-9])")
_LEADING_WEEKDAY_OR_SPACES = string_literal(
    rf"\A(?:{'|'.join(_WEEKDAY_WORDS)}), +|(?<= ) +"
)
_COMPACT_TIME = string_literal(
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})[t ]?([0-9]{2})([0-9]{2})([0-9]{2})(?![0-9])"
)
_COMPACT_DATE = string_literal(r"\A([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9])")
_NUMERIC_DATE = string_literal(
    r"\A[^0-9]*+(?:[0-9]{1,2}:[0-9:.]++[^0-9]*+)?([0-9]{1,2}([ ./-])[0-9]{1,2}[ ./-][0-9]{2,4})"
)


def normalize_separators(text: str) -> str:
    """Collapse spaces, add separators to a leading ``yyyyMMdd`` and its time, and add minutes to times like "3pm"."""
    for pattern, replacement in (
        (_LEADING_WEEKDAY_OR_SPACES, ""),
        (_COMPACT_TIME, "$1-$2-$3 $4:$5:$6"),
        (_COMPACT_MINUTE, "$1:$2"),
        (_COMPACT_DATE, "$1-$2-$3"),
        (_HOUR_ONLY, "$1:00"),
    ):
        text = f"regexp_replace({text}, {pattern}, '{replacement}')"
    return text


def extract_numeric_date(text: str) -> str:
    """Extract a date whose numeric day and month precede the year. Return an empty string if there is none."""
    return f"regexp_extract({text}, {_NUMERIC_DATE}, 1)"


def extract_date_separator(text: str) -> str:
    """Extract the day/month separator of the date matched by ``extract_numeric_date``, or null if there is none."""
    return f"nullif(regexp_extract({text}, {_NUMERIC_DATE}, 2), '')"


def extract_time_parts(text: str) -> str:
    """Extract the time of day from anywhere in the text as a string array of hour, minute, seconds and AM/PM marker.

    Returns midnight if the text contains no time, and null if it contains more than one.
    """
    matched_time = f"regexp_replace(regexp_extract({text}, {_CLOCK}, 1), {_CLOCK}, '$2 $3 0$4.$5 $6')"
    return f"split(CASE regexp_count({text}, {_CLOCK}) WHEN 0 THEN '0 0 0 ' WHEN 1 THEN {matched_time} END, ' ')"


def interval_since_midnight(parts: str) -> str:
    """Convert ``extract_time_parts`` output to an interval since midnight, or null if the hour is out of range."""
    hour = f"""
        CASE WHEN {parts}[3] = '' THEN if(int({parts}[0]) < 24, int({parts}[0]), NULL)
             WHEN int({parts}[0]) BETWEEN 1 AND 12 THEN pmod(int({parts}[0]), 12) + if({parts}[3] = 'p', 12, 0)
        END"""
    return f"make_dt_interval(0, {hour}, int({parts}[1]), CAST({parts}[2] AS decimal(8, 6)))"


def extract_date_parts(text: str) -> str:
    """Strip the time and filler words, then map each token to its candidate ``year``, ``month`` and ``day`` values."""
    date_text = f"regexp_replace(regexp_replace({text}, {_CLOCK}, ' '), {_FILLER}, ' ')"
    month_entries = ", ".join(
        f"'{name}', {number}" for name, number in _MONTH_NUMBERS.items()
    )
    return f"""
        transform(regexp_extract_all({date_text}, '[a-z]++|[0-9]++|[^ ,./-]', 0), part -> named_struct(
            'is_full_year', part RLIKE '^[0-9]{{4}}$',
            'year', CASE WHEN part RLIKE '^(?!0000)[0-9]{{4}}$' THEN int(part)
                         WHEN part RLIKE '^[0-9]{{2}}$' THEN int(part) + if(int(part) < {_CENTURY_PIVOT}, 2000, 1900)
                    END,
            'month', if(part RLIKE '^(0?[1-9]|1[0-2])$', int(part), map({month_entries})[part]),
            'day', if(part RLIKE '^[0-9]{{1,2}}$', int(part), NULL)))"""


def starts_with_year(parts: str) -> str:
    """Check whether the first token from ``extract_date_parts`` is a four-digit year."""
    return f"get({parts}, 0).is_full_year"


def date_from_parts(parts: str, day_first: bool) -> str:
    """Build a midnight timestamp from three ``extract_date_parts`` tokens, or null if they are not a valid date.

    A leading four-digit year always implies year-month-day order, regardless of ``day_first``.
    """

    def build_timestamp(year: int, month: int, day: int) -> str:
        return f"try_make_timestamp_ntz({parts}[{year}].year, {parts}[{month}].month, {parts}[{day}].day, 0, 0, 0)"

    return f"""
        CASE WHEN array_size({parts}) <> 3 THEN NULL
             WHEN {starts_with_year(parts)} THEN {build_timestamp(0, 1, 2)}
             ELSE {build_timestamp(2, 1, 0) if day_first else build_timestamp(2, 0, 1)}
        END"""


def parse_numeric_timestamp(text: str) -> str:
    """Parse a timestamp encoded as a numeric offset from an origin. Return null for any other format.

    The formats are tried in order: spreadsheet serial dates, Unix seconds and milliseconds, Julian day
    numbers (``J2459340``) and ordinal dates (``2021.125``). Up to six fractional digits are preserved exactly.
    Serial dates with more are rounded to the nearest second, since that is how spreadsheets export whole seconds.
    """

    def full_match(pattern: str) -> str:
        anchored = string_literal(rf"\A{pattern}\z")
        return f"{text} RLIKE {anchored}"

    seconds_interval = f"(bigint(CAST({text} AS decimal(16, 6)) * 1000000) * INTERVAL '0.000001' SECOND)"
    year = f"int(left({text}, 4))"
    ordinal_date = f"date_add(make_date({year}, 1, 1), int(right({text}, 3)) - 1)"
    return f"""
        CASE WHEN {full_match("[0-9]{5}([.][0-9]{1,6})?")} THEN {_SPREADSHEET_ORIGIN} + {seconds_interval} * 86400
             WHEN {full_match("[0-9]{5}[.][0-9]+")}
                 THEN {_SPREADSHEET_ORIGIN} + bigint(rint(double({text}) * 86400)) * INTERVAL 1 SECOND
             WHEN {full_match("[0-9]{9,10}([.][0-9]{1,6})?")} THEN {EPOCH} + {seconds_interval}
             WHEN {full_match("[0-9]{13}")} THEN {EPOCH} + bigint({text}) * INTERVAL '0.001' SECOND
             WHEN {full_match("j2[0-9]{6}")}
                 THEN {EPOCH} + (int(substring({text}, 2)) - {_JULIAN_DAY_OF_EPOCH}) * INTERVAL 1 DAY
             WHEN {full_match("[12][0-9]{3}[.-][0-3][0-9]{2}")}
                 THEN if(year({ordinal_date}) = {year}, CAST({ordinal_date} AS timestamp_ntz), NULL)
        END"""
