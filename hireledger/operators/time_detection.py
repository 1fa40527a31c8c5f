"""Parse timestamps in any common format, without a declared list of formats.

Values are tokenized rather than matched against formats: the time of day is extracted from any
position, weekdays and filler words are dropped, and the three remaining tokens are identified by
their shape. The only remaining ambiguity, whether ``03/04/2021`` is day-first or month-first, is resolved
from the unambiguous dates in the same file. Time zones are ignored, as in standard validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions import time_spellings
from hireledger.functions.sql import exprs
from hireledger.functions.times import parse_source_timestamp
from hireledger.operators.validation import validate_fields, scan_records
from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.joins import lookup_join
from hireledger.tables import Table


def check_records_detecting_times(records: DataFrame, table: Table) -> DataFrame:
    """Validate like ``validate_records``, but report ``bad_time`` only for values invalid in every known format.

    Adds a ``<field>_read_as`` column for each timestamp field; see ``detect_times``.
    """
    scanned = scan_records(records, table)
    detected_columns = {
        field.name: f"_detected_{field.name}"
        for field in table.fields
        if field.type == "timestamp_ntz"
    }
    for input_column, output_column in detected_columns.items():
        scanned = detect_times(scanned, input_column, output_column)
    return validate_fields(scanned, table, detected_columns).drop(
        *detected_columns.values()
    )


def detect_times(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Parse ``input_column`` into a wall-clock timestamp in ``output_column``, or null if parsing fails.

    Ambiguous day/month order is inferred from the unambiguous dates with the same ``file_name``. If they
    all agree, their order applies to the whole file, even if there is only one. Otherwise, the majority
    order among dates with the same separator applies. Without a majority, dot-separated dates default to
    day-first and all others to month-first. For auditing, ``<input_column>_read_as`` records how each value
    was parsed: ``year_first``, ``month_first``, ``day_first`` or ``counted`` (an offset from an epoch).
    """
    date_orders = checkpoint(_infer_date_order(df, input_column))
    candidates = lookup_join(
        _parse_both_date_orders(df, input_column),
        date_orders.frame,
        ["file_name", "_separator"],
        "left",
        date_orders.size,
    )
    use_day_first = "_day_first IS NOT NULL AND (_is_day_first OR _month_first IS NULL)"
    timestamp_expr = f"if({use_day_first}, _day_first, _month_first)"
    format_expr = (
        f"coalesce(_only_reading, if({use_day_first}, 'day_first', 'month_first'))"
    )
    return candidates.selectExpr(
        *df.columns,
        f"{timestamp_expr} AS {output_column}",
        f"if({timestamp_expr} IS NULL, NULL, {format_expr}) AS {input_column}_read_as",
    )


def _infer_date_order(df: DataFrame, input_column: str) -> DataFrame:
    """Infer whether dates are day-first for each file and separator, using distinct unambiguous dates."""
    dates = df.selectExpr(
        "file_name", f"{time_spellings.extract_numeric_date(input_column)} AS date"
    ).distinct()
    file_window = "OVER (PARTITION BY file_name)"
    is_day_first = f"""
        CASE WHEN (sum(for_day) {file_window} > 0) <> (sum(for_month) {file_window} > 0) THEN sum(for_day) {file_window} > 0
             WHEN for_day <> for_month THEN for_day > for_month
             ELSE _separator = '.'
        END"""
    return (
        _parse_both_date_orders(dates, "date")
        .groupBy("file_name", "_separator")
        .agg(
            *exprs(
                "count_if(_day_first IS NOT NULL AND _month_first IS NULL) AS for_day",
                "count_if(_month_first IS NOT NULL AND _day_first IS NULL) AS for_month",
            )
        )
        .selectExpr("file_name", "_separator", f"{is_day_first} AS _is_day_first")
    )


def _parse_both_date_orders(df: DataFrame, input_column: str) -> DataFrame:
    """Add the candidate timestamp columns ``_month_first`` and ``_day_first``.

    ``_separator`` is set for dates where the two can differ; ``_only_reading`` names the format
    when it has no day/month ambiguity.
    """
    iso_expr = f"if(contains({input_column}, '/'), NULL, {parse_source_timestamp(input_column)})"
    unambiguous_format_expr = f"""
        CASE WHEN _iso IS NOT NULL THEN 'year_first'
             WHEN _certain IS NOT NULL THEN 'counted'
             WHEN {time_spellings.starts_with_year('_parts')} THEN 'year_first'
        END"""

    def build_timestamp_expr(day_first: bool) -> str:
        return f"coalesce(_certain, {time_spellings.date_from_parts('_parts', day_first)} + _since_midnight)"

    # Fast path: ISO timestamps are unambiguous and get a null ``_text``, which short-circuits later parsing.
    return (
        df.selectExpr("*", f"{iso_expr} AS _iso")
        .selectExpr(
            "*",
            f"if(_iso IS NULL, {time_spellings.normalize_separators(f'lower(trim({input_column}))')}, NULL) AS _text",
        )
        .selectExpr(
            *df.columns,
            "_iso",
            f"coalesce(_iso, {time_spellings.parse_numeric_timestamp('_text')}) AS _certain",
            f"{time_spellings.extract_date_separator('_text')} AS _separator",
            f"{time_spellings.extract_time_parts('_text')} AS _clock",
            f"{time_spellings.extract_date_parts('_text')} AS _parts",
        )
        .selectExpr(
            "*",
            f"{time_spellings.interval_since_midnight('_clock')} AS _since_midnight",
        )
        .selectExpr(
            *df.columns,
            "_separator",
            f"{unambiguous_format_expr} AS _only_reading",
            f"{build_timestamp_expr(day_first=False)} AS _month_first",
            f"{build_timestamp_expr(day_first=True)} AS _day_first",
        )
    )
