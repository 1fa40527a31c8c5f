"""Parallel parsing of raw CSV files into records, even within a single large file.

Spark's CSV reader either splits records at quoted line breaks or, in multiline mode, reads each file
in one task and lets an unterminated quote consume the following records. Files are therefore read as
plain lines, and the few multiline records are detected and reassembled afterwards. Detection only
considers lines with quotes, and only their flags are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.errors import OversizedRecordError
from hireledger.functions import csv_fields
from hireledger.functions.sql import exprs
from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.joins import lookup_join
from hireledger.scaling.ordering import with_exclusive_prefix_sum

# Spark rows must be under 2 GiB, and a validated record stores its text twice.
LARGEST_RECORD_BYTES = 1 << 29

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID above them.
_ROW_INDEX_BITS = 33


def records_from_lines(lines_df: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Return one row per record, identified by its first line number across all files in file name order.

    Lines are merged when a quoted field opens on one line and properly closes on any later line of the
    same file. Any other open quote is unterminated: its line becomes a single record, to be rejected
    later, and the following lines are treated as separate records. No line is ever dropped.

    Args:
        lines_df: Direct output of a text scan, with ``text``, ``file_name``, ``delivered_at`` and the
            ``block_start`` of the file split that the line was read from.
        chunk_lines: Number of lines each task searches. Does not affect the result.

    Raises:
        OversizedRecordError: A record exceeds ``LARGEST_RECORD_BYTES``.
    """
    # Checkpoint so that all later steps see the same file splits even if executors are added or lost.
    lines_checkpoint = checkpoint(
        lines_df.selectExpr(
            "*",
            "xxhash64(file_name, block_start) AS piece",
            "monotonically_increasing_id() AS tick",
            f"{csv_fields.has_unpaired_quote('text')} AS quoted",
        ).selectExpr(
            "*",
            f"quoted AND {csv_fields.opens_quote('text')} AS opens",
            f"quoted AND {csv_fields.closes_quote('text')} AS closes",
            f"quoted AND {csv_fields.reopens_quote('text')} AS reopens",
        ),
        closing_lines="count_if(closes)",
    )
    numbered_df = _number_lines(lines_checkpoint.frame)
    if lines_checkpoint.aggregates["closing_lines"]:
        numbered_df = _join_quoted_lines(
            numbered_df, chunk_lines, lines_checkpoint.size
        )
    return numbered_df.selectExpr(
        "line_no AS record_id",
        "file_name",
        "delivered_at",
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS raw_text",
    )


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Derive a global, 1-based ``line_no`` from ``tick``, which is only consecutive within a partition."""
    lines_df = lines_df.selectExpr("*", f"shiftright(tick, {_ROW_INDEX_BITS}) AS task")
    splits_df = lines_df.groupBy("file_name", "block_start", "task", "piece").agg(
        *exprs("min(tick) AS first_tick", "count(*) AS line_count")
    )
    prefix_sums_df = with_exclusive_prefix_sum(
        splits_df, ["file_name", "block_start"], "line_count", "lines_before"
    )
    offsets = checkpoint(
        prefix_sums_df.selectExpr(
            "task", "piece", "1 + lines_before - first_tick AS shift"
        )
    )
    return lookup_join(
        lines_df, offsets.frame, ["task", "piece"], size=offsets.size
    ).selectExpr("*", "tick + shift AS line_no")


def _join_quoted_lines(
    lines_df: DataFrame, chunk_lines: int, total_bytes: int
) -> DataFrame:
    # Whether a line ends inside a quoted field depends on whether it starts in one, so compute both cases.
    quote_flags_df = lines_df.filter("quoted").selectExpr(
        "file_name",
        f"line_no DIV {chunk_lines} AS chunk",
        "line_no",
        "opens",
        "closes",
        "reopens",
        "opens AS from_outside",
        "reopens OR (opens AND NOT closes) AS from_inside",
    )
    span_lines = checkpoint(
        _explode_spans(_find_multiline_spans(quote_flags_df), chunk_lines)
    )
    lines_df = lookup_join(
        lines_df, span_lines.frame, "line_no", "left", span_lines.size
    )
    if total_bytes > LARGEST_RECORD_BYTES:
        _check_record_sizes(lines_df.filter("first_line IS NOT NULL"))
    single_line_df = lines_df.filter("first_line IS NULL").selectExpr(
        "line_no", "file_name", "delivered_at", "text"
    )
    multiline_df = (
        lines_df.filter("first_line IS NOT NULL")
        .groupBy("first_line", "file_name", "delivered_at")
        .agg(
            *exprs(
                r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text"
            )
        )
    )
    return single_line_df.union(multiline_df)


def _check_record_sizes(lines_df: DataFrame) -> None:
    sizes_df = lines_df.groupBy("file_name", "first_line").agg(
        *exprs("sum(octet_length(text) + 1) - 1 AS size")
    )
    if record := sizes_df.filter(f"size > {LARGEST_RECORD_BYTES}").first():
        raise OversizedRecordError(
            f"{record.file_name} has a quoted record of {record.size} bytes"
        )


def _explode_spans(spans_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Explode each span into one row per ``line_no`` with its ``first_line``. Long spans are expanded in chunks."""
    return spans_df.selectExpr(
        "*", f"explode(sequence(first_line, last_line, {chunk_lines})) AS part"
    ).selectExpr(
        "first_line",
        f"explode(sequence(part, least(part + {chunk_lines - 1}, last_line))) AS line_no",
    )


def _find_multiline_spans(quote_flags_df: DataFrame) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each multiline record.

    Each chunk of a file is evaluated for both possible initial quote states. Propagating the state across
    chunks then determines which one applies. No task processes more than one chunk of lines at a time.
    """
    chunk_window = "PARTITION BY file_name, chunk ORDER BY line_no"
    file_window = "PARTITION BY file_name ORDER BY chunk"
    line_states_df = _propagate_quote_state(quote_flags_df, chunk_window)
    chunk_states_df = line_states_df.groupBy("file_name", "chunk").agg(
        *exprs(
            "max_by(from_outside, line_no) AS from_outside",
            "max_by(from_inside, line_no) AS from_inside",
        )
    )
    chunk_starts_df = _propagate_quote_state(chunk_states_df, file_window).selectExpr(
        "file_name",
        "chunk",
        f"lag(from_outside, 1, false) OVER ({file_window}) AS starts_inside",
    )
    ends_inside = "if(starts_inside, from_inside, from_outside)"
    boundaries_df = (
        line_states_df.join(chunk_starts_df, ["file_name", "chunk"])
        .selectExpr(
            "*",
            f"coalesce(lag({ends_inside}) OVER ({chunk_window}), starts_inside) AS inside",
        )
        .selectExpr("*", "inside AND closes AS is_last")
        .filter("is_last OR (opens AND NOT (inside AND reopens))")
    )
    # A record may start any number of chunks before the one in which it ends.
    previous_boundaries_df = (
        boundaries_df.groupBy("file_name", "chunk")
        .agg(*exprs("max(line_no) AS last_boundary"))
        .selectExpr(
            "file_name",
            "chunk",
            f"lag(last_boundary) OVER ({file_window}) AS open_line",
        )
    )
    first_line_expr = f"coalesce(lag(line_no) OVER ({chunk_window}), open_line)"
    return (
        boundaries_df.join(previous_boundaries_df, ["file_name", "chunk"])
        .selectExpr(
            "is_last", f"{first_line_expr} AS first_line", "line_no AS last_line"
        )
        .filter("is_last")
    )


def _propagate_quote_state(transitions_df: DataFrame, window: str) -> DataFrame:
    """Recompute ``from_outside`` and ``from_inside`` cumulatively from the start of the window.

    Each transition either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    The current state is therefore the value of the last reset, flipped once for each later toggle.
    """
    reset_state_expr = "if(from_outside = from_inside, int(from_outside) + swaps, NULL)"
    return (
        transitions_df.selectExpr(
            "*", f"count_if(from_outside AND NOT from_inside) OVER ({window}) AS swaps"
        )
        .selectExpr("*", f"last({reset_state_expr}, true) OVER ({window}) AS settled")
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, swaps, settled)",
            "((coalesce(settled, 0) + swaps) & 1) = 1 AS from_outside",
            "((coalesce(settled, 1) + swaps) & 1) = 1 AS from_inside",
        )
    )
