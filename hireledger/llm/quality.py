"""Text quality filters based on word counts and compression ratio thresholds.

Prose has a fairly stable compression ratio that decreases with length. A much lower ratio indicates
repetitive text, while text that barely compresses is encoded data or noise. Fixed-size chunks are
also checked, so that a low-quality section is not masked by the overall ratio.

Each text is evaluated independently, in a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from hireledger.llm.arrays import (
    flatten_bytes,
    factorize,
    parent_indices,
    concat_ranges,
)
from hireledger.llm.documents import text_or_empty
from hireledger.llm.tasks import arrow_function
from hireledger.llm.words import TokenizedTexts, is_space

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, compression_ratio double,
    repetitive_chunk_share double, incompressible_chunk_share double
"""


@dataclass(frozen=True)
class CompressionThresholds:
    """Accepted ratios of compressed to uncompressed size for prose. The defaults suit Latin scripts.

    Attributes:
        limits: (length in bytes, min ratio, max ratio) tuples, interpolated over log length.
        chunk_bytes: Chunk size. The last chunk overlaps the previous one so that all are full size.
        chunk_limits: Minimum and maximum ratio for a chunk.
        most_bad_chunks: Maximum fraction of a text's chunks allowed beyond each chunk limit.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.42, 1.20),
        (128, 0.42, 1.05),
        (256, 0.43, 0.90),
        (512, 0.44, 0.80),
        (1024, 0.44, 0.74),
        (2048, 0.43, 0.70),
        (4096, 0.41, 0.68),
        (8192, 0.39, 0.66),
        (32768, 0.36, 0.64),
        (131072, 0.31, 0.62),
        (1048576, 0.24, 0.62),
    )
    chunk_bytes: int = 1024
    chunk_limits: tuple[float, float] = (0.42, 0.73)
    most_bad_chunks: float = 0.3
    level: int = 3

    def at(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum overall ratios for texts of the given byte lengths."""
        sizes, min_ratios, max_ratios = zip(*self.limits)
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(sizes), min_ratios), np.interp(
            log_lengths, np.log(sizes), max_ratios
        )


def quality_metrics(
    text: Column | str, thresholds: CompressionThresholds = CompressionThresholds()
) -> Column:
    """Return a struct column with a text's quality metrics and filter result.

    - ``n_words``, ``word_chars``: number of words and of code points in those words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-word shingle that occurs more than once.
    - ``base_failed``: true if the text has fewer than 20 words or more than 30% are repeated.
    - ``reason``: ``too_short``, ``repeated_words``, ``repetitive`` or ``incompressible``; null if ``kept``.

    Null text is treated as empty: all its metrics are 0 and it is rejected as too short.
    """
    return arrow_function(partial(_evaluate_batch, thresholds), _METRICS_SCHEMA)(
        text_or_empty(text)
    )


def evaluate_quality(
    documents: DataFrame, thresholds: CompressionThresholds = CompressionThresholds()
) -> DataFrame:
    """Return ``doc_id`` and the ``quality_metrics`` fields for every row.

    Rows with null or duplicate ids are included. Other columns are ignored.
    """
    return documents.select(
        "doc_id", quality_metrics("text", thresholds).alias("quality")
    ).select("doc_id", "quality.*")


def drop_low_quality(
    documents: DataFrame, thresholds: CompressionThresholds = CompressionThresholds()
) -> DataFrame:
    """Return the rows whose text passes the quality filters, unchanged."""
    return documents.filter(quality_metrics("text", thresholds)["kept"])


def _evaluate_batch(thresholds: CompressionThresholds, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    raw_texts = [data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    words = TokenizedTexts.of(texts)
    repeated_word_counts = _count_repeated_words(words)
    compressor = zstandard.ZstdCompressor(
        level=thresholds.level, write_content_size=False
    )
    ratio, repetitive_share, incompressible_share = np.array(
        [_compression_metrics(text, compressor, thresholds) for text in raw_texts]
    ).T
    min_ratio, max_ratio = thresholds.at(np.diff(offsets))
    failure_masks = {
        "too_short": words.counts < MIN_WORDS,
        "repeated_words": 100 * repeated_word_counts
        > MAX_REPEATED_PERCENT * words.counts,
        "repetitive": (ratio < min_ratio)
        | (repetitive_share > thresholds.most_bad_chunks),
        "incompressible": (ratio > max_ratio)
        | (incompressible_share > thresholds.most_bad_chunks),
    }
    reason = np.select(list(failure_masks.values()), list(failure_masks), "")

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), offsets))

    is_continuation_byte = data & 0xC0 == 0x80
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(offsets)
        - count_per_text(is_space(data) | is_continuation_byte),
        "n_symbols": count_per_text(np.isin(np.arange(256), list(SYMBOLS))[data]),
        "n_dup_lines": pa.array(map(_count_duplicate_lines, raw_texts), pa.int64()),
        "n_repeat_words": repeated_word_counts,
        "base_failed": failure_masks["too_short"] | failure_masks["repeated_words"],
        "kept": reason == "",
        "reason": pa.array(reason, pa.string(), mask=reason == ""),
        "compression_ratio": ratio,
        "repetitive_chunk_share": repetitive_share,
        "incompressible_chunk_share": incompressible_share,
    }
    return pa.record_batch(metrics).to_struct_array()


def _compression_metrics(
    text: bytes, compressor: zstandard.ZstdCompressor, thresholds: CompressionThresholds
) -> tuple[float, ...]:
    """Return the overall compression ratio and the fractions of chunks below and above the chunk limits."""
    overall_ratio = len(compressor.compress(text)) / len(text) if text else 0.0
    chunk_size, (min_ratio, max_ratio) = thresholds.chunk_bytes, thresholds.chunk_limits
    if len(text) <= chunk_size:
        return overall_ratio, 0.0, 0.0
    starts = [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
    ratios = [
        len(compressor.compress(text[start : start + chunk_size])) / chunk_size
        for start in starts
    ]
    num_below = sum(ratio < min_ratio for ratio in ratios)
    num_above = sum(ratio > max_ratio for ratio in ratios)
    return overall_ratio, num_below / len(ratios), num_above / len(ratios)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    shingle_ids, shingle_counts = words.shingle_numbers(REPEAT_WINDOW)
    text_idx = parent_indices(shingle_counts)
    text_shingle_codes, _ = factorize(text_idx << 32 | shingle_ids)
    is_repeated = np.bincount(text_shingle_codes)[text_shingle_codes] > 1
    repeat_starts = concat_ranges(
        np.cumsum(words.counts) - words.counts, shingle_counts
    )[is_repeated]
    newly_covered = np.minimum(
        np.diff(repeat_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        text_idx[is_repeated], newly_covered, len(shingle_counts)
    ).astype(np.int64)
