"""Synthetic test data and naive reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "key kept ids edges row start length piece found quality held tile leaves score component_id turns".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words",
    "\x00 nul\xa0and\u2003spaces",
    "é 😀 日本語 İẞ",
    "12 34 !!",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ou ing tion ble ly sh wh".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate random words from syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Build a three-partition DataFrame of an ID and string columns, plus extra columns to test name collisions."""
    schema = pa.schema(
        (name, pa.string() if index else pa.int64())
        for index, name in enumerate(columns.split())
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def stored(data_dir: Path, table_name: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_ASCII_LOWER))
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        }
        if words
        else set()
    )


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Cluster by all-pairs Jaccard similarity and return each document's shingle count and its cluster's minimum ID."""
    shingles = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


def brute_force_repeated_spans(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's repeated spans and the bytes left after removing them."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\x01" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results
