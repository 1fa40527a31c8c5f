"""Detect delivered files that duplicate earlier files under a new name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.csv_fields import is_blank
from hireledger.functions.sql import exprs
from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.joins import lookup_join


def find_resent_files(records: DataFrame) -> DataFrame:
    """Return each file's ``arrived_at``, non-blank ``records`` count, ``seen_before`` count and ``copy_of``.

    Files are ordered by arrival time, then name. ``seen_before`` counts records whose exact text appears in
    an earlier file. ``copy_of`` names the first earlier file with the same multiset of record texts.

    Avoids pairwise file comparison by summing 120-bit record hashes into one digest per file and attributing
    each text to its first file. Large files and frequent texts are aggregated before the shuffle to avoid skew.
    """
    texts = records.selectExpr(
        "file_name",
        "delivered_at",
        f"if({is_blank('raw_text')}, NULL, raw_text) AS text",
    )
    hash_sum_exprs = (
        f"sum(CAST(conv(substring(hashed, {start}, 15), 16, 10) AS decimal(28, 0)))"
        for start in (1, 16)
    )
    file_digests = checkpoint(
        texts.selectExpr("file_name", "delivered_at", "sha2(text, 256) AS hashed")
        .groupBy("file_name")
        .agg(
            *exprs(
                "min(delivered_at) AS arrived_at",
                "count(hashed) AS records",
                f"concat_ws(':', {', '.join(hash_sum_exprs)}) AS digest",
            )
        )
    )
    text_counts = (
        texts.filter("text IS NOT NULL")
        .groupBy("text", "file_name")
        .agg(*exprs("count(*) AS copies"))
    )
    new_record_counts = (
        lookup_join(
            text_counts,
            file_digests.frame.select("file_name", "arrived_at"),
            "file_name",
            size=file_digests.size,
        )
        .groupBy("text")
        .agg(*exprs("min(struct(arrived_at, file_name, copies)) AS first"))
        .groupBy(*exprs("first.file_name AS file_name"))
        .agg(*exprs("sum(first.copies) AS novel"))
    )
    original_files = (
        file_digests.frame.filter("records > 0")
        .groupBy("digest")
        .agg(*exprs("min(struct(arrived_at, file_name)).file_name AS original"))
    )
    file_stats = file_digests.frame.join(new_record_counts, "file_name", "left")
    return lookup_join(
        file_stats, original_files, "digest", "left", file_digests.size
    ).selectExpr(
        "file_name",
        "arrived_at",
        "records",
        "records - coalesce(novel, 0) AS seen_before",
        "nullif(original, file_name) AS copy_of",
    )
