"""Test quality metrics against a reference implementation, and filtering on clean and low-quality text."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

from hireledger.llm import plans
from hireledger.llm.quality import (
    CompressionThresholds,
    evaluate_quality,
    drop_low_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored, table, split_words


def expected_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_and_clean_documents_are_retained(spark, corpus):
    results_by_id = {
        row.doc_id: row for row in plans.quality_verdicts(spark, str(corpus)).collect()
    }
    clean_rows = [
        results_by_id[label["doc_id"]]
        for label in stored(corpus, "labels")
        if label["quality"]
    ]

    assert {doc_id: row[1:7] for doc_id, row in results_by_id.items()} == {
        doc["doc_id"]: expected_quality_metrics(doc["text"]) for doc in stored(corpus)
    }
    assert all(row.kept != row.base_failed for row in clean_rows)
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    assert any(row.reason == "repetitive" for row in results_by_id.values())


def test_computes_metrics_for_edge_case_long_and_duplicate_rows(spark):
    eight_gram = "a b c d e f g h "
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n\nx\n \n \nx\r\nx",
        eight_gram * 2,
        eight_gram + "a",
        "a " * 9,
        "<#> é|",
        generate_text(1, 200_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]

    actual = evaluate_quality(table(spark, rows)).collect()

    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in rows
    )
    assert evaluate_quality(table(spark, [])).count() == 0


def test_base_rules_at_threshold_boundaries(spark):
    repeated_phrase = " ".join([*(f"r{n}" for n in range(15))] * 2)
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{repeated_phrase} {generate_text(2, 70)}",
        f"{repeated_phrase} {generate_text(2, 69)}",
    ]

    actual = (
        evaluate_quality(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )

    assert [row.base_failed for row in actual] == [True, False, False, True]


def test_compression_thresholds_reject_full_and_partial_repetition_or_noise(spark):
    # Synthetic low-quality text: a numbered list and Base64-encoded random bytes.
    numbered_list = " ".join(
        f"item {index} costs {index % 7} coins" for index in range(400)
    )
    noise = base64.encodebytes(random.Random(1).randbytes(6000)).decode()
    texts = [
        generate_text(1, 1500),
        numbered_list,
        noise,
        f"{generate_text(2, 1500)} {noise}",
    ]
    texts.append(f"{numbered_list[:6000]} {generate_text(3, 700)} {noise[:4000]}")
    documents_df = table(spark, enumerate(texts))

    actual = evaluate_quality(documents_df).orderBy("doc_id").collect()

    assert [row.reason for row in actual] == [
        None,
        "repetitive",
        "incompressible",
        "incompressible",
        "repetitive",
    ]
    for row in actual[3:]:
        min_ratio, max_ratio = CompressionThresholds().at(len(texts[row.doc_id]))
        assert min_ratio < row.compression_ratio < max_ratio
    assert (
        drop_low_quality(documents_df).collect()
        == documents_df.filter("doc_id = 0").collect()
    )
