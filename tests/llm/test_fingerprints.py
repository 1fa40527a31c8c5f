"""Test Jaccard similarity estimation from fingerprints and clustering by LSH banding."""

from __future__ import annotations

from hashlib import sha256
from statistics import mean

import pytest

from hireledger.llm import plans
from hireledger.llm.fingerprints import estimate_jaccard, cluster_similar_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    replace_random_words,
    generate_text,
    build_shingles,
    stored,
    table,
)


def jaccard(left: str, right: str) -> float:
    left_shingles = build_shingles(left, 5)
    right_shingles = build_shingles(right, 5)
    return (
        len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
        if left_shingles or right_shingles
        else 1.0
    )


def assert_similarity_estimates(rows: list, texts: dict[int, str]) -> None:
    sorted_ids = sorted(texts, reverse=True)
    next_ids = dict(zip(sorted_ids, sorted_ids[1:] + sorted_ids[:1]))
    fingerprints, errors = {}, []
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        next_text = texts[next_ids[row.doc_id]]
        edited_text = text[: len(text) - len(text) // 3] + next_text[: len(text) // 3]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            sha256(edited_text.encode()).hexdigest(),
        )
        assert fingerprints.setdefault(text, row.fingerprint) == row.fingerprint
        assert (
            fingerprints.setdefault(edited_text, row.edited_fingerprint)
            == row.edited_fingerprint
        )
        errors += [
            row.near_edited - jaccard(text, edited_text),
            row.near_next - jaccard(text, next_text),
        ]
    assert abs(mean(errors)) < 0.01
    assert max(map(abs, errors)) < 0.2


def test_estimates_approximate_exact_jaccard_on_corpus(spark, corpus):
    rows = plans.fingerprints_under_edits(spark, str(corpus)).collect()

    assert_similarity_estimates(
        rows, {row["doc_id"]: row["text"] for row in stored(corpus)}
    )


@pytest.mark.parametrize("count", [0, 1, 18])
def test_handles_edge_case_rows_and_extreme_ids(spark, tmp_path, count):
    ids = [2**63 - 1, -(2**63), *range(-8, 8)][:count]
    texts = dict(
        zip(
            ids,
            [
                "only three words",
                generate_text(1, 150_000),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
        )
    )
    table(spark, [*texts.items(), *texts.items(), (None, "no id")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = plans.fingerprints_under_edits(spark, str(tmp_path)).collect()

    assert len(rows) == count
    if rows:
        assert_similarity_estimates(
            rows, {doc_id: text or "" for doc_id, text in texts.items()}
        )


def test_estimate_is_null_for_null_or_unequal_length_fingerprints(spark):
    pairs_df = table(
        spark,
        [(1, "00010002", "00010003"), (2, None, "0001"), (3, "0001", "00010002")],
        "id a b",
    )

    assert dict(pairs_df.select("id", estimate_jaccard("a", "b")).collect()) == {
        1: 0.5,
        2: None,
        3: None,
    }


def test_band_join_matches_brute_force_clusters(spark):
    variants = [
        replace_random_words(generate_text(seed, 400), num_edits, num_edits)
        for seed in range(6)
        for num_edits in (0, 3, 8, 12, 40)
    ]
    texts = dict(enumerate(EDGE_CASE_TEXTS + variants))

    actual = cluster_similar_documents(table(spark, texts.items())).collect()

    assert {row.doc_id: row[1:] for row in actual} == brute_force_clusters(texts, 5, 80)
