"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from hireledger.llm import plans, plans_sql
from hireledger.llm.banding import BandJoin
from hireledger.llm.minhash import MinHash
from hireledger.llm.near_duplicates import (
    SequentialTest,
    cluster_near_duplicates,
    posterior_above,
)
from hireledger.scaling.joins import BROADCAST_LIMIT_CONF
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import row_multiset, run_sql


def test_corpus_clusters_match_reference_sql(spark, corpus):
    assert row_multiset(plans.near_duplicates(spark, str(corpus))) == row_multiset(
        run_sql(corpus, plans_sql.NEAR_DUPLICATE_CLUSTERS)
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{index}" for index in range(400)]
    overlapping_texts = [
        " ".join(words[start : start + 200]) for start in range(0, 200, 12)
    ]
    # Sharing 85 of 100 shingles meets the threshold; 84 of 100 does not.
    boundary_texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (102, 87, 102, 86))
    ]
    long_text = generate_text(2, 100_000)
    cases = [
        "ONE",
        "two WORDS",
        "É b c",
        "é b c",
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *overlapping_texts[::-1],
                *boundary_texts,
                *cases,
            ],
            start=-5,
        )
    )
    documents_df = table(
        spark, [*texts.items(), (-2, "one"), (-2, "lesser"), (None, "one")]
    )

    actual = cluster_near_duplicates(documents_df, 3, 0.85).collect()

    assert len(actual) == len(texts)
    assert {row.doc_id: row[1:3] for row in actual} == brute_force_clusters(
        texts, 3, 85
    )


def test_tiling_large_buckets_preserves_matches_near_threshold(spark, configure):
    configure(BROADCAST_LIMIT_CONF, 0)
    base_text = generate_text(1, 300)
    texts = {
        seed: replace_random_words(base_text, seed, 9 - seed % 8) for seed in range(150)
    }
    band_join = BandJoin(
        MinHash(3, 256),
        0.85,
        1e-6,
        SequentialTest.of(0.85, 1e-6, 256),
        block_weight=15_000,
    )

    actual = {
        row.doc_id: row[1:]
        for row in band_join.classes(table(spark, texts.items())).collect()
    }

    assert actual == brute_force_clusters(texts, 3, 85)
    assert 5 < len({label for _, label in actual.values()}) < 100


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = generate_text(1000, 300)
    texts = {
        seed: f"{passage} {generate_text(seed, 35 + seed % 30)}" for seed in range(400)
    }
    texts |= {
        1000 + seed: replace_random_words(texts[seed], seed, 2)
        for seed in (100, 200, 329)
    }
    tile_row_counts = []
    original_links = BandJoin._links

    def links_spy(band_join, tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(band_join, tiles_df, *args)

    monkeypatch.setattr(BandJoin, "_links", links_spy)
    band_join = BandJoin(MinHash(3, 256), 0.85, 1e-6, block_weight=8000)

    actual = {
        row.doc_id: row[1:]
        for row in band_join.classes(table(spark, texts.items())).collect()
    }

    assert actual == brute_force_clusters(texts, 3, 85)
    # Expect fewer than one tile row per document and band; pairing all blocks would need ten times that.
    assert tile_row_counts[-1] < len(texts) * (256 // band_join.band_rows)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0


def test_posterior_matches_beta_distribution_tail():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**25 * (1 - similarity) ** 7

    assert posterior_above(0.8, 32)[25] == pytest.approx(
        density[similarity > 0.8].sum() / density.sum(), abs=1e-4
    )


@pytest.mark.parametrize(
    ("similarity", "fewest", "most"), [(0.8, 0.99, 1.0), (0.55, 0.0, 0.001)]
)
def test_sequential_test_bounds_false_negative_rate_and_prunes_dissimilar_pairs(
    similarity, fewest, most
):
    signatures = (np.random.default_rng(1).random((20_000, 256)) > similarity).astype(
        np.uint16
    )
    signatures[0] = 0
    candidates = np.arange(1, len(signatures))

    retained, _ = SequentialTest.of(0.8, 0.01, 256)(
        signatures, candidates, np.zeros_like(candidates)
    )

    assert fewest <= len(retained) / len(candidates) <= most
