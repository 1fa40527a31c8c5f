"""Near-duplicate detection: banded MinHash candidates, pruned by a sequential Bayesian test.

Most candidate pairs from a band join only share a passage. Their signatures are compared in batches,
and a pair is pruned as soon as the posterior probability that it reaches the threshold is too low
(Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
Texts are fetched only for the remaining pairs, and every match is verified on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import exp, lgamma, log, log1p

import numpy as np
from pyspark.sql import DataFrame

from hireledger.functions.sql import quote_identifier
from hireledger.llm.banding import BandJoin
from hireledger.llm.documents import deduplicate_by_id
from hireledger.llm.minhash import MinHash
from hireledger.scaling.joins import lookup_join


@dataclass(frozen=True)
class SequentialTest:
    """Prunes candidate pairs that have too few cumulative matches after each batch of signature positions."""

    batch: int
    fewest_matches: tuple[int, ...]

    @classmethod
    def of(
        cls,
        threshold: float,
        false_negative_rate: float,
        signature_length: int,
        batch: int = 32,
    ) -> SequentialTest:
        """Build a test that prunes a pair at the threshold with total probability at most ``false_negative_rate``.

        At each stage, that probability is at most the posterior bound divided by ``1 - threshold``.
        """
        sample_sizes = range(batch, signature_length + 1, batch)
        bound = false_negative_rate * (1 - threshold) / max(len(sample_sizes), 1)
        return cls(
            batch,
            tuple(
                sum(
                    posterior < bound
                    for posterior in posterior_above(threshold, n_compared)
                )
                for n_compared in sample_sizes
            ),
        )

    def __call__(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left), np.int64)
        for stage, min_matches in enumerate(self.fewest_matches):
            batch_hashes = signatures[:, stage * self.batch : (stage + 1) * self.batch]
            matches += (batch_hashes[left] == batch_hashes[right]).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right


def posterior_above(threshold: float, n_compared: int) -> list[float]:
    """Return P(similarity > threshold) under a uniform prior, for each match count from 0 to ``n_compared``.

    The posterior is a beta distribution, whose upper tail equals the lower tail of a binomial distribution.
    """
    if threshold >= 1:
        return [0.0] * (n_compared + 1)

    def binomial_pmf(successes: int, failures: int) -> float:
        log_coefficient = (
            lgamma(successes + failures + 1)
            - lgamma(successes + 1)
            - lgamma(failures + 1)
        )
        return exp(
            log_coefficient + successes * log(threshold) + failures * log1p(-threshold)
        )

    return list(
        accumulate(
            binomial_pmf(successes, n_compared + 1 - successes)
            for successes in range(n_compared + 1)
        )
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-5,
    permutations: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents match if their shingle sets (see ``build_shingle_sets``) have a Jaccard similarity of
    at least ``threshold``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. There are no false positives. A pair exactly at the threshold is missed
    with probability at most ``false_negative_rate``, and more similar pairs far less often.

    Null texts and texts without words never match. Null and duplicate ids are handled as in
    ``deduplicate_by_id``, and other columns are ignored.
    """
    pruning_test = SequentialTest.of(threshold, false_negative_rate / 2, permutations)
    band_join = BandJoin(
        MinHash(shingle_words, permutations),
        threshold,
        false_negative_rate / 2,
        pruning_test,
    )
    return band_join.classes(documents).selectExpr("*", "doc_id = component_id AS kept")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with its columns unchanged."""
    duplicate_ids = (
        cluster_near_duplicates(documents, shingle_words, threshold)
        .filter("NOT kept")
        .select("doc_id")
    )
    return lookup_join(
        deduplicate_by_id(documents), duplicate_ids, "doc_id", "left_anti"
    ).select(*map(quote_identifier, documents.columns))
