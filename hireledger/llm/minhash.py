"""MinHash signatures: the fraction of matching positions estimates the Jaccard similarity of two texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hireledger.llm.arrays import changes, flatten_bytes, parent_indices, mix64

VALUE_TYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of ``permutations`` minimum hashes over a text's distinct ``shingle_words``-word shingles.

    Each permutation is a universal hash ``a * x + b`` modulo 2^32 with an odd ``a``. Only 16 bits of
    each minimum are kept, so different minima collide with probability 1 in 65,536.
    """

    shingle_words: int = 5
    permutations: int = 128
    seed: int = 1

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set of shingle hashes. Empty sets all get the same sentinel signature."""
        random_bits = mix64(np.arange(self.permutations) + (self.seed << 32))
        multipliers = random_bits.astype(np.uint32) | 1
        increments = (random_bits >> 32).astype(np.uint32)
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        set_indices = parent_indices(
            np.array([len(shingle_set) for shingle_set in shingle_sets])
        )
        minima = np.full(
            (len(shingle_sets), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            set_starts = np.flatnonzero(changes(set_indices[batch]))
            permuted = np.empty_like(shingles[batch])
            batch_minima = np.empty((self.permutations, len(set_starts)), np.uint32)
            for multiplier, increment, row in zip(
                multipliers, increments, batch_minima
            ):
                np.multiply(shingles[batch], multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(permuted, set_starts, out=row)
            batch_set_indices = set_indices[batch][set_starts]
            minima[batch_set_indices] = np.minimum(
                minima[batch_set_indices], batch_minima.T
            )
        return minima.astype(VALUE_TYPE)


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert equal-length binary signatures to a matrix with one row per signature."""
    return flatten_bytes(signatures)[0].view(VALUE_TYPE).reshape(len(signatures), -1)
