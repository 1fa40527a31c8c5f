"""Vectorized word tokenization and shingling. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hireledger.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    changes,
    flatten_bytes,
    factorize,
    concat_ranges,
    mix64,
)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: ``numbers`` holds each word's ``vocabulary`` index and ``counts`` the words per text."""

    numbers: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, offsets = flatten_bytes(texts)
        space_mask = is_space(data)
        after_delimiter = np.concatenate([[True], space_mask])
        after_delimiter[offsets] = True
        before_delimiter = np.concatenate([space_mask, [True]])
        before_delimiter[offsets] = True
        starts = np.flatnonzero(after_delimiter[:-1] & ~space_mask)
        ends = np.flatnonzero(before_delimiter[1:] & ~space_mask) + 1
        words = binary_array(data[~space_mask], lengths_to_offsets(ends - starts))
        return cls(*factorize(words), np.diff(np.searchsorted(starts, offsets)))

    def shingle_numbers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a collision-free id for each shingle of ``size`` words, and the shingle count per text.

        A shorter text yields a single shingle of all its words, and a text without words yields none.
        """
        ids, starts, counts = self._padded(self.numbers + 1, size)
        width = 1
        while width < size:
            step = min(width, size - width)
            ids, _ = factorize(ids[:-step] << 32 | ids[step:])
            width += step
        return ids[starts], counts

    def shingle_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_numbers``, but return 64-bit hashes that are comparable across tasks."""
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        padded_hashes, starts, counts = self._padded(word_hashes[self.numbers], size)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(size):
            hashes = mix64(hashes + padded_hashes[starts + offset])
        return hashes, counts

    def _padded(
        self, values: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-word values with short texts zero-padded, shingle start offsets, and shingle counts per text."""
        offsets = lengths_to_offsets(np.maximum(self.counts, size))
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], self.counts)] = values
        counts = np.where(self.counts > 0, np.diff(offsets) - size + 1, 0)
        return padded, concat_ranges(offsets[:-1], counts), counts


def build_shingle_sets(texts: pa.Array, size: int, exact: bool) -> list[np.ndarray]:
    """Return each text's distinct ``size``-word shingles, after ASCII lowercasing, as sorted ids or hashes.

    Exact ids are only comparable between texts from the same call.
    """
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    shingles, counts = (
        tokenized.shingle_numbers(size) if exact else tokenized.shingle_hashes(size)
    )
    sorted_shingles = (
        np.sort(part) for part in np.split(shingles, np.cumsum(counts)[:-1])
    )
    return [part[changes(part)] for part in sorted_shingles]
