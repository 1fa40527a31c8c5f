"""Split texts into overlapping segments so that identical byte windows fall in segments with the same anchor.

A window's *anchor* is its minimizer: the smallest hash of the n-grams it contains (Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison", 2004). It depends only on the
window's bytes, and adjacent windows usually share it. A *segment* is a run of windows with one anchor.

A run is also split where its anchor first recurs, as in "ababab". This guarantees that a segment with
a unique anchor contains no duplicated window, even within the segment itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from hireledger.llm.arrays import (
    binary_array,
    changes,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)

# Hash collisions add work but do not affect the result, so 48 bits are enough.
_ANCHOR_MASK = 2**48 - 1
_MAX_WINDOWS = 128
_WINDOWS_PER_CHUNK = 1 << 14


class Segments:
    """The segments of a document batch, as arrays of ``anchor``, ``doc_id``, ``start`` and window count (``windows``)."""

    def __init__(self, documents: pa.RecordBatch, window: int) -> None:
        self.window = window
        self._data, doc_offsets = flatten_bytes(documents["text"])
        change_offsets, anchors, recurrences = _find_anchor_changes(self._data, window)
        start_limits = np.maximum(doc_offsets[1:] - window + 1, doc_offsets[:-1])
        boundaries = _sorted_union(change_offsets, doc_offsets, start_limits)
        boundaries = _sorted_union(
            boundaries, recurrences[changes(np.searchsorted(boundaries, recurrences))]
        )
        row_idx = np.searchsorted(doc_offsets, boundaries[:-1], side="right") - 1
        segment_counts = np.where(
            boundaries[:-1] < start_limits[row_idx],
            -(-np.diff(boundaries) // _MAX_WINDOWS),
            0,
        )
        run_idx = parent_indices(segment_counts)
        self._offset = boundaries[run_idx] + _MAX_WINDOWS * concat_ranges(
            0, segment_counts
        )
        self.row = row_idx[run_idx]
        self.doc_id = documents["doc_id"].to_numpy()[self.row]
        self.start = (self._offset - doc_offsets[self.row]).astype(np.int32)
        self.windows = np.minimum(boundaries[run_idx + 1] - self._offset, _MAX_WINDOWS)
        self.anchor = anchors[
            np.searchsorted(change_offsets, self._offset, side="right") - 1
        ]

    def with_content(
        self, indices: np.ndarray, hot_anchors: np.ndarray
    ) -> pa.RecordBatch:
        """Return ``anchor``, ``doc_id``, ``start``, ``end`` and ``content`` for the segments at ``indices``.

        Segments whose anchor is in ``hot_anchors`` are split into individual windows, each with a hash
        of its full content as its anchor.
        """
        is_split = np.isin(self.anchor[indices], hot_anchors)
        part_counts = np.where(is_split, self.windows[indices], 1)
        segment_idx, window_offsets, is_split = (
            np.repeat(indices, part_counts),
            concat_ranges(0, part_counts),
            np.repeat(is_split, part_counts),
        )
        sizes = np.where(is_split, 0, self.windows[segment_idx] - 1) + self.window
        content = _extract_substrings(
            self._data, self._offset[segment_idx] + window_offsets, sizes
        )
        anchors = self.anchor[segment_idx]
        anchors[is_split] = [
            xxh3_64_intdigest(text) & _ANCHOR_MASK
            for text in content.filter(is_split).to_pylist()
        ]
        starts = self.start[segment_idx] + window_offsets
        return pa.record_batch(
            {
                "anchor": anchors,
                "doc_id": self.doc_id[segment_idx],
                "start": starts.astype(np.int32),
                "end": (starts + sizes).astype(np.int32),
                "content": content,
            }
        )


def _extract_substrings(
    data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    view = memoryview(data)
    joined = b"".join(
        [
            view[offset : offset + size]
            for offset, size in zip(offsets.tolist(), sizes.tolist())
        ]
    )
    return binary_array(np.frombuffer(joined, np.uint8), np.append(0, np.cumsum(sizes)))


def _sorted_union(*sorted_arrays: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate(sorted_arrays), kind="stable")
    return merged[changes(merged)]


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets where the anchor changes, the new anchors, and the offsets of windows ending in their anchor."""
    ngram_size = 8 * max(window // 24, 1)
    chunk_results = [
        (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    ]
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = _hash_ngrams(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1],
            ngram_size,
        )
        minima = _sliding_minima(hashes, window - ngram_size + 1)
        change_idx = np.flatnonzero(changes(minima))
        chunk_results.append(
            (
                chunk_start + change_idx,
                minima[change_idx],
                chunk_start + np.flatnonzero(minima == hashes[window - ngram_size :]),
            )
        )
    change_offsets, anchors, recurrences = map(np.concatenate, zip(*chunk_results))
    is_new_anchor = changes(anchors)
    return (
        change_offsets[is_new_anchor],
        (anchors[is_new_anchor] & _ANCHOR_MASK).astype(np.int64),
        recurrences,
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes. The size must be a multiple of 8."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
