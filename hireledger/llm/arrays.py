"""NumPy helpers for strings and lists in Arrow's layout of a flat values buffer plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ROW_BYTES = 64


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole strings or lists totalling about ``target_size`` elements, to limit memory use."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + _ROW_BYTES)[:-1]
    starts = np.flatnonzero(changes(offsets // target_size)).tolist()
    return (slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the given element offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as a byte string."""
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each flattened element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always marked."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values into zero-based codes and distinct values, in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is well distributed and collision-free."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
