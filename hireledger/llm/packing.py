"""Pack tokenized documents into fixed-length training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the largest pieces that fit. Its smallest piece is then swapped
for the best-fitting pair of unpacked pieces, if that leaves less unused space (Friesen and Langston,
"Analysis of a Compound Bin Packing Algorithm", 1991).

Packing only uses piece lengths. Pieces are hash-partitioned into shards of a fixed target size, so
each shard follows the corpus's length distribution and wastes little space outside its last sequence.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, struct

from hireledger.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from hireledger.llm.documents import texts_by_id
from hireledger.llm.tasks import map_groups, map_texts
from hireledger.llm.tokens import BYTES_PER_CALL, ID_TYPE, get_word_encoder
from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.joins import lookup_join
from hireledger.scaling.measures import fixed_width_bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Each document is encoded as its token ids followed by ``eos_token_id``, so null or empty text
    yields only that token. Only documents longer than ``capacity`` are split, into full-length pieces
    and a remainder.

    Pieces of equal length are assigned in id order, so the result is independent of partitioning.
    Null and duplicate ids are handled as in ``deduplicate_by_id``; other columns are ignored.

    Returns:
        One row per piece, with ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``
        and ``offset``. ``start`` is the piece's token offset in its document, ``offset`` is its token
        offset in its sequence, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    pieces = checkpoint(
        map_texts(
            texts_by_id(documents),
            partial(_split_into_pieces, tokenizer_path, capacity, eos_token_id),
            "doc_id bigint, piece int, start bigint, length bigint, ids binary",
            BYTES_PER_CALL,
        )
    )
    num_shards = max(1, -(-pieces.rows // shard_pieces))
    lengths_df = pieces.frame.selectExpr(
        f"pmod(xxhash64(doc_id, piece), {num_shards}) AS shard",
        "doc_id",
        "piece",
        "length",
    )
    assignments_df = map_groups(
        lengths_df.repartition(num_shards, "shard"),
        "shard",
        partial(_pack_shard, capacity, num_shards),
        "doc_id bigint, piece int, sequence_id bigint, offset bigint",
    )
    return lookup_join(
        pieces.frame,
        assignments_df,
        ["doc_id", "piece"],
        size=fixed_width_bytes(pieces.rows, 4),
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths packed into each sequence. All lengths must be between 1 and ``capacity``."""
    remaining_counts = np.bincount(lengths, minlength=capacity + 1)
    while len(available_lengths := np.flatnonzero(remaining_counts)):
        selected, free_space = [], capacity
        candidate_idx = len(available_lengths) - 1
        while candidate_idx >= 0:
            length = int(available_lengths[candidate_idx])
            count = min(int(remaining_counts[length]), free_space // length)
            selected += [length] * count
            remaining_counts[length] -= count
            free_space -= length * count
            candidate_idx = (
                bisect_right(available_lengths, free_space, hi=candidate_idx) - 1
            )
        if (
            free_space
            and sum(
                pair := _find_best_fit_pair(remaining_counts, free_space + selected[-1])
            )
            > selected[-1]
        ):
            remaining_counts[selected.pop()] += 1
            np.subtract.at(remaining_counts, pair, 1)
            selected += pair
        # Reuse this combination while enough pieces remain, since the search would select it again.
        required_counts = Counter(selected)
        num_repeats = min(
            int(remaining_counts[length]) // count
            for length, count in required_counts.items()
        )
        np.subtract.at(remaining_counts, selected, num_repeats)
        yield from [selected] * (1 + num_repeats)


def _find_best_fit_pair(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum within ``free_space``. Ties go to the most balanced pair."""
    lengths = np.flatnonzero(remaining_counts[:free_space])
    smaller_idx = np.flatnonzero(2 * lengths <= free_space)[::-1]
    larger_idx = (
        np.searchsorted(lengths, free_space - lengths[smaller_idx], side="right") - 1
    )
    sums = np.where(
        (larger_idx > smaller_idx) | (remaining_counts[lengths[smaller_idx]] > 1),
        lengths[smaller_idx] + lengths[larger_idx],
        0,
    )
    if not sums.any():
        return []
    best_idx = sums.argmax()
    return [int(lengths[larger_idx[best_idx]]), int(lengths[smaller_idx[best_idx]])]


def _split_into_pieces(
    tokenizer_path: str, capacity: int, eos_token_id: int, documents: pa.RecordBatch
) -> pa.RecordBatch:
    data, byte_offsets = flatten_bytes(
        get_word_encoder(tokenizer_path).encode(documents["text"])
    )
    token_offsets = byte_offsets // ID_TYPE.itemsize
    token_ids = np.insert(data.view(ID_TYPE), token_offsets[1:], eos_token_id)
    token_counts = np.diff(token_offsets) + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )


def _pack_shard(
    capacity: int, num_shards: int, pieces: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    pieces = pieces.sort_by(
        [("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    sequences = list(best_two_fit(pieces["length"].to_numpy(), capacity))
    piece_counts = np.array([len(sequence) for sequence in sequences])
    lengths = np.concatenate(sequences)
    sequence_idx = parent_indices(piece_counts)
    cumulative_lengths = lengths_to_offsets(lengths)
    offsets = (
        cumulative_lengths[:-1]
        - cumulative_lengths[lengths_to_offsets(piece_counts)[sequence_idx]]
    )
    length_order = np.argsort(lengths, kind="stable")
    yield pa.record_batch(
        {
            "doc_id": pieces["doc_id"],
            "piece": pieces["piece"],
            "sequence_id": sequence_idx[length_order] * num_shards
            + pieces["shard"][0].as_py(),
            "offset": offsets[length_order],
        }
    )
