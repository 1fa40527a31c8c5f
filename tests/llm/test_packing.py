"""Test best-two-fit packing for correct segments, contiguous offsets and packing efficiency."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hireledger.llm import plans
from hireledger.llm.packing import assemble_sequences, best_two_fit, pack_documents
from hireledger.llm.tokens import resolve_tokenizer_path
from hireledger.scaling.joins import BROADCAST_LIMIT_CONF
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored, table

TOKENIZER = resolve_tokenizer_path(plans.WORD_TOKENIZER)


def expected_segments(
    texts: dict[int, str | None], capacity: int
) -> dict[tuple, bytes]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    segments = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for segment_index, start in enumerate(range(0, len(ids), capacity)):
            segments[
                doc_id, segment_index, start, len(ids[start : start + capacity])
            ] = ids[start : start + capacity].tobytes()
    return segments


def sequence_lengths(segments: list) -> list[int]:
    token_counts = []
    sorted_segments = sorted(segments, key=lambda row: (row.sequence_id, row.offset))
    for _, group in groupby(sorted_segments, lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in group))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        token_counts.append(sum(lengths))
    return token_counts


def test_swaps_smallest_segment_for_better_fitting_pair():
    # Greedy packing alone would produce [5, 4], [3, 3, 3], [2].
    assert list(best_two_fit(np.array([5, 4, 3, 3, 3, 2]), 10)) == [
        [5, 3, 2],
        [4, 3, 3],
    ]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=80))
def test_packs_each_segment_once_within_capacity(lengths):
    sequences = list(best_two_fit(np.array(lengths), 30))

    assert Counter(length for sequence in sequences for length in sequence) == Counter(
        lengths
    )
    assert max(map(sum, sequences)) <= 30


def test_packs_corpus_losslessly_with_near_optimal_sequence_count(spark, corpus):
    expected = expected_segments(
        {row["doc_id"]: row["text"] for row in stored(corpus)}, 2048
    )

    segments = plans.packed_pieces(spark, str(corpus)).collect()

    token_counts = sequence_lengths(segments)
    assert sorted(row[:5] for row in segments) == sorted(
        (*key, zlib.crc32(ids)) for key, ids in expected.items()
    )
    assert max(token_counts) == 2048
    assert len(token_counts) <= 1.005 * sum(token_counts) / 2048 + 1


def test_packs_edge_case_rows_across_shards_without_broadcast(spark, configure):
    configure(BROADCAST_LIMIT_CONF, 0)
    special_texts = [
        "a " * 15,
        "a " * 16,
        "x<|endoftext|> <|startoftext|>",
        "ΟΔΟΣ Σ don't  'LL",
        generate_text(1, 3000),
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *special_texts, *["tie"] * 20]))
    documents_df = table(
        spark, [*texts.items(), (3, "one"), (3, "lesser"), (None, "no id")]
    )

    segments_df = pack_documents(documents_df, TOKENIZER, capacity=16, shard_pieces=100)

    rows = segments_df.collect()
    assert sorted((row[:4], row.ids) for row in rows) == sorted(
        expected_segments(texts, 16).items()
    )
    assert max(sequence_lengths(rows)) == 16
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(segments_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert pack_documents(table(spark, []), TOKENIZER).count() == 0
