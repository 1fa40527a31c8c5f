"""Test external induced sorting against an in-memory suffix sort."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.llm.disk_queue import SpillManager, PriorityQueue, SpillBuffer
from hireledger.llm.induced_sorting import sort_suffixes
from tests.llm.support import replace_random_words, generate_text

RUN_STRATEGY = st.tuples(
    st.sampled_from([b"a", b"b", b"c", b"ab", b"aab", b"\xff"]), st.integers(1, 6)
)
BYTE_STRING_STRATEGY = st.lists(RUN_STRATEGY, max_size=12).map(
    lambda runs: b"".join(pattern * repeats for pattern, repeats in runs)
)


def assert_suffixes_sorted(
    spill_manager: SpillManager, pages: list[list[bytes]], max_lcp: int
) -> None:
    serialized_pages = [b"".join(string + b"\0" for string in page) for page in pages]
    text_buffer = SpillBuffer(
        spill_manager,
        (
            pa.record_batch({"symbol": np.frombuffer(page, np.uint8)})
            for page in serialized_pages
        ),
    )
    data = b"".join(serialized_pages)

    rows = [
        row
        for batch in sort_suffixes(text_buffer, max_lcp)
        for row in batch.to_pylist()
    ]

    suffixes = [data[row["position"] : data.index(0, row["position"])] for row in rows]
    assert sorted(row["position"] for row in rows) == [
        position for position, symbol in enumerate(data) if symbol
    ]
    assert suffixes == sorted(suffixes, reverse=True)
    expected_lcps = [
        min(len(commonprefix(pair)), max_lcp)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert [row["common"] for row in rows] == expected_lcps


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(BYTE_STRING_STRATEGY, min_size=1, max_size=3), max_size=3),
    st.sampled_from([3, 1000]),
    st.integers(1, 40),
)
def test_suffix_order_and_lcp_for_repetitive_strings(pages, page_rows, max_lcp):
    assert_suffixes_sorted(
        SpillManager("never used", 1 << 30, page_rows, fan_in=4), pages, max_lcp
    )


def test_sorts_shard_larger_than_memory_and_cleans_up_spill_files(tmp_path):
    pages = [
        [replace_random_words(generate_text(seed % 3, 150), seed, 2).encode()]
        for seed in range(30)
    ]

    with SpillManager(
        tmp_path.as_uri(), memory_bytes=2000, page_rows=128, fan_in=6
    ) as spill_manager:
        assert_suffixes_sorted(spill_manager, pages, 100)

    assert spill_manager.files_made > 50
    assert list(tmp_path.iterdir()) == []


def test_priority_queue_drains_all_rows_in_key_order(tmp_path):
    keys = np.random.default_rng(1).integers(0, 300, (40, 50))

    with SpillManager(
        tmp_path.as_uri(), memory_bytes=0, page_rows=8, fan_in=4
    ) as spill_manager:
        queue = PriorityQueue(
            spill_manager, (pa.record_batch({"key": batch_keys}) for batch_keys in keys)
        )
        low_keys, high_keys = (
            [key for batch in queue.drain(max_key) for key in batch["key"].to_pylist()]
            for max_key in (99, 299)
        )

    assert low_keys + high_keys == sorted(keys.ravel().tolist())
    assert (low_keys[-1], high_keys[0]) == (99, 100)
    assert not queue
