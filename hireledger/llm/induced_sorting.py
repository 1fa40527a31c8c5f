"""Build a shard's suffix array and longest common prefix (LCP) array by induced sorting in external memory.

A suffix is S-type if it is smaller than the next suffix in the text, and L-type otherwise. An S-type suffix
preceded by an L-type suffix is a leftmost S-type (LMS) suffix, called a *seed* here. Given the sorted seeds,
an ascending pass induces the order of the L-type suffixes and a descending pass that of the S-type suffixes:
each suffix popped from a priority queue pushes the suffix preceding it in the text. The same two passes are
first used to rank the LMS substrings between seeds. If those ranks are not unique, the seeds are ordered by
recursively sorting the reduced string of ranks (Nong, Zhang and Chan, 2009; Bingmann, Fischer and Osipov,
"Inducing Suffix and LCP Arrays in External Memory", 2013).

No step needs random access, so all data can spill to disk. Each queued suffix has these columns:

- ``key``: its bucket (first symbol, with induced suffixes before those given as input to the pass) and the
  rank of the next suffix in the text.
- ``position``: its start offset in the text.
- ``piece``, ``at``, ``stop``: the LMS substring starting at the previous seed, the suffix's offset within it,
  and the last offset induced by the current pass.
- ``run``, ``common``: the run length of its first symbol, and its LCP with the previous suffix in the bucket.

LCP values are computed by direct comparison for the seeds, and induced for all other suffixes in the
top-level passes (Fischer, "Inducing the LCP-Array", 2011).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hireledger.llm.arrays import binary_array, changes, parent_indices, concat_ranges
from hireledger.llm.disk_queue import MAX_KEY, SpillManager, PriorityQueue, SpillBuffer

MAX_TEXT_LENGTH = _LARGEST_SYMBOL = 2**30 - 1
_RANK_MASK = 2**32 - 1
_GIVEN_FLAG = 1 << 32
_TUPLE_BYTES = 32


def sort_suffixes(text: SpillBuffer, max_lcp: int) -> Iterator[pa.RecordBatch]:
    """Return all suffixes in descending order, as ``position`` and ``common`` (the LCP with the previous row).

    Args:
        text: Pages of complete strings in an 8-bit ``symbol`` column. Each string ends with a 0 sentinel;
            no suffix starts at a sentinel or extends past one.
        max_lcp: Upper bound on the reported LCP values.
    """
    if text.rows > MAX_TEXT_LENGTH:
        raise ValueError(
            f"a shard holds {text.rows} symbols, more than {MAX_TEXT_LENGTH}; use more shuffle partitions"
        )
    spill_manager = text.disk
    seeds = _rank_seeds(
        spill_manager, (page["symbol"].to_numpy() for page in text.read()), np.uint8
    )
    queue = PriorityQueue(spill_manager)
    queue.push_sorted(
        _with_lcp(_sort_seeds_with_prefixes(seeds, text, max_lcp), max_lcp)
    )
    return (
        suffixes.select(["position", "common"])
        for suffixes in _induce_all(queue, np.uint8, max_lcp)
    )


def _rank_seeds(
    spill_manager: SpillManager, text: Iterable[np.ndarray], symbol_type: type
) -> Iterator[pa.RecordBatch]:
    """Return the seeds of each text page, keyed by suffix sort order."""
    seeds = SpillBuffer(spill_manager, _extract_seeds(text))
    seed_queue = PriorityQueue(
        spill_manager,
        (
            _sort_by_first_symbol(page.drop_columns("run"), symbol_type)
            for page in seeds.read()
        ),
    )
    lms_substrings = _induce_all(seed_queue, symbol_type, only_seeds=True)
    ranks, has_ties = _ranks_in_text_order(lms_substrings, seeds)
    if has_ties:
        reduced_queue = PriorityQueue(
            spill_manager,
            (
                page.drop_columns("run")
                for page in _rank_seeds(spill_manager, ranks, np.uint32)
            ),
        )
        ranks, _ = _ranks_in_text_order(_induce_all(reduced_queue, np.uint32), seeds)
    return (
        _replace_columns(page, key=page["key"].to_numpy() | rank)
        for page, rank in zip(seeds.drain(), ranks)
    )


def _extract_seeds(text: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the seed rows of each page, keyed by first symbol only. End-of-string sentinels also count as seeds."""
    page_start = 0
    for page in text:
        padded = np.insert(page, 0, 0)
        positions = np.flatnonzero(changes(padded) | (padded != 0))
        symbols = padded[positions]
        run_starts = np.flatnonzero(changes(symbols))
        is_s_type = np.append(symbols[run_starts[:-1]] < symbols[run_starts[1:]], True)
        type_changes = np.flatnonzero(changes(is_s_type))
        lms_starts = run_starts[type_changes[::2]]
        l_starts = run_starts[type_changes[1::2]]
        yield pa.record_batch(
            {
                "key": symbols[lms_starts[1:]].astype(np.int64) << 33 | _GIVEN_FLAG,
                "position": (positions[lms_starts[1:]] + page_start - 1).astype(
                    np.int32
                ),
                "piece": binary_array(symbols, lms_starts),
                "at": np.diff(lms_starts).astype(np.int32),
                "stop": (l_starts - lms_starts[:-1]).astype(np.int32),
                "run": np.diff(run_starts, append=len(symbols))[
                    type_changes[2::2]
                ].astype(np.int32),
            }
        )
        page_start += len(page)


def _sort_by_first_symbol(seeds: pa.RecordBatch, symbol_type: type) -> pa.RecordBatch:
    return _take(
        seeds,
        np.argsort((seeds["key"].to_numpy() >> 33).astype(symbol_type), kind="stable"),
    )


def _ranks_in_text_order(
    descending_seeds: Iterable[pa.RecordBatch], seeds: SpillBuffer
) -> tuple[Iterator[np.ndarray], bool]:
    """Return each page's seed ranks in text order (0 for sentinels), and whether any ranks are tied.

    Expects one row per seed, sorted in descending order.
    """
    position_queue = PriorityQueue(seeds.disk)
    last_rank = np.array([-1])
    has_ties = False
    for batch in filter(len, descending_seeds):
        ranks = _LARGEST_SYMBOL - (batch["key"].to_numpy() & _RANK_MASK)
        has_ties = has_ties or not np.diff(ranks, prepend=last_rank).all()
        last_rank = ranks[-1:]
        position_queue.push(
            pa.record_batch(
                {
                    "key": batch["position"].cast(pa.int64()),
                    "rank": ranks.astype(np.uint32),
                }
            )
        )

    def iter_page_ranks() -> Iterator[np.ndarray]:
        rank_buffer = np.zeros(0, np.uint32)
        for page in seeds.read():
            non_sentinels = np.flatnonzero(page["key"].to_numpy() >> 33)
            while len(rank_buffer) < len(non_sentinels):
                rank_buffer = np.append(
                    rank_buffer, position_queue.pop()["rank"].to_numpy()
                )
            ranks = np.zeros(len(page), np.uint32)
            ranks[non_sentinels], rank_buffer = (
                rank_buffer[: len(non_sentinels)],
                rank_buffer[len(non_sentinels) :],
            )
            yield ranks

    return iter_page_ranks(), has_ties


def _induce_all(
    seeds: PriorityQueue, symbol_type: type, max_lcp: int = 0, only_seeds: bool = False
) -> Iterator[pa.RecordBatch]:
    """Run both induction passes and yield all suffixes, or only the seeds, in descending order."""
    l_suffixes = SpillBuffer(seeds.disk)
    for batch in _induce(seeds, symbol_type, 0, max_lcp):
        keep_mask = batch["key"].to_numpy() & _GIVEN_FLAG == 0
        if only_seeds:
            keep_mask &= batch["at"].to_numpy() == batch["stop"].to_numpy()
        if keep_mask.any():
            l_suffixes.append(_take(batch, np.flatnonzero(keep_mask)[::-1]))
    queue = PriorityQueue(seeds.disk)
    queue.push_sorted(_mirror_l_suffixes(l_suffixes.drain(backwards=True), max_lcp))
    for batch in _induce(queue, symbol_type, _LARGEST_SYMBOL, max_lcp):
        yield (
            batch.select(["key", "position"]).filter(batch["at"].to_numpy() == 0)
            if only_seeds
            else batch
        )


def _mirror_l_suffixes(
    descending_suffixes: Iterable[pa.RecordBatch], max_lcp: int
) -> Iterator[pa.RecordBatch]:
    """Convert L-type suffixes into input for the descending pass by inverting the symbols and ranks in their keys."""
    previous_lcp = 0
    for batch in descending_suffixes:
        offset = batch["at"].to_numpy()
        stop = batch["stop"].to_numpy()
        batch = _replace_columns(
            batch,
            key=batch["key"].to_numpy() ^ MAX_KEY,
            stop=np.where(offset == stop, 0, offset),
        )
        if max_lcp:
            lcp = batch["common"].to_numpy()
            batch = _replace_columns(batch, common=np.insert(lcp[:-1], 0, previous_lcp))
            previous_lcp = lcp[-1]
        yield batch


def _induce(
    queue: PriorityQueue, symbol_type: type, invert_mask: int, max_lcp: int
) -> Iterator[pa.RecordBatch]:
    """Run one induction pass: drain the queue in order, ranking each suffix and pushing its predecessor in the text."""
    lcp_state = _LcpState(max_lcp)
    last_key, last_rank = -1, 0
    while queue:
        # Byte strings have a few large buckets. Reduced strings have many small ones, which are batched together.
        first_key = queue.smallest_key
        single_bucket = symbol_type is np.uint8 or first_key == last_key
        batch = queue.pop(first_key | _RANK_MASK if single_bucket else MAX_KEY)
        keys = batch["key"].to_numpy()
        batch, is_new_rank = (
            (batch, changes(keys))
            if single_bucket
            else _with_inner_suffixes(batch, symbol_type, invert_mask)
        )
        ranks = np.cumsum(is_new_rank) + (last_rank - (first_key == last_key))
        last_key = int(keys[-1])
        last_rank = int(ranks[-1])
        batch = _replace_columns(
            batch, key=batch["key"].to_numpy() & ~_RANK_MASK | ranks
        )

        symbols, offsets = _unpack_symbols(batch, symbol_type)
        prev_symbols = symbols.take(offsets - 1)
        sources = np.flatnonzero(
            (batch["at"].to_numpy() > batch["stop"].to_numpy()) & (prev_symbols != 0)
        )
        if not single_bucket:
            sources = sources[
                _bucket_ends(prev_symbols[sources], invert_mask) >= last_key
            ]
        sources = sources[
            np.argsort(
                ~prev_symbols[sources] if invert_mask else prev_symbols[sources],
                kind="stable",
            )
        ]
        target_buckets = prev_symbols[sources].astype(np.int64)
        induced = _preceding_suffixes(
            batch, sources, 1, (target_buckets ^ invert_mask) << 33 | ranks[sources]
        )
        if max_lcp:
            batch = lcp_state.at_bucket_start(batch)
            run_lengths = np.where(
                target_buckets ^ invert_mask == first_key >> 33,
                batch["run"].to_numpy().take(sources) + 1,
                1,
            )
            induced = _replace_columns(
                induced,
                run=run_lengths,
                common=lcp_state.induced(
                    batch["common"].to_numpy(), sources, target_buckets
                ),
            )
        queue.push(induced)
        yield batch


def _with_inner_suffixes(
    batch: pa.RecordBatch, symbol_type: type, invert_mask: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Extend a popped batch with all suffixes it induces that sort before its last bucket.

    Induced suffixes are sorted by bucket and then by the next suffix in the text, using prefix doubling.

    Returns:
        The sorted suffixes and a mask of the rows that start a new rank.
    """
    keys = batch["key"].to_numpy()
    steps = batch["at"].to_numpy() - batch["stop"].to_numpy()
    symbols, offsets = _unpack_symbols(batch, symbol_type)
    sources = parent_indices(steps)
    prev_symbols = symbols[offsets[sources] - concat_ranges(1, steps)]
    induced_keys = _bucket_ends(prev_symbols, invert_mask)
    in_range = (induced_keys < keys[-1]) & (prev_symbols != 0)
    counts = np.bincount(sources[in_range], minlength=len(batch)) + 1
    sources = parent_indices(counts)
    depth = concat_ranges(0, counts).astype(np.int32)
    all_keys = keys[sources]
    all_keys[depth > 0] = induced_keys[in_range]

    order = np.argsort(all_keys, kind="stable")
    ranks = np.empty(len(all_keys), np.int64)
    unresolved = np.arange(len(order))
    sort_keys = all_keys[order]
    prefix_len = 1
    while len(unresolved):
        is_new_rank = changes(sort_keys)
        ranks[order[unresolved]] = np.maximum.accumulate(
            np.where(is_new_rank, unresolved, 0)
        )
        unresolved = unresolved[
            ~(is_new_rank & np.append(is_new_rank[1:], True))
            & (depth[order[unresolved]] >= prefix_len)
        ]
        tied_indices = order[unresolved]
        sort_keys = ranks[tied_indices] << 32 | ranks[tied_indices - prefix_len]
        refined_order = np.argsort(sort_keys, kind="stable")
        order[unresolved], sort_keys, prefix_len = (
            tied_indices[refined_order],
            sort_keys[refined_order],
            2 * prefix_len,
        )
    return _preceding_suffixes(
        batch, sources[order], depth[order], all_keys[order]
    ), changes(ranks[order])


class _LcpState:
    """State for inducing LCP values during a pass that processes one byte bucket at a time."""

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self._least_since_push = np.zeros(256, np.int32)
        self._bucket, self._run = -1, 0

    def at_bucket_start(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Correct the LCP of a bucket's first suffix: at a symbol's L/S boundary, it is the shorter run length."""
        bucket = batch["key"][0].as_py() >> 32
        run_lengths = batch["run"].to_numpy()
        if bucket != self._bucket:
            lcp = batch["common"].to_numpy().copy()
            lcp[0] = (
                min(run_lengths[0], self._run, self.limit)
                if bucket >> 1 == self._bucket >> 1
                else 0
            )
            batch = _replace_columns(batch, common=lcp)
        self._bucket, self._run = bucket, run_lengths[-1]
        return batch

    def induced(
        self, lcp: np.ndarray, sources: np.ndarray, target_buckets: np.ndarray
    ) -> np.ndarray:
        """Return the induced LCP values: for consecutive suffixes in a bucket, the LCP of their sources plus one."""
        lcp = np.append(lcp, np.int32(self.limit))
        prefix_min = np.minimum.accumulate(lcp)
        suffix_min = np.minimum.accumulate(lcp[::-1])[::-1]
        range_min = np.roll(np.minimum.reduceat(lcp, sources + 1), 1)
        is_first = changes(target_buckets)
        is_last = np.roll(is_first, -1)
        range_min[is_first] = np.minimum(
            self._least_since_push[target_buckets[is_first]],
            prefix_min[sources[is_first]],
        )
        self._least_since_push = np.minimum(self._least_since_push, prefix_min[-1])
        self._least_since_push[target_buckets[is_last]] = suffix_min[
            sources[is_last] + 1
        ]
        return np.minimum(range_min + 1, self.limit)


def _sort_seeds_with_prefixes(
    seeds: Iterable[pa.RecordBatch], text: SpillBuffer, max_lcp: int
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds in sorted order, with their first ``max_lcp`` symbols in a ``prefix`` column.

    Prefixes are looked up after sorting if the text is in memory, and are otherwise carried through the queue.
    """

    def add_prefixes(
        batch: pa.RecordBatch, padded_text: np.ndarray, text_offset: int
    ) -> pa.RecordBatch:
        data = pa.py_buffer(
            sliding_window_view(padded_text, max_lcp)[
                batch["position"].to_numpy() - text_offset
            ].ravel()
        )
        return batch.append_column(
            "prefix",
            pa.Array.from_buffers(pa.binary(max_lcp), len(batch), [None, data]),
        )

    pages = (page["symbol"].to_numpy() for page in text.drain())
    batch_size = text.disk.page_rows
    if text.in_memory:
        full_text = np.concatenate([*pages, np.zeros(max_lcp, np.uint8)])
        for batch in PriorityQueue(text.disk, seeds).drain():
            yield from (
                add_prefixes(batch.slice(start, batch_size), full_text, 0)
                for start in range(0, len(batch), batch_size)
            )
        return
    queue = PriorityQueue(text.disk, wider=1 + max_lcp // _TUPLE_BYTES)
    page_start = 0
    for page, batch in zip(pages, seeds, strict=True):
        queue.push(add_prefixes(batch, np.pad(page, (0, max_lcp)), page_start))
        page_start += len(page)
    yield from queue.drain()


def _with_lcp(
    ascending_seeds: Iterable[pa.RecordBatch], max_lcp: int
) -> Iterator[pa.RecordBatch]:
    """Replace each sorted seed's ``prefix`` with its LCP (``common``), and assign unique keys to preserve tie order."""
    previous_prefix = np.zeros(max_lcp, np.uint8)
    rank = 0
    for batch in ascending_seeds:
        prefixes = (
            batch["prefix"]
            .buffers()[1]
            .slice(batch["prefix"].offset * max_lcp, len(batch) * max_lcp)
        )
        data = np.append(previous_prefix, np.frombuffer(prefixes, np.uint8))
        is_match_end = (
            (data[max_lcp:] != data[:-max_lcp]) | (data[max_lcp:] == 0)
        ).reshape(-1, max_lcp)
        lcp = is_match_end.argmax(axis=1).astype(np.int32)
        lcp[(lcp == 0) & ~is_match_end[:, 0]] = max_lcp
        keys = batch["key"].to_numpy() & ~_RANK_MASK | np.arange(
            rank, rank + len(batch)
        )
        yield _replace_columns(batch.drop_columns("prefix"), key=keys, common=lcp)
        previous_prefix = data[-max_lcp:].copy()
        rank = rank + len(batch)


def _bucket_ends(symbols: np.ndarray, invert_mask: int) -> np.ndarray:
    """Return the maximum possible key of an induced suffix starting with each symbol."""
    return (symbols.astype(np.int64) ^ invert_mask) << 33 | _RANK_MASK


def _unpack_symbols(
    batch: pa.RecordBatch, symbol_type: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat symbol array of the LMS substrings and each suffix's offset into it."""
    lms_substrings = batch["piece"]
    _, offsets, data = lms_substrings.buffers()
    symbols = np.frombuffer(data, symbol_type)
    starts = np.frombuffer(offsets, np.int32)[
        lms_substrings.offset : lms_substrings.offset + len(batch)
    ]
    return symbols, starts // symbols.itemsize + batch["at"].to_numpy()


def _preceding_suffixes(
    batch: pa.RecordBatch,
    sources: np.ndarray,
    steps: np.ndarray | int,
    keys: np.ndarray,
) -> pa.RecordBatch:
    """Return the suffixes that start ``steps`` symbols before the rows indexed by ``sources``."""
    position, offset, stop = (
        batch[name].to_numpy().take(sources) for name in ("position", "at", "stop")
    )
    lms_substrings = _take(batch["piece"], sources)
    return pa.record_batch(
        {
            "key": keys,
            "position": position - steps,
            "piece": lms_substrings,
            "at": offset - steps,
            "stop": stop,
        }
    )


def _take(
    data: pa.RecordBatch | pa.Array, indices: np.ndarray
) -> pa.RecordBatch | pa.Array:
    return pc.take(data, indices.astype(np.int32), boundscheck=False)


def _replace_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    for name, values in columns.items():
        index = batch.schema.get_field_index(name)
        batch = (
            batch.set_column(index, name, pa.array(values))
            if index >= 0
            else batch.append_column(name, values)
        )
    return batch
