"""Exact substring deduplication across a corpus, using one suffix array per shard.

A suffix array of the full corpus is too large for one machine, and sharding by document would miss
duplicates across shards. Texts are therefore split into content-defined segments (see ``segments``):

1. Shuffle only the anchors to find those that occur more than once. Only their segments can contain
   duplicates.
2. Partition these candidate segments by anchor, which co-locates identical windows. Identical segments
   are deduplicated map-side to their first occurrence, like a partial aggregation.
3. Sort each shard's suffixes in external memory (see ``induced_sorting``). Adjacent suffixes with a
   common prefix of a full window are occurrences of one substring; all but the earliest are duplicates.
4. Join the duplicate spans back to their documents and remove them.

Segments with a hot anchor, one that would overflow a shard by itself, are split into individual
windows. Hashes are only used for routing: duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    explode_outer,
    expr,
    octet_length,
    struct,
    xxhash64,
)

from hireledger.llm.arrays import (
    lengths_to_offsets,
    changes,
    flatten_bytes,
    factorize,
    mix64,
    iter_slices,
)
from hireledger.llm.disk_queue import SpillManager, PriorityQueue, SpillBuffer
from hireledger.llm.documents import deduplicate_by_id, texts_by_id
from hireledger.llm.induced_sorting import sort_suffixes
from hireledger.llm.segments import Segments
from hireledger.llm.tasks import (
    arrow_function,
    map_partitions,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    align_batches_to_groups,
)
from hireledger.locations import Location
from hireledger.scaling.checkpoints import Checkpoint, checkpoint, create_scratch_folder
from hireledger.scaling.joins import lookup_join

_SPAN_COLUMNS = ["doc_id", "start", "end"]
_NO_ANCHORS = np.zeros(0, np.int64)
_COMBINED_BYTES = 12 << 20
_SHARD_MEMORY = 32 << 20
# Small shards rarely spill. Past _MAX_SHARDS they grow instead, unless the session sets more shuffle partitions.
_SHARD_SEGMENTS = 40_000
_MAX_SHARDS = 200_000
_MIN_HOT_KEY_SIZE = 2000
_PAGE_BYTES = 1 << 19
_SEGMENT_BATCH_SIZE = 4096
_HOT_KEY_PROBE_HITS = 25


def remove_repeats(
    documents: DataFrame,
    window: int = 100,
    memory_bytes: int = _SHARD_MEMORY,
    smallest_crowd: int = _MIN_HOT_KEY_SIZE,
) -> DataFrame:
    """Remove substrings that already occur earlier in the corpus.

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte substring that also starts
    earlier, either in a document with a smaller id or in the same document. Occurrences may overlap,
    are matched against the original input, and never cross document boundaries. Spans are maximal and
    may end in the middle of a character.

    Null text is treated as empty, and text shorter than the window is unchanged. Null and duplicate ids
    are handled as in ``deduplicate_by_id``; other columns are ignored.

    Args:
        memory_bytes: Memory budget for a shard's queues. Any excess spills to ``spark.checkpoint.dir``.
        smallest_crowd: Minimum hot key threshold. An anchor is split if its distinct segment count
            exceeds both this value and the average shard size.

    Returns:
        One row per document, with ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``)
        and the ``kept`` bytes.
    """
    texts = texts_by_id(documents)
    spans = _find_repeated_spans(texts, window, memory_bytes, smallest_crowd)
    spans_expr = "transform(edges, (edge, i) -> if(i % 2 = 0, named_struct('start', edge, 'end', edges[i + 1]), NULL))"
    return lookup_join(texts, spans.frame, "doc_id", "left", spans.size).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        expr(f"coalesce(array_compact({spans_expr}), array())").alias("spans"),
        arrow_function(_concat_retained_bytes, "binary")("text", "edges").alias("kept"),
    )


def drop_repeated_passages(documents: DataFrame, window: int = 100) -> DataFrame:
    """Remove duplicate passages from each document's ``text``, leaving other columns unchanged.

    Partially removed characters are dropped entirely. Documents left with only whitespace are dropped,
    but those that were already null or blank are kept.
    """
    spans = _find_repeated_spans(texts_by_id(documents), window)
    rows_df = deduplicate_by_id(documents).select("doc_id", struct("*").alias("row"))
    # The single-row explode blocks filter pushdown, which would otherwise evaluate the UDF twice.
    retained_text = explode_outer(array(_retained_text_column("row.text")))
    cleaned_df = lookup_join(
        rows_df, spans.frame, "doc_id", "left", spans.size
    ).withColumn("text", retained_text)
    filtered_df = cleaned_df.filter(col("edges").isNull() | col("text").rlike(r"\S"))
    return filtered_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    memory_bytes: int = _SHARD_MEMORY,
    smallest_crowd: int = _MIN_HOT_KEY_SIZE,
) -> Checkpoint:
    """Return ``doc_id`` and ``edges`` (alternating starts and ends of maximal spans) for documents with duplicates."""
    if window < 8:
        raise ValueError("the window must have at least 8 bytes")
    spark = texts.sparkSession
    with eager_shuffle_cleanup(spark):
        candidates = _find_candidate_segments(texts, window)
        candidate_texts_df = lookup_join(
            texts, candidates.frame, "doc_id", size=candidates.size
        )
        num_shards = max(
            get_shuffle_partitions(spark),
            min(candidates.aggregates["segments"] // _SHARD_SEGMENTS, _MAX_SHARDS),
        )
        hot_key_threshold = max(
            smallest_crowd, candidates.aggregates["segments"] // num_shards
        )
        segments_df = _extract_segments(
            candidate_texts_df,
            window,
            _find_hot_anchors(candidate_texts_df, window, hot_key_threshold),
        )
        spill_folder = create_scratch_folder(spark)
        duplicates_df = map_partitions(
            segments_df.repartition(num_shards, "anchor").sortWithinPartitions(
                "anchor", "doc_id", "start"
            ),
            partial(
                _find_duplicate_spans_in_shard,
                window,
                Location(spark, spill_folder.path).uri(),
                memory_bytes,
            ),
            "doc_id bigint, start int, end int",
        )
        doc_spans_df = duplicates_df.groupBy("doc_id").agg(
            expr("collect_list(shiftleft(bigint(start), 32) + end) AS all")
        )
        spans = checkpoint(
            doc_spans_df.select(
                "doc_id",
                arrow_function(_merge_spans, "array<int>")("all").alias("edges"),
            )
        )
    candidates.folder.remove()
    spill_folder.remove()
    return spans


def _find_candidate_segments(texts: DataFrame, window: int) -> Checkpoint:
    """Return, per ``doc_id``, the ``starts`` of segments whose anchor occurs more than once in the corpus."""
    anchors_df = map_partitions(
        _sort_deterministically(texts),
        partial(_compute_anchors, window),
        "anchor bigint, doc_id bigint, start int",
    )
    anchor_count_expr = (
        "count(*) OVER (PARTITION BY coalesce(anchor, xxhash64(doc_id, start)))"
    )
    return checkpoint(
        anchors_df.selectExpr(
            "doc_id", "start", f"anchor IS NULL OR {anchor_count_expr} > 1 AS repeats"
        )
        .filter("repeats AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts")),
        segments="coalesce(sum(size(starts)), 0)",
    )


def _compute_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor and position of each segment.

    Segments whose anchor repeats within the task are known candidates and get a null anchor. A single
    marker row with a null position lets other tasks' segments match that anchor, so a frequent anchor
    sends few rows to its reducer.
    """
    segment_batches = (
        Segments(batch[row_slice], window)
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )
    anchor_batches = (
        pa.record_batch(
            {
                "anchor": segments.anchor,
                "doc_id": segments.doc_id,
                "start": segments.start,
            }
        )
        for segments in segment_batches
    )
    for anchor_batch in _coalesce_batches(anchor_batches, _COMBINED_BYTES):
        anchor_codes, unique_anchors = factorize(anchor_batch["anchor"])
        is_repeated = np.bincount(anchor_codes) > 1
        yield anchor_batch.set_column(
            0,
            "anchor",
            pa.array(anchor_batch["anchor"].to_numpy(), mask=is_repeated[anchor_codes]),
        )
        repeated_anchors = unique_anchors.filter(is_repeated)
        null_columns = [
            pa.nulls(len(repeated_anchors), field.type) for field in anchor_batch.schema
        ][1:]
        yield pa.record_batch([repeated_anchors, *null_columns], anchor_batch.schema)


def _extract_segments(
    candidate_texts_df: DataFrame, window: int, hot_anchors: np.ndarray
) -> DataFrame:
    """Extract the candidate segments. Duplicates within a task get null ``content`` and a pseudorandom anchor."""

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for documents in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            segments = Segments(documents, window)
            starts = documents["starts"]
            candidate_keys = (
                pc.list_parent_indices(starts).to_numpy().astype(np.int64) << 32
                | starts.flatten().to_numpy()
            )
            candidate_idx = np.searchsorted(
                segments.row << 32 | segments.start, np.sort(candidate_keys)
            )
            for offset in range(0, len(candidate_idx), _SEGMENT_BATCH_SIZE):
                yield segments.with_content(
                    candidate_idx[offset : offset + _SEGMENT_BATCH_SIZE], hot_anchors
                )

    def extract_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(extract_candidates(batches), _COMBINED_BYTES):
            unique_segments, duplicates = _split_duplicate_segments(
                batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            )
            random_anchors = mix64(
                duplicates["doc_id"].to_numpy() << 32 | duplicates["start"].to_numpy()
            ).view(np.int64)
            yield unique_segments
            yield pa.record_batch(
                [
                    random_anchors,
                    *duplicates.select(_SPAN_COLUMNS),
                    pa.nulls(len(duplicates), pa.binary()),
                ],
                batch.schema,
            )

    schema = "anchor bigint, doc_id bigint, start int, end int, content binary"
    return map_partitions(
        _sort_deterministically(candidate_texts_df), extract_and_deduplicate, schema
    )


def _sort_deterministically(documents: DataFrame) -> DataFrame:
    """Sort each partition so retried tasks route rows identically, since map-side deduplication depends on row order."""
    return documents.sortWithinPartitions("doc_id")


def _find_hot_anchors(
    candidate_texts_df: DataFrame, window: int, threshold: int
) -> np.ndarray:
    """Estimate from a sample which anchors have at least ``threshold`` distinct segments.

    There is at most about one per shard. Hot anchors only affect partitioning, never the result.
    """
    fraction = min(1.0, _HOT_KEY_PROBE_HITS / threshold)
    sample_df = _extract_segments(
        candidate_texts_df.sample(fraction=fraction, seed=0), window, _NO_ANCHORS
    ).filter("content IS NOT NULL")
    counts_df = sample_df.groupBy("anchor").agg(
        count_distinct(xxhash64("content")).alias("size")
    )
    return np.array(
        [
            row.anchor
            for row in counts_df.filter(col("size") >= fraction * threshold).collect()
        ],
        np.int64,
    )


def _find_duplicate_spans_in_shard(
    window: int, folder: str, memory_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans. Segments must be sorted by anchor, then by position in the corpus."""
    with SpillManager(folder, memory_bytes) as spill_manager:
        text_buffer = SpillBuffer(spill_manager)
        metadata_buffer = SpillBuffer(spill_manager)
        for segments, _ in align_batches_to_groups(batches, "anchor"):
            unique_segments, duplicates = _split_duplicate_segments(segments)
            yield duplicates.select(_SPAN_COLUMNS)
            anchor_codes, _ = factorize(unique_segments["anchor"])
            candidates = unique_segments.filter(
                np.bincount(anchor_codes)[anchor_codes] > 1
            )
            for page in (
                candidates[row_slice]
                for row_slice in iter_slices(candidates["content"], _PAGE_BYTES)
            ):
                data, offsets = flatten_bytes(page["content"])
                positions = text_buffer.rows + lengths_to_offsets(np.diff(offsets) + 1)
                metadata_buffer.append(
                    page.select(_SPAN_COLUMNS).append_column(
                        "position", pa.array(positions[:-1])
                    )
                )
                # Byte 255 never occurs in UTF-8, so adding 1 frees 0 for use as the segment terminator.
                text_buffer.append(
                    pa.record_batch({"symbol": np.insert(data + 1, offsets[1:], 0)})
                )
        duplicate_queue = PriorityQueue(
            spill_manager,
            _find_duplicate_positions(sort_suffixes(text_buffer, window), window),
        )
        for page in metadata_buffer.drain():
            positions, starts = page["position"].to_numpy(), page["start"].to_numpy()
            for matches in duplicate_queue.drain(
                int(positions[-1]) + page["end"][-1].as_py() - int(starts[-1])
            ):
                keys = matches["key"].to_numpy()
                is_run_start = changes(keys - np.arange(len(keys)))
                segment_idx = (
                    np.searchsorted(positions, keys[is_run_start], side="right") - 1
                )
                edges = (
                    np.array(
                        [keys[is_run_start], keys[np.roll(is_run_start, -1)] + window]
                    )
                    + (starts - positions)[segment_idx]
                )
                yield pa.record_batch(
                    [page["doc_id"].take(segment_idx), *edges.astype(np.int32)],
                    _SPAN_COLUMNS,
                )


def _find_duplicate_positions(
    suffixes: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield all but the earliest position (``key``) in each run of sorted suffixes sharing a ``window``-byte prefix."""
    last_run_min = np.array([-1])
    for batch in suffixes:
        positions = np.append(last_run_min, batch["position"].to_numpy())
        is_run_start = np.append(True, batch["common"].to_numpy() < window)
        run_minima = np.minimum.reduceat(positions, np.flatnonzero(is_run_start))
        yield pa.record_batch(
            {"key": positions[positions != run_minima[np.cumsum(is_run_start) - 1]]}
        )
        last_run_min = run_minima[-1:]


def _split_duplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments by ``content`` into first occurrences and duplicates."""
    content_codes, _ = factorize(segments["content"].fill_null(b""))
    is_first = changes(np.maximum.accumulate(content_codes)) & segments[
        "content"
    ].is_valid().to_numpy(zero_copy_only=False)
    return segments.filter(is_first), segments.filter(~is_first)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each holds at least ``min_bytes`` bytes. The last may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _merge_spans(span_lists: pa.Array) -> pa.Array:
    """Merge each list's overlapping or adjacent spans, encoded as ``start << 32 | end``, into alternating starts and ends."""
    merged = []
    for spans in map(np.sort, span_lists.to_numpy(zero_copy_only=False)):
        starts = spans >> 32
        ends = np.maximum.accumulate(spans & 0xFFFFFFFF)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        merged.append(
            np.concatenate(
                [
                    starts[:1],
                    np.column_stack([ends[gaps], starts[gaps + 1]]).ravel(),
                    ends[-1:],
                ]
            )
        )
    return pa.array(merged, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))


def _slice_retained_parts(
    texts: pa.Array, edge_lists: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, edges in zip(texts.cast(pa.binary()).to_pylist(), edge_lists.to_pylist()):
        boundaries = [0, *(edges or ()), None]
        yield (
            None
            if text is None
            else [
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
        )


def _concat_retained_bytes(texts: pa.Array, edge_lists: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, _slice_retained_parts(texts, edge_lists)), pa.binary()
    )


def _retained_text_column(text_col: str) -> Column:
    def decode_retained_parts(texts: pa.Array, edge_lists: pa.Array) -> pa.Array:
        retained_parts = _slice_retained_parts(texts, edge_lists)
        return pa.array(
            [
                parts and "".join(p.decode(errors="ignore") for p in parts)
                for parts in retained_parts
            ],
            pa.string(),
        )

    return arrow_function(decode_retained_parts, "string")(text_col, "edges")
