"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages on the same host with similar paths share a template, so the lines of the two pages are aligned
by longest common subsequence (LCS) and the shared lines are removed as boilerplate.

Diffing alone would keep adverts and menus that vary between pages, and would drop a paragraph quoted
by both articles. By default the markup is therefore used as well: lines outside the article are dropped
even if they differ, and paragraphs inside an ``<article>`` are kept even if they are shared.

Pages are parsed map-side and paired using only their outlines: the hash, size and keep/drop action of each
line. Identical pages are deduplicated per host. Outlines are range-partitioned evenly by URL, so even a
very large host is spread across many tasks.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import accumulate, compress
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    lower,
    regexp_extract,
    spark_partition_id,
    struct,
)
from xxhash import xxh3_64_digest, xxh3_128_hexdigest

from hireledger.llm.documents import text_or_empty
from hireledger.llm.html_lines import PROSE_TAGS, Line, Page, Zone
from hireledger.llm.neighbours import integer_sort_key, with_neighbours
from hireledger.llm.tasks import (
    map_partitions,
    map_texts,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
)
from hireledger.scaling.checkpoints import Checkpoint, checkpoint
from hireledger.scaling.joins import lookup_join

_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"
# Line actions, stored in the ``fates`` column: always drop, drop if shared with the paired page, always keep.
_GOES, _GOES_IF_SHARED, _STAYS = range(3)
_DUPLICATE_THRESHOLD = 0.9
_PARSED_COLUMNS = ("text", "digest", "title", "hashes", "sizes", "fates")
_OUTLINE_COLUMNS = ("key", "page_id", "title", "hashes", "sizes", "fates")
_PAIRING_SCHEMA = pa.schema(
    {
        "paired_page_id": pa.int64(),
        "n_shared_lines": pa.int64(),
        "stays": pa.binary(),
        "settled": pa.bool_(),
        "is_edge": pa.bool_(),
    }
)


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Extract the main text of each page by removing boilerplate.

    The text consists of the remaining blocks in document order, with character references decoded and
    whitespace collapsed. Each page is paired with the previous or next page in URL order, whichever
    shares the longer path prefix; ties go to the previous page. Duplicates and near-duplicates of the
    page are skipped, however many there are. Identical pages on a host all get the first one's result.

    Null ``html`` produces empty text. A page with no URL, or with no page to pair with on its host, is
    filtered by markup alone. Each input row produces one output row, including duplicate rows and rows
    with a null id. Extra columns are ignored.

    Args:
        use_markup: If false, ignore the markup and rely only on the diff.

    Returns:
        A DataFrame with ``page_id``, ``url``, ``text``, ``n_chars``, ``paired_page_id`` and ``n_shared_lines``.
    """
    host = lower(regexp_extract(text_or_empty("url"), _URL, 1))
    path = regexp_extract(text_or_empty("url"), _URL, 2)
    sort_key = concat_ws(" ", host, path, integer_sort_key(col("page_id"))).alias("key")
    parsed_df = map_texts(
        pages.select(
            col("page_id").cast("bigint"),
            col("url").cast("string"),
            sort_key,
            text_or_empty("html").alias("text"),
        ),
        partial(_parse, use_markup),
        "page_id bigint, url string, key string, text string, digest string,"
        " title binary, hashes binary, sizes binary, fates binary",
    )
    parsed_df = checkpoint(parsed_df).frame
    with eager_shuffle_cleanup(pages.sparkSession):
        pairings_df = _find_paired_pages(parsed_df)
    return map_texts(
        lookup_join(
            parsed_df.select("page_id", "url", "text", "digest"),
            pairings_df,
            "digest",
            "left",
        ),
        _remove_boilerplate,
        "page_id bigint, url string, text string, n_chars bigint, paired_page_id bigint, n_shared_lines bigint",
    )


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the elements of ``left`` in an LCS with ``right``, using linear memory (Hirschberg, 1975)."""
    mask = np.zeros(len(left), bool)
    min_len = min(len(left), len(right))
    prefix_len = int(np.append(left[:min_len] != right[:min_len], True).argmax())
    suffix_len = int(
        np.append(
            left[::-1][: min_len - prefix_len] != right[::-1][: min_len - prefix_len],
            True,
        ).argmax()
    )
    mask[:prefix_len] = mask[len(left) - suffix_len :] = True
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    common_values = set(left.tolist()) & set(right.tolist())
    if not common_values:
        return mask
    indices = np.flatnonzero([value in common_values for value in left.tolist()])
    left, right = (
        left[indices],
        right[[value in common_values for value in right.tolist()]],
    )
    if len(left) == 1 or np.array_equal(left, right):
        mask[prefix_len + indices] = True
        return mask
    mid = len(left) // 2
    split = int(
        (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    half_masks = lcs_mask(left[:mid], right[:split]), lcs_mask(
        left[mid:], right[split:]
    )
    mask[prefix_len + indices] = np.concatenate(half_masks)
    return mask


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _parse(use_markup: bool, pages: pa.RecordBatch) -> pa.RecordBatch:
    """Parse HTML into an outline, a ``digest`` of the host and outline, and the ``text`` of lines that may be kept."""
    parsed_rows = []
    for key, page in zip(
        pages["key"].to_pylist(), map(Page, pages["text"].to_pylist())
    ):
        actions = bytes(
            _classify_lines(page) if use_markup else [_GOES_IF_SHARED] * len(page.lines)
        )
        lines = [
            line.text for line, action in zip(page.lines, actions) if action != _GOES
        ]
        title_hash = xxh3_64_digest(page.title.encode()) if page.title.strip() else b""
        hashes = b"".join(xxh3_64_digest(line.text.encode()) for line in page.lines)
        sizes = np.array([len(line) + 1 for line in lines], np.uint32).tobytes()
        digest = xxh3_128_hexdigest(
            f"{key.split(' ')[0]} {title_hash.hex()} ".encode() + hashes + actions
        )
        parsed_rows.append(
            ("\n".join(lines), digest, title_hash, hashes, sizes, actions)
        )
    passthrough_columns = {name: pages[name] for name in ("page_id", "url", "key")}
    return pa.record_batch(
        passthrough_columns
        | dict(zip(_PARSED_COLUMNS, map(pa.array, zip(*parsed_rows))))
    )


def _classify_lines(page: Page) -> list[int]:
    content_zone = max(
        [Zone.UNMARKED, *(line.zone for line in page.lines if not line.only_links)]
    )

    def classify_line(line: Line) -> int:
        if line.zone == content_zone == Zone.ARTICLE:
            return _STAYS if line.tag in PROSE_TAGS else _GOES_IF_SHARED
        is_title = line.tag == "h1" and line.zone == Zone.MAIN
        is_menu = line.only_links and line.tag not in ("p", "h1")
        return (
            _GOES_IF_SHARED
            if is_title or line.zone == content_zone and not is_menu
            else _GOES
        )

    return list(map(classify_line, page.lines))


def _find_paired_pages(parsed_df: DataFrame) -> DataFrame:
    """Return ``paired_page_id``, ``n_shared_lines`` and the line keep mask ``stays`` for each ``digest`` with a host.

    Most pages are resolved by their immediate neighbours. A page next to a near-duplicate searches an
    expanding window of boundary pages until it finds a match or exhausts its host. Boundary pages
    (``is_edge``) are all pages except those in the interior of a run of near-duplicates.
    """
    outline = struct(*_OUTLINE_COLUMNS)
    first_pages_df = (
        parsed_df.filter(~col("key").startswith(" "))
        .groupBy("digest")
        .agg(F.min(outline).alias("first"))
    )
    deduped = checkpoint(
        first_pages_df.select("digest", "first.*").withColumn(
            "key", concat_ws(" ", "key", "digest")
        )
    )
    neighbours_df = with_neighbours(
        deduped.frame, deduped.frame.select("key"), array(outline), array(outline)
    )
    radius = 1
    passes = [_pair_pages(neighbours_df, radius)]
    if passes[0].aggregates["unsettled"]:
        indexed_df = lookup_join(
            deduped.frame, _assign_boundary_positions(passes[0].frame), "digest"
        )
        while passes[-1].aggregates["unsettled"]:
            radius *= 4
            unresolved_df = indexed_df.join(
                passes[-1].frame.filter("NOT settled").select("digest"),
                "digest",
                "left_semi",
            )
            passes.append(
                _pair_pages(
                    _with_adjacent_boundaries(
                        unresolved_df, indexed_df.filter("is_edge"), radius
                    ),
                    radius,
                )
            )
    deduped.folder.remove()
    resolved_df = reduce(DataFrame.union, (result.frame for result in passes)).filter(
        "settled"
    )
    return resolved_df.select("digest", "paired_page_id", "n_shared_lines", "stays")


def _assign_boundary_positions(pages: DataFrame) -> DataFrame:
    """Return ``digest``, ``is_edge`` and ``place``, the inclusive running count of boundary pages in URL order."""
    partitioned_df = pages.select("digest", "key", "is_edge").repartitionByRange(
        get_shuffle_partitions(pages.sparkSession), "key"
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("range", spark_partition_id())
    ).frame
    boundary_counts = dict(
        partitioned_df.groupBy("range").agg(count_if("is_edge")).collect()
    )
    offsets = list(
        accumulate(
            (
                boundary_counts.get(partition_id, 0)
                for partition_id in range(max(boundary_counts))
            ),
            initial=0,
        )
    )
    running_count = count_if("is_edge").over(Window.partitionBy("range").orderBy("key"))
    position = lit(offsets)[col("range")] + running_count
    return partitioned_df.repartitionById(len(offsets), "range").select(
        "digest", "is_edge", position.alias("place")
    )


def _with_adjacent_boundaries(
    pages: DataFrame, boundaries_df: DataFrame, radius: int
) -> DataFrame:
    """Add ``before`` and ``after``: the outlines of up to ``radius`` boundary pages on each side, nearest first."""
    positions_df = pages.selectExpr(
        "*", f"explode(sequence({1 - radius}, {radius})) AS step"
    ).selectExpr("digest", "step", "place + step - int(is_edge AND step <= 0) AS place")
    boundaries_df = boundaries_df.join(
        positions_df.select("place").distinct(), "place", "left_semi"
    )
    neighbours_df = (
        lookup_join(
            positions_df, boundaries_df.select("place", *_OUTLINE_COLUMNS), "place"
        )
        .select(
            "digest",
            "step",
            struct("step", struct(*_OUTLINE_COLUMNS).alias("outline")).alias("edge"),
        )
        .groupBy("digest")
        .agg(
            expr(
                "sort_array(collect_list(if(step <= 0, edge, NULL)), false).outline AS before"
            ),
            expr("sort_array(collect_list(if(step > 0, edge, NULL))).outline AS after"),
        )
    )
    return pages.join(neighbours_df, "digest", "left")


def _pair_pages(pages: DataFrame, radius: int) -> Checkpoint:
    """Run one pairing pass over up to ``radius`` candidates ``before`` and ``after`` each page.

    Returns:
        A checkpoint with ``digest``, ``key`` and the ``_PAIRING_SCHEMA`` columns.
    """

    def pair_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairings = pa.RecordBatch.from_pylist(
            [_pair_page(page, radius) for page in batch.to_pylist()], _PAIRING_SCHEMA
        )
        passthrough_columns = {name: batch[name] for name in ("digest", "key")}
        return pa.record_batch(
            passthrough_columns | dict(zip(_PAIRING_SCHEMA.names, pairings.columns))
        )

    schema = (
        "digest string, key string, paired_page_id bigint, n_shared_lines bigint,"
        " stays binary, settled boolean, is_edge boolean"
    )
    return checkpoint(
        map_partitions(pages, partial(map, pair_batch), schema),
        unsettled="count_if(NOT settled)",
    )


def _pair_page(page: dict, radius: int) -> dict:
    """Pair a page with its best candidate.

    ``settled`` is false if all ``radius`` candidates on either side are near-duplicates of the page.
    """
    host, path = page["key"].split(" ")[:2]
    matches = []
    is_resolved = True
    is_boundary = False
    for side in ("before", "after"):
        candidates = [
            neighbour
            for neighbour in page[side] or ()
            if neighbour["key"].startswith(f"{host} ")
        ]
        comparisons = (
            (neighbour, _shared_lines(page, neighbour)) for neighbour in candidates
        )
        if side_match := next(
            (
                (neighbour, shared)
                for neighbour, shared in comparisons
                if shared is not None
            ),
            None,
        ):
            matches.append(side_match)
        is_resolved &= bool(side_match) or len(candidates) < radius
        is_boundary |= (
            bool(side_match)
            or not candidates
            or _shared_lines(candidates[0], page) is not None
        )
    pairing = {"settled": is_resolved, "is_edge": is_boundary}
    if matches:
        neighbour, shared = max(
            matches,
            key=lambda match: len(commonprefix([path, match[0]["key"].split(" ")[1]])),
        )
        _, actions = _decode_outline(page)
        keep_mask = (~shared | (actions == _STAYS))[actions != _GOES]
        pairing |= {
            "paired_page_id": neighbour["page_id"],
            "n_shared_lines": int(shared.sum()),
            "stays": keep_mask.tobytes(),
        }
    return pairing


def _shared_lines(page: dict, other: dict) -> np.ndarray | None:
    """Return a mask of the lines ``page`` shares with ``other``, or None if ``other`` is a near-duplicate of it."""
    (hashes, actions), (other_hashes, other_actions) = _decode_outline(
        page
    ), _decode_outline(other)
    if np.array_equal(hashes[actions != _GOES], other_hashes[other_actions != _GOES]):
        return None
    shared = lcs_mask(hashes, other_hashes)
    sizes = np.frombuffer(page["sizes"], np.uint32)
    meets_threshold = sizes[shared[actions != _GOES]].sum() >= _DUPLICATE_THRESHOLD * (
        int(sizes.sum()) - 1
    )
    return (
        None if page["title"] == other["title"] != b"" and meets_threshold else shared
    )


def _remove_boilerplate(pages: pa.RecordBatch) -> pa.RecordBatch:
    texts = [
        " ".join(
            text.split("\n")
            if keep_mask is None
            else compress(text.split("\n"), keep_mask)
        )
        for text, keep_mask in zip(
            pages["text"].to_pylist(), pages["stays"].to_pylist()
        )
    ]
    return pa.record_batch(
        {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(map(len, texts), pa.int64()),
            "paired_page_id": pages["paired_page_id"],
            "n_shared_lines": pages["n_shared_lines"].fill_null(0),
        }
    )


def _decode_outline(page: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(page["hashes"], np.uint64), np.frombuffer(
        page["fates"], np.uint8
    )
