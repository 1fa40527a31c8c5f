"""Near-duplicate document clustering using MinHash LSH banding.

Documents that match on an entire band share a *bucket* and are candidates. Buckets are never capped
or exploded into one row per pair:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket member is compared with the bucket's first document, which links most near-duplicates.
3. If a bucket still spans several connected components, all cross-component pairs are compared.

Comparisons run in *tiles* of one or two blocks of a bucket, so a skewed bucket is split into many
tasks of bounded size. Each tile is joined with signatures first, then with texts for the remaining
candidates only. It returns a spanning forest of the edges verified against the full shingle sets.

Documents that merely share a long passage can also form a hot bucket. For these buckets, each
document's unique shingles are counted first, which proves that most pairs fall below the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from hireledger.functions.sql import exprs
from hireledger.llm.arrays import (
    binary_array,
    binary_rows,
    lengths_to_offsets,
    changes,
    factorize,
    parent_indices,
    concat_ranges,
)
from hireledger.llm.documents import texts_by_id
from hireledger.llm.minhash import VALUE_TYPE, MinHash, signature_matrix
from hireledger.llm.tasks import (
    map_groups,
    map_partitions,
    map_texts,
    eager_shuffle_cleanup,
    align_batches_to_groups,
)
from hireledger.llm.words import build_shingle_sets
from hireledger.operators.linkage import find_connected_components
from hireledger.scaling.checkpoints import Checkpoint, checkpoint
from hireledger.scaling.joins import lookup_join
from hireledger.scaling.measures import fixed_width_bytes

# Takes a signature matrix and pairs of row indices; returns the pairs that are worth verifying.
PairFilter = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]

# Added to a document's shingle count to get its weight, so the number of documents per block is bounded too.
_BASE_WEIGHT = 1000
# Star tiles can use smaller blocks: an extra block replicates only the centre, not every member as in other tiles.
_STAR_BLOCKS_PER_BLOCK = 4
_HOT_BUCKET_TILES = 16
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class BandJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Attributes:
        miss_probability: The maximum probability that a pair exactly at the threshold shares no band.
        screen: Optional signature-based prefilter. If omitted, all candidates are verified.
        block_weight: The approximate number of shingles per block.
    """

    minhash: MinHash
    threshold: float
    miss_probability: float
    screen: PairFilter | None = None
    block_weight: int = 500_000

    @property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``miss_probability``, as larger bands give fewer false positives."""
        for rows in range(self.minhash.permutations, 0, -1):
            if (1 - self.threshold**rows) ** (
                self.minhash.permutations // rows
            ) <= self.miss_probability:
                return rows
        raise ValueError("too few permutations for this threshold and miss probability")

    def classes(self, documents_df: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest id)."""
        texts_df = texts_by_id(documents_df)
        with eager_shuffle_cleanup(documents_df.sparkSession):
            signatures = checkpoint(
                map_texts(
                    texts_df,
                    self._sign,
                    "doc_id bigint, n_shingles bigint, digest binary, signature binary",
                )
            )
            duplicate_edges = _link_identical_sets(signatures)
            members = self._bucket_members(signatures, duplicate_edges)
            star_edges = self._links(
                _build_star_tiles(members.frame), signatures, texts_df
            )
            components = find_connected_components(
                duplicate_edges.frame.union(star_edges.frame)
            )
            cross_edges = self._links(
                self._mixed_tiles(members.frame, components, texts_df),
                signatures,
                texts_df,
            )
            if cross_edges.rows:
                components = find_connected_components(
                    components.frame.select("high", "low").union(cross_edges.frame)
                )
        for intermediate in (duplicate_edges, members, star_edges, cross_edges):
            intermediate.folder.remove()
        return _with_component(
            signatures.frame.select("doc_id", "n_shingles"), components
        )

    def _sign(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(
            documents["text"], self.minhash.shingle_words, exact=False
        )
        return pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "signature": binary_rows(self.minhash.sign(shingle_sets)),
            }
        )

    def _bucket_members(
        self, signatures: Checkpoint, duplicate_edges: Checkpoint
    ) -> Checkpoint:
        """Return members of buckets with multiple distinct shingle sets, plus each bucket's ``first`` and ``blocks``."""
        band_bytes = self.band_rows * VALUE_TYPE.itemsize
        band_count = self.minhash.permutations // self.band_rows
        duplicates_df = duplicate_edges.frame.selectExpr("high AS doc_id")
        banded_df = (
            lookup_join(
                signatures.frame.filter("n_shingles > 0"),
                duplicates_df,
                "doc_id",
                "left_anti",
                duplicate_edges.size,
            )
            .selectExpr("*", f"explode(sequence(0, {band_count - 1})) AS band")
            .selectExpr(
                f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
                "band",
                "doc_id",
                f"n_shingles + {_BASE_WEIGHT} AS weight",
            )
        )
        shared_buckets = checkpoint(
            banded_df.groupBy("bucket")
            .agg(
                *exprs(
                    "min(doc_id) AS first",
                    "sum(weight) AS weight",
                    "count(*) AS members",
                )
            )
            .filter("members > 1")
            .selectExpr(
                "bucket",
                "first",
                f"ceil({_STAR_BLOCKS_PER_BLOCK} * weight / {self.block_weight}) AS blocks",
            )
        )
        members = checkpoint(
            lookup_join(
                banded_df, shared_buckets.frame, "bucket", size=shared_buckets.size
            )
        )
        shared_buckets.folder.remove()
        return members

    def _mixed_tiles(
        self, members_df: DataFrame, components: Checkpoint, texts_df: DataFrame
    ) -> DataFrame:
        """Build tiles covering all cross-group pairs, without pairing blocks within a bucket's largest group.

        A group (the ``party`` column) cannot contain any new edges. Initially, each component is one group.
        """
        members_df = _with_component(
            members_df.filter("doc_id <> first").drop("blocks"), components
        )
        groups_df = members_df.selectExpr("*", "component_id AS party")
        mixed_buckets = self._mixed_buckets(groups_df)
        if mixed_buckets.aggregates["crowds"]:
            groups_df = self._parties_by_own_shingles(
                members_df, mixed_buckets, texts_df
            )
            mixed_buckets = self._mixed_buckets(groups_df)
        block_expr = """
            CASE WHEN pure_blocks > 0 AND party <=> largest THEN mixed_blocks + pmod(xxhash64(doc_id), pure_blocks)
                 ELSE pmod(xxhash64(doc_id), mixed_blocks)
            END"""
        paired_blocks_expr = (
            "sequence(0, mixed_blocks + if(block < mixed_blocks, pure_blocks, 0) - 1)"
        )
        return (
            lookup_join(
                groups_df, mixed_buckets.frame, "bucket", size=mixed_buckets.size
            )
            .selectExpr("*", f"{block_expr} AS block")
            .selectExpr("*", f"explode({paired_blocks_expr}) AS other")
            .selectExpr(
                "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
                "int(sign(block - other)) AS side",
                "band",
                "doc_id",
                "component_id",
            )
        )

    def _mixed_buckets(self, groups_df: DataFrame) -> Checkpoint:
        """Return multi-group buckets with the ``largest`` group, its ``pure_blocks`` and the others' ``mixed_blocks``."""
        return checkpoint(
            groups_df.groupBy("bucket", "party")
            .agg(*exprs("sum(weight) AS weight"))
            .groupBy("bucket")
            .agg(*exprs("sum(weight) AS total", "max(struct(weight, party)) AS top"))
            .filter("total > top.weight")
            .selectExpr("*", f"if(total > {self.block_weight}, top.weight, 0) AS apart")
            .selectExpr(
                "bucket",
                "top.party AS largest",
                f"ceil((total - apart) / {self.block_weight}) AS mixed_blocks",
                f"ceil(apart / {self.block_weight}) AS pure_blocks",
            )
            .selectExpr(
                "*",
                f"mixed_blocks * (mixed_blocks + pure_blocks) >= {_HOT_BUCKET_TILES} AS is_crowd",
            ),
            crowds="count_if(is_crowd)",
        )

    def _parties_by_own_shingles(
        self, members_df: DataFrame, mixed_buckets: Checkpoint, texts_df: DataFrame
    ) -> DataFrame:
        """Assign each member's ``party``, using unique shingle counts to prune comparisons in hot buckets.

        At threshold t, a document whose unique fraction exceeds 1 - t cannot match and is dropped from the bucket.
        Documents above (1 - t) / (1 + t) cannot match each other and are grouped under a null ``party``.
        """
        hot_buckets_df = mixed_buckets.frame.filter("is_crowd").select(
            "bucket", "is_crowd"
        )
        members_df = lookup_join(
            members_df, hot_buckets_df, "bucket", "left", mixed_buckets.size
        )
        hot_texts_df = _join_documents(
            texts_df,
            checkpoint(members_df.filter("is_crowd").select("doc_id").distinct()),
        )
        unique_counts = checkpoint(
            map_texts(
                hot_texts_df,
                self._count_shingles,
                "shingle bigint, doc_id bigint, holders bigint",
            )
            .groupBy("shingle")
            .agg(*exprs("min(doc_id) AS doc_id", "sum(holders) AS holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(*exprs("count(*) AS own"))
        )
        # Subtract half a shingle so that rounding errors cannot prune a true match.
        unique_ratio = (
            f"if(is_crowd, (coalesce(own, 0) - 0.5D) / (weight - {_BASE_WEIGHT}), 0)"
        )
        threshold = self.threshold
        is_dissimilar = f"{unique_ratio} > {(1 - threshold) / (1 + threshold)}D AND component_id = doc_id"
        return (
            lookup_join(
                members_df, unique_counts.frame, "doc_id", "left", unique_counts.size
            )
            .filter(f"{unique_ratio} <= {1 - threshold}D")
            .selectExpr(
                "* EXCEPT (is_crowd)",
                f"if({is_dissimilar}, NULL, component_id) AS party",
            )
        )

    def _count_shingles(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(
            documents["text"], self.minhash.shingle_words, exact=False
        )
        codes, shingles = factorize(np.concatenate(shingle_sets).view(np.int64))
        doc_ids = np.empty(len(shingles), np.int64)
        doc_ids[codes] = np.repeat(
            documents["doc_id"].to_numpy(),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        return pa.record_batch(
            {"shingle": shingles, "doc_id": doc_ids, "holders": np.bincount(codes)}
        )

    def _links(
        self, tiles_df: DataFrame, signatures: Checkpoint, texts_df: DataFrame
    ) -> Checkpoint:
        """Return verified edges (``high``, ``low``), comparing each tile's side -1 with side 1 and side 0 with itself."""
        assignments = checkpoint(tiles_df)
        tile_signatures_df = _join_documents(
            signatures.frame.drop("digest"), assignments
        ).repartition("tile")
        candidates = checkpoint(
            map_partitions(
                tile_signatures_df.sortWithinPartitions("tile", "side", "doc_id"),
                lambda batches: (
                    self._candidates(*tiles)
                    for tiles in align_batches_to_groups(batches, "tile")
                ),
                "tile bigint, doc_id bigint, component_id bigint, partners binary",
            )
        )
        tile_texts_df = _join_documents(texts_df, candidates).repartition("tile")
        edges = checkpoint(
            map_groups(tile_texts_df, "tile", self._verify, "high bigint, low bigint")
        )
        assignments.folder.remove()
        candidates.folder.remove()
        return edges

    def _candidates(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Filter a batch of tiles to documents in candidate pairs, listing each one's later candidates in ``partners``."""
        signatures = signature_matrix(batch["signature"])
        doc_ids, component_ids, sizes, band_ids, sides = (
            batch[name].to_numpy()
            for name in ("doc_id", "component_id", "n_shingles", "band", "side")
        )
        bands = signatures[
            :, : signatures.shape[1] // self.band_rows * self.band_rows
        ].reshape(-1, self.band_rows)
        buckets = factorize(binary_rows(bands))[0].reshape(len(batch), -1).T.copy()
        candidate_pairs = []
        for left, right in _pairs_in_tiles(sides, tile_offsets):
            size_mask = np.minimum(
                sizes[left], sizes[right]
            ) + 1 > self.threshold * np.maximum(sizes[left], sizes[right])
            is_candidate = size_mask & (component_ids[left] != component_ids[right])
            left = left[is_candidate]
            right = right[is_candidate]
            # Deduplicate pairs that share several buckets by keeping them only in the first.
            for earlier_band in range(band_ids[left].max(initial=0)):
                is_new = (
                    buckets[earlier_band, left] != buckets[earlier_band, right]
                ) | (band_ids[left] <= earlier_band)
                left, right = left[is_new], right[is_new]
            candidate_pairs.append(
                self.screen(signatures, left, right) if self.screen else (left, right)
            )
        left, right = np.concatenate(candidate_pairs, axis=1)
        partners = binary_array(
            doc_ids[right], lengths_to_offsets(np.bincount(left, minlength=len(batch)))
        )
        with_partners = batch.select(["tile", "doc_id", "component_id"]).append_column(
            "partners", partners
        )
        return with_partners.take(np.union1d(left, right))

    def _verify(self, tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Verify candidates by exact Jaccard similarity, skipping pairs that are already connected."""
        doc_ids = tile["doc_id"].to_pylist()
        shingle_sets = dict(
            zip(
                doc_ids,
                build_shingle_sets(
                    tile["text"], self.minhash.shingle_words, exact=True
                ),
            )
        )
        components = dict(zip(doc_ids, tile["component_id"].to_pylist()))
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        shingle_mask = np.zeros(
            max(shingles[-1] for shingles in shingle_sets.values()) + 1, bool
        )
        edges = []
        for doc_id, partners in zip(doc_ids, tile["partners"].to_pylist()):
            shingle_mask[shingle_sets[doc_id]] = True
            for other_id in np.frombuffer(partners, np.int64).tolist():
                if components[doc_id] == components[other_id]:
                    continue
                overlap = np.count_nonzero(shingle_mask[shingle_sets[other_id]])
                if denominator * overlap >= numerator * (
                    len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - overlap
                ):
                    low, high = sorted((components[doc_id], components[other_id]))
                    edges.append({"high": high, "low": low})
                    components = {
                        member: low if label == high else label
                        for member, label in components.items()
                    }
            shingle_mask[shingle_sets[doc_id]] = False
        if edges:
            yield pa.RecordBatch.from_pylist(edges)


def _link_identical_sets(signatures: Checkpoint) -> Checkpoint:
    """Link each duplicate (``high``) to the first document with the same non-empty shingle set (``low``)."""
    digests_df = signatures.frame.filter("n_shingles > 0").selectExpr(
        "digest", "doc_id AS high"
    )
    canonical_df = (
        digests_df.groupBy("digest")
        .agg(*exprs("min(high) AS low", "count(*) AS copies"))
        .filter("copies > 1")
    )
    edges_df = lookup_join(
        digests_df,
        canonical_df,
        "digest",
        size=fixed_width_bytes(signatures.rows // 2, 5),
    )
    return checkpoint(edges_df.filter("high <> low").select("high", "low"))


def _build_star_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles that pair every member exactly once with the first document of each of its buckets."""
    pairs_df = (
        members_df.filter("doc_id <> first")
        .groupBy("first", "doc_id")
        .agg(
            *exprs(
                "xxhash64(first, max(blocks), pmod(xxhash64(doc_id), max(blocks))) AS tile"
            )
        )
    )
    assignments_df = pairs_df.selectExpr(
        "tile", "stack(2, -1, first, 1, doc_id) AS (side, doc_id)"
    ).distinct()
    return assignments_df.selectExpr(
        "tile", "side", "0 AS band", "doc_id", "doc_id AS component_id"
    )


def _pairs_in_tiles(
    sides: np.ndarray, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs to compare. Each tile's rows must be sorted by side."""
    tile_indices = parent_indices(np.diff(tile_offsets))
    row_indices = np.arange(len(sides))
    right_starts = tile_offsets[:-1] + np.bincount(
        tile_indices[sides < 0], minlength=len(tile_offsets) - 1
    )
    starts = np.maximum(row_indices + 1, right_starts[tile_indices])
    counts = np.where(sides > 0, 0, tile_offsets[tile_indices + 1] - starts)
    for chunk in np.split(
        row_indices, np.flatnonzero(changes(np.cumsum(counts) // _PAIR_BATCH_SIZE))[1:]
    ):
        yield np.repeat(chunk, counts[chunk]), concat_ranges(
            starts[chunk], counts[chunk]
        )


def _join_documents(documents_df: DataFrame, assignments: Checkpoint) -> DataFrame:
    """Join documents to assignments on ``doc_id``. With few assignments, unmatched documents are not shuffled."""
    ids_df = assignments.frame.select("doc_id").distinct()
    matched_df = lookup_join(
        documents_df,
        ids_df,
        "doc_id",
        "left_semi",
        fixed_width_bytes(assignments.rows, 1),
    )
    return matched_df.join(assignments.frame, "doc_id")


def _with_component(df: DataFrame, components: Checkpoint) -> DataFrame:
    joined_df = lookup_join(
        df,
        components.frame.selectExpr("high AS doc_id", "low"),
        "doc_id",
        "left",
        components.size,
    )
    return joined_df.selectExpr(*df.columns, "coalesce(low, doc_id) AS component_id")
