"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is normalised to lower-case letters, with runs of other characters collapsed to one space.
The predicted language is the one whose 4-gram model gives the lowest cross-entropy per character. A
text is rejected as an unknown language if its cross-entropy exceeds that language's calibrated
threshold. The rejection score holds out the text's own fold to avoid training leakage, and takes the
median over segments of the text so that a quoted passage in another language does not cause rejection.

Spark counts the n-grams of all labelled texts and computes the smoothing statistics, without pruning.
Small models are collected and broadcast as sorted arrays of hashes. Larger models stay in a DataFrame
that is joined to each text's n-gram counts. Both strategies give the same results.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    expr,
    lit,
    median,
    monotonically_increasing_id,
    percentile,
    sha2,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unhex,
)

from hireledger.functions.sql import exprs
from hireledger.llm.arrays import (
    lengths_to_offsets,
    changes,
    factorize,
    parent_indices,
    concat_ranges,
    mix64,
    iter_slices,
)
from hireledger.llm.documents import text_or_empty
from hireledger.llm.tasks import arrow_function, map_partitions, map_texts
from hireledger.scaling.checkpoints import checkpoint, scratch_scope
from hireledger.scaling.joins import (
    BROADCAST_LIMIT_CONF,
    DEFAULT_BROADCAST_BYTES,
    lookup_join,
)

UNDETERMINED = "und"

# An n-gram packs four 16-bit symbols into one integer, with the last symbol in the lowest bits.
_ORDER = 4
_SYMBOL_BITS = 16
_SPACE = 0x20
_DISCOUNT = 0.75
_PARTS_PER_TEXT = 15
_CALIBRATION_FOLDS = 10
# Each model has one variant per held-out fold, plus a final variant trained on all texts.
_FULL_VARIANT = _CALIBRATION_FOLDS
_VARIANTS = range(_FULL_VARIANT + 1)
_ENTRY_BYTES = 8 + 4 * len(_VARIANTS)
# The join strategy sums costs as fixed-point integers so that row order cannot affect ties.
_UNITS_PER_BIT = 1 << 24
_MAX_COUNTS_PER_TASK = 1_000_000
_SCORES_SCHEMA = "lang_pred string, score double, cross_entropy double, unseen_entropy double, n_symbols bigint, kin bigint"
# At this length in symbols, a text's cross-entropy has twice the variance of a very long text's.
_NOISY_LENGTH = 400
_MIN_CALIBRATION_TEXTS = 20
# Scores are rounded so that Spark can compute exact quantiles from a small histogram.
_QUANTILE_DIGITS = 4


@dataclass(frozen=True)
class HashTable:
    """Lookup table from sorted key hashes to one value per model variant."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        hashes = mix64(keys)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, variant: int, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(
            self.hashes[indices] == hashes, self.values[indices, variant], default
        )


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model for a single language.

    Attributes:
        discounted: Discounted n-gram probabilities, one table per order.
        backoff: Backoff weights by context, one table per order.
        usual_bits, allowed_excess: The median cross-entropy, and the maximum excess over it for a long text.
    """

    language: str
    discounted: tuple[HashTable, ...]
    backoff: tuple[HashTable, ...]
    usual_bits: float = 0.0
    allowed_excess: float = math.inf


@dataclass(frozen=True)
class LanguageModels:
    """Models sorted by language. If too large to broadcast, their probabilities are stored in ``entries`` instead."""

    members: tuple[CharacterModel, ...]
    entries: DataFrame | None = None

    def __iter__(self) -> Iterator[CharacterModel]:
        return iter(self.members)

    def __len__(self) -> int:
        return len(self.members)


def train_language_models(
    documents: DataFrame,
    false_rejection_rate: float = 0.005,
    most_ngrams: int = 2_000_000,
) -> LanguageModels:
    """Train one model per ``lang`` on the full ``text`` of every row, including duplicates.

    Rows with no language or no letters are skipped, and other columns are ignored.

    Args:
        false_rejection_rate: Approximate upper bound on the fraction of a language's texts that are rejected.
            The threshold is extrapolated from the upper quartile of the scores, which is robust to
            mislabelled texts. Rejection is disabled for languages with fewer than 20 independent texts.
        most_ngrams: Affects only the query plan, not the result. Models with more n-grams, or larger than
            ``spark.hireledger.broadcastBytes``, stay checkpointed in the enclosing ``scratch_scope``.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    counts = map_partitions(
        labelled, _count_ngrams, "lang string, fold bigint, gram bigint, n bigint"
    )
    top_order_counts = checkpoint(
        counts.groupBy("lang", "gram").agg(
            *_per_variant("sum(if(fold = #, 0, n)) AS n#")
        )
    )
    entries = checkpoint(
        _build_model_entries(top_order_counts.frame), ngrams="count_if(NOT is_context)"
    )
    top_order_counts.folder.remove()

    max_broadcast_bytes = int(
        documents.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    if (
        entries.aggregates["ngrams"] <= most_ngrams
        and entries.rows * _ENTRY_BYTES <= max_broadcast_bytes
    ):
        models = LanguageModels(tuple(_collect_models(entries.frame.toArrow())))
        entries.folder.remove()
    else:
        languages = sorted(
            row.lang for row in entries.frame.select("lang").distinct().collect()
        )
        models = LanguageModels(
            tuple(CharacterModel(language, (), ()) for language in languages),
            entries.frame,
        )
    thresholds = (
        _calibrate_thresholds(labelled, models, false_rejection_rate) if models else {}
    )
    return replace(
        models,
        members=tuple(
            replace(model, **thresholds.get(model.language, {})) for model in models
        ),
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``rejected``, ``cross_entropy`` and ``n_symbols`` for each row.

    ``score`` is the posterior probability of ``lang_pred`` among the models. Ties are broken by
    language name. Null texts and texts without letters are labelled ``und``, scored 0 and rejected,
    as are all texts if there are no models. Duplicate rows and null ids are allowed.
    """
    return _score_documents(documents.select("doc_id", "text"), models).select(
        "doc_id",
        "_found.lang_pred",
        "_found.score",
        _is_rejected(models).alias("rejected"),
        "_found.cross_entropy",
        "_found.n_symbols",
    )


def filter_known_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return the rows whose text is not rejected, with their columns unchanged."""
    return (
        _score_documents(documents, models).where(~_is_rejected(models)).drop("_found")
    )


@scratch_scope()
def _calibrate_thresholds(
    labelled: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> dict[str, dict[str, float]]:
    """Compute ``usual_bits`` and ``allowed_excess`` per language from each near-duplicate group's highest entropy."""
    # Null out misclassified texts. A filter would make Spark score every text twice, in two Python workers.
    max_entropy_text = expr(
        "max(if(lang = lang_pred AND n_symbols > 0, struct(unseen_entropy, n_symbols), NULL)) AS text"
    )
    deduplicated = (
        _score_documents(labelled, models)
        .select("lang", "_found.*")
        .groupBy("lang", "kin")
        .agg(max_entropy_text)
    )
    scores = checkpoint(deduplicated.select("lang", "text.*")).frame.groupBy("lang")
    entropy = col("unseen_entropy")
    medians = dict(scores.agg(median(F.round(entropy, _QUANTILE_DIGITS))).collect())
    excess = F.round(
        _excess_entropy(
            entropy, col("n_symbols"), _lookup_by_language(col("lang"), medians)
        ),
        _QUANTILE_DIGITS,
    )
    quantile_levels = np.linspace(0.75, 1, 51).tolist()
    thresholds = {}
    for language, n_texts, quantiles in scores.agg(
        count(entropy), percentile(excess, quantile_levels)
    ).collect():
        if n_texts >= _MIN_CALIBRATION_TEXTS:
            # Use the quartile's upper confidence bound so that small samples get a looser threshold.
            quartile = (
                float(
                    np.interp(0.75 + 1 / math.sqrt(n_texts), quantile_levels, quantiles)
                )
                + 10**-_QUANTILE_DIGITS
            )
            allowed_excess = quartile * math.sqrt(1 / false_rejection_rate - 1)
            thresholds[language] = {
                "usual_bits": medians[language],
                "allowed_excess": allowed_excess,
            }
    return thresholds


def _is_rejected(models: LanguageModels) -> Column:
    scores = col("_found")
    median_entropy = _lookup_by_language(
        scores["lang_pred"], {model.language: model.usual_bits for model in models}
    )
    allowed_excess = _lookup_by_language(
        scores["lang_pred"], {model.language: model.allowed_excess for model in models}
    )
    return coalesce(
        _excess_entropy(scores["unseen_entropy"], scores["n_symbols"], median_entropy)
        > allowed_excess,
        lit(True),
    )


def _excess_entropy(
    entropy: Column, n_symbols: Column, median_entropy: Column
) -> Column:
    """Return the cross-entropy in excess of the median, scaled down for the higher variance of short texts."""
    return (entropy - median_entropy) / sqrt(
        1 + try_divide(lit(_NOISY_LENGTH), n_symbols)
    )


def _lookup_by_language(
    language: Column, values_by_language: dict[str, float]
) -> Column:
    lookup_map = create_map(
        *(lit(item) for pair in values_by_language.items() for item in pair)
    )
    return lookup_map.cast("map<string, double>")[language]


def _build_model_entries(top_order_counts: DataFrame) -> DataFrame:
    """Compute discounted n-gram probabilities and context backoff weights per language, order and variant.

    Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
    """
    counts_by_order = [top_order_counts]
    for order in range(_ORDER - 1, 0, -1):
        suffixes = counts_by_order[0].withColumn(
            "gram", col("gram").bitwiseAND(_ngram_mask(order))
        )
        counts_by_order.insert(
            0,
            suffixes.groupBy("lang", "gram").agg(
                *_per_variant("count_if(n# > 0) AS n#")
            ),
        )
    ngrams = reduce(
        DataFrame.union,
        (df.withColumn("order", lit(i + 1)) for i, df in enumerate(counts_by_order)),
    )
    ngrams = ngrams.withColumn("context", shiftrightunsigned("gram", _SYMBOL_BITS))
    context_total = "sum(n#) OVER (PARTITION BY lang, `order`, context)"
    discounted = ngrams.select(
        "lang",
        "order",
        col("gram").alias("key"),
        *_per_variant(
            f"float(if(n# > 0, (n# - {_DISCOUNT}D) / {context_total}, 0)) AS p#"
        ),
    )
    backoff = ngrams.groupBy("lang", "order", col("context").alias("key")).agg(
        *_per_variant(
            f"float(coalesce(try_divide({_DISCOUNT}D * count_if(n# > 0), sum(n#)), 1)) AS p#"
        )
    )
    return discounted.withColumn("is_context", lit(False)).union(
        backoff.withColumn("is_context", lit(True))
    )


def _per_variant(sql_template: str) -> list[Column]:
    """Build one expression per variant, substituting the variant index for ``#``."""
    return [expr(sql_template.replace("#", str(variant))) for variant in _VARIANTS]


def _collect_models(entries: pa.Table) -> Iterator[CharacterModel]:
    def build_tables(model_entries: pa.Table) -> Iterator[HashTable]:
        for order in range(1, _ORDER + 1):
            rows = model_entries.filter(pc.field("order") == order)
            values = np.column_stack(
                [rows[f"p{variant}"].to_numpy() for variant in _VARIANTS]
            )
            yield HashTable.of(rows["key"].to_numpy(), values)

    for language in sorted(pc.unique(entries["lang"]).to_pylist()):
        model_entries, is_context = entries.filter(
            pc.field("lang") == language
        ), pc.field("is_context")
        yield CharacterModel(
            language,
            tuple(build_tables(model_entries.filter(~is_context))),
            tuple(build_tables(model_entries.filter(is_context))),
        )


def _score_documents(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``_found``, a ``_SCORES_SCHEMA`` struct. ``unseen_entropy`` is the median out-of-fold segment entropy."""
    if models.entries is None:
        broadcast_models = documents.sparkSession.sparkContext.broadcast(models.members)
        return documents.withColumn(
            "_found",
            arrow_function(partial(_identify_batch, broadcast_models), _SCORES_SCHEMA)(
                text_or_empty("text")
            ),
        )

    with_digest = documents.withColumn(
        "_digest", unhex(sha2(text_or_empty("text"), 256))
    )
    distinct_texts = with_digest.select(
        "_digest", text_or_empty("text").alias("text")
    ).distinct()
    texts = checkpoint(
        distinct_texts.withColumn("text_id", monotonically_increasing_id())
    ).frame
    metadata = map_texts(
        texts,
        _compute_text_metadata,
        "_digest binary, text_id bigint, n_symbols bigint, kin bigint",
    )
    scores = checkpoint(
        metadata.join(
            _compute_bits_by_join(texts, models.entries), "text_id", "left"
        ).selectExpr(
            "_digest",
            f"coalesce(ranked[0].lang, '{UNDETERMINED}') AS lang_pred",
            "coalesce(1 / aggregate(ranked, 0D, (odds, one) -> odds + pow(2, ranked[0].bits - one.bits)), 0) AS score",
            "ranked[0].bits / nullif(n_symbols, 0) AS cross_entropy",
            "ranked[0].unseen AS unseen_entropy",
            *metadata.columns[2:],
        )
    )
    score_lookup = scores.frame.select(
        "_digest", struct(*scores.frame.columns[1:]).alias("_found")
    )
    return lookup_join(with_digest, score_lookup, "_digest", size=scores.size).drop(
        "_digest"
    )


def _compute_bits_by_join(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the languages ``ranked`` by ascending cost in bits for each ``text_id`` whose text has a letter."""
    counts = map_texts(
        texts,
        _counts_per_text,
        "text_id bigint, part bigint, fold bigint, gram bigint, n bigint",
    )
    joined = lookup_join(
        counts,
        _compute_ngram_costs_by_join(
            checkpoint(counts.select("gram").distinct()).frame, entries
        ),
        "gram",
    )
    held_out_cost = f"CASE fold {' '.join(f'WHEN {variant} THEN cost{variant}' for variant in _VARIANTS)} END"
    return (
        joined.groupBy("text_id", "lang", "part")
        .agg(
            *exprs(
                f"sum(n * cost{_FULL_VARIANT}) AS cost",
                f"sum(n * {held_out_cost}) / sum(n) AS unseen",
            )
        )
        .groupBy("text_id", "lang")
        .agg(
            *exprs(
                f"sum(cost) / {_UNITS_PER_BIT} AS bits",
                f"median(unseen) / {_UNITS_PER_BIT} AS unseen",
            )
        )
        .groupBy("text_id")
        .agg(sort_array(collect_list(struct("bits", "lang", "unseen"))).alias("ranked"))
    )


def _compute_ngram_costs_by_join(ngrams: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the cost (negative log probability) of each n-gram's last symbol, per language and variant."""
    key_exprs = []
    probability = f"pow(2, -{_SYMBOL_BITS})"
    for order in range(1, _ORDER + 1):
        suffix = "gram" if order == _ORDER else f"gram & {_ngram_mask(order)}L"
        key_exprs += [
            f"{order}, false, {suffix}",
            f"{order}, true, shiftrightunsigned({suffix}, {_SYMBOL_BITS})",
        ]
        discounted = (
            f"coalesce(max(if(`order` = {order} AND NOT is_context, p#, NULL)), 0D)"
        )
        backoff = f"coalesce(max(if(`order` = {order} AND is_context, p#, NULL)), 1D)"
        probability = f"{discounted} + {backoff} * ({probability})"
    join_keys = ngrams.selectExpr(
        "gram",
        f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (`order`, is_context, key)",
    )
    return (
        lookup_join(join_keys, entries, ["order", "is_context", "key"])
        .groupBy("gram", "lang")
        .agg(
            *_per_variant(
                f"bigint(rint(-log2({probability}) * {_UNITS_PER_BIT})) AS cost#"
            )
        )
    )


def _compute_text_metadata(texts: pa.RecordBatch) -> pa.RecordBatch:
    ngrams, lengths = _extract_ngrams(texts["text"])
    key_columns = {name: texts[name] for name in ("_digest", "text_id")}
    return pa.record_batch(
        key_columns
        | {"n_symbols": lengths, "kin": _near_duplicate_hash(ngrams, lengths)}
    )


def _counts_per_text(texts: pa.RecordBatch) -> pa.RecordBatch:
    ngrams, lengths = _extract_ngrams(texts["text"])
    folds = _near_duplicate_hash(ngrams, lengths) % _CALIBRATION_FOLDS
    group_ids, group_ngrams, counts = _count_by_group(
        parent_indices(_part_lengths(lengths).ravel()), ngrams
    )
    text_indices, segment_indices = np.divmod(group_ids, _PARTS_PER_TEXT)
    key_columns = {
        "text_id": texts["text_id"].take(text_indices),
        "part": segment_indices,
        "fold": folds[text_indices],
    }
    return pa.record_batch(key_columns | {"gram": group_ngrams, "n": counts})


def _part_lengths(lengths: np.ndarray) -> np.ndarray:
    """Split each text evenly and return the segment lengths. Very short texts have empty segments."""
    return np.diff(lengths[:, None] * np.arange(_PARTS_PER_TEXT + 1) // _PARTS_PER_TEXT)


def _count_by_group(
    groups: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the distinct (group, n-gram) pairs and their counts."""
    ngram_codes, distinct_ngrams = factorize(ngrams.view(np.int64))
    pair_codes, distinct_pairs = factorize(
        groups.astype(np.int64) * len(distinct_ngrams) + ngram_codes
    )
    group_ids, ngram_indices = np.divmod(
        distinct_pairs.to_numpy(), len(distinct_ngrams)
    )
    return group_ids, distinct_ngrams.take(ngram_indices), np.bincount(pair_codes)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams, with map-side aggregation in bounded memory."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(["lang", "fold", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"})

    pending: list[pa.Table] = []
    for counts in (counts for batch in batches for counts in _counts_per_slice(batch)):
        pending.append(counts)
        if sum(map(len, pending)) > _MAX_COUNTS_PER_TASK:
            pending = [merge_counts(pending)]
            if len(pending[0]) > _MAX_COUNTS_PER_TASK // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def _counts_per_slice(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    language_ids = factorize(batch["lang"])[0]
    sort_indices = np.argsort(language_ids)
    for row_indices in np.split(
        sort_indices, np.flatnonzero(changes(language_ids[sort_indices]))[1:]
    ):
        texts = batch["text"].take(row_indices)
        for row_slice in iter_slices(texts):
            ngrams, lengths = _extract_ngrams(texts[row_slice])
            folds, fold_ngrams, counts = _count_by_group(
                np.repeat(
                    _near_duplicate_hash(ngrams, lengths) % _CALIBRATION_FOLDS, lengths
                ),
                ngrams,
            )
            yield pa.table(
                {
                    "lang": pa.repeat(batch["lang"][row_indices[0]], len(counts)),
                    "fold": folds,
                    "gram": fold_ngrams,
                    "n": counts,
                }
            )


def _near_duplicate_hash(ngrams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a MinHash of each text's 32-symbol shingles, shared by exact duplicates and most near-duplicates."""
    has_letter = lengths > 0
    starts = lengths_to_offsets(lengths)[:-1][has_letter]
    shingle_hashes = ngrams
    for lag, multiplier in (
        (4, 0x9E3779B97F4A7C15),
        (8, 0xBF58476D1CE4E5B9),
        (16, 0x94D049BB133111EB),
    ):
        shifted = np.roll(shingle_hashes, lag)
        shifted[concat_ranges(starts, np.minimum(lengths[has_letter], lag))] = 0
        shifted *= np.uint64(multiplier)
        shifted += shingle_hashes
        shingle_hashes = shifted
    min_hashes = np.zeros(len(lengths), np.uint64)
    min_hashes[has_letter] = np.minimum.reduceat(
        shingle_hashes * np.uint64(0xD6E8FEB86659FD93), starts
    )
    return mix64(min_hashes).view(np.int64)


def _identify_batch(
    broadcast_models: Broadcast[tuple[CharacterModel, ...]], texts: pa.Array
) -> pa.Array:
    models = broadcast_models.value
    ngrams, lengths = _extract_ngrams(texts)
    min_hashes = _near_duplicate_hash(ngrams, lengths)
    folds = min_hashes % _CALIBRATION_FOLDS
    valid_rows = np.flatnonzero(lengths * len(models))
    language = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    entropy, held_out_entropy = np.full((2, len(texts)), np.nan)
    if len(valid_rows):
        starts = lengths_to_offsets(lengths)
        bits = _compute_bits(models, _FULL_VARIANT, ngrams, lengths[valid_rows])
        best_indices = bits.argmin(axis=0)
        language[valid_rows] = [
            models[model_index].language for model_index in best_indices
        ]
        score[valid_rows] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        entropy[valid_rows] = bits.min(axis=0) / lengths[valid_rows]
        for model_index, fold in set(
            zip(best_indices.tolist(), folds[valid_rows].tolist())
        ):
            rows = valid_rows[
                (best_indices == model_index) & (folds[valid_rows] == fold)
            ]
            group_ngrams = ngrams[concat_ranges(starts[rows], lengths[rows])]
            held_out_entropy[rows] = _median_entropy(
                models[model_index], fold, group_ngrams, lengths[rows]
            )
    result_columns = {
        "lang_pred": pa.array(language, pa.string()),
        "score": score,
        "cross_entropy": pa.array(entropy, from_pandas=True),
        "unseen_entropy": pa.array(held_out_entropy, from_pandas=True),
        "n_symbols": lengths,
        "kin": min_hashes,
    }
    return pa.record_batch(result_columns).to_struct_array()


def _median_entropy(
    model: CharacterModel, variant: int, ngrams: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    segment_lengths = _part_lengths(lengths)
    entropy = np.full(segment_lengths.shape, np.nan)
    non_empty = segment_lengths > 0
    entropy[non_empty] = (
        _compute_bits((model,), variant, ngrams, segment_lengths[non_empty])[0]
        / segment_lengths[non_empty]
    )
    return np.nanmedian(entropy, axis=1)


def _compute_bits(
    models: tuple[CharacterModel, ...],
    variant: int,
    ngrams: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute each text's negative log-likelihood in bits under each model. Texts must be non-empty."""
    ngram_codes, distinct_ngrams = factorize(ngrams)
    lookups, bits = [], []
    for order in range(1, _ORDER + 1):
        suffix = distinct_ngrams.to_numpy() & np.uint64(_ngram_mask(order))
        lookups.append(
            [
                np.unique(mix64(keys), return_inverse=True)
                for keys in (suffix, suffix >> _SYMBOL_BITS)
            ]
        )
    for model in models:
        probability = np.full(len(distinct_ngrams), 2.0**-_SYMBOL_BITS)
        for (
            discounted,
            backoff,
            ((suffix_hashes, suffix), (context_hashes, context)),
        ) in zip(model.discounted, model.backoff, lookups):
            backoff_term = (
                backoff.get(context_hashes, variant, 1.0)[context] * probability
            )
            probability = (
                discounted.get(suffix_hashes, variant, 0.0)[suffix] + backoff_term
            )
        bits.append(
            -np.add.reduceat(
                np.log2(probability)[ngram_codes], lengths_to_offsets(lengths)[:-1]
            )
        )
    return np.array(bits)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol and the n-gram count per text. Texts without letters have none."""
    symbol_table, is_letter = _alphabet()
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
    sizes = np.array([len(text) + 1 for text in strings])
    starts = lengths_to_offsets(sizes)[:-1]
    symbols = symbol_table.take(code_points)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter.take(code_points), starts), sizes
    )
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)

    # Left-pad each text with spaces so that n-grams never cross text boundaries.
    symbols = symbols[keep_mask]
    symbol_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    ngrams = np.empty((len(symbols), _ORDER), "<u2")
    for lag in range(_ORDER):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[symbol_starts] = _SPACE
    return ngrams.view("<u8").ravel(), lengths


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's 16-bit symbol and whether it is a letter.

    Combining marks are also symbols. Letters above U+FFFF share the 2,048 unused surrogate codes.
    """
    code_points = np.arange(0x110000, dtype="<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    symbols = np.where(is_letter, 0xD800 + code_points % 0x800, _SPACE).astype(
        np.uint16
    )
    for code_point in range(0x10000):
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbols[code_point] = ord(chr(code_point).lower()[0])
    return symbols, is_letter


def _ngram_mask(order: int) -> int:
    return (1 << order * _SYMBOL_BITS) - 1
