"""MinHash fingerprints: compact strings for estimating text similarity without the original texts."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hireledger.llm.banding import BandJoin
from hireledger.llm.documents import text_or_empty
from hireledger.llm.minhash import VALUE_TYPE, MinHash
from hireledger.llm.tasks import arrow_function
from hireledger.llm.words import build_shingle_sets


def fingerprint(text: Column | str, minhash: MinHash = MinHash()) -> Column:
    """Return the MinHash signature of the full text as a hex string.

    Differences in whitespace and ASCII case are ignored. Null, empty and blank texts all have the
    same fingerprint.
    """
    return arrow_function(partial(_compute_fingerprints, minhash), "string")(
        text_or_empty(text)
    )


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null or their lengths differ."""
    return arrow_function(_estimate_jaccard_batch, "double")(first, second)


def cluster_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    ``component_id`` is the smallest id in the cluster. Candidate pairs come from a join on LSH bands,
    and each pair's Jaccard similarity is verified against the texts. Texts with no words form
    singleton clusters. Null and duplicate ids are handled as in ``deduplicate_by_id``, and other
    columns are ignored.
    """
    return BandJoin(minhash, threshold, miss_probability).classes(documents)


def _compute_fingerprints(minhash: MinHash, texts: pa.Array) -> pa.Array:
    signatures = minhash.sign(
        build_shingle_sets(texts, minhash.shingle_words, exact=False)
    )
    return pa.array(
        [signature.tobytes().hex() for signature in signatures], pa.string()
    )


def _estimate_jaccard_batch(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    def estimate_similarity(first: str | None, second: str | None) -> float | None:
        if not first or not second or len(first) != len(second):
            return None
        left, right = np.frombuffer(bytes.fromhex(first + second), VALUE_TYPE).reshape(
            2, -1
        )
        return np.count_nonzero(left == right) / len(left)

    return pa.array(
        map(estimate_similarity, firsts.to_pylist(), seconds.to_pylist()), pa.float64()
    )
