"""Byte-level BPE encoding and decoding, with long texts encoded in parallel across tasks.

A long text is recursively bisected at arbitrary character offsets, and the leaves are encoded in
parallel. Tokens near a split may differ from those of the full text, so the halves are merged
bottom-up by re-encoding a window around the boundary. The window doubles until its prefix matches
the left half's tokens and its suffix matches the right half's. Splits therefore do not need to fall
on whitespace or any other safe boundary.

The result is exact: a BPE encoding is valid if every adjacent token pair is valid, the pre-tokenizer
uses only a few characters of context, and the matching regions overlap by more than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from tokenizers.decoders import ByteLevel

from hireledger.llm.arrays import binary_array, flatten_bytes
from hireledger.llm.tasks import arrow_function, map_groups, get_shuffle_partitions
from hireledger.llm.tokens import BYTES_PER_CALL, ID_TYPE, get_word_encoder

_MIN_MATCHING_TOKENS = 24


def encode_documents(
    documents: DataFrame, tokenizer_path: str, leaf_chars: int = 16_384
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` (token ids packed as little-endian uint32).

    No special tokens are added. Each input row produces one output row, including duplicates and
    rows with a null id. Null text is treated as empty, and other columns are ignored. Texts of up to
    ``leaf_chars`` characters are encoded without a shuffle.
    """
    encode_udf = arrow_function(
        partial(_encode, tokenizer_path), "binary", BYTES_PER_CALL
    )
    texts = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )
    is_long = f"octet_length(text) > {leaf_chars} AND length(text) > {leaf_chars}"
    split_udf = arrow_function(partial(_split_into_leaves, leaf_chars), "array<string>")
    leaves = (
        texts.filter(is_long)
        .select("*", split_udf("text").alias("leaves"))
        .selectExpr(
            "md5(concat(ifnull(string(doc_id), ''), ':', text)) AS tree",
            "doc_id",
            "leaves",
        )
        .selectExpr("tree", "doc_id", "posexplode_outer(leaves) AS (leaf, text)")
        .repartition(get_shuffle_partitions(documents.sparkSession), "tree", "leaf")
    )
    merged = map_groups(
        leaves.groupBy("tree", "leaf", "doc_id", "text")
        .count()
        .select("tree", "leaf", "doc_id", "count", encode_udf("text").alias("ids"))
        .repartition("tree"),
        "tree",
        partial(_join_leaves, tokenizer_path),
        "doc_id bigint, ids binary, copies bigint",
    )
    long_docs = merged.selectExpr(
        "doc_id", "ids", "explode(sequence(1, copies))"
    ).select("doc_id", "ids")
    return (
        texts.filter(f"NOT ({is_long})")
        .select("doc_id", encode_udf("text").alias("ids"))
        .unionByName(long_docs)
    )


def decode_tokens(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode packed token ids to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return arrow_function(partial(_decode, tokenizer_path), "string")(ids)


class ByteCodec:
    """Codec for a byte-level BPE vocabulary, where each token maps to a fixed byte sequence."""

    def __init__(self, path: str) -> None:
        self.encoder = get_word_encoder(path)
        tokenizer = self.encoder.tokenizer
        if tokenizer.normalizer is not None or not isinstance(
            tokenizer.decoder, ByteLevel
        ):
            raise ValueError(f"{path} is not a lossless byte-level tokenizer")
        # The tokenizer file stores printable Latin-1 bytes as is and maps the rest to code points from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_map = {
            0x100 + i: byte
            for i, byte in enumerate(sorted({*range(0x100)} - {*printable}))
        }
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for token, idx in vocabulary.items():
            token_bytes[idx] = (
                token.encode()
                if idx in added_tokens
                else token.translate(byte_map).encode("latin-1")
            )
        self._spelled = pa.array(token_bytes, pa.large_binary())
        self._starts_character = np.array(
            [not token or token[0] & 0xC0 != 0x80 for token in token_bytes]
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given tokens and each token's byte offsets."""
        return flatten_bytes(
            self._spelled.take(np.minimum(ids, len(self._spelled) - 1))
        )

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Merge independently encoded chunks into the token ids of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        radius = 2 * _MIN_MATCHING_TOKENS
        overlap = _MIN_MATCHING_TOKENS
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and not self._starts_character[left[start]]:
                start -= 1
            while end < len(right) and not self._starts_character[right[end]]:
                end += 1
            window_bytes, _ = self.spell(np.concatenate([left[start:], right[:end]]))
            window = self.encoder.encode_whole(window_bytes.tobytes().decode())
            left_matches = start == 0 or np.array_equal(
                window[:overlap], left[start : start + overlap]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-overlap:], right[end - overlap : end]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            radius *= 2


@cache
def get_byte_codec(path: str) -> ByteCodec:
    """Return the codec for a tokenizer file, cached per process and shared across tasks."""
    return ByteCodec(path)


def _bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], leaf_chars) + _bisect_text(
        text[middle:], leaf_chars
    )


def _split_into_leaves(leaf_chars: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_bisect_text(text, leaf_chars) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _encode(tokenizer_path: str, texts: pa.Array) -> pa.Array:
    return get_byte_codec(tokenizer_path).encoder.encode(texts)


def _join_leaves(
    tokenizer_path: str, leaves: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    chunks = [
        np.frombuffer(ids, ID_TYPE) for ids in leaves.sort_by("leaf")["ids"].to_pylist()
    ]
    ids = get_byte_codec(tokenizer_path).concatenate(chunks)
    yield pa.record_batch(
        {
            "doc_id": leaves["doc_id"][:1],
            "ids": [ids.tobytes()],
            "copies": leaves["count"][:1],
        }
    )


def _decode(tokenizer_path: str, encoded: pa.Array) -> pa.Array:
    ids, row_offsets = flatten_bytes(encoded)
    data, token_offsets = get_byte_codec(tokenizer_path).spell(ids.view(ID_TYPE))
    texts = binary_array(data, token_offsets[row_offsets // ID_TYPE.itemsize])
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
