"""Test that tree concatenation of BPE chunks yields the same token IDs as encoding the full text."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hireledger.llm import plans
from hireledger.llm.bpe import (
    ByteCodec,
    get_byte_codec,
    decode_tokens,
    encode_documents,
)
from hireledger.llm.tokens import resolve_tokenizer_path, get_word_encoder
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored, table

TOKENIZER_PATH = resolve_tokenizer_path(plans.BYTE_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [
    *"a b é 日 😀 1 ! . ' 's 'll - the Σ <|endoftext|> <|".split(),
    *" \n\t\u00a0\u2003\u0085\x1c\u0301",
    "  ",
    "a" * 70,
]


def encode_full_text(text: str | None) -> bytes:
    return np.array(
        TOKENIZER.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", [plans.BYTE_TOKENIZER, plans.WORD_TOKENIZER])
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = get_word_encoder(resolve_tokenizer_path(name))

    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encoder.encode_whole(text).tobytes() for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_concatenating_random_chunks_matches_full_text_encoding(seed):
    rng = random.Random(seed)
    text = "".join(
        fragment * rng.choice([1, 1, 1, 2, 90])
        for fragment in rng.choices(rng.sample(EDGE_CASE_FRAGMENTS, 6), k=300)
    )
    boundaries = [0, *sorted(rng.sample(range(1, len(text)), 12)), len(text)]
    chunks = [
        np.frombuffer(encode_full_text(text[start:end]), "<u4")
        for start, end in zip(boundaries, boundaries[1:])
    ]

    assert get_byte_codec(TOKENIZER_PATH).concatenate(
        chunks
    ).tobytes() == encode_full_text(text)


def test_corpus_round_trips(spark, corpus):
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row in stored(corpus)
        for ids in [encode_full_text(row["text"])]
    ]

    assert sorted(plans.token_round_trips(spark, str(corpus)).collect()) == sorted(
        expected
    )


def test_round_trips_edge_cases_unbroken_text_and_duplicate_rows(spark):
    text_without_spaces = generate_text(1, 30_000).replace(" ", "")
    long_texts = [
        "a" * 5001,
        " " * 3001 + "x",
        "😀" * 1001,
        "<|endoftext|>" * 301,
        text_without_spaces,
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + long_texts),
        *[(50, long_texts[0])] * 3,
        (50, long_texts[1]),
        (None, long_texts[2]),
        (None, long_texts[2]),
    ]

    actual = (
        encode_documents(table(spark, rows), TOKENIZER_PATH, leaf_chars=700)
        .select("*", decode_tokens("ids", TOKENIZER_PATH))
        .collect()
    )

    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, encode_full_text(text), text or "") for doc_id, text in rows
    )
    assert encode_documents(table(spark, []), TOKENIZER_PATH).count() == 0


def test_decoding_arbitrary_ids_matches_tokenizer(spark):
    id_lists = [
        [],
        [50256, 60000, 64],
        *(random.Random(seed).choices(range(400), k=30) for seed in range(50)),
    ]
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in id_lists]

    actual = (
        spark.createDataFrame([*rows, (None,)], "ids binary")
        .select(decode_tokens("ids", TOKENIZER_PATH))
        .collect()
    )

    assert [row[0] for row in actual] == [
        *(TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="lossless"):
        ByteCodec(resolve_tokenizer_path(plans.WORD_TOKENIZER))
