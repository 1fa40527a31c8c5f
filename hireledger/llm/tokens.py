"""Fast encoding with a ``tokenizers`` BPE file: each distinct word is encoded once and cached."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hireledger.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    factorize,
    iter_slices,
)
from hireledger.llm.words import is_space

ID_TYPE = np.dtype("<u4")
# Target batch size, to amortize rebuilding the word cache's index on every call.
BYTES_PER_CALL = 4 << 20

_MAX_CACHE_BYTES = 16 << 20
_NEW_WORD_BYTES = 1 << 14
# Bytes that always start a non-whitespace character: printable ASCII and most UTF-8 lead bytes.
_STARTS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_PUNCTUATION = '!"#$%&()*,.:;?'
_PROBE_TEXT = "It's  a\ttest:\n\n 12 345, 'll né  d'or, end. (x); y!? \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder`` (default ``$TOKENIZER_DIR``). It must also exist on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    Only supports tokenizers in which no token spans a word and the whitespace or punctuation that
    follows it. Other tokenizers are rejected.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = np.isin(
            np.arange(256),
            [ord(char) for char in _PUNCTUATION if char not in special_chars],
        )
        self._words = self._ids = pa.array([], pa.binary())
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self.encode_whole(_PROBE_TEXT).tobytes()
        ):
            raise ValueError(f"{path} does not encode a text word by word")

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as little-endian uint32. A null text yields no tokens."""
        data, offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, offsets)
        cache_indices = self._remember(binary_array(data, split_offsets))
        ids, word_offsets = flatten_bytes(self._ids.take(cache_indices))
        return binary_array(ids, word_offsets[np.searchsorted(split_offsets, offsets)])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which the text can be split without affecting tokenization."""
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (prev_bytes - np.uint8(0x21) < 0x7F - 0x21) & is_space(
            next_bytes
        )
        is_boundary[1:-1] |= (
            (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
        ) & self._ends_word[next_bytes]
        is_boundary[:-2] |= (prev_bytes == 0x20) & _STARTS_VISIBLE[next_bytes]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        codes, new_words = factorize(words.take(misses))
        cache_indices[misses] = len(self._words) + codes
        encoded = [
            self._encode_words(new_words[batch])
            for batch in iter_slices(new_words, _NEW_WORD_BYTES)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *encoded])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(word_list)
        )
        return binary_array(np.array(encoding.ids, ID_TYPE), lengths_to_offsets(counts))


@cache
def get_word_encoder(path: str) -> WordEncoder:
    """Return the cached encoder for a tokenizer file, shared by all tasks in the process."""
    return WordEncoder(path)
