"""Encode text to token ids with a ``tokenizers`` file, caching the encoding of each distinct word."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clubledger.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    dictionary_encode_chunks,
    from_binary_array,
)
from clubledger.llm.text import byte_set

# Approximate size limit of the word cache, including per-entry overhead.
MAX_CACHE_BYTES = 32 << 20
_CACHE_ENTRY_OVERHEAD_BYTES = 110

# UTF-8 lead bytes that can't start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE = byte_set({*range(0x21, 0x100)} - {0xC2, 0xE1, 0xE2, 0xE3})
_ALPHANUMERIC = byte_set((string.ascii_letters + string.digits).encode())
_DELIMITERS = byte_set((string.punctuation + "\n").encode())


class WordCachingEncoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special token strings in the input are encoded as plain text. The standard byte-level pre-tokenizer always splits
    before a word's leading space, and between a word and punctuation. Texts are split at those boundaries, and only
    uncached chunks are sent to the tokenizer. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._is_byte_level = _has_standard_pre_tokenizer(json.loads(tokenizer_json))
        # A byte-level token string has one character per byte.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token))
                for token in range(tokenizer.get_vocab_size())
            ]
        )
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        if not self._is_byte_level:
            rows = [
                row.ids
                for row in self._tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
            return np.fromiter(chain.from_iterable(rows), np.uint32), sizes_to_offsets(
                [len(row) for row in rows]
            )
        data, offsets = from_binary_array(texts)
        unique_chunks, indices, chunk_offsets = dictionary_encode_chunks(
            data, offsets, _flag_safe_split_points(data, offsets)
        )
        id_bytes, id_offsets = from_binary_array(
            self._look_up(unique_chunks).take(indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[chunk_offsets.searchsorted(offsets)] // 4,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as raw bytes, tokenizing only the cache misses."""
        cached = pa.array(
            list(map(self._cache.get, _to_python_list(chunks))), pa.large_binary()
        )
        if not cached.null_count:
            return cached
        misses = chunks.filter(cached.is_null())
        words = _to_python_list(misses.cast(pa.large_string()))
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        encoded = to_binary_array(
            ids,
            sizes_to_offsets(self._token_bytes.take(ids)).searchsorted(
                from_binary_array(misses)[1]
            ),
        )
        if self._cache_bytes < MAX_CACHE_BYTES:
            self._cache.update(zip(_to_python_list(misses), _to_python_list(encoded)))
            self._cache_bytes += (
                misses.nbytes
                + encoded.nbytes
                + _CACHE_ENTRY_OVERHEAD_BYTES * len(misses)
            )
        return pc.replace_with_mask(cached, cached.is_null(), encoded)


def _flag_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_visible = np.append(_VISIBLE.take(data), False)
    is_visible[offsets] = False
    is_leading_space = (data[1:] == ord(" ")) & is_visible[2:]
    return is_leading_space | (
        _ALPHANUMERIC.take(data[:-1]) & _DELIMITERS.take(data[1:])
    )


def _to_python_list(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def _has_standard_pre_tokenizer(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
