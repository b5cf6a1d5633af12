"""Flat-array representation of text batches, for tokenising and hashing without per-word Python overhead."""

import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clubledger.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    hash_spans,
    offsets_to_row_indices,
)

# Character categories. Uncased letters are classified as SMALL (lowercase).
OTHER, SMALL, CAPITAL, DIGIT = range(4)


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table mapping each code point to its character category."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters)
    conditions = [
        is_letter & np.char.isupper(characters),
        is_letter,
        np.char.isdecimal(characters),
    ]
    return np.select(
        conditions,
        [np.uint8(CAPITAL), np.uint8(SMALL), np.uint8(DIGIT)],
        np.uint8(OTHER),
    )


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table mapping each code point to its lowercase form."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(character_kinds() == CAPITAL)
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def byte_set(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII A-Z, leaving other bytes unchanged."""
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)


@dataclass(frozen=True)
class Words:
    """Word spans. ``starts`` and ``ends`` index the batch's code units; ``bounds`` holds each text's word offsets."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    def followed_by(self, count: int) -> np.ndarray:
        """Return a mask of words followed by at least ``count`` more words in the same text."""
        return np.arange(count, len(self.starts) + count) < np.repeat(
            self.bounds[1:], np.diff(self.bounds)
        )

    def hashes(self, code_units: np.ndarray) -> np.ndarray:
        return hash_spans(code_units, self.starts, self.ends)


@dataclass(frozen=True)
class Texts:
    """Texts concatenated as bytes or code points. Each is newline-terminated, so no word or line spans two texts."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Texts":
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        return cls(*from_binary_array(terminated))

    @classmethod
    def of_code_points(cls, texts: list[str]) -> "Texts":
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(code_points, sizes_to_offsets([len(text) + 1 for text in texts]))

    def words(self, is_word_char: np.ndarray) -> Words:
        """Return a word span for each contiguous run of true values in ``is_word_char``."""
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Words(starts, ends, starts.searchsorted(self.bounds))

    def folded(self) -> np.ndarray:
        """Return the lowercased code points, truncated to 16 bits for faster hashing."""
        return lower_case().take(self.units).astype(np.uint16)


class Lexicon:
    """Word lists indexed by the hash of each word's :meth:`Texts.folded` form."""

    def __init__(self, *word_lists: str):
        texts = Texts.of_code_points(list(word_lists))
        words = texts.words(~is_space(texts.units))
        self._hashes = pa.array(words.hashes(texts.folded()))
        self._numbers = np.append(words.texts + 1, 0).astype(np.uint8)

    def classify(self, hashes: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the first list containing each word, or 0 if there is no match."""
        return self._numbers[pc.index_in(hashes, self._hashes).fill_null(-1).to_numpy()]
