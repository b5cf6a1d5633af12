"""Per-text counts and per-line features for quality scoring."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from clubledger.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    hash_spans,
    hash_windows,
    row_sums,
    value_counts,
)
from clubledger.llm.text import (
    CAPITAL,
    DIGIT,
    SMALL,
    Lexicon,
    Texts,
    Words,
    byte_set,
    character_kinds,
    is_space,
)

REPEAT_WINDOW = 8

FEATURES = (
    "bias",
    "length",
    "ends_sentence",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "long_words",
    "stutter",
    "repeats",
    "duplicate",
    "site_words",
)

_SYMBOLS = byte_set(b"#*$%&|<>")
# Punctuation that ends a sentence or a quotation.
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?\"'”’»)…。！？؟।"]
# Words common in website menus, banners and footers.
_BOILERPLATE_WORDS = """
    advertisement cart checkout click cookie cookies copyright faq home javascript login logout menu newsletter
    privacy register share sitemap subscribe terms tweet unsubscribe
"""


@dataclass(frozen=True)
class LineFeatures:
    """``features`` and ``sizes`` have one row per non-blank line. ``bounds`` holds each text's row offsets."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract line features scaled to [0, 1]. Words are split on ASCII whitespace and lines on line feeds."""
    batch = Texts.of_code_points(texts.to_pylist())
    chars = batch.units
    words = batch.words(~is_space(chars))
    hashes = words.hashes(chars)
    lengths = words.ends - words.starts
    is_symbol = _SYMBOLS.take(chars, mode="clip")
    is_repeat = _flag_repeated_windows(words, hashes)

    line_starts = np.append(0, np.flatnonzero(chars == ord("\n")) + 1)
    non_blank_lines = np.flatnonzero(np.diff(words.starts.searchsorted(line_starts)))
    # Each line's span includes any following blank lines, which contain only whitespace.
    char_offsets = np.append(line_starts[non_blank_lines], len(chars))
    word_offsets = words.starts.searchsorted(char_offsets)
    line_offsets = char_offsets[:-1].searchsorted(batch.bounds)
    line_hashes = hash_spans(
        chars, line_starts[non_blank_lines], line_starts[non_blank_lines + 1]
    )
    is_duplicate = _flag_duplicates(line_hashes, words.texts[word_offsets[:-1]])

    n_words = np.diff(word_offsets)
    sizes = row_sums(lengths, word_offsets)
    symbols = row_sums(is_symbol, char_offsets)
    kinds = character_kinds().take(chars)
    n_upper, n_lower, n_digits = (
        row_sums(kinds == kind, char_offsets) for kind in (CAPITAL, SMALL, DIGIT)
    )
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[word_offsets[:-1]] = False
    features = {
        "bias": np.ones(len(non_blank_lines)),
        "length": np.log1p(np.minimum(n_words, 30)) / np.log(31),
        "ends_sentence": np.isin(
            chars[words.ends[word_offsets[1:] - 1] - 1], _SENTENCE_TERMINATORS
        ),
        "symbols": np.minimum(2 * symbols / n_words, 1),
        "exclamations": np.minimum(
            row_sums(chars == ord("!"), char_offsets) / (n_words + 2), 1
        ),
        "capitals": n_upper / (n_upper + n_lower + 4),
        "digits": n_digits / sizes,
        "long_words": np.minimum(sizes / n_words, 12) / 12,
        "stutter": row_sums(repeats_previous, word_offsets) / n_words,
        "repeats": row_sums(is_repeat, word_offsets) / n_words,
        "duplicate": is_duplicate,
        "site_words": np.minimum(
            4 * row_sums(_is_boilerplate_word(batch, words), word_offsets) / n_words, 1
        ),
    }
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(sizes, line_offsets),
        "n_symbols": row_sums(symbols, line_offsets),
        "n_dup_lines": row_sums(is_duplicate, line_offsets),
        "n_repeat_words": row_sums(is_repeat, words.bounds),
    }
    return LineFeatures(
        counts,
        np.column_stack([features[name] for name in FEATURES]),
        sizes,
        line_offsets,
    )


def _flag_repeated_windows(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram of length ``REPEAT_WINDOW`` that occurs more than once in the same text."""
    starts = np.flatnonzero(words.followed_by(REPEAT_WINDOW - 1))
    window_hashes = _salt_hashes_by_text(
        hash_windows(hashes, REPEAT_WINDOW), words.texts
    )[starts]
    unique_hashes, counts = value_counts(window_hashes)
    repeated_starts = starts[find_sorted(unique_hashes[counts > 1], window_hashes) >= 0]
    coverage_deltas = np.zeros(len(hashes) + 1, np.int8)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + REPEAT_WINDOW] -= 1
    return np.cumsum(coverage_deltas[:-1], dtype=np.int8) > 0


def _flag_duplicates(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        np.unique(_salt_hashes_by_text(hashes, text_indices), return_index=True)[1]
    ] = False
    return is_duplicate


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return hashes + text_indices.view(np.uint64) * GOLDEN_GAMMA


def _is_boilerplate_word(batch: Texts, words: Words) -> np.ndarray:
    return _get_boilerplate_lexicon().classify(words.hashes(batch.folded())) > 0


@cache
def _get_boilerplate_lexicon() -> Lexicon:
    return Lexicon(_BOILERPLATE_WORDS)
