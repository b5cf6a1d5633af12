"""Normalise texts to templates: lowercase words, with numbers, names and units replaced by typed placeholders."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from clubledger.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
)
from clubledger.llm.text import (
    CAPITAL,
    DIGIT,
    OTHER,
    SMALL,
    Lexicon,
    Texts,
    Words,
    byte_set,
    character_kinds,
)
from clubledger.llm.word_lists import (
    FUNCTION_WORDS,
    NUMBER_WORDS,
    SCALE_WORDS,
    UNIT_SYMBOLS,
    UNIT_WORDS,
)

LITERAL, NUMBER, UNIT, NAME = range(4)

# Longer runs of names or numbers are treated as headings or tables rather than a single value.
MAX_VALUE_TOKENS = 5

_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64) * GOLDEN_GAMMA)
_SIGN = 4
_IN_NUMBER_LIST, _IN_SCALE_LIST, _IN_UNIT_LIST, _IS_AND = range(1, 5)
# Separators allowed within a multi-token value, as in "Mary Jane", "forty-five", "3/4" or "10:30".
_JOINERS = byte_set(b" \t\r\n-/:")


@dataclass(frozen=True)
class Template:
    """One template variant of a batch of texts. ``parts`` holds the token ranges of its literals and slots.

    ``hashes`` holds token hashes for literals and placeholder hashes for slots. ``values`` holds the hash of each
    slot's value, or 0 for literals.
    """

    parts: Words
    hashes: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Tokens:
    """A tokenised batch of texts, with each token's type and the hash of its lowercase form.

    ``continues`` marks tokens that belong to the same value as the previous token.
    """

    words: Words
    text_starts: np.ndarray
    values: np.ndarray
    types: np.ndarray
    continues: np.ndarray

    def templates(self) -> list[Template]:
        """Return two template variants.

        The first collapses each name, number and unit into one slot regardless of token count, which depends on case
        and punctuation. The second keeps names as literals and uses one slot per token for other values, so
        duplicates still match when their case or punctuation differs.
        """
        is_quantity = (self.types == NUMBER) | (self.types == UNIT)
        no_continuations = np.zeros_like(self.continues)
        return [
            self._template(self.types != LITERAL, self.continues),
            self._template(is_quantity, no_continuations),
        ]

    def _template(self, is_slot: np.ndarray, is_continuation: np.ndarray) -> Template:
        offsets = np.flatnonzero(np.append(~is_continuation, True))
        starts = offsets[:-1]
        continuations = np.flatnonzero(is_continuation)
        hashes = np.where(
            is_slot, _PLACEHOLDER_HASHES.take(self.types), self.values
        ).take(starts)
        values = (self.values * is_slot).take(starts)
        slots = starts.searchsorted(continuations) - 1
        np.add.at(
            values,
            slots,
            mix64(
                self.values[continuations]
                + (continuations - starts[slots]).view(np.uint64)
            ),
        )
        return Template(
            Words(starts, offsets[1:], starts.searchsorted(self.words.bounds)),
            hashes,
            values,
        )


def tokenise(texts: pa.Array) -> Tokens:
    """Split texts into typed tokens (letter runs, numbers and unit symbols), dropping punctuation.

    A number is a run of digits, including embedded periods and commas, or a number word. A unit is a listed symbol
    or word. A name is any other word that starts with an uppercase letter followed by a lowercase letter, excluding
    function words.
    """
    batch = Texts.of_code_points(texts.to_pylist())
    code_points = batch.units
    categories = _get_token_kind_table().take(batch.units)
    between_digits = (
        np.flatnonzero((categories[:-2] == DIGIT) & (categories[2:] == DIGIT)) + 1
    )
    categories[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = DIGIT

    folded_categories = categories - (categories == CAPITAL) * np.uint8(CAPITAL - SMALL)
    boundaries = np.flatnonzero(
        np.diff(folded_categories, prepend=np.uint8(OTHER)) != 0
    )
    token_runs = np.flatnonzero(folded_categories.take(boundaries) != OTHER)
    starts = boundaries.take(token_runs)
    ends = boundaries.take(token_runs + 1)
    words = Words(starts, ends, starts.searchsorted(batch.bounds))
    hashes = words.hashes(batch.folded())

    list_ids = _get_lexicon().classify(hashes)
    first_category = categories.take(starts)
    types = np.zeros(len(starts), np.uint8)
    types[
        (first_category == CAPITAL)
        & (categories.take(starts + 1) == SMALL)
        & (list_ids == 0)
    ] = NAME
    types[
        (first_category == DIGIT)
        | (list_ids == _IN_NUMBER_LIST)
        | (list_ids == _IN_SCALE_LIST)
    ] = NUMBER
    types[_find_ands_within_numbers(words, list_ids)] = NUMBER
    types[(first_category == _SIGN) | (list_ids == _IN_UNIT_LIST)] = UNIT
    return Tokens(
        words,
        batch.bounds,
        hashes,
        types,
        _flag_continuations(code_points, words, types),
    )


def _find_ands_within_numbers(words: Words, list_ids: np.ndarray) -> np.ndarray:
    """Return the indices of "and" tokens inside numbers, as in "one hundred and five"."""
    follows_scale = (list_ids[:-2] == _IN_SCALE_LIST) & (list_ids[1:-1] == _IS_AND)
    indices = np.flatnonzero(follows_scale & (list_ids[2:] == _IN_NUMBER_LIST)) + 1
    return indices[words.texts[indices - 1] == words.texts[indices + 1]]


def _flag_continuations(
    code_points: np.ndarray, words: Words, types: np.ndarray
) -> np.ndarray:
    """Flag all but the first token in each short run of same-type value tokens separated only by ``_JOINERS``."""
    indices = np.flatnonzero((types[1:] == types[:-1]) & (types[1:] != LITERAL)) + 1
    gaps = words.starts[indices] - words.ends[indices - 1]
    is_break = ~_JOINERS.take(
        code_points[concat_ranges(words.ends[indices - 1], gaps)], mode="clip"
    )
    indices = indices[
        (row_sums(is_break, sizes_to_offsets(gaps)) == 0)
        & (words.texts[indices] == words.texts[indices - 1])
    ]
    run_ids = np.cumsum(np.diff(indices, prepend=-1) > 1)
    is_continuation = np.zeros(len(types), bool)
    is_continuation[indices] = np.bincount(run_ids)[run_ids] < MAX_VALUE_TOKENS
    return is_continuation


@cache
def _get_token_kind_table() -> np.ndarray:
    categories = character_kinds().copy()
    categories[[ord(symbol) for symbol in UNIT_SYMBOLS]] = _SIGN
    return categories


@cache
def _get_lexicon() -> Lexicon:
    return Lexicon(NUMBER_WORDS, SCALE_WORDS, UNIT_WORDS, "and", FUNCTION_WORDS)
