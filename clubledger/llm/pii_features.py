"""CRF graph construction for PII labelling: candidate tokens, their features and their edges."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clubledger.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, hash_spans, row_sums
from clubledger.llm.pii_patterns import Span
from clubledger.llm.skip_chain import Graph
from clubledger.llm.text import (
    CAPITAL,
    DIGIT,
    OTHER,
    Lexicon,
    Texts,
    Words,
    character_kinds,
)
from clubledger.llm.word_lists import FUNCTION_WORDS

LABELS = ("none", "name", "address", "identifier", "secret")

# Cue words that indicate PII or rule it out. The model sees only a word's category.
CUES = {
    "title": "mr mrs ms miss dr prof professor sir madam herr frau monsieur madame mme señor señora sra",
    "greeting": "dear hello hi thanks regards sincerely",
    "naming": "name named called signed author contact patient customer attn",
    "given_name": """
        aisha alice anthony barbara carlos charles daniel david elizabeth emma fatima george hiroshi james jennifer
        jessica john joseph juan julia laura linda luis maria mary michael mohammed olga omar patricia paul peter
        pierre priya richard robert sarah sofia susan thomas william yuki
    """,
    "speech": "said says wrote replied asked told",
    "street": "street avenue road boulevard lane drive court square",
    "residence": "address lives live resides living ship deliver",
    "document": "ssn passport account iban insurance taxpayer",
    "numbering": "number no id",
    "credential": "token password passwd secret key apikey bearer",
    "institution": "license licence inc ltd corp company university foundation commons press city river",
    "copula": "is was",
    "function": FUNCTION_WORDS,
}

(
    _LOWER,
    _TITLE,
    _INITIAL,
    _UPPER,
    _SHORT_NUMBER,
    _LONG_NUMBER,
    _SHORT_CODE,
    _LONG_CODE,
    _NOTHING,
) = range(9)
_N_SHAPES = _NOTHING + 1
_N_CUES = len(CUES) + 1

# The separator between two tokens is classified by its first non-space character.
_SEPARATOR_CLASSES = (" ", "\n", ".", "!?", ",;", "-'’", ":=", '"“', "|")
_N_SEPARATOR_CLASSES = len(_SEPARATOR_CLASSES) + 1

# Minimum token length for a skip edge. There is no limit on the distance between the tokens.
_MIN_SKIP_LETTERS = 3

# Cardinality of each feature family, in the order used by ``_extract_features``.
_FEATURE_FAMILY_SIZES = [
    _N_SHAPES * size
    for size in (
        *[_N_CUES] * 6,
        _N_SEPARATOR_CLASSES * _N_SHAPES,
        _N_SEPARATOR_CLASSES * _N_SHAPES,
        4,
    )
]
N_FEATURES = sum(_FEATURE_FAMILY_SIZES)


@dataclass(frozen=True)
class CandidateTokens:
    """A CRF graph, with the row index and the start and end offsets of each node's token.

    ``continues`` flags tokens that can extend a span from the previous node.
    """

    graph: Graph
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    continues: np.ndarray


def extract_candidates(
    texts: list[str], known_spans: Sequence[Sequence[Span]]
) -> CandidateTokens:
    """Build a graph with a node for each token that is capitalised or contains a digit, excluding ``known_spans``.

    Plain lowercase words are never labelled as PII here. They only contribute to the features of nearby nodes.
    """
    batch = Texts.of_code_points(texts)
    char_kinds = character_kinds().take(batch.units)
    casefolded = batch.folded()
    words = batch.words(char_kinds != OTHER)
    shapes = _classify_word_shapes(words, char_kinds)
    hashes = words.hashes(casefolded)
    is_known, in_email = _flag_known_span_overlaps(batch, words, texts, known_spans)
    nodes = np.flatnonzero((shapes != _LOWER) & ~is_known)
    rows = words.texts[nodes]
    starts = words.starts[nodes]
    ends = words.ends[nodes]

    word_keys = hashes + words.texts.view(np.uint64) * GOLDEN_GAMMA
    repeat_flags = _is_in(
        word_keys[nodes], word_keys[(shapes == _LOWER) & ~is_known]
    ) + 2 * _is_in(word_keys[nodes], word_keys[in_email])
    features = _extract_features(
        batch, words, nodes, shapes, _get_cue_lexicon().classify(hashes), repeat_flags
    )

    successors = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(rows) == 0)) + 1
    separators = _classify_next_separator(batch, ends[successors - 1])
    is_contiguous = (starts[successors] - ends[successors - 1] == 1) & np.isin(
        separators, [_SEPARATOR_CLASSES.index(" "), _SEPARATOR_CLASSES.index("-'’")]
    )
    successors = successors[
        is_contiguous
        | (
            (shapes[nodes[successors - 1]] == _INITIAL)
            & (separators == _SEPARATOR_CLASSES.index("."))
        )
    ]
    continues = np.zeros(len(nodes), bool)
    continues[successors] = True

    # Tokens share a stem if they differ only by case or a trailing "s".
    stems = (
        hash_spans(casefolded, starts, ends - (casefolded[ends - 1] == ord("s")))
        + rows.view(np.uint64) * GOLDEN_GAMMA
    )
    skip_edges = _build_skip_edges(
        stems, np.flatnonzero(ends - starts >= _MIN_SKIP_LETTERS)
    )
    graph = Graph(features, np.stack([successors - 1, successors]), skip_edges)
    return CandidateTokens(
        graph, rows, starts - batch.bounds[rows], ends - batch.bounds[rows], continues
    )


def _extract_features(
    batch: Texts,
    words: Words,
    nodes: np.ndarray,
    shapes: np.ndarray,
    cues: np.ndarray,
    repeat_flags: np.ndarray,
) -> np.ndarray:
    """Return each node's feature indices. Each family crosses the node's word shape with one context feature."""
    text_starts = words.bounds[words.texts[nodes]]
    text_ends = words.bounds[words.texts[nodes] + 1]

    def get_at_offset(values: np.ndarray, offset: int, default: int) -> np.ndarray:
        in_bounds = (nodes + offset >= text_starts) & (nodes + offset < text_ends)
        return np.where(in_bounds, values.take(nodes + offset, mode="clip"), default)

    line_break = _SEPARATOR_CLASSES.index("\n")
    prev_separator = np.where(
        nodes > text_starts,
        _classify_next_separator(batch, words.ends.take(nodes - 1, mode="clip")),
        line_break,
    )
    context_features = [
        *(get_at_offset(cues, offset, 0) for offset in (-3, -2, -1, 0, 1, 2)),
        prev_separator * _N_SHAPES + get_at_offset(shapes, -1, _NOTHING),
        _classify_next_separator(batch, words.ends[nodes]) * _N_SHAPES
        + get_at_offset(shapes, 1, _NOTHING),
        repeat_flags,
    ]
    return (
        np.array(context_features, np.int64) * _N_SHAPES
        + shapes[nodes]
        + sizes_to_offsets(_FEATURE_FAMILY_SIZES)[:-1, None]
    )


def _classify_word_shapes(words: Words, char_kinds: np.ndarray) -> np.ndarray:
    lengths = words.ends - words.starts
    is_capitalised = char_kinds.take(words.starts) == CAPITAL
    shapes = np.where(is_capitalised, np.uint8(_TITLE), np.uint8(_LOWER))
    shapes[is_capitalised & (char_kinds.take(words.ends - 1) == CAPITAL)] = _UPPER
    shapes[is_capitalised & (lengths == 1)] = _INITIAL
    digit_counts = row_sums(
        char_kinds == DIGIT, np.append(words.starts, len(char_kinds))
    )
    words_with_digits = np.flatnonzero(digit_counts)
    lengths, is_number = (
        lengths[words_with_digits],
        digit_counts[words_with_digits] == lengths[words_with_digits],
    )
    shapes[words_with_digits] = np.where(
        is_number, _SHORT_NUMBER + (lengths > 5), _SHORT_CODE + (lengths > 15)
    )
    return shapes


def _flag_known_span_overlaps(
    batch: Texts, words: Words, texts: list[str], known_spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return two masks: words that overlap a known span, and the subset in the local part of an email address."""
    is_known, in_email = masks = np.zeros((2, len(words.starts)), bool)
    for text_offset, text, spans in zip(batch.bounds, texts, known_spans):
        for kind, start, end in spans:
            first_word = words.ends.searchsorted(text_offset + start, "right")
            is_known[first_word : words.starts.searchsorted(text_offset + end)] = True
            if kind == "email":
                in_email[
                    first_word : words.starts.searchsorted(
                        text_offset + text.index("@", start)
                    )
                ] = True
    return masks


def _build_skip_edges(stems: np.ndarray, eligible_nodes: np.ndarray) -> np.ndarray:
    """Link the first mention of a stem to each later one."""
    _, first_indices, inverse = np.unique(
        stems[eligible_nodes], return_index=True, return_inverse=True
    )
    first_mentions = eligible_nodes[first_indices[inverse]]
    return np.stack([first_mentions, eligible_nodes])[
        :, first_mentions != eligible_nodes
    ]


def _classify_next_separator(batch: Texts, ends: np.ndarray) -> np.ndarray:
    first = batch.units.take(ends)
    second = batch.units.take(ends + 1, mode="clip")
    separator_chars = np.where(
        (first == ord(" ")) & (character_kinds().take(second) == OTHER), second, first
    )
    return _get_separator_table().take(separator_chars, mode="clip")


def _is_in(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Flag the ``values`` that occur in ``test_values``. The hash table is built on ``values``, the smaller side."""
    encoded = pa.array(values).dictionary_encode()
    found = np.zeros(len(encoded.dictionary), bool)
    found[pc.index_in(test_values, encoded.dictionary).drop_null().to_numpy()] = True
    return found[encoded.indices.to_numpy()]


@cache
def _get_separator_table() -> np.ndarray:
    table = np.full(
        max(map(ord, "".join(_SEPARATOR_CLASSES))) + 2, len(_SEPARATOR_CLASSES)
    )
    for class_id, characters in enumerate(_SEPARATOR_CLASSES):
        table[[ord(character) for character in characters]] = class_id
    return table


@cache
def _get_cue_lexicon() -> Lexicon:
    return Lexicon(*CUES.values())
