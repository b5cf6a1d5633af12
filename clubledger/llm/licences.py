"""Licence detection using a positional index of each notice's rarest words.

If a document contains all of a notice's keywords, the highest-IDF words they share are looked up in the notice's
postings. Each posting votes for a start position of the notice. At positions with enough votes, the key phrases are
verified and the remaining words are matched near their expected positions.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clubledger.llm.arrays import value_counts
from clubledger.llm.licence_notices import NOTICES, Notice
from clubledger.llm.tasks import with_computed_columns, flat_map
from clubledger.llm.text import Texts, Words, ascii_lower

# Number of highest-IDF words looked up per document and notice, and the votes a candidate position needs.
NUM_ANCHORS = 8
MIN_VOTES = 2
# Maximum distance, in words, between a word's actual and expected positions.
POSITION_TOLERANCE = 6

_RESULT_SCHEMA = (
    "n_words bigint, "
    "licences array<struct<notice: int, label: string, first_word: bigint, end_word: bigint, score: double, "
    "superseded: boolean>>"
)


class _Match(NamedTuple):
    notice: int
    label: str
    first_word: int
    end_word: int
    score: float
    weight: float


class LicenceIndex:
    """Notices encoded as word id sequences, which serve as their postings, with an IDF weight per word."""

    def __init__(self, notices: Sequence[Notice], min_score: float):
        self.labels = [notice.label for notice in notices]
        self.min_score = min_score
        self._vocabulary = pa.array(
            np.unique(
                _tokenise_and_hash(
                    pa.array([notice.text for notice in notices], pa.string())
                )[1]
            )
        )
        self.size = len(self._vocabulary)
        self.idf = np.ones(self.size)
        self._templates = [self._sequence(notice.text) for notice in notices]
        self._phrases = [
            [
                _locate_key_phrase(self._sequence(phrase), template, phrase)
                for phrase in notice.key_phrases
            ]
            for notice, template in zip(notices, self._templates)
        ]
        self._key_words = [
            np.concatenate([words for _, words in phrases]) for phrases in self._phrases
        ]

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Tokenise texts and return the words, their ids (-1 if unknown) and a document-term presence matrix."""
        words, hashes = _tokenise_and_hash(texts)
        word_ids = pc.index_in(hashes, self._vocabulary).fill_null(-1).to_numpy()
        present = np.zeros((len(texts), self.size + 1), bool)
        present[words.texts, word_ids] = True
        return words, word_ids, present[:, :-1]

    def scan(self, texts: pa.Array) -> dict:
        words, word_ids, present = self.read(texts)
        matches: list[list[_Match]] = [[] for _ in range(len(texts))]
        for notice_id, keywords in enumerate(self._key_words):
            for row in np.flatnonzero(present[:, keywords].all(axis=1)):
                doc = word_ids[words.bounds[row] : words.bounds[row + 1]]
                matches[row] += self._verified(
                    notice_id, doc, self._candidate_starts(notice_id, doc, present[row])
                )
        return {
            "n_words": np.diff(words.bounds),
            "licences": [_rank_matches(doc_matches) for doc_matches in matches],
        }

    def _candidate_starts(
        self, notice_id: int, doc: np.ndarray, present: np.ndarray
    ) -> np.ndarray:
        """Find candidate start positions by positional intersection of the highest-IDF words' postings."""
        template = self._templates[notice_id]
        shared_words = np.unique(template[present[template]])
        anchors = shared_words[
            np.argsort(-self.idf[shared_words], kind="stable")[:NUM_ANCHORS]
        ]
        votes = [
            np.subtract.outer(
                np.flatnonzero(doc == word), np.flatnonzero(template == word)
            )
            for word in anchors
        ]
        starts, counts = value_counts(np.concatenate(votes, axis=None))
        return starts[counts >= min(MIN_VOTES, len(template))]

    def _verified(
        self, notice_id: int, doc: np.ndarray, starts: np.ndarray
    ) -> Iterator[_Match]:
        """Verify the candidates and yield matches, deduplicated by the position of the first key phrase."""
        template = self._templates[notice_id]
        phrases = self._phrases[notice_id]
        seen = set()
        weights = self.idf[template]
        for start in starts.tolist():
            positions = [
                _find_nearest_match(doc, words, start + offset)
                for offset, words in phrases
            ]
            if None in positions or positions[0] in seen:
                continue
            expected = positions[0] - phrases[0][0] + np.arange(len(template))
            windows = expected[:, None] + np.arange(
                -POSITION_TOLERANCE, POSITION_TOLERANCE + 1
            )
            is_matched = (_get_words_at(doc, windows) == template[:, None]).any(axis=1)
            score = weights[is_matched].sum() / weights.sum()
            if score >= self.min_score:
                seen.add(positions[0])
                first, last = (
                    expected[is_matched][[0, -1]].clip(0, len(doc) - 1).tolist()
                )
                yield _Match(
                    notice_id,
                    self.labels[notice_id],
                    first,
                    last + 1,
                    score,
                    weights[is_matched].sum(),
                )

    def _sequence(self, text: str) -> np.ndarray:
        return self.read(pa.array([text]))[1]


def scan_licences(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_score: float = 0.7
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words`` and ``licences``, replacing existing columns with those names.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has a ``notice``
    (an index into ``notices``), a ``label``, a zero-based span from ``first_word`` to ``end_word``, and a ``score``:
    the fraction of the notice's words that matched, weighted by their IDF over all rows. A match is ``superseded``
    if it overlaps a higher-weight match with a different label, such as "CC BY-NC" within "CC BY-NC-SA". On a tie,
    neither is superseded. Matches are ordered by position.

    Null or empty texts have no words or matches. Duplicate rows each count towards the IDF and get the same result.
    Only the document frequencies, one row per word in the notice vocabulary, are shuffled.
    """
    index = LicenceIndex(notices, min_score)

    def count_docs(texts: pa.Array) -> dict:
        # Append a sentinel word whose frequency is the total number of documents.
        counts = np.append(index.read(texts)[2].sum(axis=0), len(texts))
        return {"word": np.flatnonzero(counts), "files": counts[counts > 0]}

    doc_frequencies = np.zeros(index.size + 1)
    for word, total in (
        flat_map(docs, count_docs, "word int, files bigint", "text")
        .groupBy("word")
        .sum("files")
        .collect()
    ):
        doc_frequencies[word] = total
    index.idf = 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))
    return with_computed_columns(docs, index.scan, _RESULT_SCHEMA, "text")


def _tokenise_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray]:
    batch = Texts.of_bytes(texts)
    data = ascii_lower(batch.units)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    words = batch.words(is_letter | is_digit | (data >= 0x80))
    return words, words.hashes(data)


def _locate_key_phrase(
    words: np.ndarray, template: np.ndarray, phrase: str
) -> tuple[int, np.ndarray]:
    for offset in range(len(template)):
        if len(words) and np.array_equal(template[offset : offset + len(words)], words):
            return offset, words
    raise ValueError(f"The key phrase {phrase!r} is not part of its notice")


def _find_nearest_match(
    doc: np.ndarray, words: np.ndarray, expected: int
) -> int | None:
    """Return the position of the exact phrase match nearest ``expected``, or None if none is within tolerance."""
    positions = np.arange(
        expected - POSITION_TOLERANCE, expected + POSITION_TOLERANCE + 1
    )
    positions = positions[
        (_get_words_at(doc, positions[:, None] + np.arange(len(words))) == words).all(
            axis=1
        )
    ]
    return min(
        positions.tolist(), key=lambda position: abs(position - expected), default=None
    )


def _get_words_at(doc: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.where(
        (positions >= 0) & (positions < len(doc)), doc.take(positions, mode="clip"), -1
    )


def _rank_matches(matches: list[_Match]) -> list[dict]:
    """Sort matches by position and flag superseded ones, using a sweep line to compare only overlapping matches."""
    matches = sorted(matches, key=lambda match: (match.first_word, match.notice))
    superseded: set[_Match] = set()
    active: list[_Match] = []
    for match in matches:
        active = [other for other in active if other.end_word > match.first_word]
        for other in active:
            if other.label != match.label and other.weight != match.weight:
                superseded.add(
                    min(match, other, key=lambda candidate: candidate.weight)
                )
        active.append(match)
    return [match._asdict() | {"superseded": match in superseded} for match in matches]
