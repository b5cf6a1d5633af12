"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased, space-padded words. Frequency ties
are broken alphabetically. Each n-gram is packed into a single integer, using 21 bits per character.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.llm.arrays import (
    sizes_to_offsets,
    find_sorted,
    concat_ranges,
    row_sums,
    value_counts,
)
from clubledger.llm.tasks import with_computed_columns, flat_map
from clubledger.llm.text import CAPITAL, SMALL, Texts, character_kinds, lower_case

UNDETERMINED = "und"

_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles stored as an inverted index from ``ngrams`` to ``languages``, both of which are sorted.

    ``bounds`` holds the offsets of each n-gram's entries, ``owners`` each entry's language index, and ``ranks`` its
    rank in that language. Each language adds at most ``size`` entries, regardless of the number of languages.
    """

    languages: list[str]
    ngrams: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, ngrams: np.ndarray) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, 1 - distance / max distance."""
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        distinct, counts = value_counts(ngrams)
        profile = distinct[np.argsort(-counts, kind="stable")[: self.size]]
        ngram_indices = find_sorted(self.ngrams, profile)
        matched_ranks = np.flatnonzero(ngram_indices >= 0)
        starts = self.bounds[ngram_indices[matched_ranks]]
        sizes = self.bounds[ngram_indices[matched_ranks] + 1] - starts
        entries = concat_ranges(starts, sizes)
        # An n-gram missing from a language's profile costs ``size``. A matched n-gram costs only its rank difference.
        savings = self.size - np.abs(
            self.ranks[entries] - np.repeat(matched_ranks, sizes)
        )
        distances = len(profile) * self.size - np.bincount(
            self.owners[entries], savings, len(self.languages)
        )
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (len(profile) * self.size)


def fit_language_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Count the n-grams in each full ``text`` by ``lang`` and keep the ``size`` most frequent per language.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. Counts are
    pre-aggregated and then shuffled by language and n-gram, so a dominant language does not cause skew.

    The number of languages is unlimited. Profiles are held in memory and use up to 22 bytes per n-gram.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    counts = flat_map(
        labelled,
        _count_ngrams_by_language,
        "lang string, ngram bigint, n bigint",
        "text",
        "lang",
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top_ngrams = (
        totals.withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .toArrow()
        .sort_by("ngram")
    )

    languages, lang_ids = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    ngrams, sizes = value_counts(top_ngrams["ngram"].to_numpy())
    ranks = (top_ngrams["rank"].to_numpy() - 1).astype(np.min_scalar_type(size))
    return LanguageProfiles(
        languages.tolist(),
        ngrams,
        sizes_to_offsets(sizes),
        lang_ids.astype(np.int32),
        ranks,
        size,
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to every row, overwriting existing columns with those names.

    Uses only each row's full ``text`` and requires no shuffle. Null texts and texts without letters get ``und`` and 0,
    as do all texts if ``profiles`` is empty. Ties go to the language that sorts first.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(texts: pa.Array) -> dict:
        ngrams, offsets = _extract_ngrams(texts)
        predictions = [
            profiles_bc.value.closest(ngrams[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return dict(zip(("lang_pred", "score"), zip(*predictions)))

    return with_computed_columns(
        docs, predict, "lang_pred string, score double", "text"
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams as a flat array, along with the offsets of each text."""
    batch = Texts.of_code_points(texts.to_pylist())
    kinds = character_kinds().take(batch.units)
    is_letter = (kinds == SMALL) | (kinds == CAPITAL)
    characters = np.where(is_letter, lower_case().take(batch.units), np.uint32(_SPACE))
    letter_indices = np.flatnonzero(is_letter)
    # Index -1 wraps around to the newline that terminates the last text, which is treated as a space.
    prev_char, letter, next_char = (
        characters.take(letter_indices + shift).astype(np.int64) for shift in (-1, 0, 1)
    )

    # Each letter is a unigram, ends a bigram and is the middle of a trigram. A word-final letter also starts a bigram.
    ngrams = np.empty((len(letter_indices), 4), np.int64)
    mask = np.ones((len(letter_indices), 4), bool)
    ngrams[:, 0] = unigram = letter << 42
    ngrams[:, 1] = bigram = prev_char << 42 | letter << 21
    ngrams[:, 2] = bigram | next_char
    ngrams[:, 3] = unigram | _SPACE << 21
    mask[:, 3] = is_word_end = next_char == _SPACE
    letter_offsets = letter_indices.searchsorted(batch.bounds)
    return ngrams[mask], 3 * letter_offsets + sizes_to_offsets(
        row_sums(is_word_end, letter_offsets)
    )


def _count_ngrams_by_language(texts: pa.Array, languages: pa.Array) -> dict:
    encoded = languages.dictionary_encode()
    lang_ids = encoded.indices.to_numpy()
    counts_by_lang = [
        value_counts(_extract_ngrams(texts.filter(lang_ids == lang_id))[0])
        for lang_id in range(len(encoded.dictionary))
    ]
    ngrams, counts = zip(*counts_by_lang)
    row_lang_ids = np.repeat(
        np.arange(len(counts_by_lang)), [len(lang_ngrams) for lang_ngrams in ngrams]
    )
    return {
        "lang": encoded.dictionary.take(row_lang_ids),
        "ngram": np.concatenate(ngrams),
        "n": np.concatenate(counts),
    }
