"""Word shingles, MinHash signatures and LSH banding for a batch of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from clubledger.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    hash_windows,
    mix64,
    value_counts,
)
from clubledger.llm.text import Texts, ascii_lower, is_space


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    The number of bands and the minimum number of signature matches are derived from ``miss``: the false negative
    probability of each of those two checks for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1

    @cached_property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values for a pair to qualify for an exact comparison."""
        n, p = self.hashes, self._ratio
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, cdf in enumerate(accumulate(binomial_pmf)) if cdf > self.miss
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def reaches(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` without rounding. Accepts numbers, arrays or columns."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and self.reaches(overlap, len(left) + len(right) - overlap)

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes.

        Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words
        yields a single shingle of all its words.
        """
        batch = Texts.of_bytes(texts)
        words = batch.words(~is_space(batch.units))
        padding = self.shingle_words - 1
        padded_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        padded_hashes[np.arange(len(words.starts)) + padding * words.texts] = (
            words.hashes(ascii_lower(batch.units))
        )
        window_hashes = hash_windows(padded_hashes, self.shingle_words)
        word_counts = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        return [
            value_counts(window_hashes[start:end])[0]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under every multiply-add-shift universal hash function, or 0 for an empty set."""
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
        all_shingles = np.concatenate(shingle_sets)
        non_empty = np.flatnonzero(np.diff(offsets))
        multipliers, addends = mix64(
            np.arange(1, 2 * self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(2, -1)
        min_hashes = np.zeros((self.hashes, len(shingle_sets)), np.uint64)
        hashed = np.empty_like(all_shingles)
        for row, multiplier, addend in zip(
            min_hashes, multipliers | np.uint64(1), addends
        ):
            np.add(
                np.multiply(all_shingles, multiplier, out=hashed), addend, out=hashed
            )
            row[non_empty] = np.minimum.reduceat(hashed, offsets[non_empty])
        return (min_hashes.T >> np.uint64(32)).astype(np.uint32, order="C")

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band, hashed from the band's index and its MinHash values."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)
