"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) for arrays of 64-bit hashes."""

import numpy as np

from clubledger.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
# Leave headroom for later inserts, which start to fail at a load factor of 95%.
INITIAL_LOAD_FACTOR = 0.7


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost entries and must be rebuilt with more buckets."""


class CuckooFilter:
    """A cuckoo filter with four 16-bit fingerprints per bucket (0 is an empty slot) and two candidate buckets per hash.

    A hash that was inserted and not deleted is always found. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing the given hashes."""
        n_buckets = (
            1
            << int(len(hashes) / (SLOTS_PER_BUCKET * INITIAL_LOAD_FACTOR)).bit_length()
        )
        while True:
            cuckoo_filter = cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                n_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._place(hashes)
        query = fingerprints[:, None]
        return (
            (self.table[buckets] == query)
            | (self.table[self._other(buckets, fingerprints)] == query)
        ).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert the hashes. Each pass adds at most one fingerprint per bucket, evicting another if it is full."""
        fingerprints, buckets = self._place(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                return
            targets, indices = np.unique(buckets, return_index=True)
            free = self.table[targets] == 0
            slots = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(targets)),
            )
            fingerprints[indices], self.table[targets, slots] = (
                self.table[targets, slots],
                fingerprints[indices],
            )
            pending = fingerprints != 0
            fingerprints, buckets = (
                fingerprints[pending],
                self._other(buckets, fingerprints)[pending],
            )
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one entry per hash. Every hash must have been inserted previously."""
        fingerprints, buckets = self._place(hashes)
        while len(fingerprints):
            in_bucket = (self.table[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            targets, indices = np.unique(buckets, return_index=True)
            matches = self.table[targets] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("A hash to delete is not in the filter")
            self.table[targets, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype("<u2")
        return fingerprints, (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) & np.uint64(len(self.table) - 1)
        ).astype(np.int64)
