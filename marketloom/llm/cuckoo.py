"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) with vectorized operations."""

from __future__ import annotations

import numpy as np

from marketloom.functions.hashing import splitmix64

SLOTS_PER_BUCKET = 4

_MAX_ROUNDS = 500


class FilterFullError(Exception):
    """Some keys could not be inserted. The filter is now invalid and must be rebuilt larger."""


class CuckooFilter:
    """An approximate membership filter for well-mixed 64-bit keys that supports deletion.

    Each key is stored as a 16-bit fingerprint in one of two candidate buckets. There are no false
    negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(self, content: bytes) -> None:
        self._table = np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``keys``, with capacity for about twice as many."""
        num_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET + 8).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            try:
                cuckoo_filter.add(keys)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def __len__(self) -> int:
        return int(np.count_nonzero(self._table))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        slots = np.hstack(
            [self._table[buckets], self._table[self._other(fingerprints, buckets)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, one per bucket per round. A full bucket evicts and relocates an entry."""
        table = self._table = self._table.copy()
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_ROUNDS):
            if not len(fingerprints):
                return
            targets, key_idx = np.unique(buckets, return_index=True)
            is_empty = table[targets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            table[targets, slots], fingerprints[key_idx] = (
                fingerprints[key_idx],
                table[targets, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = self._other(fingerprints, buckets)
        raise FilterFullError

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys. Any other key may delete a colliding key's fingerprint."""
        table = self._table = self._table.copy()
        fingerprints, buckets = self._locate(keys)
        while len(fingerprints):
            in_bucket = (table[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(fingerprints, buckets))
            targets, key_idx = np.unique(buckets, return_index=True)
            matches = table[targets] == fingerprints[key_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("Cannot remove a key that was never added")
            table[targets, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, key_idx)
            buckets = np.delete(buckets, key_idx)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = keys.view(np.uint64)
        return np.maximum(bits >> 48, 1).astype("<u2"), bits % len(self._table)

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (splitmix64(fingerprints.astype(np.uint64)) % len(self._table))
