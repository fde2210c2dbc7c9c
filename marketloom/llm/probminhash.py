"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from marketloom.functions.hashing import splitmix64
from marketloom.llm.arrays import offsets, concat_ranges, run_offsets, split_words

# SplitMix64's increment: 2^64 divided by the golden ratio.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingles for a batch of texts, sorted within each text and weighted by frequency."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleBags:
        """Hash every ``width``-word shingle. A shorter or empty text yields a single shingle."""
        hashes, codes, word_counts = split_words(texts)
        shingle_counts = np.maximum(word_counts - width + 1, 1)
        text_offsets = offsets(shingle_counts + width - 1)
        padded = np.zeros(text_offsets[-1] + width, np.uint64)
        padded[concat_ranges(text_offsets[:-1], word_counts)] = hashes[codes]
        rolling_hash = np.zeros(text_offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hash *= _GOLDEN_GAMMA
            rolling_hash += padded[shift : shift + len(rolling_hash)]
        shingles = splitmix64(
            rolling_hash[concat_ranges(text_offsets[:-1], shingle_counts)]
        )
        bounds = offsets(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[bounds] = True
        run_bounds = np.flatnonzero(is_new)
        return cls(
            shingles[run_bounds[:-1]],
            np.diff(run_bounds),
            run_bounds.searchsorted(bounds),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def bag(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.shingles[span], self.weights[span]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Identical bags have identical digests."""
        return [
            xxhash.xxh3_128_digest(b"".join(self.bag(text_idx)))
            for text_idx in range(len(self))
        ]

    def signatures(self, n_slots: int) -> np.ndarray:
        """Return one signature per text. Signatures match per slot with probability ``similarity``.

        Each shingle generates Poisson arrivals at a rate equal to its weight. Each arrival goes to
        a random slot, and each slot keeps the earliest shingle. Randomness is seeded only by the
        shingle. Sampling stops for a shingle once its arrival time reaches every slot's minimum.
        """
        min_times = np.full(len(self) * n_slots, np.inf)
        signatures = np.zeros(len(self) * n_slots, np.uint64)
        text_idx = np.repeat(np.arange(len(self)), np.diff(self.bounds))
        shingle, rate = self.shingles, self.weights
        time, rng_state = np.zeros(len(shingle)), np.zeros(1, np.uint64)
        while len(shingle):
            rng_state += _GOLDEN_GAMMA
            bits = splitmix64(shingle + rng_state)
            time -= np.log(((bits >> 24) + 0.5) / 2**40) / rate
            slot_idx = text_idx * n_slots + ((bits & 0xFFFFFF) * n_slots >> 24).view(
                np.int64
            )
            np.minimum.at(min_times, slot_idx, time)
            min_idx = np.flatnonzero(time == min_times[slot_idx])
            signatures[slot_idx[min_idx]] = shingle[min_idx]
            run_bounds = run_offsets(text_idx)
            stop_times = min_times.reshape(-1, n_slots)[text_idx[run_bounds[:-1]]].max(
                axis=1
            )
            active_idx = np.flatnonzero(
                time < np.repeat(stop_times, np.diff(run_bounds))
            )
            text_idx, shingle, rate, time = (
                array[active_idx] for array in (text_idx, shingle, rate, time)
            )
        return signatures.reshape(-1, n_slots)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the exact probability Jaccard similarity (standard Jaccard for uniform weights).

        This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
        In descending order of x / y, the maximum is the first term up to i and the second after.
        """
        (left_shingles, all_x), (right_shingles, all_y) = self.bag(left_idx), self.bag(
            right_idx
        )
        positions = right_shingles.searchsorted(left_shingles)
        is_shared = right_shingles.take(positions, mode="clip") == left_shingles
        x = all_x[is_shared]
        y = all_y[positions[is_shared]]
        order = np.argsort(y / x, kind="stable")
        x, y = x[order], y[order]
        x_part = all_x.sum() - x.sum() + x.cumsum()
        y_part = all_y.sum() - y.cumsum()
        return float(np.sum(1 / (x_part / x + y_part / y)))

    def ceilings(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on ``similarity`` for each candidate; exact for uniform weights.

        If the shared shingles account for fractions p and q of the two texts' weights, then by
        concavity their similarity is at most 1 / (1 / p + 1 / q - 1).
        """
        (shingles, weights), sizes = (
            self.bag(text_idx),
            self.bounds[candidates + 1] - self.bounds[candidates],
        )
        shingle_idx = concat_ranges(self.bounds[candidates], sizes)
        starts = offsets(sizes)[:-1]
        x = np.append(weights, 0)[
            pd.Index(shingles).get_indexer(self.shingles[shingle_idx])
        ]
        y = self.weights[shingle_idx]
        p = np.add.reduceat(x, starts) / weights.sum()
        q = np.add.reduceat(y * (x > 0), starts) / np.add.reduceat(y, starts)
        return p * q / np.maximum(p + q - p * q, 1e-300)
