"""Good-Turing discounts for Katz backoff."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Discounted counts are fixed-point integers, with this many units per occurrence.
COUNT_SCALE = 1 << 16

# Minimum discount, applied even to reliable counts so that every history has backoff mass.
BACKOFF_RESERVE = COUNT_SCALE // 16

# The log-log slope of the counts of counts under Zipf's law.
_ZIPF_SLOPE = -2.0


@dataclass(frozen=True)
class Discounts:
    """Fixed-point discounts indexed by n-gram count. Higher counts use the last entry."""

    amounts: tuple[int, ...] = (0,)

    @classmethod
    def good_turing(cls, counts_of_counts: Sequence[int]) -> Discounts:
        """Estimate Katz discounts from the number of n-grams seen once, twice and so on.

        The highest count is treated as reliable. Duplicate texts cause spikes in the counts of
        counts, so they are smoothed with a precision-weighted log-log linear fit (Gale and Sampson,
        1995). This makes the discounted count increase with the raw count. If there is too little
        data to fit a slope that yields discounts, the Zipf slope is used instead.
        """
        counts = np.arange(1, len(counts_of_counts) + 1)
        freqs = np.array(counts_of_counts, float)
        slope, mask = 0.0, freqs > 0
        if mask.sum() > 1:
            slope, _ = np.polyfit(
                *np.log([counts[mask], freqs[mask]]), 1, w=np.sqrt(freqs[mask])
            )
        exponent = 1 + (slope if slope < -1.01 else _ZIPF_SLOPE)
        low_counts = counts[:-1]
        cutoff_term = counts[-1] ** exponent
        ratios = ((1 + 1 / low_counts) ** exponent - cutoff_term) / (1 - cutoff_term)
        amounts = np.clip(
            (1 - ratios) * low_counts * COUNT_SCALE,
            BACKOFF_RESERVE,
            low_counts * (COUNT_SCALE - 1),
        )
        return cls((0, *map(round, amounts.tolist()), BACKOFF_RESERVE))

    def freed(self, counts: np.ndarray) -> np.ndarray:
        return np.take(self.amounts, counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts * COUNT_SCALE - self.freed(counts)
