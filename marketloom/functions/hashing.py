"""Deterministic pseudorandom numbers for tasks, derived from row contents rather than row order."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def exponential_draws(keys: np.ndarray) -> np.ndarray:
    """Draw one sample per 64-bit key from the exponential distribution with mean 1."""
    return -np.log(((splitmix64(keys) >> 12) + 0.5) / 2**52)
