"""Estimate the means of scores in [-1, 1] to a given tolerance by adaptive sampling."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

SILHOUETTE_TOLERANCE = 0.01

# Error bound in standard errors; it is exceeded about once in 15,000 estimates.
_STANDARD_ERRORS = 4

# A sample of size n may miss a fraction 10 / n of the users, whose scores may differ by up to 2.
_UNSEEN_OUTLIER_FACTOR = 20


class SampleStats(NamedTuple):
    """Sample size, means and largest standard deviation of one or more scores."""

    users: int
    means: Sequence[float | None]
    spread: float


def estimate_means(
    tolerance: float, population_size: int, score_sample: Callable[[int], SampleStats]
) -> Sequence[float | None]:
    """Call ``score_sample`` with growing sample sizes until its means are within ``tolerance``.

    The error bound depends on the observed standard deviation and the unsampled fraction of users.
    It is 0 once the whole population is sampled, so a tolerance of 0 gives the exact means.
    """
    sample_size = (
        math.ceil(2 * _UNSEEN_OUTLIER_FACTOR / tolerance)
        if tolerance > 0
        else population_size
    )
    while True:
        num_sampled, means, stddev = score_sample(sample_size)
        if _error_bound(num_sampled, population_size, stddev) <= tolerance:
            return means
        sample_size = math.ceil(1.25 * sample_size)
        while _error_bound(sample_size, population_size, stddev) > 0.9 * tolerance:
            sample_size = math.ceil(1.1 * sample_size)


def _error_bound(sample_size: int, population_size: int, stddev: float) -> float:
    if sample_size >= population_size:
        return 0.0
    unsampled_fraction = 1 - sample_size / population_size
    sample_size = max(sample_size, 1)
    return max(
        _STANDARD_ERRORS * stddev * math.sqrt(unsampled_fraction / sample_size),
        _UNSEEN_OUTLIER_FACTOR * unsampled_fraction / sample_size,
    )
