"""Numerical routines for interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

At the highest order, an n-gram's count is its number of occurrences. Lower orders use the continuation count,
the number of distinct symbols that precede it. Each context has four statistics over the n-grams that extend it:
the sum of all counts, the sum of counts above 1, the number with a count of 2, and the number with a count above 2.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Discounts for counts of 0, 1, 2 and 3 or more, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def counts_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of n-grams with a count of 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), weights, minlength=6)[
        1:5
    ].astype(np.int64)


def estimate_discounts(n_with_count: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3 or more from the output of ``counts_of_counts``."""
    if min(n_with_count) > 0:
        scale = n_with_count[0] / (n_with_count[0] + 2 * n_with_count[1])
        estimates = [
            count - (count + 1) * scale * n_with_count[count] / n_with_count[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(_FALLBACK_DISCOUNTS)


def context_stats(counts: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to the four statistics of its context."""
    return [
        counts,
        counts * (counts > 1),
        (counts == 2).view(np.uint8),
        (counts > 2).view(np.uint8),
    ]


def interpolate_probabilities(
    counts: np.ndarray,
    stats: np.ndarray,
    discounts: np.ndarray,
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Compute interpolated probabilities from counts, rows of context statistics and lower-order probabilities.

    An unseen context backs off entirely to the lower-order probability.
    """
    total, repeated_total, n_count_2, n_count_3_plus = stats.T
    backoff_mass = (
        (total - repeated_total) * discounts[1]
        + n_count_2 * discounts[2]
        + n_count_3_plus * discounts[3]
        + (total == 0)
    )
    return (
        counts - discounts[np.minimum(counts, 3)] + backoff_mass * lower_order_probs
    ) / np.maximum(total, 1)
