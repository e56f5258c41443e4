"""Binomial distribution helpers used to derive thresholds for the randomised joins."""

import math

import numpy as np


def binomial_pmf(n_trials: int, p: float) -> np.ndarray:
    """Return the probability of each success count from 0 to ``n_trials``, given success probability ``p``."""
    return np.array(
        [
            math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
            for k in range(n_trials + 1)
        ]
    )


def binomial_lower_bound(n_trials: int, p: float, alpha: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= alpha``, where ``X ~ Binomial(n_trials, p)``."""
    return int(np.searchsorted(np.cumsum(binomial_pmf(n_trials, p)), alpha, "right"))
