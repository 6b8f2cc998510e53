"""Poisson bootstrap sampling for flights aggregated into cells."""

from __future__ import annotations

import numpy as np

from gatelag.operators.split import SEED

# Beyond this many standard deviations from the mean, Poisson probabilities are negligible at double precision.
_POISSON_TAIL_WIDTH = 20


def bootstrap_counts(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return the number of flights drawn per sample and cell. Each column of ``keys`` is a cell's integer key.

    As in MLlib, each flight is drawn Poisson(1) times, so a cell's count is Poisson(weight). Counts are derived
    from a hash of the cell key, so they are deterministic regardless of partitioning or task retries.
    """
    hashes = np.full(len(weights), SEED, np.uint64)
    for key in keys:
        hashes = _splitmix64(hashes + key.astype(np.int64).view(np.uint64))
    counts = np.empty((n_samples, len(weights)), np.int64)
    order = weights.argsort()
    means, group_starts = np.unique(weights[order], return_index=True)
    for mean, cell_indices in zip(means, np.split(order, group_starts[1:])):
        uniform_draws = (
            _splitmix64(
                hashes[cell_indices] + np.arange(n_samples, dtype=np.uint64)[:, None]
            )
            / 2.0**64
        )
        counts[:, cell_indices] = _poisson_quantiles(float(mean), uniform_draws)
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash element-wise."""
    values = values * 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _poisson_quantiles(mean: float, probabilities: np.ndarray) -> np.ndarray:
    lower = max(int(mean - _POISSON_TAIL_WIDTH * mean**0.5), 0)
    upper = int(mean + _POISSON_TAIL_WIDTH * mean**0.5)
    log_weights = np.append(0, np.log(mean / np.arange(lower + 1, upper + 1)).cumsum())
    cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
    return lower + (cumulative_weights / cumulative_weights[-1]).searchsorted(
        probabilities
    )
