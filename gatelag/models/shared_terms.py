"""Decompose flight features into three additive terms that are shared across flights.

A flight's input vector is the sum of a scheduled departure term, a route term and a takeoff term. Few flights match
on all three, but each term has far fewer distinct values than there are flights. A linear model's score for a term
can therefore be computed once and reused for all flights that share it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from gatelag.models.blocks import narrowed
from gatelag.schema import FEATURES

# Number of flights whose terms are deduplicated together. Bounds task memory regardless of partition size.
_FLIGHTS_PER_RUN = 1_500_000
# Large enough to amortize NumPy call overhead, and small enough for a block's odds to fit in the CPU cache.
_FLIGHTS_PER_BLOCK = 5000
# Below this many flights per term, the lookups save less time than it takes to precompute the terms.
_MIN_FLIGHTS_PER_TERM = 3

_DEPARTURE_INDEX = FEATURES.index("crs_dep_time")
_OTHER_TIME_INDICES = [FEATURES.index(name) for name in ("dep_time", "crs_arr_time")]
_ROUTE_INDICES = [
    FEATURES.index(name) for name in ("crs_arr_time", "crs_elapsed_time", "distance")
]
# Row indices of each term, with the other times relative to the scheduled departure. The last term has the intercept.
_TERM_ROWS = (
    [_DEPARTURE_INDEX],
    _ROUTE_INDICES,
    [
        row
        for row in range(len(FEATURES) + 1)
        if row not in (_DEPARTURE_INDEX, *_ROUTE_INDICES)
    ],
)

# The flight inputs, each flight's index into the unique terms of each type, and the unique terms themselves.
# Only the first block of a run includes the unique terms; subsequent blocks reuse them.
SharedTermBlock = tuple[np.ndarray, list[np.ndarray], Sequence[np.ndarray]]


def share_terms(blocks: Iterable[np.ndarray]) -> Iterator[SharedTermBlock | np.ndarray]:
    """Yield a partition's flights with deduplicated terms. Blocks with too few shared terms pass through unchanged."""
    run_blocks, num_flights = [], 0
    for block in blocks:
        run_blocks.append(block)
        num_flights += block.shape[1]
        if num_flights >= _FLIGHTS_PER_RUN:
            yield from _build_shared_term_blocks(run_blocks)
            run_blocks, num_flights = [], 0
    if run_blocks:
        yield from _build_shared_term_blocks(run_blocks)


def compute_term_scores(
    terms: Sequence[np.ndarray], weights: np.ndarray, centres: np.ndarray
) -> list[np.ndarray]:
    """Return a score row per term, by term type. A flight's three rows sum to ``weights @ (inputs - centres)``."""
    weights, centres = weights.copy(), centres.copy()
    weights[:, _DEPARTURE_INDEX] += weights[:, _OTHER_TIME_INDICES].sum(axis=1)
    centres[_OTHER_TIME_INDICES] -= centres[_DEPARTURE_INDEX]
    return [
        (term_values.T - centres[rows]) @ weights[:, rows].T
        for term_values, rows in zip(terms, _TERM_ROWS)
    ]


def _build_shared_term_blocks(
    run_blocks: Sequence[np.ndarray],
) -> Iterator[SharedTermBlock | np.ndarray]:
    inputs = np.hstack(run_blocks)
    shifted = list(inputs)
    for row in _OTHER_TIME_INDICES:
        shifted[row] = narrowed(inputs[row].astype(np.int64) - inputs[_DEPARTURE_INDEX])
    terms, term_indices = zip(
        *[
            _unique_columns(np.array([shifted[row] for row in rows]))
            for rows in _TERM_ROWS
        ]
    )
    if inputs.shape[1] < _MIN_FLIGHTS_PER_TERM * sum(
        term_values.shape[1] for term_values in terms
    ):
        yield from run_blocks
        return
    # Sort flights by route to improve the cache locality of term lookups.
    order = term_indices[_TERM_ROWS.index(_ROUTE_INDICES)].argsort(kind="stable")
    for start in range(0, len(order), _FLIGHTS_PER_BLOCK):
        block_indices = order[start : start + _FLIGHTS_PER_BLOCK]
        yield inputs.take(block_indices, axis=1), [
            indices.take(block_indices) for indices in term_indices
        ], (() if start else terms)


def _unique_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique columns of a matrix and the inverse indices that map each original column to them."""
    order = np.lexsort(values)
    sorted_values = values.take(order, axis=1)
    is_first_occurrence = np.append(
        True, (sorted_values[:, 1:] != sorted_values[:, :-1]).any(axis=0)
    )
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = is_first_occurrence.cumsum() - 1
    return sorted_values[:, is_first_occurrence], narrowed(inverse_indices)
