"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of segment offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Sums of uint64 hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct_in_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, their counts, and the new offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_boundary[offsets] = True
    run_bounds = np.flatnonzero(is_boundary)
    return (
        sorted_values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, offsets),
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most ``max_weight``. An oversized element gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), lengths_to_offsets(
        combined.value_lengths().to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class HashIndex:
    """A static set of uint64 hashes, optimized for lookups that mostly miss. ``keys`` holds the sorted hashes."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._mask = (1 << min(len(self.keys).bit_length() + 5, 24)) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self.keys.view(np.int64) & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their corresponding indices in ``keys``."""
        candidates = np.flatnonzero(self._occupied[hashes.view(np.int64) & self._mask])
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
