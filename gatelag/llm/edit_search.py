"""Fuzzy search of many texts for passages within a maximum word-level edit distance of any of many items.

By the pigeonhole principle, if an item that allows k edits is split into k + 1 pieces, any matching passage contains
at least one piece unchanged. Edit distance therefore only needs to be computed around exact piece matches.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from gatelag.llm import arrays
from gatelag.llm.arrays import HashIndex
from gatelag.llm.text import tokenize_words, window_hashes, count_remaining_words

# Longer pieces are indexed by a prefix of this many words, which still finds every occurrence.
_MAX_KEY_LENGTH = 6
_HITS_AT_ONCE = 500_000


def substring_distance(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the distance matrix is encoded as two bit vectors
    marking its +1 and -1 vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    match_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = (full_mask + 1) >> 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return min_distance


class PieceIndex:
    """Index of the pieces of items with at least ``min_words`` words, allowing ``error_percent`` percent edits each."""

    def __init__(self, items: pa.Array, error_percent: int, min_words: int):
        words = tokenize_words(items)
        self._hashes = words.hashes()
        self._offsets = words.offsets
        self._lengths = words.counts
        self._budgets = self._lengths * error_percent // 100

        piece_counts = np.where(
            self._lengths >= max(min_words, 1), self._budgets + 1, 0
        )
        item_ids = np.repeat(np.arange(len(items)), piece_counts)
        piece_idx = arrays.expand_ranges(np.zeros_like(piece_counts), piece_counts)
        starts, ends = (
            idx * self._lengths[item_ids] // piece_counts[item_ids]
            for idx in (piece_idx, piece_idx + 1)
        )
        widths = np.minimum(ends - starts, _MAX_KEY_LENGTH)
        self._widths = np.unique(widths).tolist()

        key_offsets = arrays.lengths_to_offsets(widths)
        key_words = self._hashes[
            arrays.expand_ranges(self._offsets[item_ids] + starts, widths)
        ]
        keys = window_hashes(
            key_words, count_remaining_words(key_offsets), _MAX_KEY_LENGTH
        )[key_offsets[:-1]]
        order = np.argsort(keys)
        self._keys = HashIndex(keys)
        self._key_offsets = arrays.run_offsets(keys[order])
        self._piece_items = item_ids[order]
        self._piece_starts = starts[order]

    def search(self, strings: pa.Array) -> list[dict[int, int]]:
        """Return, for each text, ``{item index: edit distance}`` for the items that match within their edit limit."""
        words = tokenize_words(strings)
        hashes = words.hashes()
        matches: list[dict[int, int]] = [{} for _ in range(len(strings))]
        for text_id, item_id, start, end in self._windows(hashes, words.offsets):
            min_distance = matches[text_id].get(item_id, self._budgets[item_id] + 1)
            if min_distance and end - start > self._lengths[item_id] - min_distance:
                pattern = self._hashes[
                    self._offsets[item_id] : self._offsets[item_id + 1]
                ]
                if (
                    distance := substring_distance(
                        pattern.tolist(), hashes[start:end].tolist()
                    )
                ) < min_distance:
                    matches[text_id][item_id] = distance
        return matches

    def _windows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate windows ``(text_id, item_id, start, end)`` around exact piece matches."""
        if not self._widths:
            return
        remaining_words = count_remaining_words(offsets)
        hits = [
            self._keys.find(window_hashes(hashes, remaining_words, width))
            for width in self._widths
        ]
        positions, slots = (np.concatenate(column) for column in zip(*hits))
        order = np.argsort(positions)
        positions, slots = positions[order], slots[order]
        piece_counts = self._key_offsets[slots + 1] - self._key_offsets[slots]
        for batch in arrays.slice_by_weight(piece_counts, _HITS_AT_ONCE):
            piece_ids = arrays.expand_ranges(
                self._key_offsets[slots[batch]], piece_counts[batch]
            )
            yield from self._merged_windows(
                np.repeat(positions[batch], piece_counts[batch]), piece_ids, offsets
            )

    def _merged_windows(
        self, positions: np.ndarray, piece_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        item_ids = self._piece_items[piece_ids]
        aligned_starts = positions - self._piece_starts[piece_ids]
        order = np.lexsort([aligned_starts, item_ids, text_ids])
        text_ids = text_ids[order]
        item_ids = item_ids[order]
        aligned_starts = aligned_starts[order]
        starts = np.maximum(aligned_starts - self._budgets[item_ids], offsets[text_ids])
        ends = np.minimum(
            aligned_starts + self._lengths[item_ids] + self._budgets[item_ids],
            offsets[text_ids + 1],
        )
        runs = arrays.run_offsets(
            text_ids, item_ids, np.cumsum(starts > np.roll(ends, 1))
        )
        first, last = runs[:-1], runs[1:] - 1
        return zip(
            text_ids[first].tolist(),
            item_ids[first].tolist(),
            starts[first].tolist(),
            ends[last].tolist(),
        )
