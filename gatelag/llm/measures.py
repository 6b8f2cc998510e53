"""Word, symbol and repetition counts over full texts, used by quality rules and labelling functions."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from gatelag.llm import arrays
from gatelag.llm.text import (
    CONTINUATION,
    TextBuffer,
    byte_class,
    window_hashes,
    count_remaining_words,
)

REPEAT_WINDOW = 5

_SYMBOL = byte_class(rb"[#*$%&|<>]")


class TextMetrics:
    """Metrics for a batch of texts.

    Each ``n_`` attribute holds one count per text. Words and lines are compared for exact equality by 64-bit hash.
    """

    def __init__(self, strings: pa.Array):
        self.texts = TextBuffer(strings)
        self.words = self.texts.words()
        self.word_hashes = self.words.hashes()
        self.n_words = self.words.counts
        self.n_symbols = self.texts.count(_SYMBOL)

        self._lines = self.texts.lines()
        self._words_before_line_end = np.searchsorted(
            self.words.starts, self._lines.ends
        )
        self._line_has_word = np.diff(self._words_before_line_end, prepend=0) > 0
        self.n_lines = self._lines.total(self._line_has_word)

    @cached_property
    def n_word_chars(self) -> np.ndarray:
        """Number of Unicode code points in words."""
        return self.words.total(self.words.lengths) - self.texts.count(CONTINUATION)

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return np.diff(
            arrays.distinct_in_segments(self.word_hashes, self.words.offsets)[2]
        )

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Number of words immediately followed by the same word."""
        is_repeated = self.word_hashes == np.roll(self.word_hashes, -1)
        return self.words.total(
            is_repeated & (count_remaining_words(self.words.offsets) > 1)
        )

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        hashes = self._lines.hashes()[self._line_has_word]
        return self.n_lines - np.diff(
            arrays.distinct_in_segments(
                hashes, arrays.lengths_to_offsets(self.n_lines)
            )[2]
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by 5-grams that occur more than once in the text, including the first occurrence."""
        remaining_words = count_remaining_words(self.words.offsets)
        ngram_hashes = window_hashes(self.word_hashes, remaining_words, REPEAT_WINDOW)
        ngram_hashes += (
            arrays.offsets_to_segment_ids(self.words.offsets).view(np.uint64)
            * arrays.GOLDEN_GAMMA
        )
        sorted_hashes = np.sort(ngram_hashes[remaining_words >= REPEAT_WINDOW])
        starts, _ = arrays.HashIndex(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        ).find(ngram_hashes)
        is_covered = np.zeros(len(ngram_hashes), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[starts + offset] = True
        return self.words.total(is_covered)

    def lines_ending_in(self, word_mask: np.ndarray) -> np.ndarray:
        """Count the lines in each text whose last word is selected by ``word_mask``."""
        last_word_idx = self._words_before_line_end[self._line_has_word] - 1
        return arrays.segment_sums(
            word_mask[last_word_idx], arrays.lengths_to_offsets(self.n_lines)
        )
