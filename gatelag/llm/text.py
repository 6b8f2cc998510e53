"""Vectorised splitting and hashing of words and lines over UTF-8 bytes, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from gatelag.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_weight,
    lengths_to_offsets,
    mix64,
    segment_sums,
)

CHUNK_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for ``TextBuffer.where`` that flags the bytes matching a regular expression."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LINE_FEED = byte_class(rb"\n")
CONTINUATION = byte_class(rb"[\x80-\xBF]")
ALPHANUMERIC = byte_class(rb"[A-Za-z0-9\x80-\xFF]")
# Translation table: uppercase letters to X, lowercase letters and non-ASCII bytes to x, and digits to 9.
SHAPES = re.sub(
    rb"[0-9]",
    b"9",
    re.sub(rb"[A-Z]", b"X", re.sub(rb"[a-z\x80-\xFF]", b"x", bytes(range(256)))),
)


@dataclass(frozen=True)
class ByteSpans:
    """Ordered byte ranges of ``raw``. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer or boolean values for each text."""
        return segment_sums(values, self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        lengths = self.lengths
        lane_counts = (lengths + 7) >> 3
        lane_offsets = lengths_to_offsets(lane_counts)
        positions = np.repeat(
            self.starts - 8 * lane_offsets[:-1], lane_counts
        ) + np.arange(0, 8 * lane_offsets[-1], 8)
        remaining = np.repeat(self.ends, lane_counts) - positions
        lanes = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))[
            positions
        ]
        lanes &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        lanes += remaining.view(np.uint64) * GOLDEN_GAMMA
        return segment_sums(mix64(lanes), lane_offsets)


class TextBuffer:
    """Non-null texts in one byte buffer. Each is followed by a line feed, so no word or line crosses texts."""

    def __init__(self, strings: pa.Array):
        encoded = strings.cast(pa.large_binary()).to_pylist()
        self.raw = b"\n".join([*encoded, b""])
        self.bounds = lengths_to_offsets(pc.binary_length(strings).to_numpy() + 1)

    def where(self, byte_table: bytes) -> np.ndarray:
        """Return the positions of the bytes in the given byte class."""
        return np.flatnonzero(np.frombuffer(self.raw.translate(byte_table), bool))

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in the given byte class for each text."""
        return np.diff(np.searchsorted(self.where(byte_table), self.bounds))

    def words(self, byte_table: bytes = NOT_SPACE) -> ByteSpans:
        """Return the maximal runs of bytes in the given byte class. By default, split on ASCII whitespace."""
        in_word = np.frombuffer(b"\0" + self.raw.translate(byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> ByteSpans:
        """Split on line feeds, keeping empty lines."""
        ends = self.where(LINE_FEED)
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> ByteSpans:
        return ByteSpans(self.raw, starts, ends, np.searchsorted(starts, self.bounds))


def tokenize_words(strings: pa.Array) -> ByteSpans:
    """Split texts into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(strings), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return TextBuffer(normalized).words(ALPHANUMERIC)


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """For each word, count the words remaining in its text, including itself."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def window_hashes(
    word_hashes: np.ndarray, remaining: np.ndarray, width: int
) -> np.ndarray:
    """Hash the sliding window of ``width`` words starting at each word, or the ``remaining`` words if fewer."""
    windows = word_hashes.copy()
    for step in range(1, width):
        extended = mix64(windows[:-step])
        extended += word_hashes[step:]
        np.copyto(windows[:-step], extended, where=remaining[:-step] > step)
    return mix64(windows)


def iter_chunks(strings: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, so memory use scales with ``max_bytes`` or the longest text, not the batch size."""
    for chunk_slice in slice_by_weight(
        pc.binary_length(strings).to_numpy() + 1, max_bytes
    ):
        yield strings[chunk_slice]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes, unless the session already configures a size.

    Each batch is buffered several times off-heap and holds thousands of texts by default.
    """
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to text Python can decode, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def map_texts(
    column: str | Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of a text column as an Arrow UDF, producing one value per text."""

    def apply(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in iter_chunks(strings, chunk_bytes)]
        )

    return arrow_udf(apply, result_type)(sanitize_text(column))
