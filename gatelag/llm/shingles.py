"""Build shingle sets and rank shingles by ascending corpus frequency for prefix filtering.

Most shingles occur in only one set, and most sets have too many unique shingles to be similar to any other. Counting
therefore takes two passes: one over set prefixes to prune most sets, then one over all shingles of the remaining sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, explode, sort_array

from gatelag.llm import arrays
from gatelag.llm.arrays import HashIndex
from gatelag.llm.text import (
    ByteSpans,
    TextBuffer,
    iter_chunks,
    map_texts,
    sanitize_text,
    window_hashes,
    count_remaining_words,
)

_SHINGLES_PER_FLUSH = 500_000
_MAX_CACHED_SETS = 200_000
# The pruning pass extends each prefix by 1/N of the overlap required for a match.
_EXTENSION_ODDS = 8

# Each set samples 1 in N of its shingles. Frequently sampled shingles are hot keys, too common to send to one task.
_NOMINATION_ODDS = 256
_HOT_NOMINATION_THRESHOLD = 8
_MAX_HOT_SHINGLES = 1_000_000

# Rank bit layout, from high to low: frequency class, bucket, index within the bucket.
_CLASS_SHIFT, _BUCKET_SHIFT = 56, 28
_FIRST_HOT_CLASS = 64


def shingle_sets(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, and the per-text offsets.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = TextBuffer(strings).words()
    lowercased = ByteSpans(words.raw.lower(), words.starts, words.ends, words.offsets)
    windows = window_hashes(
        lowercased.hashes(), count_remaining_words(words.offsets), width
    )
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    valid_windows = windows[arrays.expand_ranges(words.offsets[:-1], counts)]
    shingles, _, offsets = arrays.distinct_in_segments(
        valid_windows, arrays.lengths_to_offsets(counts)
    )
    return shingles, offsets


def set_summary(text_column: str, width: int) -> Column:
    """Return a struct of each shingle set's ``set_hash``, ``size`` and ``nominees`` (a sample for finding hot keys)."""

    def summarize(strings: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(strings, width)
        set_hashes = arrays.segment_sums(shingles, offsets)
        sizes = np.diff(offsets)
        sample_indices = np.flatnonzero(
            arrays.mix64(shingles + np.repeat(set_hashes, sizes)) % _NOMINATION_ODDS
            == 0
        )
        samples = arrays.to_list_array(
            shingles[sample_indices].view(np.int64),
            np.searchsorted(sample_indices, offsets),
        )
        return arrays.to_struct_array(
            set_hash=set_hashes.view(np.int64),
            size=sizes.astype(np.int32),
            nominees=samples,
        )

    return map_texts(
        text_column, summarize, "set_hash long, size int, nominees array<long>"
    )


class ShingleCounter:
    """Find shingles shared by multiple sets. ``sets`` holds the ``set_summary`` of each distinct set in a corpus.

    Shingles are shuffled as arrays rather than rows and counted in buckets of about ``per_bucket``. Hot shingles
    (at most a million) are instead ranked by their sample counts and salted across all buckets.
    """

    def __init__(self, sets: DataFrame, text_column: str, width: int, per_bucket: int):
        self._text_column = text_column
        self._width = width
        self._per_bucket = per_bucket
        sample_counts = (
            sets.select(explode("nominees").alias("shingle")).groupBy("shingle").count()
        )
        hot_shingles = sample_counts.where(
            col("count") >= _HOT_NOMINATION_THRESHOLD
        ).orderBy(desc("count"), "shingle")
        table = hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow()
        shingles = table["shingle"].to_numpy().view(np.uint64)
        self._hot = HashIndex(shingles)
        self._nominations = table["count"].to_numpy()[np.argsort(shingles)]

    def suspects(self, docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
        """Return the candidate rows of ``sets`` that may share ``percent`` of their shingles with another set.

        Under any fixed ordering (here, by hash), the prefixes of similar sets share a shingle. Extending both prefixes
        raises that minimum overlap by the smaller extension (Wang, Li and Feng, 2012), so there are no false negatives.
        """

        def min_overlap_sql(size: str) -> str:
            return f"(({size}) * {percent}L + 99) div 100"

        def extended_prefix_length(size: int) -> int:
            suffix_length = (size * percent + 99) // 100 - 1
            return size - suffix_length + suffix_length // _EXTENSION_ODDS

        overlap_counts = (
            self._shared(docs, sets, extended_prefix_length)
            .groupBy("set_hash")
            .agg(count("*").alias("met"))
        )
        required_overlap = f"1 + ({min_overlap_sql(min_overlap_sql('size'))} - 1) div {_EXTENSION_ODDS}"
        return (
            sets.join(overlap_counts, "set_hash")
            .where(f"met >= {required_overlap}")
            .drop("met")
        )

    def with_shared(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Add a ``shared`` column to the ``sets`` of ``docs`` with the ranks of their shared shingles, rarest first."""
        by_set = (
            self._shared(docs, sets, lambda size: size)
            .repartition("set_hash")
            .groupBy("set_hash")
        )
        return by_set.agg(sort_array(collect_list("rank")).alias("shared")).join(
            sets, "set_hash"
        )

    def _shared(
        self, docs: DataFrame, sets: DataFrame, sent_length: Callable[[int], int]
    ) -> DataFrame:
        """Return ``(set_hash, rank)`` for each shingle in a set's prefix that is also in another set's prefix."""
        hot, sample_counts = self._hot, self._nominations
        buckets = math.ceil(
            sent_length(sets.agg(F.sum("size")).first()[0] or 1) / self._per_bucket
        )

        def rank_postings(postings: pa.Table) -> pa.Table:
            return _rank_bucket(postings, hot, sample_counts)

        assign_buckets = partial(
            _bucket_partition_shingles,
            width=self._width,
            sent_length=sent_length,
            buckets=buckets,
            hot=hot,
        )
        texts = docs.select(sanitize_text(self._text_column).alias("text"))
        bucketed = texts.mapInArrow(
            assign_buckets, "bucket long, set_hashes array<long>, shingles array<long>"
        )
        return bucketed.groupBy("bucket").applyInArrow(
            rank_postings, "set_hash long, rank long"
        )


def _bucket_partition_shingles(
    batches: Iterator[pa.RecordBatch],
    width: int,
    sent_length: Callable[[int], int],
    buckets: int,
    hot: HashIndex,
) -> Iterator[pa.RecordBatch]:
    """Assign each shingle to a bucket, skipping duplicates of sets this task recently emitted."""
    seen: set[int] = set()
    buffer: dict[int, np.ndarray] = {}
    n_buffered_shingles = 0
    for strings in (chunk for batch in batches for chunk in iter_chunks(batch["text"])):
        shingles, offsets = shingle_sets(strings, width)
        set_hashes = arrays.segment_sums(shingles, offsets).tolist()
        for set_hash, start, size in zip(
            set_hashes, offsets.tolist(), np.diff(offsets).tolist()
        ):
            if size and set_hash not in seen:
                seen.add(set_hash)
                buffer[set_hash] = shingles[start : start + sent_length(size)].copy()
                n_buffered_shingles += len(buffer[set_hash])
        if n_buffered_shingles >= _SHINGLES_PER_FLUSH:
            yield _build_bucket_batch(buffer, buckets, hot)
            buffer, n_buffered_shingles = {}, 0
        if len(seen) > _MAX_CACHED_SETS:
            seen.clear()
    if buffer:
        yield _build_bucket_batch(buffer, buckets, hot)


def _build_bucket_batch(
    sets: dict[int, np.ndarray], buckets: int, hot: HashIndex
) -> pa.RecordBatch:
    shingles = np.concatenate(list(sets.values()))
    set_hashes = np.repeat(
        np.array(list(sets), np.uint64), [len(members) for members in sets.values()]
    )
    bucket_keys = shingles.copy()
    hot_positions, _ = hot.find(shingles)
    bucket_keys[hot_positions] += set_hashes[hot_positions]
    bucket_ids = (bucket_keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
            "set_hashes": arrays.to_list_array(
                set_hashes[order].view(np.int64), offsets
            ),
            "shingles": arrays.to_list_array(shingles[order].view(np.int64), offsets),
        }
    )


def _rank_bucket(
    postings: pa.Table, hot: HashIndex, sample_counts: np.ndarray
) -> pa.Table:
    set_hashes, shingles = (
        arrays.from_list_array(postings[name])[0].view(np.uint64)
        for name in ("set_hashes", "shingles")
    )
    sorted_shingles = np.sort(shingles)
    indices, _ = HashIndex(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    ).find(shingles)
    indices = np.append(indices, hot.find(shingles)[0])
    indices = indices[np.lexsort([set_hashes[indices], shingles[indices]])]
    distinct_indices = indices[
        arrays.run_offsets(shingles[indices], set_hashes[indices])[:-1]
    ]
    set_hashes = set_hashes[distinct_indices]
    shingles = shingles[distinct_indices]

    offsets = arrays.run_offsets(shingles)
    shingle_ids = arrays.offsets_to_segment_ids(offsets)
    frequencies = np.diff(offsets)[shingle_ids]
    ranks = (
        _frequency_class(frequencies) << _CLASS_SHIFT
        | postings["bucket"][0].as_py() << _BUCKET_SHIFT
        | shingle_ids
    )
    hot_positions, slots = hot.find(shingles)
    ranks[hot_positions] = (
        _FIRST_HOT_CLASS + _frequency_class(sample_counts[slots])
    ) << _CLASS_SHIFT | slots
    shared = pa.table({"set_hash": set_hashes.view(np.int64), "rank": ranks}).filter(
        ranks >> _CLASS_SHIFT > 0
    )
    return shared.sort_by("set_hash")


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts).astype(np.int64)
