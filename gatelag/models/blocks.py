"""Store numeric columns on the executors as NumPy blocks, for iterative fits that make a hundred or more passes."""

from __future__ import annotations

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, shiftleft

import gatelag
from gatelag.schema import SHORT_INTEGER_BITS

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(gatelag)

# The JVM already holds blocks as bytes. A serialised storage level would compress them and decompress on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Bounds on rows per task. Below the minimum, a task isn't worth its startup overhead.
_FEWEST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 4_000_000
# More GC-tracked objects than this means the worker has imported a library since the last gc.freeze().
_MANY_OBJECTS = 20_000
# Enough Arrow batches to amortise NumPy's per-call overhead while still fitting in a core's cache.
_BATCHES_PER_CHUNK = 4
_WORD_BITS = 64

Sums = TypeVar("Sums")


def as_blocks(rows: DataFrame, n_rows: int, dtype: type) -> RDD[np.ndarray]:
    """Convert ``rows`` to one (columns, rows) matrix per Arrow batch. ``n_rows`` determines the partition count."""
    return _dealt(_pack_blocks(rows), n_rows).map(
        lambda row: _unpack_block(row.block, dtype)
    )


def as_numbered_blocks(
    tables: Sequence[DataFrame], dtype: type
) -> RDD[tuple[int, np.ndarray]]:
    """Convert several materialised tables to one RDD of (table index, block) pairs.

    The tables share partitions, so a pass over all of them launches no more tasks than a pass over one large table.
    """

    def unpack(rows: Iterable[Row]) -> Iterator[tuple[int, np.ndarray]]:
        buffers = defaultdict(list)
        for block, table_idx in rows:
            buffers[table_idx].append(_unpack_block(block, dtype))
            if len(buffers[table_idx]) == _BATCHES_PER_CHUNK:
                yield table_idx, np.hstack(buffers.pop(table_idx))
        yield from (
            (table_idx, np.hstack(remaining))
            for table_idx, remaining in buffers.items()
        )

    n_rows = reduce(DataFrame.union, [df.select() for df in tables]).count()
    packed_dfs = [
        _pack_blocks(df).withColumn("number", lit(table_idx))
        for table_idx, df in enumerate(tables)
    ]
    return _dealt(reduce(DataFrame.union, packed_dfs), n_rows).mapPartitions(unpack)


def _pack_blocks(rows: DataFrame) -> DataFrame:
    """Serialise each Arrow batch into one ``block``, downcasting integer columns before the shuffle."""
    words, layout = _bit_pack_columns(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [column.to_numpy() for column in batch.columns]
            columns = [
                (arrays[i] >> shift).astype(f"int{bits}") if bits else arrays[i]
                for i, shift, bits in layout
            ]
            block = [
                narrowed(column) if column.dtype.kind == "i" else column
                for column in columns
            ]
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return rows.select(words).mapInArrow(pack, "block binary")


def _bit_pack_columns(
    rows: DataFrame,
) -> tuple[list[Column], list[tuple[int, int, int]]]:
    """Bit-pack short integer columns into 64-bit words, since Arrow's cost is per value regardless of width.

    Return the output columns and each input column's (word index, bit offset, bit width). Width 0 means not packed.
    """
    words, layout, offset = [], [], _WORD_BITS
    for name, data_type in rows.dtypes:
        bits = SHORT_INTEGER_BITS.get(data_type, 0)
        column = col(f"`{name}`")
        if bits:
            column = column.cast("bigint").bitwiseAND(2**bits - 1)
        if bits and offset + bits <= _WORD_BITS:
            words[-1] = words[-1].bitwiseOR(shiftleft(column, offset))
        else:
            words.append(column)
            offset = 0
        layout.append((len(words) - 1, offset, bits))
        offset += bits or _WORD_BITS
    return [word.alias(f"word{i}") for i, word in enumerate(words)], layout


def _unpack_block(block: bytes, dtype: type) -> np.ndarray:
    return np.array(pickle.loads(block), dtype)


def _dealt(packed_df: DataFrame, n_rows: int) -> RDD[Row]:
    n_cores = packed_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(
            min(n_rows / _FEWEST_ROWS_PER_TASK, n_cores),
            n_rows / _MOST_ROWS_PER_TASK,
            1,
        )
    )
    return packed_df.repartition(n_partitions).rdd


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest dtype that fits, since every pass sends the blocks to the Python workers."""
    return numbers.astype(
        np.min_scalar_type(min(int(numbers.min()), -1 - int(numbers.max())))
    )


def sum_over(
    blocks: RDD,
    aggregate: Callable[[Iterable], Sums],
    combine: Callable[[Sums, Sums], Sums],
) -> Sums:
    """Apply ``aggregate`` to each partition in a single pass, then ``combine`` the results in partition order."""

    def aggregate_partition(partition: Iterable) -> Iterator[Sums]:
        # Workers run GC after every task. Freeze library objects, since scanning them takes longer than a short task.
        if len(gc.get_objects()) > _MANY_OBJECTS:
            gc.freeze()
        yield aggregate(partition)

    return blocks.mapPartitions(aggregate_partition).reduce(combine)
