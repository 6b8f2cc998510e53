"""Exact earliest-deadline-first (EDF) scheduling of single-slot blocks, without iterating over the slots.

The timeline is recursively halved into spans. For every span containing a block's release time, a bottom-up pass
records whether the block would overflow that span if it started with no backlog. Backlogged blocks can only displace
others and fit in any slot of the span, so a span of ``n`` slots schedules the ``n`` earliest deadlines among the
backlog and its own non-overflowing blocks. A top-down pass uses this rule to assign the blocks of each span to its two
halves, until each span is a single slot.

Only blocks that could cross a span boundary, at most one per stream, propagate to longer spans; the rest are aggregated
into counts. The number of rows sorted together therefore depends on the number of streams, not the schedule length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, getbit, lit, shiftleft, shiftright, when

from gatelag.sources.scratch import ScratchTables

_LEVELS_PER_SHUFFLE = 6


def schedule_earliest_deadline_first(
    blocks: DataFrame, num_slots: int, scratch: ScratchTables
) -> DataFrame:
    """Add a ``slot`` column to ``(stream, release, deadline)`` rows, breaking deadline ties by ascending stream.

    All deadlines must be feasible and at most ``num_slots``. The result reads from tables in ``scratch``.
    """
    initial_df = blocks.withColumns(
        {"size": lit(1).cast("long"), "left_over": lit(0).cast("long")}
    )
    return _assign_slots(initial_df, 0, (num_slots - 1).bit_length(), scratch).select(
        *blocks.columns, "slot"
    )


def _assign_slots(
    blocks: DataFrame, low: int, max_level: int, scratch: ScratchTables
) -> DataFrame:
    """Set ``slot`` to the start of each block's assigned span of ``2**low`` slots, out of ``2**max_level`` in total."""
    high = min(low + _LEVELS_PER_SHUFFLE, max_level)
    blocks = blocks.withColumn("span", shiftright("release", high)).repartition("span")
    for level in range(low + 1 if low else 0, min(high + 1, max_level)):
        blocks = _mark_overflow(blocks, level)
    blocks = blocks.withColumn("slot", shiftleft("span", high))
    if high < max_level:
        blocks = scratch.store(blocks, "spans")
        can_cross = col("deadline") > col("slot") + 2**high
        counts_df = (
            blocks.where(~can_cross)
            .groupBy(col("slot").alias("release"))
            .agg(F.sum("size").alias("size"))
        )
        agg_df = counts_df.withColumns(
            {"deadline": col("release") + 2**high, "left_over": lit(0)}
        )
        crossing_df = _assign_slots(
            blocks.where(can_cross).unionByName(agg_df, allowMissingColumns=True),
            high,
            max_level,
            scratch,
        )
        blocks = blocks.where(~can_cross).unionByName(
            crossing_df.where("stream IS NOT NULL")
        )
        blocks = blocks.withColumn("span", shiftright("slot", high)).repartition("span")
    for level in reversed(range(low, high)):
        blocks = _choose_half(blocks, level)
    return blocks


def _mark_overflow(blocks: DataFrame, level: int) -> DataFrame:
    """Set bit ``level`` of ``left_over`` for blocks that overflow their release span of ``2**level`` slots."""
    span = shiftright("release", level)
    if level:
        prev_overflow = getbit("left_over", lit(level - 1))
        # The candidates for the second half are the first half's overflow and its own non-overflowing blocks.
        is_candidate = prev_overflow != getbit("release", lit(level - 1))
        overflow = when(
            is_candidate, _queue_rank(span, is_candidate) > 2 ** (level - 1)
        ).otherwise(prev_overflow == 1)
    else:
        overflow = _queue_rank(span) > 1
    return blocks.withColumn(
        "left_over", col("left_over") + shiftleft(overflow.cast("long"), level)
    )


def _choose_half(blocks: DataFrame, level: int) -> DataFrame:
    """Advance ``slot`` by ``2**level`` for blocks that are not scheduled in the first half of their span."""
    slot, release = col("slot"), col("release")
    is_candidate = (release < slot) | (
        (release < slot + 2**level) & (getbit("left_over", lit(level)) == 0)
    )
    in_first_half = is_candidate & (_queue_rank(slot, is_candidate) <= 2**level)
    return blocks.withColumn(
        "slot", when(in_first_half, slot).otherwise(slot + 2**level)
    )


def _queue_rank(*partition_cols: Column) -> Column:
    """Return the running block count within each queue, ordered by deadline and then stream."""
    window = Window.partitionBy("span", *partition_cols).orderBy("deadline", "stream")
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
