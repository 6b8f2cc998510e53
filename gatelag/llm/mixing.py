"""Interleave sources by proportionate-fair scheduling, so that every prefix of the mixture has the target shares.

Each source is shuffled and split into blocks. If its share is ``w``, its zero-based block ``j`` is released at slot
``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the
earliest deadline. No deadline is ever missed (Baruah, Cohen, Plaxton and Varvel, 1996), so after any ``t`` slots a
source's block count differs from ``w * t`` by less than one.

Every source has its own share, regardless of the number or size of the sources. With integer weights the schedule's
period is the sum of the weights, so at most one period is computed. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from gatelag.llm.deadlines import schedule_earliest_deadline_first
from gatelag.sources.scratch import ScratchTables, materialize

# Either a DataFrame with one ``weight`` per ``source``, where null is a regular source, or a mapping from source to
# integer weight, where the key None groups all unlisted sources, including null.
Weights = DataFrame | Mapping[str | None, int]

MAX_PERIOD = 10_000
SCHEDULE_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

_SHARDS_PER_BAND = 64
_BLOCKS_PER_CHUNK = 1024
# The largest weight in a table is scaled to an integer of this many bits, which exceeds the precision of a double.
_WEIGHT_BITS = 60


def compute_temperature_weights(
    docs: DataFrame,
    source_column: str = "source",
    power: float = 0.5,
    max_boost: float = 2.0,
) -> DataFrame:
    """Return a positive ``weight`` per ``source``, proportional to a power of its size to downweight large sources.

    Each source is capped at ``max_boost`` times its share of the rows, so a tiny source cannot end the mixture early.
    The excess is redistributed to the other sources in proportion to their weights.
    """
    sizes = materialize(
        docs.groupBy(col(source_column).cast("string").alias("source")).count(),
        "source-sizes",
    )
    row_count = col("count")
    raw_weight = col("count") ** power
    total_rows = sizes.agg(F.sum(row_count)).first()[0] or 0
    # Capping some sources raises the shares of the rest, so lower the cap until every source satisfies it.
    max_row_weight = math.inf
    while True:
        is_capped = raw_weight > max_row_weight * row_count
        # Sum as decimals so that the result does not depend on row order.
        uncapped = when(~is_capped, raw_weight.cast("decimal(38, 15)"))
        capped_rows, uncapped_weight = sizes.agg(
            zeroifnull(F.sum(when(is_capped, row_count))), F.sum(uncapped)
        ).first()
        remaining = total_rows - max_boost * capped_rows
        if (
            not uncapped_weight
            or remaining <= 0
            or (new_cap := max_boost * float(uncapped_weight) / remaining)
            >= max_row_weight
        ):
            return sizes.select(
                "source", least(raw_weight, max_row_weight * row_count).alias("weight")
            )
        max_row_weight = new_cap


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    source_column: str = "source",
    shuffle_by: Sequence[str] = ("doc_id", "text"),
    block_rows: int = 4,
    seed: int = 0,
    rows_per_task: int = 20_000,
) -> DataFrame:
    """Add the ``SCHEDULE_COLUMNS`` to every row, replacing any existing columns with those names.

    ``position`` is the row's zero-based index in the mixture. The mixture ends at the first slot whose source cannot
    fill it, since the shares cannot be maintained past that point. Earlier rows are ``selected`` and have contiguous
    positions. The rest keep the positions they would have had. A source with fewer than ``block_rows`` rows gets a
    partial first block; otherwise it would end the mixture without contributing. Shares count slots, full or partial.

    Weights of sources without rows are ignored. A source without a weight has share 0 and null positions, and is not
    selected. Within a source, rows are ordered by a hash of the ``shuffle_by`` columns, which may be null; tied rows
    get consecutive ranks in arbitrary order. Texts of any length pass through, and empty input gives empty output.
    About ``rows_per_task`` rows are ranked together.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    source = col(source_column).cast("string")
    if isinstance(weights, Mapping):
        source = when(
            source.isin([name for name in weights if name is not None]), source
        )
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in SCHEDULE_COLUMNS
    ]
    keyed_df = docs.select(
        _stream_key(source).alias("stream"),
        xxhash64(lit(seed), *shuffle_by).alias("draw"),
        *(
            col(f"`{name.replace('`', '``')}`").alias(f"column_{i}")
            for i, name in enumerate(passthrough_columns)
        ),
    )
    sizes = materialize(
        keyed_df.groupBy("stream").agg(F.count("*").alias("rows")), "stream-sizes"
    )
    assign_weights = (
        _assign_weights_from_mapping
        if isinstance(weights, Mapping)
        else _assign_weights_from_table
    )
    blocks = _schedule_blocks(assign_weights(sizes, weights), block_rows)
    return _assign_rows_to_blocks(
        _assign_shards(keyed_df, sizes, rows_per_task), blocks, block_rows
    ).select(
        *(col(f"column_{i}").alias(name) for i, name in enumerate(passthrough_columns)),
        zeroifnull("place.target_share").alias("target_share"),
        *(f"place.{name}" for name in SCHEDULE_COLUMNS[1:-1]),
        coalesce("place.selected", lit(False)).alias("selected"),
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the rows selected by ``schedule_sources``. The result is unsorted; order it by ``position`` to read it."""
    return schedule_sources(docs, weights, **options).where("selected").drop("selected")


def _stream_key(source: Column) -> Column:
    """Build a non-null key that sorts by source name, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _assign_weights_from_mapping(
    sizes: DataFrame, weights: Mapping[str | None, int]
) -> DataFrame:
    """Return the streams with a positive ``weight``, dividing the weights by their greatest common divisor."""
    if any(weight < 0 or weight != int(weight) for weight in weights.values()):
        raise ValueError("weights must be whole numbers that are not negative")
    stream_keys = transform(lit(list(weights)).cast("array<string>"), _stream_key)
    weight_map = map_from_arrays(
        stream_keys,
        lit([int(weight) for weight in weights.values()]).cast("array<long>"),
    )
    weighted_df = sizes.withColumn(
        "weight", try_element_at(weight_map, "stream")
    ).where("weight > 0")
    active_weights = [row.weight for row in weighted_df.collect()]
    divisor = math.gcd(*active_weights) or 1
    if (period := sum(active_weights) // divisor) > MAX_PERIOD:
        raise ValueError(
            f"the weights add up to {period} in lowest terms; beyond {MAX_PERIOD}, give a table"
        )
    return weighted_df.withColumn("weight", expr(f"weight div {divisor}"))


def _assign_weights_from_table(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the streams with a positive ``weight``, scaled to an integer so that the shares sum to exactly 1."""
    weight = col("weight")
    stream_weights = weights.select(
        _stream_key(col("source")).alias("stream"), weight.cast("double")
    )
    duplicate_count = F.count("*") - count_distinct("stream")
    min_weight, max_weight, n_duplicates = stream_weights.agg(
        zeroifnull(F.min(weight)), zeroifnull(F.max(weight)), duplicate_count
    ).first()
    if min_weight < 0 or not math.isfinite(max_weight) or n_duplicates:
        raise ValueError("weights must be finite, not negative and one per source")
    scale = math.ldexp(1, _WEIGHT_BITS - math.frexp(max_weight)[1])
    return sizes.join(stream_weights.where(weight > 0), "stream").withColumn(
        "weight", ceil(weight * scale)
    )


def _schedule_blocks(streams: DataFrame, block_rows: int) -> DataFrame:
    """Compute the ``SCHEDULE_COLUMNS`` for the first row of each block, through each stream's first unfilled block."""
    with ScratchTables() as scratch:
        streams = scratch.store(
            streams.withColumn("unfilled", expr(f"greatest(rows div {block_rows}, 1)")),
            "shares",
        )
        period = int(
            streams.agg(F.sum(col("weight").cast("decimal(38, 0)"))).first()[0] or 1
        )
        period_sql = f"CAST({period} AS DECIMAL(38, 0))"

        def slot_bounds(block_column: str) -> dict[str, Column]:
            return {
                "release": expr(f"{block_column} * {period_sql} div weight"),
                "deadline": expr(
                    f"(({block_column} + 1) * {period_sql} + weight - 1) div weight"
                ),
            }

        # Blocks with later deadlines cannot displace any of these, so they need not be scheduled.
        n_slots = min(
            period,
            streams.agg(F.max(slot_bounds("unfilled")["deadline"])).first()[0] or 1,
        )
        turns = _replicate_rows(
            streams,
            expr(f"CAST({n_slots} AS DECIMAL(38, 0)) * weight div {period_sql}"),
            "turn",
        )
        turn_bounds = turns.withColumns(slot_bounds("turn")).select(
            "stream", "turn", "release", "deadline"
        )
        schedule = schedule_earliest_deadline_first(
            turn_bounds, n_slots, scratch
        ).select("stream", "turn", "slot")

        blocks = _replicate_rows(streams, col("unfilled") + 1, "block").withColumn(
            "turn", expr("block % weight")
        )
        scheduled_df = blocks.join(schedule, ["stream", "turn"]).select(
            "stream",
            (col("weight") / float(period)).alias("target_share"),
            "block",
            *(bound.alias(name) for name, bound in slot_bounds("block").items()),
            expr(f"bigint((block div weight) * {period_sql}) + slot").alias("slot"),
            expr(f"if(block = 0, greatest({block_rows} - rows, 0), 0)").alias(
                "missing"
            ),
            expr("block = unfilled").alias("is_unfilled"),
        )
        scheduled_df = materialize(scheduled_df, "blocks")
    end_slot, n_missing = scheduled_df.selectExpr(
        "min(slot) FILTER (WHERE is_unfilled)", "sum(missing)"
    ).first()
    scheduled_df = scheduled_df.withColumns(
        {
            "position": col("slot") * block_rows,
            "selected": col("slot") < (end_slot or 0),
        }
    )
    return _compact_positions(scheduled_df) if n_missing else scheduled_df


def _replicate_rows(streams: DataFrame, count: Column, index_column: str) -> DataFrame:
    """Explode each row into ``count`` copies, numbered from 0 in ``index_column``. Large counts span multiple tasks."""
    starts = explode(sequence(lit(0), count - 1, lit(_BLOCKS_PER_CHUNK)))
    chunks = (
        streams.where(count > 0)
        .withColumn("start", starts)
        .repartition(_get_shuffle_partitions(streams))
    )
    indices = sequence("start", least(col("start") + _BLOCKS_PER_CHUNK, count) - 1)
    return chunks.withColumn(index_column, explode(indices)).drop("start")


def _compact_positions(blocks: DataFrame) -> DataFrame:
    """Close gaps in ``position`` by subtracting the cumulative count of rows ``missing`` from earlier slots."""
    sharded_df = blocks.withColumn("shard", expr(f"slot div {_BLOCKS_PER_CHUNK}"))
    gaps = (
        sharded_df.groupBy("shard")
        .agg(F.sum("missing").alias("count"))
        .withColumn("stream", lit(0))
    )
    offsets = materialize(
        _shard_offsets(materialize(gaps, "gaps")).drop("stream"), "gap-offsets"
    )
    local_offset = F.sum("missing").over(
        Window.partitionBy("shard").orderBy("slot")
    ) - col("missing")
    compacted_df = sharded_df.join(offsets, "shard").withColumn(
        "position", col("position") - col("before") - local_offset
    )
    return compacted_df.select(blocks.columns)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_shards(df: DataFrame, sizes: DataFrame, rows_per_task: int) -> DataFrame:
    """Add ``shard``, the hash bucket of its stream in which a row is ranked. Only multi-shard streams are broadcast."""
    total_rows = sizes.agg(F.sum("rows")).first()[0] or 0
    shard_rows = max(
        1, min(rows_per_task, total_rows // (8 * _get_shuffle_partitions(df)))
    )
    large_streams = sizes.select(
        "stream", ceil(col("rows") / shard_rows).alias("shards")
    ).where("shards > 1")
    shard = pmod("draw", coalesce("shards", lit(1)))
    return df.join(broadcast(large_streams), "stream", "left").withColumn(
        "shard", shard
    )


def _assign_rows_to_blocks(
    df: DataFrame, blocks: DataFrame, block_rows: int
) -> DataFrame:
    """Add ``place``, a struct of the ``SCHEDULE_COLUMNS``. Assignments are routed by shard, so rows shuffle once."""
    shards = _shard_offsets(
        materialize(df.groupBy("stream", "shard").count(), "shard-sizes")
    )
    first_rank = col("before")
    last_rank = col("before") + col("count") - 1
    block_ids = explode(
        expr(
            f"sequence(before div {block_rows}, (before + count - 1) div {block_rows})"
        )
    )
    shard_blocks = (
        shards.repartition(_get_shuffle_partitions(df))
        .withColumn("block", block_ids)
        .join(blocks, ["stream", "block"])
    )
    block_start = col("block") * block_rows
    ranks = explode(
        sequence(
            greatest(first_rank, block_start),
            least(last_rank, block_start + block_rows - 1),
        )
    )
    ranked_df = shard_blocks.withColumn("rank", ranks).withColumn(
        "position", col("position") + col("rank") - block_start
    )
    assignments = ranked_df.select(
        "stream",
        "shard",
        col("rank").alias("draw"),
        struct(*SCHEDULE_COLUMNS).alias("place"),
    )

    combined_df = df.unionByName(assignments, allowMissingColumns=True).withColumn(
        "is_row", isnull("place")
    )
    local_rank = row_number().over(
        Window.partitionBy("stream", "shard", "is_row").orderBy("draw")
    )
    assignment = first("place", ignorenulls=True).over(
        Window.partitionBy("stream", "shard", "within")
    )
    return (
        combined_df.repartition("stream", "shard")
        .withColumn("within", local_rank)
        .withColumn("place", assignment)
        .where("is_row")
    )


def _shard_offsets(sizes: DataFrame) -> DataFrame:
    """Compute ``before``, each shard's row offset in its stream. Sum in bands, as a large stream has many shards."""

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    banded_df = sizes.withColumn("band", expr(f"shard div {_SHARDS_PER_BAND}"))
    band_sizes = banded_df.groupBy("stream", "band").agg(F.sum("count").alias("count"))
    band_offsets = band_sizes.select(
        "stream",
        "band",
        exclusive_prefix_sum(Window.partitionBy("stream").orderBy("band")).alias(
            "start"
        ),
    )
    offset = col("start") + exclusive_prefix_sum(
        Window.partitionBy("stream", "band").orderBy("shard")
    )
    return banded_df.join(band_offsets, ["stream", "band"]).select(
        "stream", "shard", "count", offset.alias("before")
    )
