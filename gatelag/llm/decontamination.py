"""Find and remove documents that contain an exact or approximate match of a benchmark item.

Matching uses word-level edit distance and ignores case, punctuation and whitespace. The search does not shuffle text:
the corpus is scanned once per benchmark block, and each block's index is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    inline,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    size,
    struct,
)

from gatelag.llm.edit_search import PieceIndex
from gatelag.llm.row_keys import filter_by_key, row_key
from gatelag.llm.text import map_texts, sanitize_text
from gatelag.operators.joins import look_up
from gatelag.sources.scratch import materialize

_MATCH_TYPE = pa.struct({"item": pa.int64(), "distance": pa.int32()})


@dataclass(frozen=True)
class MatchSettings:
    """Matching thresholds. An item of ``n`` words matches a passage within ``n * error_percent // 100`` edits.

    Items shorter than ``min_words`` words are ignored because they would match by chance. A block holds
    ``block_bytes`` of item text plus at most one extra item; this bounds memory and does not affect the result.
    """

    error_percent: int = 20
    min_words: int = 5
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.block_bytes < 1:
            raise ValueError(
                f"error_percent must be from 0 to 99, and block_bytes positive: {self}"
            )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per document: its id, ``contaminated``, sorted matching ``item_ids`` and their ``least_distance``.

    ``items`` has the columns ``item_id`` and ``text``. Texts are never truncated; texts or items that are null or have
    no words never match. Items with identical text are all listed, including null ids, and duplicate items are listed
    once. Duplicate documents are preserved, and empty input produces empty output. Other columns are ignored. If
    ``items`` is empty, no document is contaminated.
    """
    items_df = _in_blocks(items, settings.block_bytes)
    matches_df = _find_matches(
        docs, _split_item_blocks(items_df), id_column, text_column, settings
    )
    matched_ids_df = look_up(
        matches_df.distinct(), items_df.select("item", "item_ids"), "item", ["key"]
    )
    item_ids = array_sort(array_distinct(flatten(collect_list("item_ids")))).alias(
        "item_ids"
    )
    doc_matches_df = matched_ids_df.groupBy("key").agg(
        item_ids, F.min("distance").alias("least_distance")
    )
    keys_df = docs.select(row_key(col(id_column), col(text_column)).alias("key"))
    # Materialize so Spark has size statistics and can split a join skewed by heavily duplicated rows.
    return keys_df.join(
        materialize(doc_matches_df, "contaminated"), "key", "left"
    ).select(
        col("key.id").alias(id_column),
        col("least_distance").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "least_distance",
    )


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns.

    The last block is applied as a filter during the scan, so a single-block benchmark needs one scan and no join,
    regardless of how many documents are contaminated.
    """
    *earlier_blocks, last_block = _split_item_blocks(
        _in_blocks(items, settings.block_bytes)
    )
    if earlier_blocks:
        matches_df = _find_matches(
            docs, earlier_blocks, id_column, text_column, settings
        )
        docs = filter_by_key(
            docs, matches_df.select("key").distinct(), id_column, text_column, "anti"
        )
    return docs.where(size(_match_item_block(last_block, text_column, settings)) == 0)


def _find_matches(
    docs: DataFrame,
    blocks: Sequence[DataFrame],
    id_column: str,
    text_column: str,
    settings: MatchSettings,
) -> DataFrame:
    """Return ``(key, item, distance)`` for every document-item match, materializing the results per block."""
    key = row_key(col(id_column), col(text_column)).alias("key")
    keyed_df = docs.select(key, col(text_column).alias("text"))
    match_dfs = (
        keyed_df.select("key", inline(_match_item_block(block, "text", settings)))
        for block in blocks
    )
    return reduce(
        DataFrame.union, (materialize(df, "contamination") for df in match_dfs)
    )


def _in_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize the distinct item texts, each with its ``item`` surrogate key, ``item_ids`` and ``block`` id.

    Blocks are assigned by cumulative byte size, computed as a prefix sum within shards and then across them.
    """
    item_ids = collect_set(struct("item_id"))["item_id"].alias("item_ids")
    distinct_df = (
        items.where(col("text").rlike(r"\S"))
        .groupBy(sanitize_text("text").alias("text"))
        .agg(item_ids)
    )
    indexed_df = materialize(
        distinct_df.withColumn("item", monotonically_increasing_id()), "benchmark-texts"
    )
    sharded_df = indexed_df.withColumns(
        {"shard": shiftright("item", 16), "bytes": octet_length("text") + 1}
    )
    offset = F.sum("bytes").over(Window.orderBy("shard")) - col("bytes")
    offsets_df = (
        sharded_df.groupBy("shard")
        .agg(F.sum("bytes").alias("bytes"))
        .select("shard", offset.alias("before"))
    )
    item_start = (
        col("before")
        + F.sum("bytes").over(Window.partitionBy("shard").orderBy("item"))
        - col("bytes")
    )
    block_id = floor(item_start / block_bytes).alias("block")
    return materialize(
        sharded_df.join(offsets_df, "shard").select(
            "item", "item_ids", "text", block_id
        ),
        "benchmark",
    )


def _split_item_blocks(items_df: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per block, or a single empty block if there are no items."""
    block_ids = sorted(
        row.block for row in items_df.select("block").distinct().collect()
    )
    return [items_df.where(col("block") == block_id) for block_id in block_ids or [0]]


def _match_item_block(
    block: DataFrame, text_column: str, settings: MatchSettings
) -> Column:
    """Return an array column of ``(item, distance)`` for the items in ``block`` that each text contains."""
    table = block.select("item", "text").toArrow()
    item_keys = table["item"].to_numpy()
    index = PieceIndex(
        table["text"].combine_chunks(), settings.error_percent, settings.min_words
    )

    def search(strings: pa.Array) -> pa.Array:
        matches = [
            [(item_keys[item], distance) for item, distance in hits.items()]
            for hits in index.search(strings)
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    return map_texts(text_column, search, "array<struct<item long, distance int>>")
