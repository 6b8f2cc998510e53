"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix-filter join.

1. Collapse documents with the same shingle set into one record. Prune records that provably have no match, and
   sort the shingles of the rest by ascending frequency.
2. Group records with the same size and prefix. Co-locate similar records in blocks of bounded size.
3. Route each group to the blocks that contain one of its prefix shingles. There, filter group pairs by prefix, size
   and position, and verify the members of the remaining pairs. Candidate pairs are never shuffled.
4. Merge the links found by the tasks into connected components.

The filters produce no false negatives. Shingles and shingle sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gatelag.llm.components import connected_components
from gatelag.llm.prefix_groups import LINKS_SCHEMA, Tile, cut_into_blocks
from gatelag.llm.row_keys import filter_by_key, row_key
from gatelag.llm.shingles import ShingleCounter, set_summary
from gatelag.llm.text import small_batches
from gatelag.operators.joins import salted_join
from gatelag.sources.scratch import ScratchTables, materialize

# Fixed per-record overhead added to a block's weight on top of the shingles. Caps the number of tiny records per block.
_RECORD_WEIGHT = 256


@dataclass(frozen=True)
class JoinSettings:
    """Similarity parameters and per-task size limits. Only the first two fields affect the result.

    Two documents are linked when ``100 * intersection >= percent * union`` for their sets of shingles, each
    ``shingle_words`` words long.
    """

    shingle_words: int = 5
    percent: int = 80
    shingles_per_bucket: int = 500_000
    block_weight: int = 200_000
    edges_per_task: int = 250_000

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError(
                f"all settings must be positive, and percent at most 100: {self}"
            )


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: JoinSettings = JoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are delimited by ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle is treated as
    a single shingle. A text that is null or has no words has no shingles and no links. Texts are not truncated.
    Duplicate rows and rows that share an id are treated as separate documents; ``component_id`` is null only if all
    ids in the component are null. Other columns are ignored, and empty input returns an empty result.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row, which requires verifying every pair
    of distinct near duplicates. Otherwise, records that are already connected are not compared, so the cost is linear
    in the cluster size. Only a record that narrowly misses the threshold is compared with the whole cluster.
    """
    clusters = _build_clusters(docs, id_column, text_column, settings, count_links)
    return clusters.select(
        col("key.id").alias(id_column),
        col("size").cast("long").alias("n_shingles"),
        col("first_key.id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of ``cluster_near_duplicates``, with all its columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    clusters = _build_clusters(
        docs, id_column, text_column, settings, count_links=False
    )
    key_counts = clusters.groupBy(
        "key", (col("key") == col("first_key")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.where("NOT stays OR count > 1"), "duplicates"
    )
    unique_docs = filter_by_key(docs, duplicate_keys, id_column, text_column, "anti")
    retained_duplicate_keys = duplicate_keys.where("stays")
    if retained_duplicate_keys.isEmpty():
        return unique_docs
    exact_duplicates = filter_by_key(
        docs, retained_duplicate_keys, id_column, text_column, "semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([id_column, text_column]))


def _build_clusters(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    settings: JoinSettings,
    count_links: bool,
) -> DataFrame:
    """Return a materialized table of each row's ``key``, ``size``, ``n_links`` and its component's ``first_key``."""
    with ScratchTables() as scratch, small_batches(docs.sparkSession):
        summary = set_summary(text_column, settings.shingle_words).alias("summary")
        keyed = docs.select(
            row_key(col(id_column), col(text_column)).alias("key"), summary
        )
        rows = scratch.store(keyed.select("key", "summary.*"), "shingle-sets")
        by_set = rows.where("size > 0").groupBy("set_hash", "size", "nominees")
        sets = scratch.store(
            by_set.agg(F.min("key").alias("set_key"), count("*").alias("copies")),
            "distinct-sets",
        )

        counter = ShingleCounter(
            sets, text_column, settings.shingle_words, settings.shingles_per_bucket
        )
        sets = sets.drop("nominees")
        candidates = scratch.store(
            counter.suspects(docs, sets, settings.percent), "suspects"
        )
        candidate_docs = filter_by_key(
            docs,
            candidates.withColumnRenamed("set_key", "key"),
            id_column,
            text_column,
            "semi",
        )
        join = _GroupedJoin(
            counter.with_shared(candidate_docs, candidates.drop("set_key")),
            settings,
            scratch,
        )

        linked = sets.join(
            join.with_link_counts() if count_links else join.components(),
            ["set_hash", "size"],
            "left",
        )
        return materialize(
            _propagate_component_keys(rows, scratch.store(linked, "linked-sets")),
            "classes",
        )


def _propagate_component_keys(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Propagate each component's minimum key to its shingle sets, and then to their rows."""
    members = sets.where("root IS NOT NULL")
    min_keys = members.groupBy("root").agg(F.min("set_key").alias("first_key"))
    singletons = sets.where("root IS NULL").withColumn("first_key", col("set_key"))
    labelled = salted_join(members, min_keys, "root", ["set_hash"]).unionByName(
        singletons
    )
    join_key = struct("set_hash", "size").alias("set")
    set_lookup = labelled.select(
        join_key, "first_key", (zeroifnull("links") + col("copies") - 1).alias("links")
    )
    return salted_join(
        rows.select("key", "size", join_key), set_lookup, "set", ["key"], "left"
    ).select(
        "key",
        "size",
        coalesce("first_key", "key").alias("first_key"),
        zeroifnull("links").alias("n_links"),
    )


class _GroupedJoin:
    """Similarity self-join over distinct shingle sets ``(set_hash, size, shared, copies)``."""

    def __init__(self, sets: DataFrame, settings: JoinSettings, scratch: ScratchTables):
        self._settings, self._scratch = settings, scratch
        self._records = scratch.store(self._in_blocks(sets), "records")
        self._crossing = scratch.store(self._entries_across_blocks(), "prefixes")

    def components(self) -> DataFrame:
        """Return ``(set_hash, size, root, links)`` for the sets that may have a link, without counting ``links``.

        In the first pass, groups probe only the first block of each prefix shingle, which connects most near
        duplicates. Groups in a shingle's most common component are then already connected to each other, so only
        the remaining groups probe other blocks in the second pass.
        """
        to_first = self._crossing.where("block != first_block").select(
            "group", col("first_block").alias("target")
        )
        initial_probes = to_first.distinct()
        roots = self._connect(
            self._compare(
                self._records.withColumn("node", col("record")), initial_probes
            )
        )

        labelled = self._placed(roots)
        remaining_probes = self._visits(self._with_settled(labelled)).join(
            initial_probes, ["group", "target"], "anti"
        )
        remaining_probes = self._scratch.store(remaining_probes, "visits")
        if not remaining_probes.isEmpty():
            links = self._compare(labelled, remaining_probes, within_blocks=False)
            labelled = self._placed(
                self._connect(roots.unionByName(links.drop("links")))
            )
        return labelled.select(
            "set_hash", "size", col("node").alias("root"), lit(0).alias("links")
        )

    def with_link_counts(self) -> DataFrame:
        """Like ``components``, but verify every candidate pair exactly once and count linked rows in ``links``."""
        probes = self._visits(self._crossing.withColumn("settled", lit(False)))
        links = self._compare(
            self._records.withColumn("node", col("record")), probes, count_links=True
        )
        link_counts = links.groupBy(col("node").alias("record")).agg(
            F.sum("links").alias("links")
        )
        labelled = self._placed(self._connect(links)).join(
            link_counts, "record", "left"
        )
        return labelled.select("set_hash", "size", col("node").alias("root"), "links")

    def _prefix_length(self) -> Column:
        """Return the number of shared shingles in a record's prefix. A record with none cannot have a link."""
        return (
            size("shared")
            - expr(f"(size * {self._settings.percent}L + 99) div 100").cast("int")
            + 1
        )

    def _in_blocks(self, sets: DataFrame) -> DataFrame:
        """Assign record, block and group ids, sorting by two MinHashes and then group to co-locate similar records."""
        sort_keys = ["likeness_1", "likeness_2", "prefix_hash", "set_hash"]
        records = sets.where(self._prefix_length() > 0).withColumns(
            {
                "likeness_1": array_min(
                    transform("shared", lambda rank: xxhash64(rank))
                ),
                "likeness_2": array_min(transform("shared", lambda rank: F.hash(rank))),
                "prefix_hash": xxhash64(
                    "size", F.slice("shared", 1, self._prefix_length())
                ),
                "weight": size("shared") + _RECORD_WEIGHT,
            }
        )
        ordered = (
            records.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("likeness_1", "likeness_2")
        )
        numbered = ordered.withColumn("record", monotonically_increasing_id())
        schema = (
            StructType(list(numbered.schema)).add("block", "long").add("group", "long")
        )
        return numbered.mapInArrow(
            partial(cut_into_blocks, block_weight=self._settings.block_weight), schema
        )

    def _entries_across_blocks(self) -> DataFrame:
        """Return one row per group and prefix shingle, for shingles that occur in the prefixes of multiple blocks."""
        percent = self._settings.percent
        prefix = posexplode(F.slice("shared", 1, self._prefix_length())).alias(
            "position", "shingle"
        )
        max_match_size = expr(
            f"(length - position) * {100 + percent}L div {percent} - size"
        ).alias("reach")
        entries = (
            self._records.where(col("record") == col("group"))
            .select("block", "group", "size", size("shared").alias("length"), prefix)
            .select("shingle", "block", "group", "size", max_match_size)
        )
        by_shingle = Window.partitionBy("shingle")
        bounds = {
            "first_block": F.min("block").over(by_shingle),
            "last_block": F.max("block").over(by_shingle),
        }
        blocks = (
            entries.select("shingle", "block")
            .distinct()
            .withColumns(bounds)
            .where("first_block != last_block")
        )
        return entries.join(blocks.drop("last_block"), ["shingle", "block"])

    def _with_settled(self, labelled: DataFrame) -> DataFrame:
        """Flag entries as ``settled`` when their whole group belongs to the most common component for their shingle."""
        label = when(F.min("node") == F.max("node"), F.min("node")).otherwise(
            -1 - col("group")
        )
        entries = self._crossing.join(
            labelled.groupBy("group").agg(label.alias("label")), "group"
        )
        label_counts = entries.groupBy("shingle", "label").count()
        top_labels = label_counts.groupBy("shingle").agg(
            F.max(struct("count", "label"))["label"].alias("commonest")
        )
        joined = salted_join(entries, top_labels, "shingle", ["block"])
        return self._scratch.store(
            joined.withColumn("settled", col("label") == col("commonest")), "settled"
        )

    @staticmethod
    def _visits(entries: DataFrame) -> DataFrame:
        """Return the ``(group, target)`` probes needed to compare every pair of entries that share a shingle.

        Pairs need no probe if both entries are ``settled`` or the size bound ``reach`` rules them out.
        """
        targets = entries.groupBy("shingle", col("block").alias("target")).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max("settled").alias("stays_home"),
        )
        return (
            entries.where("NOT settled")
            .join(targets, "shingle")
            .where(
                "(target < block OR target > block AND stays_home) AND least_size <= reach AND size <= most_reach"
            )
            .select("group", "target")
            .distinct()
        )

    def _compare(
        self,
        records: DataFrame,
        probes: DataFrame,
        within_blocks: bool = True,
        count_links: bool = False,
    ) -> DataFrame:
        """Join each block with the groups that probe it, in tiles.

        Each tile pairs a replica of the block with probe records of roughly the same total weight.
        """
        percent = self._settings.percent
        weighted = (
            self._records.groupBy("block", "group")
            .agg(F.sum("weight").alias("weight"))
            .join(probes, "group")
        )
        block_pairs = weighted.groupBy("target", "block").agg(
            F.sum("weight").alias("weight"), collect_list("group").alias("groups")
        )
        capacities = self._records.groupBy(col("block").alias("target")).agg(
            F.sum("weight").alias("room")
        )
        preceding_weight = F.sum("weight").over(
            Window.partitionBy("target").orderBy("block")
        ) - col("weight")
        tiled = block_pairs.join(capacities, "target").withColumn(
            "tile", floor(preceding_weight / col("room"))
        )
        routes = self._scratch.store(
            tiled.select("target", "tile", explode("groups").alias("group")), "routes"
        )

        tiles = (
            routes.select("target", "tile")
            .distinct()
            .withColumn("block", col("target"))
        )
        probe_side = records.join(routes, "group").withColumns(
            {"resident": lit(False), "probing": lit(True)}
        )
        build_side = records.join(
            tiles.where("tile > 0") if within_blocks else tiles, "block"
        )
        tile_rows = probe_side.unionByName(
            build_side.withColumns({"resident": lit(True), "probing": lit(False)})
        )
        if within_blocks:
            self_join_cols = {
                "target": col("block"),
                "tile": lit(0),
                "resident": lit(True),
                "probing": lit(True),
            }
            tile_rows = tile_rows.unionByName(records.withColumns(self_join_cols))

        def join_tile(tile: pa.Table) -> pa.Table:
            return Tile(tile, percent, count_links).join()

        grouped = tile_rows.drop("set_hash", "prefix_hash", "weight", "block").groupBy(
            "target", "tile"
        )
        return self._scratch.store(
            grouped.applyInArrow(join_tile, LINKS_SCHEMA), "links"
        )

    def _connect(self, links: DataFrame) -> DataFrame:
        edges = links.where("node != root").select("node", "root")
        return connected_components(edges, self._scratch, self._settings.edges_per_task)

    def _placed(self, roots: DataFrame) -> DataFrame:
        """Return the records with ``node`` set to the smallest record id in their component."""
        with_roots = self._records.join(
            roots.withColumnRenamed("node", "record"), "record", "left"
        )
        return with_roots.withColumn("node", coalesce("root", "record")).drop("root")
