"""Train all forests or single trees of a hyperparameter search together, with one pass over their cells per level.

Tasks build histograms by tree, node, candidate feature and bin. A shuffle merges each tree's histograms and selects its
splits, so only the splits are collected to the driver. Splits and leaves follow the same rules as MLlib's trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from gatelag.models.blocks import BLOCK_STORAGE, as_numbered_blocks, narrowed
from gatelag.models.bootstrap import bootstrap_counts
from gatelag.models.predictor import class_index
from gatelag.models.training_set import Folds, TrainingSet
from gatelag.models.tree_arrays import Level, traverse_levels, build_level
from gatelag.operators.binning import BIN_COLUMNS
from gatelag.operators.split import SEED
from gatelag.schema import LABEL

# (cell table index, tree index within that table's forest)
_TreeKey = tuple[int, int]
# A batch of cells from one table: (table index, bin indices, target delays or classes, weights per tree).
_Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# A node's statistics and its split, if any: (candidate index, last bin of the left child, left child statistics).
_SplitResult = tuple[np.ndarray, tuple[int, int, np.ndarray] | None]


class CellTable(NamedTuple):
    """Flattened training ``cells``. The target is ``class_label`` if ``classes`` is set, otherwise ``mean_delay``."""

    cells: DataFrame
    bins: int
    classes: tuple[int, ...] | None = None

    @classmethod
    def of(
        cls, data: TrainingSet, folds: Folds, bins: int, by_class: bool, forest: bool
    ) -> CellTable:
        """Build the cell table. Regression forests also group by delay, because they sample flights from the cells."""
        group_keys = ["class_label"] if by_class else [LABEL] if forest else []
        return cls(
            data.flat_cells(bins, *group_keys, folds=folds),
            bins,
            data.classes(folds) if by_class else None,
        )


class _Frontier(NamedTuple):
    """The tree state needed for one pass. ``candidates`` has one row of features per node below the last level."""

    levels: list[Level]
    candidates: np.ndarray
    bins: int
    n_classes: int


class _GrowingTree:
    """A tree built level by level. ``nodes`` uses the same layout as a saved MLlib tree."""

    def __init__(
        self, tree_idx: int, table: CellTable, depth: int, features_per_split: int
    ):
        self.nodes: dict[int, dict] = {}
        self._levels: list[Level] = []
        # IDs of the nodes below the last level. None marks a node that is already known to be a leaf.
        self._open: list[int | None] = [0]
        self._table = table
        self._depth = depth
        self._features_per_split = features_per_split
        self._random = np.random.default_rng([SEED, tree_idx])

    def can_grow(self) -> bool:
        return len(self._levels) < max(self._depth, 1) and any(
            node_id is not None for node_id in self._open
        )

    def draw_frontier(self) -> _Frontier:
        shuffled = self._random.random((len(self._open), len(BIN_COLUMNS))).argsort()
        candidates = np.sort(shuffled[:, : self._features_per_split])
        return _Frontier(
            list(self._levels),
            candidates,
            self._table.bins,
            len(self._table.classes or ()),
        )

    def add_level(
        self, candidates: np.ndarray, split_results: Sequence[_SplitResult]
    ) -> None:
        splits, child_ids = [], []
        for node_id, features, (stats, split) in zip(
            self._open, candidates, split_results, strict=True
        ):
            if not self.nodes:
                self._add_leaf(stats)
            if node_id is None or split is None or not self._depth:
                splits.append((0, np.inf))
                child_ids.append(None)
                continue
            candidate_idx, last_bin, left_stats = split
            splits.append((int(features[candidate_idx]), last_bin))
            child_ids += [
                self._add_leaf(left_stats),
                self._add_leaf(stats - left_stats),
            ]
            rule = {
                "featureIndex": int(features[candidate_idx]),
                "leftCategoriesOrThreshold": [last_bin],
            }
            self.nodes[node_id] |= {
                "split": rule,
                "leftChild": child_ids[-2],
                "rightChild": child_ids[-1],
            }
        self._levels.append(build_level(*zip(*splits)))
        self._open = child_ids

    def _add_leaf(self, stats: np.ndarray) -> int:
        prediction = (
            stats.argmax() if self._table.classes else stats[1] / max(stats[0], 1)
        )
        self.nodes[len(self.nodes)] = {
            "prediction": float(prediction),
            "impurityStats": stats,
            "leftChild": -1,
        }
        return len(self.nodes) - 1


def grow_trees(
    tables: Sequence[CellTable],
    depth: int,
    n_trees: int | None = None,
    features_per_split: int = len(BIN_COLUMNS),
) -> list[list[dict[int, dict]]]:
    """Train ``n_trees`` bootstrapped trees per table, or one on all flights if unset. Return their nodes by ID."""
    spark = tables[0].cells.sparkSession
    forests = [
        [_GrowingTree(i, table, depth, features_per_split) for i in range(n_trees or 1)]
        for table in tables
    ]
    trees = {
        (table_idx, i): tree
        for table_idx, forest in enumerate(forests)
        for i, tree in enumerate(forest)
    }
    blocks = _blocks(tables, n_trees).persist(BLOCK_STORAGE)
    try:
        while frontiers := {
            key: tree.draw_frontier() for key, tree in trees.items() if tree.can_grow()
        }:
            n_partitions = min(len(frontiers), spark.sparkContext.defaultParallelism)
            partial_histograms = blocks.mapPartitions(
                partial(_build_histograms, frontiers)
            )
            histograms = partial_histograms.reduceByKey(
                partial(np.add, dtype=float), n_partitions
            )
            by_class = [bool(table.classes) for table in tables]
            for key, split_results in histograms.map(
                partial(_find_best_splits, by_class)
            ).collect():
                trees[key].add_level(frontiers[key].candidates, split_results)
    finally:
        blocks.unpersist()
    return [[tree.nodes for tree in forest] for forest in forests]


def _blocks(tables: Sequence[CellTable], n_trees: int | None) -> RDD[_Block]:
    def select_examples(table: CellTable) -> DataFrame:
        target = class_index(table.classes) if table.classes else "mean_delay"
        return table.cells.select(*BIN_COLUMNS, target, "weight")

    def add_tree_weights(indexed_block: tuple[int, np.ndarray]) -> _Block:
        table_idx, block = indexed_block
        weights = (
            bootstrap_counts(block[:-1], block[-1], n_trees) if n_trees else block[-1:]
        )
        return table_idx, narrowed(block[:-2]), block[-2], narrowed(weights)

    return as_numbered_blocks(
        [select_examples(table) for table in tables], np.float64
    ).map(add_tree_weights)


def _build_histograms(
    frontiers: Mapping[_TreeKey, _Frontier], blocks: Iterable[_Block]
) -> Iterator[tuple[_TreeKey, np.ndarray]]:
    histograms = {}
    for table_idx, bins, targets, weights in blocks:
        for i, tree_weights in enumerate(weights):
            if frontier := frontiers.get((table_idx, i)):
                if (table_idx, i) not in histograms:
                    histograms[table_idx, i] = np.zeros(
                        (
                            *frontier.candidates.T.shape,
                            frontier.bins,
                            frontier.n_classes or 3,
                        )
                    )
                _accumulate_cells(
                    histograms[table_idx, i], frontier, bins, targets, tree_weights
                )
    return (
        (key, narrowed(hist) if frontiers[key].n_classes else hist)
        for key, hist in histograms.items()
    )


def _accumulate_cells(
    histogram: np.ndarray,
    frontier: _Frontier,
    bins: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Accumulate class counts, or the count, sum and sum of squares of the delays, by candidate, node and bin."""
    sampled_idx = np.flatnonzero(weights > 0)
    nodes = traverse_levels(frontier.levels, bins).take(sampled_idx)
    targets = targets.take(sampled_idx)
    weights = weights.take(sampled_idx).astype(float)
    if frontier.n_classes:
        rows, terms = targets.astype(np.intp) * len(frontier.candidates) + nodes, [
            weights
        ]
    else:
        rows, terms = nodes, [
            weights,
            np.rint(weights * targets),
            weights * targets * targets,
        ]
    row_offsets = rows * frontier.bins
    for candidate_hist, features in zip(histogram, frontier.candidates.T):
        flat_idx = row_offsets + bins.take(
            (features * bins.shape[1]).take(nodes) + sampled_idx
        )
        bin_sums = np.array(
            [
                np.bincount(flat_idx, term, candidate_hist.size // len(terms))
                for term in terms
            ]
        )
        candidate_hist += np.moveaxis(
            bin_sums.reshape(-1, *candidate_hist.shape[:2]), 0, -1
        )


def _find_best_splits(
    by_class: Sequence[bool], summed: tuple[_TreeKey, np.ndarray]
) -> tuple[_TreeKey, list[_SplitResult]]:
    """Find the split with the highest gain for each node.

    Gini impurity is the variance of the class indicators, so classification and regression share one gain formula.
    """
    key, histogram = summed
    split_results = []
    for left_stats in histogram.cumsum(axis=2, dtype=float).swapaxes(0, 1):
        stats = np.array([left_stats, left_stats[:, -1:] - left_stats])
        counts, totals = (
            (stats.sum(axis=-1), stats)
            if by_class[key[0]]
            else (stats[..., 0], stats[..., 1:2])
        )
        means = totals / np.maximum(counts, 1)[..., None]
        gains = counts[0] * counts[1] * ((means[0] - means[1]) ** 2).sum(axis=-1)
        best = divmod(int(gains.argmax()), gains.shape[1])
        split_results.append(
            (left_stats[0, -1], (*best, left_stats[best]) if gains[best] > 0 else None)
        )
    return key, split_results
