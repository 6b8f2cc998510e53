"""Train multiple gradient-boosted models in shared passes over their cells.

Boosting takes one pass per level of every tree, and each pass serves all models. Tasks aggregate residuals into
histograms by model, node, feature and bin, from which splits are chosen. Histogram size is independent of row count.
The larger child of a large node uses histogram subtraction: its histogram is its parent's minus its sibling's.
Splits, leaf values and step sizes follow MLlib's ``GBTRegressor``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame

from gatelag.models.blocks import BLOCK_STORAGE, as_numbered_blocks, narrowed, sum_over
from gatelag.models.tree_arrays import Level, Tree, traverse_levels, build_level
from gatelag.operators.binning import BIN_COLUMNS

# Identifies a model by (cell table index, max depth).
_ModelKey = tuple[int, int]
# A batch of cells from one table: (bin indices, weights, mean delays, current predictions per model).
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, dict[_ModelKey, np.ndarray | float]]
# Nodes derived by histogram subtraction: node position -> (parent position, sibling position if any).
_DerivedNodes = Mapping[int, tuple[int, list[int]]]

# Smaller nodes are cheap to aggregate directly, and subtraction would propagate rounding errors from larger ancestors.
_FEWEST_FLIGHTS_TO_DERIVE = 20_000


class BoostedTree(NamedTuple):
    """A tree and its ensemble ``weight``. ``sums`` holds per-leaf weights, weighted targets and weighted squares."""

    levels: list[Level]
    sums: np.ndarray
    weight: float

    def weighted(self) -> Tree:
        """Return the tree with leaf values scaled by its ensemble weight."""
        return self.levels, self.sums[1] / self.sums[0] * self.weight


def boost(
    tables: Sequence[tuple[DataFrame, Collection[int]]],
    most_bins: int,
    n_rounds: int,
    learning_rate: float,
) -> list[dict[int, list[BoostedTree]]]:
    """Fit one tree per boosting round for each table of flat cells and each of its requested depths."""
    spark = tables[0][0].sparkSession
    ensembles = {
        (table_idx, depth): []
        for table_idx, (_, depths) in enumerate(tables)
        for depth in depths
    }
    blocks = _build_blocks(tables)
    cached_rdds = []
    broadcasts = []
    try:
        for round_idx in range(n_rounds):
            cached_rdds.append(blocks.persist(BLOCK_STORAGE))
            # The first tree fits the delays; later trees fit the negative gradient of the squared loss (2 * residual).
            residual_scale, weight = (2.0, learning_rate) if round_idx else (1.0, 1.0)
            for model, (levels, sums) in _grow_next_trees(
                blocks, list(ensembles), most_bins, residual_scale
            ).items():
                ensembles[model].append(BoostedTree(levels, sums, weight))
            if round_idx:
                cached_rdds.pop(0).unpersist()
            latest_trees = {
                model: trees[-1].weighted() for model, trees in ensembles.items()
            }
            broadcasts.append(spark.sparkContext.broadcast(latest_trees))
            blocks = blocks.map(partial(_apply_trees, broadcasts[-1]))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()
    return [
        {depth: ensembles[table_idx, depth] for depth in depths}
        for table_idx, (_, depths) in enumerate(tables)
    ]


def _build_blocks(tables: Sequence[tuple[DataFrame, Collection[int]]]) -> RDD[_Block]:
    initial_predictions = [
        {(i, depth): 0.0 for depth in depths} for i, (_, depths) in enumerate(tables)
    ]

    def init_block(indexed_block: tuple[int, np.ndarray]) -> _Block:
        table_idx, block = indexed_block
        return (
            narrowed(block[:-2]),
            narrowed(block[-2]),
            block[-1],
            initial_predictions[table_idx],
        )

    columns = [*BIN_COLUMNS, "weight", "mean_delay"]
    return as_numbered_blocks(
        [cells_df.select(columns) for cells_df, _ in tables], np.float64
    ).map(init_block)


def _apply_trees(newest: Broadcast[Mapping[_ModelKey, Tree]], block: _Block) -> _Block:
    bins, weights, delays, predictions = block
    updated_predictions = {}
    for model, prediction in predictions.items():
        levels, leaves = newest.value[model]
        updated_predictions[model] = prediction + leaves.take(
            traverse_levels(levels, bins)
        )
    return bins, weights, delays, updated_predictions


def _grow_next_trees(
    blocks: RDD[_Block], models: Sequence[_ModelKey], most_bins: int, slope: float
) -> dict[_ModelKey, tuple[list[Level], np.ndarray]]:
    """Grow the next tree for each model, using one shared pass per level. Return each tree's levels and leaf sums."""
    levels: dict[_ModelKey, list[Level]] = {model: [] for model in models}
    growing = dict(levels)
    node_sums = {}
    parent_histograms = {}
    while growing:
        derived = {
            model: _select_derived_nodes(tree[-1], node_sums[model][0]) if tree else {}
            for model, tree in growing.items()
        }
        histograms = sum_over(
            blocks,
            partial(_build_histograms, growing, derived, most_bins, slope),
            _merge_histograms,
        )
        for model, histogram in histograms.items():
            for node, (parent, siblings) in derived[model].items():
                difference = parent_histograms[model][:, parent] - histogram[
                    :, siblings
                ].sum(axis=1)
                histogram[:, node] = np.where(difference[0] > 0, difference, 0)
            parent_histograms[model] = histogram
            cumulative_sums = histogram.cumsum(axis=-1)
            parent_sums = node_sums.setdefault(model, cumulative_sums[:, :, 0, -1])
            if len(levels[model]) < model[1]:
                level, node_sums[model] = _find_best_splits(
                    cumulative_sums, parent_sums
                )
                levels[model].append(level)
            if (
                len(levels[model]) == model[1]
                or node_sums[model].shape == parent_sums.shape
            ):
                del growing[model]
    return {model: (levels[model], node_sums[model]) for model in models}


def _select_derived_nodes(level: Level, child_sizes: np.ndarray) -> _DerivedNodes:
    """Select each node's largest child for histogram subtraction if large enough. ``child_sizes`` are flight counts."""
    derived = {}
    for parent, (_, threshold, left_child) in enumerate(zip(*level)):
        *siblings, largest = sorted(
            range(left_child, left_child + 1 + np.isfinite(threshold)),
            key=child_sizes.take,
        )
        if child_sizes[largest] >= _FEWEST_FLIGHTS_TO_DERIVE:
            derived[largest] = parent, siblings
    return derived


def _build_histograms(
    growing: Mapping[_ModelKey, Sequence[Level]],
    derived: Mapping[_ModelKey, _DerivedNodes],
    most_bins: int,
    slope: float,
    blocks: Iterable[_Block],
) -> dict[_ModelKey, np.ndarray]:
    """Sum the weights, weighted targets and weighted squares by node, feature and bin for each model.

    Histograms of ``derived`` nodes are left at zero.
    """
    histograms, node_masks = {}, {}
    for bins, weights, delays, predictions in blocks:
        for model in predictions.keys() & growing.keys():
            levels = growing[model]
            if model not in histograms:
                n_nodes = 1 + sum(
                    int(np.isfinite(thresholds).sum()) for _, thresholds, _ in levels
                )
                histograms[model] = np.zeros((3, n_nodes, len(bins), most_bins))
                node_masks[model] = np.array(
                    [node not in derived[model] for node in range(n_nodes)]
                )
            cells = (
                traverse_levels(levels, bins),
                bins,
                weights,
                slope * (delays - predictions[model]),
            )
            if derived[model]:
                indices = np.flatnonzero(node_masks[model].take(cells[0]))
                cells = [values.take(indices, axis=-1) for values in cells]
            _accumulate_cells(histograms[model], *cells)
    return histograms


def _accumulate_cells(
    sums: np.ndarray,
    nodes: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
) -> None:
    weights = weights.astype(float)
    node_offsets = nodes * sums.shape[-1]
    weighted_targets = weights * targets
    terms = weights, weighted_targets, weighted_targets * targets
    for feature, bin_indices in enumerate(bins):
        flat_indices = node_offsets + bin_indices
        for total, term in zip(sums[:, :, feature], terms):
            total += np.bincount(flat_indices, term, total.size).reshape(total.shape)


def _merge_histograms(
    first: dict[_ModelKey, np.ndarray], second: dict[_ModelKey, np.ndarray]
) -> dict[_ModelKey, np.ndarray]:
    return first | {
        model: first.get(model, 0) + histogram for model, histogram in second.items()
    }


def _find_best_splits(
    left: np.ndarray, parents: np.ndarray
) -> tuple[Level, np.ndarray]:
    """Return the level that maximises variance reduction and its child sums, given cumulative histograms ``left``."""
    right = left[..., -1:] - left
    total_weight = left[0, ..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        parent_variance = variance(parents)[:, None, None]
        gains = (
            parent_variance
            - left[0] / total_weight * variance(left)
            - right[0] / total_weight * variance(right)
        )
    gains = np.where(
        (left[0] > 0) & (right[0] > 0) & (abs(parent_variance) >= np.finfo(float).eps),
        gains,
        0,
    )
    splits, child_sums = [], []
    for node, node_gains in enumerate(gains):
        feature, split_bin = divmod(int(node_gains.argmax()), node_gains.shape[1])
        if node_gains[feature, split_bin] > 0:
            splits.append((feature, split_bin))
            child_sums += [
                left[:, node, feature, split_bin],
                right[:, node, feature, split_bin],
            ]
        else:
            splits.append((0, np.inf))
            child_sums.append(parents[:, node])
    return build_level(*zip(*splits)), np.array(child_sums).T


def variance(sums: np.ndarray) -> np.ndarray:
    weight, total, sum_squares = sums
    return (sum_squares - total * total / weight) / weight
