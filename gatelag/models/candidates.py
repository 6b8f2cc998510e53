"""Strategies for fitting a hyperparameter grid on several fold sets. Each returns one list of models per fold set."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from gatelag.concurrency import map_concurrently
from gatelag.models import logistic, trees
from gatelag.models.boosting import boost
from gatelag.models.forests import CellTable, grow_trees
from gatelag.models.predictor import MLlibPredictor, Predictor
from gatelag.models.training_set import Folds, TrainingSet
from gatelag.models.tree_arrays import (
    TreeEnsemble,
    read_nodes,
    truncate_tree,
    unbin_thresholds,
)
from gatelag.operators.binning import DEFAULT_BINS
from gatelag.schema import LABEL

Setting = Mapping[str, float]


def fit_each(
    fit: Callable[..., Predictor],
    data: TrainingSet,
    choices: Sequence[Folds],
    grid: Sequence[Setting],
) -> list[list[Predictor]]:
    """Fit one model per fold set and hyperparameter setting, concurrently."""
    models = iter(
        map_concurrently(
            data.spark, lambda job: fit(data, job[0], **job[1]), product(choices, grid)
        )
    )
    return [[next(models) for _ in grid] for _ in choices]


def share_blocks(
    _fit: Callable[..., MLlibPredictor],
    data: TrainingSet,
    choices: Sequence[Folds],
    grid: Sequence[Setting],
) -> list[list[MLlibPredictor]]:
    """Fit all logistic models for each fold set from a single cached copy of its rows."""
    return map_concurrently(
        data.spark, lambda folds: logistic.fit_settings(data, folds, grid), choices
    )


def fit_depth_grid(
    fit: Callable[..., MLlibPredictor],
    data: TrainingSet,
    choices: Sequence[Folds],
    grid: Sequence[Setting],
) -> list[list[TreeEnsemble]]:
    """Fit only the deepest tree or forest. Trees grow level by level, so truncating it gives the shallower models."""
    depths = _depths_by_bins(grid)

    def fit_and_truncate(job: tuple[Folds, int]) -> dict[int, TreeEnsemble]:
        folds, bins = job
        deepest = fit(data, folds, depth=max(depths[bins]), bins=bins)
        full_trees = read_nodes(data.spark, deepest.model)
        models = {}
        for depth in depths[bins]:
            truncated = [
                truncate_tree(nodes, depth, deepest.classes is not None)
                for nodes in full_trees
            ]
            truncated = (
                [unbin_thresholds(tree, deepest.bins) for tree in truncated]
                if deepest.bins
                else truncated
            )
            models[depth] = TreeEnsemble(
                truncated, deepest.classes, len(truncated) - deepest.empty_trees
            )
        return models

    return _in_grid_order(
        map_concurrently(data.spark, fit_and_truncate, product(choices, depths)), grid
    )


def grow_together(
    fit: Callable[..., MLlibPredictor],
    data: TrainingSet,
    choices: Sequence[Folds],
    grid: Sequence[Setting],
    by_class: bool = False,
    forest: bool = False,
) -> list[list[TreeEnsemble]]:
    """Like ``fit_depth_grid``, but on large datasets grow all trees in shared passes and avoid caching rows per fit."""
    if not all(trees.should_use_numpy_blocks(data, folds) for folds in choices):
        return fit_depth_grid(fit, data, choices, grid)
    depths = _depths_by_bins(grid)
    jobs = list(product(choices, depths))
    tables = map_concurrently(
        data.spark, lambda job: CellTable.of(data, *job, by_class, forest), jobs
    )
    models = []
    sampling = (trees.TREES, trees.FEATURES_PER_SPLIT) if forest else ()
    for (folds, bins), table, full_trees in zip(
        jobs, tables, grow_trees(tables, max(map(max, depths.values())), *sampling)
    ):
        edges, nonempty_trees = data.bins(bins, folds), [
            nodes for nodes in full_trees if nodes[0]["impurityStats"].any()
        ]
        models.append({})
        for depth in depths[bins]:
            truncated = [
                unbin_thresholds(truncate_tree(nodes, depth, by_class), edges)
                for nodes in nonempty_trees
            ]
            models[-1][depth] = TreeEnsemble(truncated, table.classes, len(truncated))
    return _in_grid_order(models, grid)


def boost_together(
    _fit: Callable[..., MLlibPredictor],
    data: TrainingSet,
    choices: Sequence[Folds],
    grid: Sequence[Setting],
) -> list[list[TreeEnsemble]]:
    """Fit all boosted models in shared passes. Their trees differ by depth, so truncation can't be used."""
    depths = _depths_by_bins(grid)
    jobs = list(product(choices, depths))
    tables = map_concurrently(
        data.spark,
        lambda job: (data.flat_cells(job[1], folds=job[0]), depths[job[1]]),
        jobs,
    )
    models = []
    for (folds, bins), ensembles in zip(
        jobs, boost(tables, max(depths), trees.TREES, trees.BOOSTING_STEP)
    ):
        edges = data.bins(bins, folds)
        models.append(
            {
                depth: TreeEnsemble(
                    [unbin_thresholds(tree.weighted(), edges) for tree in ensemble]
                )
                for depth, ensemble in ensembles.items()
            }
        )
    return _in_grid_order(models, grid)


def _tree_shape(
    depth: int = trees.DEFAULT_DEPTH, bins: int = DEFAULT_BINS
) -> tuple[int, int]:
    return depth, bins


def _depths_by_bins(grid: Sequence[Setting]) -> dict[int, set[int]]:
    depths = defaultdict(set)
    for depth, bins in (_tree_shape(**setting) for setting in grid):
        depths[bins].add(depth)
    return dict(depths)


def _in_grid_order(
    models: Sequence[Mapping[int, TreeEnsemble]], grid: Sequence[Setting]
) -> list[list[TreeEnsemble]]:
    """Reorder ``models`` to match ``grid``. The input is depth-to-model mappings ordered by fold set, then bin count."""
    shapes = [_tree_shape(**setting) for setting in grid]
    bin_counts = list(_depths_by_bins(grid))
    offsets = range(0, len(models), len(bin_counts))
    return [
        [models[offset + bin_counts.index(bins)][depth] for depth, bins in shapes]
        for offset in offsets
    ]
