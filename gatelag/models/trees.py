"""Fit decision trees, random forests and gradient-boosted trees as MLlib models.

Single and boosted trees are trained on weighted cells (``TrainingSet.cells``) instead of flights. Splits and leaf
values are identical, but the hundred boosting passes scan a table whose size is bounded by the bins. A forest
bootstraps individual flights, so it reads the rows; all its trees are trained in the same few passes.
Large datasets are sampled from cells also grouped by label, with exact bin edges and different samples from MLlib's.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PredictionModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatelag.models.boosted_model import as_mllib_model
from gatelag.models.boosting import boost
from gatelag.models.forest_model import as_mllib_forest, as_mllib_tree
from gatelag.models.forests import CellTable, grow_trees
from gatelag.models.predictor import MLlibPredictor, class_index
from gatelag.models.training_set import Folds, TrainingSet
from gatelag.operators.binning import DEFAULT_BINS, FeatureBins
from gatelag.operators.split import FOLDS, SEED
from gatelag.schema import LABEL

DEFAULT_DEPTH = 5
TREES = 20
BOOSTING_STEP = 0.1
FEATURES_PER_SPLIT = 3

# Below this row count, job startup dominates fit time, and blocks would only add Python worker startup overhead.
_FEWEST_ROWS_FOR_BLOCKS = 100_000
# A forest has far fewer passes than boosting over which to amortize that overhead.
_FEWEST_ROWS_FOR_FOREST_BLOCKS = 250_000


def fit_tree_regressor(
    data: TrainingSet,
    folds: Folds = FOLDS,
    depth: int = DEFAULT_DEPTH,
    bins: int = DEFAULT_BINS,
) -> MLlibPredictor:
    """Fit a decision tree regressor on the delay, splitting by variance reduction."""
    if should_use_numpy_blocks(data, folds):
        return _fit_tree(data, folds, depth, bins, by_class=False)
    estimator = DecisionTreeRegressor(
        maxDepth=depth, maxBins=bins, weightCol="weight", seed=SEED
    )
    return _fit_mean_delays(estimator, data, folds, bins)


def fit_boosted_trees(
    data: TrainingSet,
    folds: Folds = FOLDS,
    depth: int = DEFAULT_DEPTH,
    bins: int = DEFAULT_BINS,
) -> MLlibPredictor:
    """Fit twenty gradient-boosted trees, each on the squared-loss residuals of the previous trees.

    MLlib's estimator re-caches several objects per cell in every iteration. Large datasets are therefore trained
    with the same algorithm on blocks of about 24 bytes per cell.
    """
    params = {
        "maxIter": TREES,
        "stepSize": BOOSTING_STEP,
        "maxDepth": depth,
        "maxBins": bins,
        "seed": SEED,
    }
    if data.count(folds) < _FEWEST_ROWS_FOR_BLOCKS:
        return _fit_mean_delays(
            GBTRegressor(**params, weightCol="weight"), data, folds, bins
        )
    (trees_by_depth,) = boost(
        [(data.flat_cells(bins, folds=folds), [depth])], bins, TREES, BOOSTING_STEP
    )
    return MLlibPredictor(
        as_mllib_model(data.spark, trees_by_depth[depth], params),
        bins=data.bins(bins, folds),
    )


def fit_tree_classifier(
    data: TrainingSet,
    folds: Folds = FOLDS,
    depth: int = DEFAULT_DEPTH,
    bins: int = DEFAULT_BINS,
) -> MLlibPredictor:
    """Fit a decision tree classifier, splitting by Gini impurity."""
    if should_use_numpy_blocks(data, folds):
        return _fit_tree(data, folds, depth, bins, by_class=True)
    cells = data.cells(bins, "class_label", folds=folds)
    with data.fitting_turn():
        return fit_classification_tree(
            cells, data.bins(bins, folds), data.classes(folds), depth
        )


def fit_classification_tree(
    cells: DataFrame,
    bins: FeatureBins,
    classes: tuple[int, ...],
    depth: int = DEFAULT_DEPTH,
) -> MLlibPredictor:
    """Fit a Gini decision tree on cells whose ``class_label`` is one of ``classes``."""
    train_df = cells.select(class_index(classes), "weight", "features")
    max_bins = max(len(edges) + 1 for edges in bins.edges)
    estimator = DecisionTreeClassifier(
        maxDepth=depth, maxBins=max_bins, weightCol="weight", seed=SEED
    )
    return MLlibPredictor(estimator.fit(train_df), classes, bins)


def fit_forest_regressor(
    data: TrainingSet,
    folds: Folds = FOLDS,
    depth: int = DEFAULT_DEPTH,
    bins: int = DEFAULT_BINS,
) -> MLlibPredictor:
    """Fit a random forest that averages twenty bootstrapped trees, each considering three random features per split.

    MLlib samples each row independently, so a tree's bootstrap sample can be empty. The mean excludes such trees.
    """
    if should_use_numpy_blocks(data, folds):
        return _fit_forest(data, folds, depth, bins, by_class=False)
    estimator = RandomForestRegressor(**_get_forest_params(depth, bins))
    with data.for_iteration(folds) as train_df:
        model = estimator.fit(train_df.select(col(LABEL).alias("label"), "features"))
    return MLlibPredictor(model, empty_trees=tree_sample_sizes(model).count(0))


def fit_forest_classifier(
    data: TrainingSet,
    folds: Folds = FOLDS,
    depth: int = DEFAULT_DEPTH,
    bins: int = DEFAULT_BINS,
) -> MLlibPredictor:
    """Fit a random forest that averages the class probabilities of twenty Gini trees.

    Sampling is the same as for the regressor. MLlib itself skips empty trees.
    """
    if should_use_numpy_blocks(data, folds):
        return _fit_forest(data, folds, depth, bins, by_class=True)
    classes = data.classes(folds)
    estimator = RandomForestClassifier(**_get_forest_params(depth, bins))
    with data.for_iteration(folds) as train_df:
        model = estimator.fit(train_df.select(class_index(classes), "features"))
    return MLlibPredictor(model, classes)


def should_use_numpy_blocks(data: TrainingSet, folds: Folds) -> bool:
    """Return whether ``folds`` is large enough for forests and single trees to train faster in NumPy than in MLlib."""
    return data.count(folds) >= _FEWEST_ROWS_FOR_FOREST_BLOCKS


def tree_sample_sizes(forest: PredictionModel) -> list[int]:
    """Return the bootstrap sample size of each tree in a forest, including duplicates."""
    return [
        int(tree.rootNode().impurityStats().count())
        for tree in forest._java_obj.trees()
    ]


def _fit_tree(
    data: TrainingSet, folds: Folds, depth: int, bins: int, by_class: bool
) -> MLlibPredictor:
    table = CellTable.of(data, folds, bins, by_class, forest=False)
    ((tree,),) = grow_trees([table], depth)
    params = {"maxDepth": depth, "maxBins": bins, "seed": SEED}
    model = as_mllib_tree(data.spark, tree, params, len(table.classes or ()))
    return MLlibPredictor(model, table.classes, data.bins(bins, folds))


def _fit_forest(
    data: TrainingSet, folds: Folds, depth: int, bins: int, by_class: bool
) -> MLlibPredictor:
    table = CellTable.of(data, folds, bins, by_class, forest=True)
    (trees,) = grow_trees([table], depth, TREES, FEATURES_PER_SPLIT)
    model = as_mllib_forest(
        data.spark, trees, _get_forest_params(depth, bins), len(table.classes or ())
    )
    empty_trees = 0 if by_class else tree_sample_sizes(model).count(0)
    return MLlibPredictor(
        model, table.classes, data.bins(bins, folds), empty_trees=empty_trees
    )


def _get_forest_params(depth: int, bins: int) -> dict:
    sampling_params = {
        "bootstrap": True,
        "featureSubsetStrategy": str(FEATURES_PER_SPLIT),
        "seed": SEED,
    }
    return {"numTrees": TREES, "maxDepth": depth, "maxBins": bins, **sampling_params}


def _fit_mean_delays(
    estimator: Estimator, data: TrainingSet, folds: Folds, bins: int
) -> MLlibPredictor:
    train_df = data.cells(bins, folds=folds).select(
        col("mean_delay").alias("label"), "weight", "features"
    )
    with data.fitting_turn():
        return MLlibPredictor(estimator.fit(train_df), bins=data.bins(bins, folds))
