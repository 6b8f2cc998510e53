"""Registry of available models by family and short name, with their hyperparameter grids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from gatelag.models import bayes, linear, logistic, trees
from gatelag.models.candidates import (
    Setting,
    boost_together,
    fit_each,
    grow_together,
    share_blocks,
)
from gatelag.models.predictor import Predictor
from gatelag.operators import metrics


def grid(**param_values: Sequence[float]) -> tuple[Setting, ...]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return tuple(
        dict(zip(param_values, values)) for values in product(*param_values.values())
    )


def describe_setting(setting: Setting) -> str:
    """Format a hyperparameter setting as a string, such as ``depth=5,bins=32``."""
    return ",".join(f"{name}={value}" for name, value in setting.items()) or "default"


@dataclass(frozen=True)
class ModelFamily:
    """The label column and evaluation metrics for a group of models. The first metric is used for model selection."""

    name: str
    label: str
    metric_names: tuple[str, ...]
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    larger_is_better: bool

    @property
    def deciding_metric(self) -> str:
        return self.metric_names[0]

    def loss(self, score: float) -> float:
        """Convert a selection metric score to a loss, where lower is better."""
        return -score if self.larger_is_better else score


REGRESSORS = ModelFamily(
    "regressor",
    "arr_delay",
    metrics.REGRESSION_METRICS,
    metrics.regression_metrics,
    False,
)
CLASSIFIERS = ModelFamily(
    "classifier",
    "class_label",
    metrics.CLASSIFICATION_METRICS,
    metrics.classification_metrics,
    True,
)


@dataclass(frozen=True)
class ModelSpec:
    """A model's training functions and grid. ``fit`` takes a training set, training folds and hyperparameter kwargs.

    ``fit_grid`` is equivalent to calling ``fit`` for every setting in a grid, but shares work where possible.
    """

    title: str
    family: ModelFamily
    fit: Callable[..., Predictor]
    grid: tuple[Setting, ...]
    fit_grid: Callable[..., list[list]] = fit_each


_PENALTY_GRID = grid(penalty=[0.0, 0.1])
_TREE_GRID = grid(depth=[3, 5, 7], bins=[8, 16, 32])
_SMOOTHING_GRID = grid(smoothing=[0.8, 1.0])

_FIT_REGRESSION_FORESTS = partial(grow_together, forest=True)
_FIT_CLASSIFICATION_TREES = partial(grow_together, by_class=True)
_FIT_CLASSIFICATION_FORESTS = partial(grow_together, by_class=True, forest=True)

MODELS = {
    "lr": ModelSpec("linear regression", REGRESSORS, linear.fit_linear, _PENALTY_GRID),
    "dtr": ModelSpec(
        "decision tree", REGRESSORS, trees.fit_tree_regressor, _TREE_GRID, grow_together
    ),
    "rfr": ModelSpec(
        "random forest",
        REGRESSORS,
        trees.fit_forest_regressor,
        _TREE_GRID,
        _FIT_REGRESSION_FORESTS,
    ),
    "gbtr": ModelSpec(
        "gradient-boosted trees",
        REGRESSORS,
        trees.fit_boosted_trees,
        _TREE_GRID,
        boost_together,
    ),
    "mlr": ModelSpec(
        "multinomial logistic regression",
        CLASSIFIERS,
        logistic.fit_logistic,
        _PENALTY_GRID,
        share_blocks,
    ),
    "dtc": ModelSpec(
        "decision tree",
        CLASSIFIERS,
        trees.fit_tree_classifier,
        _TREE_GRID,
        _FIT_CLASSIFICATION_TREES,
    ),
    "rfc": ModelSpec(
        "random forest",
        CLASSIFIERS,
        trees.fit_forest_classifier,
        _TREE_GRID,
        _FIT_CLASSIFICATION_FORESTS,
    ),
    "nbc": ModelSpec(
        "naive Bayes", CLASSIFIERS, bayes.fit_naive_bayes, _SMOOTHING_GRID
    ),
}


def choose_models(
    regressors: str | Iterable[str] = "all", classifiers: str | Iterable[str] = "all"
) -> tuple[str, ...]:
    """Return the selected model keys. Each family accepts ``all``, ``none``, a list of keys or comma-separated keys."""
    return _choose_family_models(REGRESSORS, regressors) + _choose_family_models(
        CLASSIFIERS, classifiers
    )


def _choose_family_models(
    family: ModelFamily, selection: str | Iterable[str]
) -> tuple[str, ...]:
    available = tuple(key for key, spec in MODELS.items() if spec.family is family)
    requested = {
        name.strip()
        for name in (selection.split(",") if isinstance(selection, str) else selection)
    }
    if requested == {"all"}:
        return available
    if requested == {"none"}:
        return ()
    if unknown := sorted(requested.difference(available)):
        raise ValueError(
            f"unknown {family.name} {unknown}; choose all, none, or from {', '.join(available)}"
        )
    return tuple(key for key in available if key in requested)
