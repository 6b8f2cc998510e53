"""Fit models with default hyperparameters, or tune them by grid search with three-fold cross-validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from gatelag.concurrency import map_concurrently
from gatelag.models.catalog import MODELS, ModelFamily, Setting, describe_setting
from gatelag.models.least_squares import LinearModel
from gatelag.models.predictor import Predictor
from gatelag.models.scoring import evaluate
from gatelag.models.training_set import NoTrainingRowsError, TrainingSet
from gatelag.models.tree_arrays import TreeEnsemble
from gatelag.operators.scaling import FeatureRanges
from gatelag.operators.split import FOLDS
from gatelag.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Trial:
    """A hyperparameter setting and its model family's selection metric, averaged over the validation folds."""

    setting: Setting
    score: float


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model and its training metadata. ``trials`` is empty unless the model was tuned."""

    key: str
    predictor: Predictor
    setting: Setting
    trials: tuple[Trial, ...]
    ranges: FeatureRanges
    class_width: int
    train_rows: int


def cross_validate(
    data: TrainingSet,
    key: str,
    grid: Sequence[Setting],
    held_out: Sequence[int] = FOLDS,
) -> tuple[Trial, ...]:
    """Score every setting on each fold of ``held_out`` after fitting it on the other two.

    The fits run concurrently, and all candidates for a fold are then scored in one pass over it.
    """
    model_spec = MODELS[key]
    if not all(data.count([fold]) for fold in held_out):
        raise NoTrainingRowsError(
            "tuning needs usable flights in each of the three folds"
        )

    train_folds = [
        [fold for fold in FOLDS if fold != validation_fold]
        for validation_fold in held_out
    ]
    candidates = dict(
        zip(held_out, model_spec.fit_grid(model_spec.fit, data, train_folds, grid))
    )
    fold_scores = map_concurrently(
        data.spark,
        lambda fold: _score_validation_fold(
            data, fold, candidates[fold], model_spec.family
        ),
        held_out,
    )
    return tuple(
        Trial(setting, fmean(scores))
        for setting, scores in zip(grid, zip(*fold_scores))
    )


def _score_validation_fold(
    data: TrainingSet,
    fold: int,
    candidates: Sequence[Predictor | TreeEnsemble],
    family: ModelFamily,
) -> list[float]:
    if isinstance(candidates[0], LinearModel):
        return [
            candidate.scores(data.moments([fold]))[family.deciding_metric]
            for candidate in candidates
        ]
    scores = evaluate(
        data.in_folds([fold]),
        {f"trial{index}": model for index, model in enumerate(candidates)},
    )
    return [score[family.deciding_metric] for score in scores.values()]


def train_model(
    data: TrainingSet,
    key: str,
    tune: bool = False,
    grid: Sequence[Setting] | None = None,
    held_out: Sequence[int] = FOLDS,
) -> TrainedModel:
    """Fit one model on all training rows.

    Tuning first searches ``grid``, or the model's default grid, on the ``held_out`` folds. Ties go to the first setting.
    """
    model_spec = MODELS[key]
    trials = (
        cross_validate(data, key, grid or model_spec.grid, held_out) if tune else ()
    )
    setting = (
        min(trials, key=lambda trial: model_spec.family.loss(trial.score)).setting
        if tune
        else {}
    )
    predictor = model_spec.fit(data, FOLDS, **setting)
    return TrainedModel(
        key, predictor, setting, trials, data.ranges(), data.class_width, data.count()
    )


def train_models(
    data: TrainingSet, keys: Sequence[str], tune: bool = False
) -> dict[str, TrainedModel]:
    """Fit several models concurrently on one training set."""
    return dict(
        zip(
            keys,
            map_concurrently(
                data.spark, lambda key: train_model(data, key, tune), keys
            ),
        )
    )


def get_predictors(models: Mapping[str, TrainedModel]) -> dict[str, Predictor]:
    return {name: model.predictor for name, model in models.items()}


def build_trial_table(spark: SparkSession, models: Iterable[TrainedModel]) -> DataFrame:
    """Return one row per tuned model and setting, with its ``mean_score`` and whether it was selected."""
    rows = [
        (
            model.key,
            describe_setting(trial.setting),
            trial.score,
            trial.setting == model.setting,
            model.train_rows,
        )
        for model in models
        for trial in model.trials
    ]
    schema = "model string, params string, mean_score double, is_best boolean, train_rows bigint"
    return create_small_dataframe(spark, rows, schema)
