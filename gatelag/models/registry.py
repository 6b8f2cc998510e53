"""Registry of production models and their promotion decisions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from gatelag.concurrency import map_concurrently
from gatelag.models.catalog import MODELS, describe_setting
from gatelag.models.predictor import Predictor
from gatelag.models.scoring import Scores, evaluate
from gatelag.models.training import TrainedModel, train_models
from gatelag.models.training_set import TrainingSet
from gatelag.sources.files import Location
from gatelag.sources.tables import create_small_dataframe

_DECISION_SCHEMA = """model string, params string, train_rows bigint, metric string, went_live boolean,
    test_rows bigint, score double, incumbent_score double"""


@dataclass(frozen=True)
class Decision:
    """Whether a newly fitted model was promoted, with its score and the incumbent's on the same test set."""

    model: str
    params: str
    train_rows: int
    metric: str
    went_live: bool = True
    test_rows: int = 0
    score: float | None = None
    incumbent_score: float | None = None

    @classmethod
    def about(
        cls,
        model: TrainedModel,
        scores: Scores | None = None,
        incumbent: Scores | None = None,
    ) -> Decision:
        """Decide to promote ``model`` if there is no incumbent, or if it beats the incumbent on the deciding metric."""
        family = MODELS[model.key].family
        metadata = (
            model.key,
            describe_setting(model.setting),
            model.train_rows,
            family.deciding_metric,
        )
        if incumbent is None:
            return cls(*metadata)
        score = scores[family.deciding_metric]
        incumbent_score = incumbent[family.deciding_metric]
        return cls(
            *metadata,
            family.loss(score) < family.loss(incumbent_score),
            scores["n"],
            score,
            incumbent_score,
        )
