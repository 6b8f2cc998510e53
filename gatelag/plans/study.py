"""Flight delay study pipeline: ingest yearly CSV files, build exploratory reports, and train and evaluate models.

Output folder layout::

    prepared/             options.json and the training_table: usable records, typed, labelled and split
    runs/                 one entry per run
    exploration/<report>  correlations, heatmap, scatter, class_counts
    models/<key>/         model, predictions, preview and result.json

Each output is written atomically, so rerunning a study with the same options resumes it: missing outputs are
built and completed ones are skipped.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from gatelag.concurrency import run_concurrently
from gatelag.functions.labels import DEFAULT_CLASS_WIDTH, validate_class_width
from gatelag.models.catalog import MODELS, choose_models, describe_setting
from gatelag.models.scoring import PREVIEW_ROWS, predict_with_labels
from gatelag.models.store import load_model, save_model
from gatelag.models.training import TrainedModel, train_model, build_trial_table
from gatelag.models.training_set import TrainingSet, label_and_split
from gatelag.operators import exploration
from gatelag.operators.cleaning import get_usable_file_records
from gatelag.schema import FEATURES, NUMERIC_FIELDS, build_schema_ddl
from gatelag.sources.files import Location
from gatelag.sources.tables import publish, create_small_dataframe
from gatelag.sources.year_files import read_years
from gatelag.sources.years import parse_year_selection

log = logging.getLogger(__name__)

_TRAINING_SCHEMA = f"line_id bigint, {build_schema_ddl(NUMERIC_FIELDS, 'int')}, class_label int, is_train boolean, fold int"
_RESULT_COLUMNS = {
    "params": "string",
    "cv_score": "double",
    "fitted_in_run": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
}


class OptionsChangedError(ValueError):
    """The output folder holds a study that was started with other options."""


@dataclass(frozen=True)
class StudyOptions:
    input_folder: str
    years: list[int]
    models: list[str]
    class_width: int
    tune: bool


def run_study(
    spark: SparkSession,
    input_folder: str | Location,
    output_folder: str | Location,
    years: str | Iterable[int],
    regressors: str | Iterable[str] = "all",
    classifiers: str | Iterable[str] = "all",
    class_width: int = DEFAULT_CLASS_WIDTH,
    tune: bool = False,
    max_models: int | None = None,
) -> Study:
    """Run a study, or resume the one in ``output_folder``. Options are validated before any data is read.

    ``max_models`` limits the number of models trained in this run, so a long study can be split across runs.
    """
    models = list(choose_models(regressors, classifiers))
    source = str(Location(spark, input_folder))
    options = StudyOptions(
        source,
        list(parse_year_selection(years)),
        models,
        validate_class_width(class_width),
        tune,
    )

    prepared_dir = Location(spark, output_folder) / "prepared"
    if not prepared_dir.exists():
        _prepare_study_data(prepared_dir, options)
    study = Study(spark, output_folder)
    if study.options != options:
        raise OptionsChangedError(
            f"{output_folder} holds a study with other options: {study.options}"
        )
    study.advance(max_models)
    return study


def _prepare_study_data(target: Location, options: StudyOptions) -> None:
    """Write the training table and study options. This is the only step that reads the CSV files."""
    flights = get_usable_file_records(
        read_years(target.spark, options.input_folder, options.years)
    )
    training_df = label_and_split(
        flights.select("line_id", *NUMERIC_FIELDS), "line_id", options.class_width
    )
    with target.staged() as staging_dir:
        publish(training_df, staging_dir / "training_table", ["fold"])
        (staging_dir / "options.json").write_json(asdict(options))


class Study:
    """A complete or partial study stored in an output folder."""

    def __init__(self, spark: SparkSession, folder: str | Location):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.options = StudyOptions(
            **(self.folder / "prepared/options.json").read_json()
        )

    def finished_models(self) -> list[str]:
        return [
            key
            for key in self.options.models
            if (self.folder / "models" / key).exists()
        ]

    def training_table(self) -> DataFrame:
        return self.spark.read.schema(_TRAINING_SCHEMA).parquet(
            str(self.folder / "prepared/training_table")
        )

    def exploration(self, report: str) -> DataFrame:
        """Read an exploratory report: ``correlations``, ``heatmap``, ``scatter`` or ``class_counts``."""
        return self.spark.read.parquet(str(self.folder / "exploration" / report))

    def model(self, key: str) -> TrainedModel:
        """Load a trained model with its hyperparameters and any feature ranges needed to scale its input."""
        return load_model(self.folder / "models" / key / "model")

    def trials(self) -> DataFrame:
        """Return each hyperparameter setting tried in a tuned study, with its cross-validation score."""
        return build_trial_table(self.spark, map(self.model, self.finished_models()))

    def predictions(self) -> DataFrame:
        """Return one prediction per finished model and test record."""
        return self._of_all_models("predictions")

    def previews(self) -> DataFrame:
        """Return the first 20 predictions of each finished model."""
        return self._of_all_models("preview")

    def scores(self) -> DataFrame:
        """Return one row per finished model and metric, with its ``value`` on the test set."""
        rows = []
        for key in self.finished_models():
            result = (self.folder / "models" / key / "result.json").read_json()
            rows += [
                (key, *score, *[result[name] for name in _RESULT_COLUMNS])
                for score in result["scores"].items()
            ]
        result_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items()
        )
        return create_small_dataframe(
            self.spark, rows, f"model string, metric string, value double, {result_ddl}"
        )

    def advance(self, max_models: int | None = None) -> None:
        """Build missing reports and train pending models concurrently."""
        runs_dir = self.folder / "runs"
        run_id = runs_dir.count_numbered(".json") + 1
        pending = [
            key for key in self.options.models if key not in self.finished_models()
        ][:max_models]
        runs_dir.numbered(run_id, ".json").write_json(
            {"application": self.spark.sparkContext.applicationId, "fits": pending}
        )

        flights = self.training_table()
        with TrainingSet(flights, "line_id", self.options.class_width) as data:
            if pending:
                train_rows = data.require_rows()
                log.info(
                    "Run %d fits %s on %d records",
                    run_id,
                    ", ".join(pending),
                    train_rows,
                )
            training_tasks = [
                functools.partial(self._finish_model, data, key, run_id)
                for key in pending
            ]
            run_concurrently(
                self.spark, *training_tasks, functools.partial(self._explore, flights)
            )

    def _explore(self, flights: DataFrame) -> None:
        def ensure_report(report: str, build: Callable[[], DataFrame]) -> None:
            if not (self.folder / "exploration" / report).exists():
                publish(build(), self.folder / "exploration" / report)

        def ensure_correlation_reports() -> None:
            ensure_report("correlations", lambda: exploration.correlations(flights))
            ensure_report(
                "heatmap",
                lambda: exploration.heatmap_cells(self.exploration("correlations")),
            )

        run_concurrently(
            self.spark,
            ensure_correlation_reports,
            lambda: ensure_report(
                "scatter", lambda: exploration.delay_scatter(flights)
            ),
            lambda: ensure_report(
                "class_counts",
                lambda: exploration.class_counts(flights, self.options.class_width),
            ),
        )

    def _finish_model(self, data: TrainingSet, key: str, run_id: int) -> None:
        model = train_model(data, key, self.options.tune)
        family = MODELS[key].family
        scored_df = predict_with_labels(
            data.test, {key: model.predictor}, ["line_id", *FEATURES]
        )
        with (self.folder / "models" / key).staged() as staging_dir:
            predictions = publish(scored_df, staging_dir / "predictions")
            scores, *_ = run_concurrently(
                self.spark,
                lambda: family.measure(predictions, ()).collect()[0],
                lambda: publish(
                    predictions.orderBy("line_id").limit(PREVIEW_ROWS),
                    staging_dir / "preview",
                ),
                lambda: save_model(model, staging_dir / "model"),
            )
            result = {
                "scores": {metric: scores[metric] for metric in family.metric_names},
                "params": describe_setting(model.setting),
                "cv_score": next(
                    (
                        trial.score
                        for trial in model.trials
                        if trial.setting == model.setting
                    ),
                    None,
                ),
                "fitted_in_run": run_id,
                "train_rows": model.train_rows,
                "test_rows": scores.n,
            }
            (staging_dir / "result.json").write_json(result)
        log.info("Finished %s: %s", key, result["scores"])

    def _of_all_models(self, table_name: str) -> DataFrame:
        paths = [
            str(self.folder / "models" / key / table_name)
            for key in self.finished_models()
        ]
        if not paths:
            raise FileNotFoundError(f"the study in {self.folder} has no finished model")
        return self.spark.read.parquet(*paths)
