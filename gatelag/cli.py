"""CLI for the batch jobs. Cluster, memory and ``spark.checkpoint.dir`` settings come from the Spark configuration."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatelag.functions.labels import DEFAULT_CLASS_WIDTH
from gatelag.models.catalog import CLASSIFIERS, MODELS, REGRESSORS
from gatelag.plans import forecast, ingest
from gatelag.plans.history import FlightHistory
from gatelag.plans.study import run_study
from gatelag.queries.inputs import read_raw_history, read_usable_history
from gatelag.schema import INTEGER_FIELDS
from gatelag.sources.audit import audit_folder
from gatelag.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gatelag").setLevel(logging.INFO)
    command = options.pop("command")
    try:
        command(SparkSession.builder.appName("gatelag").getOrCreate(), **options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"gatelag: {error}\n")


def study(spark: SparkSession, **options) -> None:
    """Explore yearly CSV files, fit models on them and show their test scores. Resumes an interrupted study."""
    result = run_study(spark, **options)
    heatmap = (
        result.exploration("heatmap")
        .groupBy("row_pos", "row_label")
        .pivot("col_label", list(INTEGER_FIELDS))
    )
    _show_all_rows(heatmap.max("correlation").orderBy("row_pos").drop("row_pos"))
    _show_all_rows(result.exploration("class_counts").orderBy("class_label"))
    if result.finished_models():
        _show_all_rows(
            result.previews().drop("probabilities").orderBy("model", "line_id")
        )
        _show_all_rows(result.scores())


def audit(spark: SparkSession, input_folder: str) -> None:
    """Check the headers and lines of the CSV files in a folder."""
    _show_all_rows(audit_folder(spark, input_folder).orderBy("file_name"))


def load(spark: SparkSession, input_folder: str, table: str, years: str) -> None:
    """Load yearly CSV files into a typed table, overwriting existing data for those years."""
    ingest.YearTable(spark, table).load_years(input_folder, years)


def merge(spark: SparkSession, data_dir: str, table: str) -> None:
    """Merge the report feed into the history table, seeding it from the flight records if needed."""
    history = FlightHistory(spark, table)
    history.seed(read_raw_history(spark, data_dir))
    history.merge(read_table(spark, data_dir, "flight_reports"))


def fit(spark: SparkSession, data_dir: str, **options) -> None:
    """Fit models on all usable flight records and save them."""
    forecast.fit_and_save(read_usable_history(spark, data_dir), **options)


def predict(spark: SparkSession, data_dir: str, model_folder: str, table: str) -> None:
    """Score the takeoffs with the saved models and write the predictions."""
    forecast.score_takeoffs(
        read_table(spark, data_dir, "takeoffs"), model_folder, table
    )


def check(spark: SparkSession, data_dir: str, model_folder: str) -> None:
    """Evaluate the saved models on flights reported after the end of the historical records."""
    reports_df = read_table(spark, data_dir, "flight_reports")
    _show_all_rows(
        forecast.evaluate_on_new_reports(
            reports_df, read_raw_history(spark, data_dir), model_folder
        )
    )


def _show_all_rows(table: DataFrame) -> None:
    table.show(table.count(), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    years = argparse.ArgumentParser(add_help=False)
    years.add_argument(
        "--years",
        required=True,
        help="years and inclusive ranges, such as 1995-1997,2008",
    )

    models = argparse.ArgumentParser(add_help=False)
    for family in (REGRESSORS, CLASSIFIERS):
        choices = ", ".join(
            f"{key} ({spec.title})"
            for key, spec in MODELS.items()
            if spec.family is family
        )
        models.add_argument(
            f"--{family.name}s",
            default="all",
            help=f"all (the default), none, or some of {choices}",
        )
    models.add_argument(
        "--class-width",
        type=int,
        default=DEFAULT_CLASS_WIDTH,
        help="minutes per delay class",
    )
    models.add_argument(
        "--tune",
        action="store_true",
        help="choose each model's setting by cross-validation",
    )

    parser = argparse.ArgumentParser(prog="gatelag", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, path_args, parent_parsers in [
        (study, ["input_folder", "output_folder"], [years, models]),
        (audit, ["input_folder"], []),
        (load, ["input_folder", "table"], [years]),
        (merge, ["data_dir", "table"], []),
        (fit, ["data_dir", "model_folder"], [models]),
        (predict, ["data_dir", "model_folder", "table"], []),
        (check, ["data_dir", "model_folder"], []),
    ]:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, parents=parent_parsers
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
    return parser
