"""Shared input readers and setup helpers for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelag.models.training_set import TrainingSet
from gatelag.operators.cleaning import get_usable_flights
from gatelag.sources.files import Location
from gatelag.sources.scratch import create_scratch_folder
from gatelag.sources.tables import read_table


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical flight records as unparsed strings."""
    return read_table(spark, data_dir, "flights")


def read_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable historical flight records, parsed into typed columns."""
    return get_usable_flights(read_raw_history(spark, data_dir))


def materialize_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Label, split and materialize the usable history for training that makes multiple passes over it."""
    return TrainingSet.of(read_usable_history(spark, data_dir)).stored()


def output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return the ``output`` folder if given, otherwise a new scratch folder."""
    return Location(spark, output) if output else create_scratch_folder(spark, "output")
