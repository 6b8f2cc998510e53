"""Queries that validate, clean, cast and maintain the flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelag.functions.labels import delay_class
from gatelag.operators import cleaning, profiling
from gatelag.plans.history import FlightHistory
from gatelag.plans.ingest import quarantine
from gatelag.queries.inputs import output_folder, read_raw_history, read_usable_history
from gatelag.schema import CLOCK_FIELDS, INTEGER_FIELDS, LABEL
from gatelag.sources.audit import audit_lines
from gatelag.sources.tables import read_table
from gatelag.sources.years import filter_years


def year_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file is selectable by year, validate its header and count its malformed lines."""
    return audit_lines(
        read_table(spark, data_dir, "year_files"),
        read_table(spark, data_dir, "flight_lines"),
    )


def select_years(
    spark: SparkSession,
    data_dir: str,
    years: str = "1980-1988,1991-1994,1999,2001-2003,2007-2010,2012",
) -> DataFrame:
    """Filter the raw records to the given years and year ranges."""
    return filter_years(read_raw_history(spark, data_dir), years)


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ten fields that are known only after landing."""
    return cleaning.drop_leakage(read_raw_history(spark, data_dir))


def filter_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only flights that were flown and drop the two cancellation fields."""
    return cleaning.filter_flown(read_raw_history(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flown flights after dropping leakage fields and rows with nulls. Values remain strings."""
    return cleaning.clean_records(read_raw_history(spark, data_dir))


def hhmm_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three hhmm time fields to minutes since midnight. Unparseable values become null."""
    return read_raw_history(spark, data_dir).select(
        "flight_id", cleaning.parse_fields(CLOCK_FIELDS)
    )


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the nine integer fields from strings. Unparseable values become null."""
    return read_raw_history(spark, data_dir).select(
        "flight_id", cleaning.parse_fields(INTEGER_FIELDS)
    )


def typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable flights: cleaned, with all integer and time fields parsed."""
    return read_usable_history(spark, data_dir)


def delay_classes(
    spark: SparkSession, data_dir: str, other_widths: tuple[int, ...] = (1, 7, 15)
) -> DataFrame:
    """Return each record's arrival delay and its class for the default bin width and each of ``other_widths``."""
    delays_df = read_raw_history(spark, data_dir).select(
        "flight_id", cleaning.parse_fields([LABEL])
    )
    other_class_cols = {
        f"class_w{width}": delay_class(LABEL, width) for width in other_widths
    }
    return delays_df.withColumns(
        {"class_label": delay_class(LABEL), **other_class_cols}
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each cleaning stage per year, to detect years where all rows are dropped."""
    return profiling.cleaning_funnel(read_raw_history(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: counts of missing, unparseable and distinct values, and the numeric range."""
    return profiling.profile_fields(read_raw_history(spark, data_dir))


def clock_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable flights per carrier whose departure times are inconsistent with their departure delay."""
    return profiling.check_departure_time_consistency(
        read_usable_history(spark, data_dir)
    )


def route_clock_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's time zone offset and count the flights whose scheduled times are inconsistent with it."""
    return profiling.infer_route_timezone_offsets(read_usable_history(spark, data_dir))


def quarantine_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write usable and rejected records separately, and return the reason for each rejection."""
    _, rejected_df = quarantine(
        read_raw_history(spark, data_dir), output_folder(spark, output) / "quarantine"
    )
    return rejected_df.select("flight_id", "reason", "field_name", "raw_value")


def merge_flight_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the typed history table if it does not exist, merge the report feed into it, and return the result."""
    history = FlightHistory(spark, output_folder(spark, output) / "history")
    history.seed(read_raw_history(spark, data_dir))
    history.merge(read_table(spark, data_dir, "flight_reports"))
    return history.read()
