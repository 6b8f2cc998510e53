"""Ingestion jobs that load raw records into tables."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from gatelag.concurrency import run_concurrently
from gatelag.functions.labels import DEFAULT_CLASS_WIDTH, validate_class_width
from gatelag.operators.cleaning import (
    get_category_columns,
    get_rejected_records,
    get_usable_file_records,
    get_usable_flights,
)
from gatelag.operators.encoding import CategoryIndex
from gatelag.operators.scaling import fit_and_scale
from gatelag.operators.split import with_split
from gatelag.schema import TYPED_SCHEMA
from gatelag.sources.files import Location
from gatelag.sources.scratch import ScratchTables
from gatelag.sources.tables import publish
from gatelag.sources.versioned import VersionedTable
from gatelag.sources.year_files import read_year_file, read_years
from gatelag.sources.years import parse_year_selection


def load_raw_table(
    spark: SparkSession,
    input_folder: str | Location,
    years: str | Iterable[int],
    output_path: str | Location,
) -> DataFrame:
    """Write the selected years' records as strings, in a consistent column order and partitioned by ``file_year``."""
    return publish(read_years(spark, input_folder, years), output_path, ["file_year"])


def build_training_table(
    spark: SparkSession,
    input_folder: str | Location,
    years: str | Iterable[int],
    output_path: str | Location,
    class_width: int = DEFAULT_CLASS_WIDTH,
) -> DataFrame:
    """Write the usable records as raw and scaled feature vectors with regression and class labels."""
    validate_class_width(class_width)
    flights = get_usable_file_records(read_years(spark, input_folder, years))
    return publish(fit_and_scale(flights, "line_id", class_width), output_path)


def store_training_sets(
    spark: SparkSession,
    input_folder: str | Location,
    years: str | Iterable[int],
    output_path: str | Location,
) -> DataFrame:
    """Write the typed usable records as a test set and three folds. Adding years never reassigns a record."""
    flights = with_split(
        get_usable_file_records(read_years(spark, input_folder, years)), "line_id"
    )
    return publish(flights, output_path, ["is_train", "fold"])


def store_encoded_records(
    spark: SparkSession,
    input_folder: str | Location,
    years: str | Iterable[int],
    output_folder: str | Location,
) -> tuple[DataFrame, DataFrame]:
    """One-hot encode the categorical columns in the file headers; write and return ``records`` and ``codes``.

    ``records`` has the typed usable records and a ``<column>_vec`` per categorical column. ``codes`` maps each header
    name and ``slot`` to its value. Both tables are published atomically as subfolders of a new folder.
    """
    with ScratchTables() as scratch:
        flights = scratch.store(
            get_usable_file_records(read_years(spark, input_folder, years)), "typed"
        )
        headers = get_category_columns(flights)
        if not headers:
            raise ValueError(f"the files in {input_folder} have no category to encode")
        index = CategoryIndex.fit(flights, list(headers))

        def look_up_by_field(values: list) -> Column:
            return map_from_arrays(lit(list(headers)), lit(values))[col("field_name")]

        codes = index.table.select(
            look_up_by_field(list(headers.values())).alias("field_name"),
            "category_value",
            col("idx").alias("slot"),
            look_up_by_field([size.values for size in index.sizes.values()]).alias(
                "code_size"
            ),
            "n",
        )
        tables = {"records": index.one_hot(flights, "line_id"), "codes": codes}
        return _publish_tables(tables, Location(spark, output_folder))


def quarantine(
    records: DataFrame, output_folder: str | Location
) -> tuple[DataFrame, DataFrame]:
    """Write and return the typed usable flights and the full rejected records with their rejection reasons.

    Both tables are published atomically as the ``usable`` and ``rejected`` subfolders of a new folder.
    """
    tables = {
        "usable": get_usable_flights(records),
        "rejected": get_rejected_records(records),
    }
    return _publish_tables(tables, Location(records.sparkSession, output_folder))


def _publish_tables(
    tables: Mapping[str, DataFrame], output_folder: Location
) -> tuple[DataFrame, ...]:
    spark = output_folder.spark
    with output_folder.staged() as staging_path:
        run_concurrently(
            spark,
            *[
                functools.partial(publish, df, staging_path / name)
                for name, df in tables.items()
            ],
        )
    return tuple(
        spark.read.schema(df.schema).parquet(f"{output_folder}/{name}")
        for name, df in tables.items()
    )


class YearTable:
    """Typed flights partitioned by year, updated as yearly files arrive or are redelivered.

    Each load atomically overwrites the partitions for its years and leaves all other partitions untouched.
    """

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        schema = f"line_id bigint, file_year int, load_no int, {TYPED_SCHEMA}"
        self.storage = VersionedTable(spark, path, schema, partition_by="file_year")

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read the flights for ``years`` (all by default). ``load_no`` identifies the load that wrote each row."""
        return self.storage.read(None if years is None else set(years))

    def load_years(
        self, input_folder: str | Location, years: str | Iterable[int]
    ) -> None:
        """Load the ``<year>.csv`` file for each selected year."""
        years = parse_year_selection(years)
        self._load(read_years(self.spark, input_folder, years), years)

    def load_files(self, paths_by_year: Mapping[int, str | Location]) -> None:
        """Load arbitrarily named files from a mapping of year to path."""
        yearly_dfs = [
            read_year_file(self.spark, path, year)
            for year, path in paths_by_year.items()
        ]
        self._load(
            functools.reduce(DataFrame.unionByName, yearly_dfs), tuple(paths_by_year)
        )

    def _load(self, records: DataFrame, years: tuple[int, ...]) -> None:
        flights = get_usable_file_records(records).withColumn(
            "load_no", lit(self.storage.version() + 1)
        )
        self.storage.replace(flights, years)
