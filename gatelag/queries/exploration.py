"""Exploratory queries over the usable flights: distributions, correlations and sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators import exploration, sketches
from gatelag.operators.binning import compute_quantile_edges
from gatelag.queries.inputs import read_usable_history


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights in each arrival delay class."""
    return exploration.class_counts(read_usable_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of the nine integer columns."""
    return exploration.correlations(read_usable_history(spark, data_dir)).drop("n")


def correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix as heatmap cells: position, axis labels and the coefficient to two decimals."""
    return exploration.heatmap_cells(correlation_matrix(spark, data_dir))


def correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a correlation matrix per year to check whether correlations are stable over time."""
    return exploration.correlations(
        read_usable_history(spark, data_dir), by=["flight_year"]
    )


def delay_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights for each distinct pair of arrival and departure delay."""
    return exploration.delay_scatter(read_usable_history(spark, data_dir))


def delay_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Return a deterministic uniform sample of flights that is small enough for a scatter plot."""
    points = read_usable_history(spark, data_dir).select(
        "flight_id", "flight_year", "arr_delay", "dep_delay"
    )
    return exploration.uniform_sample(points, size)


def category_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delay variance explained by each categorical column, to decide which to encode."""
    return exploration.variance_explained(read_usable_history(spark, data_dir))


def feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 quantile bins per feature, which are the tree models' candidate splits."""
    return compute_quantile_edges(read_usable_history(spark, data_dir))


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality (its one-hot vector size), per year and cumulatively."""
    return sketches.approx_category_cardinalities(read_usable_history(spark, data_dir))


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 0.5% of flights, such as hubs and placeholder tail numbers."""
    return sketches.approx_frequent_values(read_usable_history(spark, data_dir))
