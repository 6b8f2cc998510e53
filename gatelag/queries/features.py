"""Feature preparation queries: encode, scale and split the usable flights for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unwrap_udt

from gatelag.operators.cleaning import get_usable_takeoffs
from gatelag.operators.encoding import CategoryIndex
from gatelag.operators.scaling import FeatureRanges, fit_and_scale, unpack_vectors
from gatelag.operators.split import with_split
from gatelag.queries.inputs import read_usable_history
from gatelag.schema import CATEGORY_FIELDS
from gatelag.sources.tables import read_table


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical column's values from 0, in descending order of frequency."""
    return CategoryIndex.fit(read_usable_history(spark, data_dir)).table


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and active index of the one-hot vector for each flight and categorical column."""
    flights = read_usable_history(spark, data_dir).select("flight_id", *CATEGORY_FIELDS)
    columns = []
    for name in CATEGORY_FIELDS:
        vector = unwrap_udt(col(f"{name}_vec"))
        columns += [
            vector["indices"][0].alias(f"{name}_slot"),
            vector["size"].alias(f"{name}_size"),
        ]
    return CategoryIndex.fit(flights).one_hot(flights).select("flight_id", *columns)


def encode_takeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode usable takeoffs with category indexes fitted on the history, dropping rows with unseen values."""
    index = CategoryIndex.fit(read_usable_history(spark, data_dir))
    takeoffs = get_usable_takeoffs(
        read_table(spark, data_dir, "takeoffs"), CATEGORY_FIELDS
    )
    return index.encode(takeoffs).select("flight_id", *index.index_columns)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table from the history, with one column per raw and scaled feature plus both labels."""
    return unpack_vectors(fit_and_scale(read_usable_history(spark, data_dir)))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's arrival delay and features, both raw and min-max scaled over all flights."""
    return prepare_features(spark, data_dir).drop("class_label")


def minmax_scale_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features using training set ranges to avoid test data leakage, and flag out-of-range rows."""
    flights = with_split(read_usable_history(spark, data_dir))
    ranges = FeatureRanges.fit(flights.where("is_train"))
    return flights.select(
        "flight_id",
        "is_train",
        *ranges.scaled(),
        ranges.exceeded().alias("out_of_range"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign flights to a deterministic 70/30 train/test split, and training rows to cross-validation folds."""
    return with_split(read_usable_history(spark, data_dir).select("flight_id"))
