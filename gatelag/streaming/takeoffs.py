"""Streaming jobs for the takeoff feed: live predictions and feature drift monitoring against historical data."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from gatelag.functions.labels import delay_class
from gatelag.functions.times import utc_hour
from gatelag.models.least_squares import LinearModel
from gatelag.operators.cleaning import validate_takeoffs, all_not_null
from gatelag.operators.encoding import CategoryIndex
from gatelag.operators.scaling import FeatureRanges
from gatelag.schema import build_schema_ddl
from gatelag.sources.tables import publish_batch, read_batches
from gatelag.streaming.rollup import RunningTotals
from gatelag.streaming.runtime import StreamingJob

_DRIFT_COUNTS = ("n_takeoffs", "n_usable", "n_out_of_range", "n_unseen")


class TakeoffPredictions(StreamingJob):
    """Appends one predicted delay and class per flight. Both are null if its takeoff message isn't usable."""

    def start(self, takeoffs: DataFrame, model: LinearModel) -> StreamingQuery:
        prediction = when(col("is_usable"), model.prediction()).alias("prediction")
        scored_takeoffs = validate_takeoffs(takeoffs).select(
            "flight_id", "took_off_at", prediction
        )
        return self._for_first_deliveries(scored_takeoffs, "flight_id", self._append)

    def read(self) -> DataFrame:
        schema = "flight_id bigint, took_off_at timestamp, prediction double, predicted_class int"
        return read_batches(self.folder / "predictions", schema)

    def _append(self, scored_takeoffs: DataFrame, batch_id: int) -> None:
        predictions = scored_takeoffs.withColumn(
            "predicted_class", delay_class("prediction")
        )
        publish_batch(predictions, self.folder / "predictions", batch_id)


class FeatureDrift(StreamingJob):
    """Counts takeoffs per UTC hour that have a feature outside the fitted ranges or an unseen category value.

    Hourly windows never close, so late messages are still counted.
    """

    @cached_property
    def totals(self) -> RunningTotals:
        measures = [*_DRIFT_COUNTS, "dep_delay"]
        schema = f"hour_start timestamp, {build_schema_ddl(measures, 'bigint')}"
        return RunningTotals(self.folder / "hours", schema, ["hour_start"], measures)

    def start(
        self,
        takeoffs: DataFrame,
        feature_ranges: FeatureRanges,
        category_index: CategoryIndex,
    ) -> StreamingQuery:
        validated_takeoffs = validate_takeoffs(
            takeoffs.where("took_off_at IS NOT NULL")
        )
        drift_inputs = validated_takeoffs.select(
            "flight_id",
            utc_hour("took_off_at").alias("hour_start"),
            "is_usable",
            feature_ranges.exceeded().alias("is_out_of_range"),
            "dep_delay",
            *category_index.sizes,
        )
        return self._for_first_deliveries(
            drift_inputs, "flight_id", partial(self._count, category_index)
        )

    def read(self) -> DataFrame:
        mean_delay = try_divide("dep_delay", "n_usable").alias("mean_dep_delay")
        return self.totals.read().select("hour_start", *_DRIFT_COUNTS, mean_delay)

    def _count(
        self, category_index: CategoryIndex, takeoffs: DataFrame, batch_id: int
    ) -> None:
        is_usable = col("is_usable")
        flags = [
            lit(True),
            is_usable,
            is_usable & col("is_out_of_range"),
            is_usable & ~all_not_null(category_index.index_columns),
        ]
        drift_metrics = category_index.look_up(takeoffs).select(
            "hour_start",
            *[
                flag.cast("bigint").alias(name)
                for name, flag in zip(_DRIFT_COUNTS, flags)
            ],
            when(is_usable, col("dep_delay")).alias("dep_delay"),
        )
        self.totals.add(drift_metrics, batch_id)
