"""Match live predictions to subsequent arrival reports and track prediction error per day and carrier."""

from __future__ import annotations

from contextlib import ExitStack
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from gatelag.functions.times import MICROS_PER_DAY, utc_date
from gatelag.models.least_squares import LinearModel
from gatelag.operators.cleaning import validate_takeoffs, get_usable_flights
from gatelag.operators.joins import salted_join
from gatelag.sources.keyed import KeyedTable
from gatelag.sources.scratch import cached
from gatelag.streaming.reports import REPORT_KEYS
from gatelag.streaming.rollup import Rollup
from gatelag.streaming.runtime import StreamingJob

_TAKEOFF_COLUMNS = ("flight_id", "took_off_at", "unique_carrier", "prediction")
_REPORT_COLUMNS = ("flight_id", "report_id", "reported_at", "arr_delay")
# Sum errors as decimals so that retracting one leaves no floating-point rounding error.
_ERROR_TYPE = "decimal(38, 12)"


class ErrorMonitor(StreamingJob):
    """Matches each takeoff to its flight's earliest usable report within the following 24 hours.

    Either side may arrive first, and an earlier report may still replace a match days later. A stream-stream
    join could only support that by keeping both feeds in state indefinitely. Instead, takeoffs are stored in a table
    with their current best match, and only reports that arrive before their takeoff are buffered until it arrives.
    """

    @cached_property
    def rollup(self) -> Rollup:
        schema = f"""{REPORT_KEYS}, arr_delay int, took_off_at timestamp, unique_carrier string, prediction double,
            takeoff_date date, n_takeoffs bigint, n_matched bigint, error {_ERROR_TYPE}, squared_error {_ERROR_TYPE}"""
        measures = ["n_takeoffs", "n_matched", "error", "squared_error"]
        return Rollup(self.folder, schema, ["takeoff_date", "unique_carrier"], measures)

    @cached_property
    def early_reports(self) -> KeyedTable:
        schema = f"{REPORT_KEYS}, arr_delay int"
        return KeyedTable(
            self.spark, self.folder / "early_reports", schema, "flight_id", "report_id"
        )

    def start(
        self, takeoffs: DataFrame, reports: DataFrame, model: LinearModel
    ) -> StreamingQuery:
        predictions = model.predict(
            validate_takeoffs(takeoffs).where("is_usable AND took_off_at IS NOT NULL")
        )
        arrivals = get_usable_flights(reports).where("reported_at IS NOT NULL")
        messages = predictions.select(*_TAKEOFF_COLUMNS).unionByName(
            arrivals.select(*_REPORT_COLUMNS), allowMissingColumns=True
        )
        return self._for_each_batch(messages, self._match)

    def read(self) -> DataFrame:
        """Return takeoff and match counts, mean error (predicted minus actual) and RMSE per UTC date and carrier."""
        return self.rollup.totals.read().selectExpr(
            "takeoff_date",
            "unique_carrier",
            "n_takeoffs",
            "n_matched",
            "try_divide(double(error), n_matched) AS mean_error",
            "sqrt(try_divide(double(squared_error), n_matched)) AS rmse",
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:

            def cache_for_batch(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            messages = cache_for_batch(batch_df.distinct())
            new_takeoffs = messages.where("report_id IS NULL")
            new_reports = messages.where("report_id IS NOT NULL")
            existing_flights = cache_for_batch(self.rollup.flights.look_up(messages))
            takeoffs = (
                existing_flights.select(*_TAKEOFF_COLUMNS)
                .union(new_takeoffs.select(*_TAKEOFF_COLUMNS))
                .dropDuplicates(["flight_id"])
            )
            buffered_reports = cache_for_batch(self.early_reports.look_up(new_takeoffs))
            candidate_reports = [
                existing_flights.where("n_matched = 1"),
                new_reports,
                buffered_reports,
            ]
            reports = reduce(
                DataFrame.union,
                [df.select(*_REPORT_COLUMNS) for df in candidate_reports],
            )
            joined_reports = cache_for_batch(
                salted_join(
                    reports,
                    takeoffs["flight_id", "took_off_at"],
                    "flight_id",
                    ["report_id"],
                    "left",
                )
            )
            # Write order matters: a replayed batch must still find its buffered reports until their matches are stored.
            self.rollup.revise(
                existing_flights, _with_best_match(takeoffs, joined_reports), batch_id
            )
            self.early_reports.upsert(
                joined_reports.where("took_off_at IS NULL"),
                batch_id,
                removed=buffered_reports,
            )


def _with_best_match(takeoffs: DataFrame, joined_reports: DataFrame) -> DataFrame:
    """Return one row per takeoff, with its best matching report and its contribution to the totals."""
    matches = (
        joined_reports.where(
            f"unix_micros(reported_at) - unix_micros(took_off_at) BETWEEN 0 AND {MICROS_PER_DAY}"
        )
        .groupBy("flight_id")
        .agg(F.min(struct("reported_at", "report_id", "arr_delay")).alias("match"))
    )
    error = col("prediction") - col("match.arr_delay")
    return takeoffs.join(matches, "flight_id", "left").select(
        *_TAKEOFF_COLUMNS,
        "match.*",
        utc_date("took_off_at").alias("takeoff_date"),
        lit(1).alias("n_takeoffs"),
        isnotnull("match").cast("int").alias("n_matched"),
        error.cast(_ERROR_TYPE).alias("error"),
        (error * error).cast(_ERROR_TYPE).alias("squared_error"),
    )
