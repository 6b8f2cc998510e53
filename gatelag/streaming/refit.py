"""Incrementally refit the linear model as flight records arrive."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatelag.models.least_squares import LinearModel
from gatelag.models.training_set import MODEL_FIELDS
from gatelag.operators.cleaning import get_usable_flights
from gatelag.operators.moments import Moments, collect_moments
from gatelag.sources.tables import create_small_dataframe
from gatelag.streaming.runtime import StreamingJob


class LinearRefit(StreamingJob):
    """After each batch, saves the model fitted on all usable records so far to ``models``, along with its moments.

    Each batch's moments are added to the stored moments, so no record is read twice. Because the moments are exact,
    the model is identical to a single fit on all records.
    """

    def start(self, records: DataFrame) -> StreamingQuery:
        return self._for_each_batch(
            get_usable_flights(records).select(*MODEL_FIELDS), self._absorb
        )

    def model(self) -> LinearModel:
        return LinearModel.fit(self._progress()[1])

    def read(self) -> DataFrame:
        """Return the current model as ``(term, coefficient, n)`` rows."""
        _, moments = self._progress()
        rows = [
            (term, coefficient, moments.n)
            for term, coefficient in LinearModel.fit(moments).terms().items()
        ]
        return create_small_dataframe(
            self.spark, rows, "term string, coefficient double, n bigint"
        )

    def _absorb(self, flights: DataFrame, batch_id: int) -> None:
        last_batch_id, moments = self._progress()
        if batch_id > last_batch_id:
            moments += collect_moments(flights, MODEL_FIELDS)
            model = asdict(LinearModel.fit(moments)) if moments.n else None
            models_dir = self.folder / "models"
            next_version_file = models_dir.numbered(
                models_dir.count_numbered(".json") + 1, ".json"
            )
            next_version_file.write_json(
                {"batch_id": batch_id, "model": model, "sums": moments.sums}
            )

    def _progress(self) -> tuple[int, Moments]:
        """Return the last processed batch ID and the cumulative moments through that batch."""
        models_dir = self.folder / "models"
        if not (latest_version := models_dir.count_numbered(".json")):
            return -1, Moments.of(MODEL_FIELDS)
        state = models_dir.numbered(latest_version, ".json").read_json()
        return state["batch_id"], Moments.of(MODEL_FIELDS, state["sums"])
