"""Incrementally maintained aggregates for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gatelag.sources.files import Location
from gatelag.sources.keyed import KeyedTable
from gatelag.sources.scratch import cached
from gatelag.sources.versioned import VersionedTable


class RunningTotals:
    """Running sums of ``measures`` per group, for rows with the given schema.

    The first measure is the row count, and a group is dropped when that count reaches 0.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        group_columns: Sequence[str],
        measures: Sequence[str],
    ):
        self.groups = list(group_columns)
        self.measures = list(measures)
        input_schema = StructType.fromDDL(schema)
        totals_schema = StructType(
            [input_schema[name] for name in self.groups + self.measures]
        )
        self.table = VersionedTable(folder.spark, folder, totals_schema.toDDL())

    def read(self) -> DataFrame:
        return self.table.read()

    def add(
        self, batch_df: DataFrame, batch_id: int, retracted: DataFrame | None = None
    ) -> None:
        """Add a batch's rows to the totals and subtract the ``retracted`` rows. Replaying a batch is a no-op."""
        combined_df = batch_df.select(self.groups + self.measures).union(self.read())
        if retracted is not None:
            combined_df = combined_df.union(
                retracted.selectExpr(
                    *self.groups, *[f"-{name}" for name in self.measures]
                )
            )
        totals = combined_df.groupBy(self.groups).agg(
            *[F.sum(name).alias(name) for name in self.measures]
        )
        self.table.replace(totals.where(col(self.measures[0]) > 0), batch_id=batch_id)


class Rollup:
    """Maintains one row per ``flight_id`` in ``flights`` and keeps ``totals`` consistent when a flight is updated.

    A streaming aggregation cannot retract rows. Here a flight's old row is retracted as its new row is added.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        group_columns: Sequence[str],
        measures: Sequence[str],
    ):
        self.flights = KeyedTable(folder.spark, folder / "flights", schema, "flight_id")
        self.totals = RunningTotals(folder / "totals", schema, group_columns, measures)

    def revise(
        self, existing_flights: DataFrame, updated_flights: DataFrame, batch_id: int
    ) -> None:
        """Replace ``existing_flights`` with ``updated_flights``, which has one row for each of them and each new flight.

        The totals are written first. If the job fails between the two writes, the replayed batch reads the same
        ``existing_flights`` and only the upsert remains to be applied.
        """
        with cached(updated_flights):
            self.totals.add(updated_flights, batch_id, retracted=existing_flights)
            self.flights.upsert(updated_flights, batch_id)
