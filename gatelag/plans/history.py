"""The typed flight history table, with upserts for new and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from gatelag.operators.cleaning import validate_records, get_usable_flights
from gatelag.operators.reports import latest_reports, report_rank
from gatelag.schema import KEPT_FIELDS, TYPED_SCHEMA
from gatelag.sources.files import Location
from gatelag.sources.keyed import KeyedTable

_SCHEMA = f"flight_id bigint, report_id bigint, reported_at timestamp, is_usable boolean, {TYPED_SCHEMA}"


class FlightHistory:
    """A table with one row per flight. Each merge reads the affected id ranges and appends its changes atomically.

    A flight whose latest report is unusable is kept as a tombstone, so that a late-arriving older report cannot
    restore it. Merges are therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str | Location):
        self.table = KeyedTable(spark, path, _SCHEMA, "flight_id")

    def seed(self, records: DataFrame) -> None:
        """Initialize the history from the usable raw records. Does nothing if it is already initialized."""
        if not self.table.storage.version():
            defaults = [
                "bigint(NULL) AS report_id",
                "CAST(NULL AS TIMESTAMP) AS reported_at",
                "true AS is_usable",
            ]
            self.table.load(
                get_usable_flights(records).selectExpr("*", *defaults), ids=records
            )

    def read(self) -> DataFrame:
        """Return the current flights. ``report_id`` identifies the source report; it is null for seeded rows."""
        return (
            self.table.read()
            .where("is_usable")
            .select("flight_id", "report_id", *KEPT_FIELDS)
        )

    def merge(self, reports: DataFrame) -> None:
        """Upsert the latest raw report for each flight, soft-deleting the flight if that report is unusable."""
        existing_ranks = self.table.look_up(reports).select(
            "flight_id", report_rank().alias("old_rank")
        )
        changes = (
            latest_reports(validate_records(reports.drop("received_at")))
            .join(existing_ranks, "flight_id", "left")
            .where(isnull("old_rank") | (report_rank() > col("old_rank")))
        )
        self.table.upsert(changes, batch_id=self.table.storage.version())
