"""Clean, cast and label records from yearly CSV files as they arrive in a directory."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gatelag.functions.labels import delay_class
from gatelag.operators.cleaning import get_usable_file_records
from gatelag.schema import LABEL, TYPED_SCHEMA
from gatelag.sources.files import Location
from gatelag.sources.tables import publish_batch, read_batches
from gatelag.sources.year_files import read_year_parts, extract_year_from_path
from gatelag.sources.years import PUBLISHED_YEARS
from gatelag.streaming.runtime import StreamingJob

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class YearFileIngest(StreamingJob):
    """Appends the usable records from each new ``Y.csv``, or new part file in one, to a table. Other files are ignored.

    A CSV stream requires the same column order in all files, so this stream carries only the paths of new files.
    Each micro-batch loads them with the batch reader, which uses their own headers and splits them across tasks.
    """

    def start(
        self,
        input_dir: str | Location,
        years: range = PUBLISHED_YEARS,
        files_per_batch: int = 1000,
    ) -> StreamingQuery:
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        files = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        ).load(str(input_dir))
        selected_files = files.select(
            "path", extract_year_from_path(col("path")).alias("year")
        ).where(col("year").isin(*years))
        return self._for_each_batch(selected_files, self._ingest)

    def read(self) -> DataFrame:
        return read_batches(
            self.folder / "flights",
            f"line_id bigint, file_year int, {TYPED_SCHEMA}, class_label int",
        )

    def _ingest(self, files: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch. ``files`` has at most ``files_per_batch`` paths, so it is safe to collect."""
        parts_by_year = defaultdict(list)
        for path, year in files.collect():
            parts_by_year[year].append(Location(self.spark, path))
        if parts_by_year:
            flights = get_usable_file_records(
                read_year_parts(self.spark, parts_by_year)
            )
            labelled_flights = flights.withColumn("class_label", delay_class(LABEL))
            publish_batch(
                labelled_flights, self.folder / "flights", batch_id, ["file_year"]
            )
