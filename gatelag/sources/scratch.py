"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gatelag.sources.files import Location

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatelag-"))
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty scratch folder under the shared folder. It is deleted on application exit."""
    scratch_dir = get_shared_folder(spark) / f"gatelag-{purpose}-{uuid.uuid4().hex}"
    scratch_dir.make_folder(temporary=True)
    return scratch_dir


class ScratchTables:
    """Manages intermediate tables. Unlike cached data, they use no executor memory and survive executor loss.

    Tables are deleted on application exit or, when used as a context manager, at the end of the ``with`` block.
    """

    def __init__(self) -> None:
        self._made: list[Location] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def store(
        self, rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet in a new scratch folder and read the table back."""
        spark = rows.sparkSession
        scratch_dir = create_scratch_folder(spark, purpose)
        self._made.append(scratch_dir)
        rows.write.partitionBy(*partition_by).parquet(str(scratch_dir / "rows"))
        return spark.read.schema(rows.schema).parquet(str(scratch_dir / "rows"))

    def release(self) -> None:
        """Delete the scratch folders created by this instance, to free storage in long-running jobs."""
        while self._made:
            self._made.pop().remove_temporary()


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is kept until application exit."""
    return ScratchTables().store(rows, purpose, partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
