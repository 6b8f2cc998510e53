"""Shared runtime for streaming jobs: starting and resuming queries, and deduplicating redelivered messages."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from gatelag.sources.files import Location

# Per-flight state outgrows the heap, so use RocksDB unless the session configures another state store.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LAUNCH_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]


class CheckpointLostError(RuntimeError):
    """Raised when a job has existing output but its checkpoint is missing or belongs to a different stream."""


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    trigger: arguments for ``DataStreamWriter.trigger``, such as ``{"availableNow": True}`` to catch up and stop.
    partitions: number of state and shuffle partitions for a new job; uses the session's shuffle partitions if None.
    """

    trigger: Mapping[str, Any] = field(
        default_factory=lambda: {"processingTime": "0 seconds"}
    )
    partitions: int | None = None


class StreamingJob:
    """Base class for streaming jobs that store their checkpoint and tables in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        settings: StreamSettings | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.settings = settings or StreamSettings()

    def _for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its ID. A restart may replay the last batch."""
        stream_id_file = self.folder / "stream.json"
        checkpoint_dir = self.folder / "checkpoint"
        # Sinks detect replayed batches by batch ID. A new checkpoint restarts IDs at 0, so its batches would
        # be mistaken for replays and skipped.
        if stream_id_file.exists() and stream_id_file.read_json() != _read_stream_id(
            checkpoint_dir
        ):
            raise CheckpointLostError(
                f"{self.folder} was written under another checkpoint; restore it or use a new folder"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not stream_id_file.exists():
                stream_id_file.write_json(_read_stream_id(checkpoint_dir))
            handler(batch_df, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        # A query copies the session config at startup, so the overrides only need to apply while it starts.
        with _LAUNCH_LOCK, _override_session_conf(self.spark, self._state_settings()):
            return writer.trigger(**self.settings.trigger).start(
                checkpointLocation=str(checkpoint_dir)
            )

    def _for_first_deliveries(
        self, stream: DataFrame, id_column: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``_for_each_batch``, but deduplicated: ``handler`` gets each message once, in its first batch.

        State holds only IDs and never expires, so no message is dropped as late. Deduplicating within each input
        partition first prevents a heavily duplicated message from becoming a hot key that overloads one task.
        """
        partition_deduped_df = stream.withColumn(
            "read_by", spark_partition_id()
        ).dropDuplicates([id_column, "read_by"])
        return self._for_each_batch(
            partition_deduped_df.drop("read_by").dropDuplicates([id_column]), handler
        )

    def _state_settings(self) -> dict[str, str]:
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        if self.settings.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.settings.partitions)
        return settings


def _read_stream_id(checkpoint_dir: Location) -> str | None:
    """Return the checkpoint's stream ID, or None if the checkpoint is missing or no batch has started."""
    has_started = (checkpoint_dir / "metadata").exists() and (
        checkpoint_dir / "offsets"
    ).children()
    return (checkpoint_dir / "metadata").read_json()["id"] if has_started else None


@contextmanager
def _override_session_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
