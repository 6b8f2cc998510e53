"""Micro-batch tests for the streaming jobs. A new query processes each input batch, so each one tests a restart."""

from __future__ import annotations

import os
import shutil
from itertools import count

import pytest

from gatelag.models.catalog import grid
from gatelag.models.least_squares import DEPARTURE_BASELINE
from gatelag.models.linear import fit_ols_model
from gatelag.operators.cleaning import get_usable_flights
from gatelag.schema import RECORD_FIELDS
from gatelag.sources.tables import read_feed
from gatelag.streaming.refit import LinearRefit
from gatelag.streaming.runtime import StreamingJob, StreamSettings
from gatelag.streaming.takeoffs import TakeoffPredictions
from gatelag.streaming.year_files import YearFileIngest
from tests.support import (
    timestamp_at,
    connect_duckdb,
    crash_before_publishing,
    make_dataframe,
    record,
    collect_sorted_rows,
    make_takeoff,
    write_csv,
    write_parquet_atomically,
)

AVAILABLE_NOW_SETTINGS = StreamSettings({"availableNow": True}, partitions=2)


class FileStreamSource:
    """A file-based streaming source for one input table."""

    def __init__(self, spark, folder, table):
        self.folder = folder / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_feed(spark, self.folder, table)

    def send(self, *rows):
        write_parquet_atomically(
            self.folder / f"{next(self.numbers)}.parquet", self.table, rows
        )
        return self.stream


@pytest.fixture
def reports(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "flight_reports")


@pytest.fixture
def takeoffs(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "takeoffs")


def await_termination(query) -> None:
    assert query.awaitTermination(300)


def test_takeoffs_are_deduplicated_regardless_of_lateness(spark, tmp_path, takeoffs):
    job = TakeoffPredictions(spark, tmp_path / "job", AVAILABLE_NOW_SETTINGS)
    await_termination(
        job.start(
            takeoffs.send(
                make_takeoff(1, 1),
                make_takeoff(2, None, received_at=timestamp_at(9000)),
            ),
            DEPARTURE_BASELINE,
        )
    )
    await_termination(
        job.start(
            takeoffs.send(make_takeoff(1, 1), make_takeoff(3, 1, dest=None)),
            DEPARTURE_BASELINE,
        )
    )
    assert collect_sorted_rows(job.read()) == [
        (1, timestamp_at(1), 5.0, 1),
        (2, None, 5.0, 1),
        (3, timestamp_at(1), None, None),
    ]


def test_deduplication_state_stores_ids_without_payloads(spark, tmp_path, takeoffs):
    messages = [
        make_takeoff(flight_id, 1, tail_num=os.urandom(5000).hex())
        for flight_id in range(50)
    ]
    job = StreamingJob(spark, tmp_path / "job", AVAILABLE_NOW_SETTINGS)
    output_rows = []
    stream_df = takeoffs.send(*messages, *messages)
    await_termination(
        job._for_first_deliveries(
            stream_df,
            "flight_id",
            lambda batch_df, _: output_rows.extend(batch_df.collect()),
        )
    )
    assert sorted(row.tail_num for row in output_rows) == sorted(
        message["tail_num"] for message in messages
    )
    assert (job.folder / "checkpoint").size() < 100_000


def test_incremental_refit_exactly_matches_batch_fit(spark, tmp_path):
    flights = FileStreamSource(spark, tmp_path, "flights")
    job = LinearRefit(spark, tmp_path / "job", AVAILABLE_NOW_SETTINGS)
    records = [
        record(i, dep_delay=str(i), taxi_out=str(i**2 % 7), arr_delay=str(i**3 % 31))
        for i in range(30)
    ]
    await_termination(job.start(flights.send(record(99, cancelled="1"))))
    with crash_before_publishing("models"):
        await_termination(job.start(flights.send(*records[:10])))
    await_termination(job.start(flights.send(*records[10:])))
    assert job.model() == fit_ols_model(
        get_usable_flights(make_dataframe(spark, "flights", records))
    )


def test_year_files_are_ingested_incrementally_with_per_file_headers(spark, tmp_path):
    input_dir = tmp_path / "in box"
    job = YearFileIngest(spark, tmp_path / "job", AVAILABLE_NOW_SETTINGS)
    write_csv(input_dir / "2007.csv", [record(0), record(0, cancelled="1")])
    write_csv(input_dir / "2008_draft.csv", [record(0)])
    await_termination(job.start(input_dir))
    write_csv(
        input_dir / "2008.csv" / "part one",
        [record(0, arr_delay="-4")] * 2,
        RECORD_FIELDS[::-1],
    )
    write_csv(input_dir / "2009.csv", [record(0)], RECORD_FIELDS[:5])
    with crash_before_publishing("batch_id=1"):
        await_termination(job.start(input_dir))
    await_termination(job.start(input_dir))
    result_df = job.read().select("file_year", "arr_delay", "class_label")
    assert collect_sorted_rows(result_df) == [
        (2007, 12, 2),
        (2008, -4, 0),
        (2008, -4, 0),
    ]
