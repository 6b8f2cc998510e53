from __future__ import annotations

import threading
import time

import pytest

from gatelag.concurrency import computed_once, map_concurrently
from gatelag.sources.files import Location
from gatelag.sources.scratch import (
    SHARED_FOLDER_CONF_KEY,
    ScratchTables,
    materialize,
    get_shared_folder,
)
from gatelag.sources.tables import publish, create_small_dataframe
from tests.support import crash_before_publishing, collect_sorted_rows

SCHEMA = "key bigint, year int"


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    df = create_small_dataframe(spark, [(1, 2008)], SCHEMA)
    with crash_before_publishing("table"):
        publish(df, tmp_path / "table")
    assert Location(spark, tmp_path).children() == []

    assert collect_sorted_rows(publish(df, tmp_path / "table", ["key"])) == [(1, 2008)]
    with pytest.raises(FileExistsError):
        publish(df, tmp_path / "table")


def test_numbered_entries_are_counted(spark, tmp_path):
    folder = Location(spark, tmp_path / "log")
    for count in range(10):
        assert folder.count_numbered(".json") == count
        folder.numbered(count + 1, ".json").write_json({"é": count})
    assert folder.numbered(10, ".json").read_json() == {"é": 9}


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert str(get_shared_folder(spark)).removeprefix("file:") in file


def test_get_shared_folder_raises_when_unconfigured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        get_shared_folder(spark)


def test_only_owned_scratch_folders_can_be_removed(spark, tmp_path):
    scratch = ScratchTables()
    (file,) = scratch.store(spark.range(3, numPartitions=1), "test").inputFiles()
    scratch.release()
    assert not Location(spark, file).exists()
    with pytest.raises(PermissionError):
        Location(spark, tmp_path).remove_temporary()
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).make_folder(temporary=True)


def test_concurrent_steps_share_cached_results_and_inherit_job_group(spark):
    class Summary:
        computations = 0

        @computed_once
        def value(self, argument):
            time.sleep(0.1)
            self.computations += 1
            return argument

    summary, sc = Summary(), spark.sparkContext

    def run_step(index):
        return (
            summary.value(index % 2),
            sc.getLocalProperty("spark.jobGroup.id"),
            threading.get_ident(),
        )

    sc.setLocalProperty("spark.jobGroup.id", "shared")
    try:
        values, job_groups, thread_ids = zip(
            *map_concurrently(spark, run_step, range(6))
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (values, set(job_groups), summary.computations) == (
        (0, 1, 0, 1, 0, 1),
        {"shared"},
        2,
    )
    assert len(set(thread_ids)) > 1
