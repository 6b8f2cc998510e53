from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.ml import Estimator
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("gatelag-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a fractional-hour UTC offset to expose any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def mllib_fits(monkeypatch) -> list[Estimator]:
    """Record the MLlib estimators fitted during the test."""
    fitted_estimators = []
    original_fit = Estimator.fit
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda estimator, df: fitted_estimators.append(estimator)
        or original_fit(estimator, df),
    )
    return fitted_estimators


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)
