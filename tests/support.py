"""Helpers that build small inputs and compare results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gatelag.schema import FEATURES, HEADER_NAMES, LABEL, RECORD_FIELDS
from gatelag.sources.files import Location
from gatelag.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A synthetic flight record that passes validation.
USABLE_RECORD = {
    "flight_year": "2008",
    "flight_month": "12",
    "day_of_month": "1",
    "day_of_week": "1",
    "dep_time": "935",
    "crs_dep_time": "930",
    "crs_arr_time": "1100",
    "unique_carrier": "Z1",
    "flight_num": "7",
    "tail_num": "T1",
    "crs_elapsed_time": "90",
    "arr_delay": "12",
    "dep_delay": "5",
    "origin": "AAA",
    "dest": "BBB",
    "distance": "400",
    "taxi_out": "11",
    "cancelled": "0",
}


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2008-12-01 00:00 UTC."""
    return datetime(2008, 12, 1, tzinfo=UTC) + timedelta(hours=hours)


def record(flight_id: int, **changes) -> dict:
    return {**USABLE_RECORD, "flight_id": flight_id, **changes}


def make_takeoff(flight_id: int, hour: float | None, **changes) -> dict:
    return record(
        flight_id,
        **{
            "took_off_at": None if hour is None else timestamp_at(hour),
            "received_at": timestamp_at(0),
            **changes,
        },
    )


def make_report(report_id: int, flight_id: int, hour: float | None, **changes) -> dict:
    timestamps = {
        "reported_at": None if hour is None else timestamp_at(hour),
        "received_at": timestamp_at(0),
    }
    return record(flight_id, **{"report_id": report_id, **timestamps, **changes})


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``, filling missing columns with nulls."""
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_typed_flights(
    spark: SparkSession, num_rows: int, **column_exprs: str
) -> DataFrame:
    """Generate typed flights with pseudo-random features, overriding columns with the SQL in ``column_exprs``."""
    feature_exprs = [f"pmod(hash(id, '{name}'), 200) AS {name}" for name in FEATURES]
    flights = spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS flight_id", *feature_exprs
    )
    return flights.withColumns(
        {
            name: expr(f"int({sql})")
            for name, sql in {LABEL: "dep_delay", **column_exprs}.items()
        }
    )


def write_parquet_atomically(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Atomically write rows to a Parquet file with the schema of input table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(path)


def write_csv(
    path: Path, records: Iterable[Mapping], column_order: Sequence[str] = RECORD_FIELDS
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [
                [row.get(field) for field in column_order]
                for row in [HEADER_NAMES, *records]
            ]
        )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by non-float columns first and floating-point columns last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same schema and rows as the DuckDB query, with a 1e-8 tolerance for floats."""
    actual = result.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return found == wanted


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def crash_before_publishing(fragment: str):
    """Simulate a crash just before the final rename to a path containing ``fragment``, and expect the job to fail."""
    original_move_to = Location.move_to

    def failing_move_to(source: Location, target: Location) -> None:
        if fragment in str(target):
            raise OSError("simulated crash")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Location, "move_to", failing_move_to)
        yield
