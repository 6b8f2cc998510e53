"""Read input tables from a data folder and write results as plain Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelag.schema import RECORD_FIELDS, TAKEOFF_FIELDS, build_schema_ddl
from gatelag.sources.files import Location

_RECORD_DDL = build_schema_ddl(RECORD_FIELDS, "string")
_TAKEOFF_DDL = build_schema_ddl(TAKEOFF_FIELDS, "string")

TABLE_SCHEMAS = {
    "flights": f"flight_id bigint, {_RECORD_DDL}",
    "takeoffs": f"flight_id bigint, took_off_at timestamp, received_at timestamp, {_TAKEOFF_DDL}",
    "flight_reports": f"report_id bigint, flight_id bigint, reported_at timestamp, received_at timestamp, {_RECORD_DDL}",
    "year_files": "file_name string, header_line string",
    "flight_lines": "line_id bigint, file_name string, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_feed(
    spark: SparkSession,
    input_dir: str | Location,
    table_name: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(str(input_dir))


def publish(
    rows: DataFrame, target: str | Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table atomically and read it back."""
    spark = rows.sparkSession
    with Location(spark, target).staged() as staging_path:
        rows.write.partitionBy(*partition_by).parquet(str(staging_path))
    return spark.read.schema(rows.schema).parquet(str(target)).select(rows.columns)


def publish_batch(
    rows: DataFrame, table: Location, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its own table partition. Idempotent: the write is skipped if the partition exists."""
    partition = table / f"batch_id={batch_id}"
    if partition.exists():
        discard_batch(rows)
    else:
        publish(rows, partition, partition_by)


def discard_batch(rows: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink. The batch must still run so that its state stores commit."""
    rows.write.format("noop").mode("append").save()


def read_batches(table: Location, schema: str) -> DataFrame:
    """Read all micro-batches that a stream has appended to a table so far."""
    if not table.children():
        return create_small_dataframe(table.spark, [], schema)
    return (
        table.spark.read.schema(schema)
        .parquet(str(table))
        .select(StructType.fromDDL(schema).names)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
