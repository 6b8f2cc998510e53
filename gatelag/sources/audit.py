"""Audit the input files before a run: check file names, validate headers and count malformed lines."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    size,
)

from gatelag.functions.csv_text import field_count, is_blank, split_fields
from gatelag.operators.joins import look_up
from gatelag.schema import HEADER_NAMES
from gatelag.sources.files import Location
from gatelag.sources.tables import create_small_dataframe
from gatelag.sources.year_files import year_file_name
from gatelag.sources.years import PUBLISHED_YEARS


def audit_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compute audit metrics per file from ``(file_name, header_line)`` and ``(file_name, line_text)`` rows.

    If ``lines_df`` has a ``part`` column, it holds complete part files, so one header line per part is not counted.
    """
    expected_header = lit(list(HEADER_NAMES.values()))
    headers_df = files_df.withColumn("names", split_fields(col("header_line")))

    line = col("line_text")
    header_widths_df = headers_df.select(
        "file_name", "header_line", size("names").alias("width")
    )
    line_checks_df = look_up(
        lines_df, header_widths_df, "file_name", ["line_text"]
    ).select(
        "file_name",
        col("part") if "part" in lines_df.columns else lit(None).alias("part"),
        (~is_blank(line)).alias("is_record"),
        (field_count(line) - col("width")).alias("surplus"),
        (line == col("header_line")).alias("is_header"),
    )
    metric_conditions = {
        "records": "is_record",
        "blank_lines": "NOT is_record",
        "short_lines": "is_record AND surplus < 0",
        "long_lines": "is_record AND surplus > 0",
        "header_repeats": "is_record AND is_header",
    }
    count_exprs = [
        count_if(expr(condition)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    header_adjustment = expr("int(part IS NOT NULL AND header_repeats > 0)")
    counts_df = (
        line_checks_df.groupBy("file_name", "part")
        .agg(*count_exprs)
        .withColumns(
            {
                name: col(name) - header_adjustment
                for name in ("records", "header_repeats")
            }
        )
        .groupBy("file_name")
        .agg(*[F.sum(name).alias(name) for name in metric_conditions])
    )

    return headers_df.join(counts_df, "file_name", "left").select(
        "file_name",
        col("file_name")
        .isin(*map(year_file_name, PUBLISHED_YEARS))
        .alias("selectable"),
        size(array_except(expected_header, "names")).alias("missing_names"),
        size(
            F.filter("names", lambda name: ~array_contains(expected_header, name))
        ).alias("extra_names"),
        (col("names") == expected_header).alias("usual_order"),
        *[coalesce(name, lit(0)).alias(name) for name in metric_conditions],
    )


def audit_folder(spark: SparkSession, folder: str | Location) -> DataFrame:
    """Run ``audit_lines`` on every ``*.csv`` entry in a folder, whether a single file or a folder of part files."""
    sources = [
        source
        for source in Location(spark, folder).children()
        if source.name.endswith(".csv")
    ]
    if not sources:
        raise FileNotFoundError(f"{folder} holds no CSV file")
    header_rows = [(source.name, source.opening_line()) for source in sources]
    line_dfs = [
        spark.read.text(str(source), recursiveFileLookup=True).select(
            lit(source.name).alias("file_name"),
            col("_metadata.file_path").alias("part"),
            col("value").alias("line_text"),
        )
        for source in sources
    ]
    files_df = create_small_dataframe(
        spark, header_rows, "file_name string, header_line string"
    )
    return audit_lines(files_df, functools.reduce(DataFrame.union, line_dfs))
