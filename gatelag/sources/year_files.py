"""Read yearly CSV files.

Records for year Y are stored in ``Y.csv``: a single file, or a directory of optionally compressed part files with the
same header. Column order may vary between years, so fields are always resolved by header name. Years that are read
together must have the same columns. ``Cancelled`` and the integer and clock fields are required; missing leakage fields
are null, and unknown columns are treated as categorical. An optional ``LineId`` column provides record IDs.
"""

from __future__ import annotations

import csv
import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract
from pyspark.sql.types import StringType, StructField, StructType

from gatelag.concurrency import map_concurrently
from gatelag.schema import CATEGORY_FIELDS, EXTRA_PREFIX, HEADER_NAMES, NUMERIC_FIELDS
from gatelag.sources.files import Location
from gatelag.sources.years import PUBLISHED_YEARS, parse_year_selection

LINE_ID_HEADER = "LineId"
_REQUIRED_HEADERS = [HEADER_NAMES[name] for name in ("cancelled", *NUMERIC_FIELDS)]
# The 48-bit bzip2 end-of-stream marker. It is followed by a 32-bit checksum and padding to a byte boundary.
_BZIP2_END_MARKER = 0x177245385090

Header = tuple[str, ...]


def year_file_name(year: int) -> str:
    return f"{year}.csv"


def read_header(source: Location) -> Header:
    """Return the column names of a CSV file, or of the first part file in a directory."""
    try:
        line = source.opening_line()
    except Py4JJavaError as error:
        raise ValueError(
            f"{source} cannot be read: {error.java_exception.getMessage()}"
        ) from error
    if not line:
        raise ValueError(f"{source} has no header line")
    return tuple(next(csv.reader([line])))


def read_csv(spark: SparkSession, path: str | Location) -> DataFrame:
    """Read a CSV file as string columns named by its header.

    Empty fields become null, and lines containing only spaces and control characters are skipped. Rows with too few
    fields are padded with nulls, and rows with too many are truncated.
    """
    return _scan_csv(spark, read_header(Location(spark, path)), [path])


def read_year_file(spark: SparkSession, path: str | Location, year: int) -> DataFrame:
    """Read raw records from a file with any name, setting ``file_year`` to ``year``."""
    header = _read_record_header(Location(spark, path))
    return _to_records(_scan_csv(spark, header, [path]), lit(year))


def read_years(
    spark: SparkSession,
    folder: str | Location,
    years: str | Iterable[int],
    available_years: range = PUBLISHED_YEARS,
) -> DataFrame:
    """Read raw records for the selected years: ``line_id`` (if provided), ``file_year``, and string fields.

    No other file in ``folder`` is opened. A missing file or an invalid header raises before any record is read.
    """
    sources = {
        year: Location(spark, folder) / year_file_name(year)
        for year in parse_year_selection(years, available_years)
    }
    missing_files = [source.name for source in sources.values() if not source.exists()]
    if missing_files:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing_files)}")
    return read_year_parts(spark, {year: [source] for year, source in sources.items()})


def read_year_parts(
    spark: SparkSession, parts_by_year: Mapping[int, Sequence[Location]]
) -> DataFrame:
    """Read raw records from ``Y.csv`` files or a subset of their parts. Years with identical headers share one scan."""
    sources_by_header: dict[Header, list[Location]] = defaultdict(list)
    for sources in parts_by_year.values():
        sources_by_header[_read_record_header(sources[0])].extend(sources)
    (first_header, (first_source, *_)), *other_groups = sources_by_header.items()
    for header, (other_source, *_) in other_groups:
        if mismatched_columns := sorted(
            set(header).symmetric_difference(first_header) - {LINE_ID_HEADER}
        ):
            raise ValueError(
                f"the columns of {first_source} and {other_source} differ in {mismatched_columns}"
            )
    year = extract_year_from_path(col("_metadata.file_path"))
    scans = [
        _to_records(_scan_csv(spark, header, sources), year)
        for header, sources in sources_by_header.items()
    ]
    return functools.reduce(DataFrame.unionByName, scans)


def extract_year_from_path(path: Column) -> Column:
    """Extract Y from a path that ends in ``Y.csv`` or is under a ``Y.csv`` directory; otherwise return null."""
    return regexp_extract(path, r"\A.*/(\d{4})\.csv(?:/|\z)", 1).try_cast("int")


def _read_record_header(source: Location) -> Header:
    header = read_header(source)
    missing_columns = [name for name in _REQUIRED_HEADERS if name not in header]
    lowercase_names = [name.lower() for name in header]
    duplicate_columns = sorted(
        {name for name in header if lowercase_names.count(name.lower()) > 1}
    )
    if missing_columns or duplicate_columns:
        raise ValueError(
            f"the columns of {source} are unfit: missing {missing_columns}, repeated {duplicate_columns}"
        )
    return header


def _scan_csv(
    spark: SparkSession, header: Header, sources: Sequence[str | Location]
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in header])
    # With enforceSchema disabled, Spark validates each part file's header instead of reading columns by position.
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=False, escape='"', recursiveFileLookup=True
    )
    csv_df = reader.csv([str(source) for source in sources])
    bzip2_files = [
        Location(spark, unquote(file))
        for file in csv_df.inputFiles()
        if file.endswith(".bz2")
    ]
    map_concurrently(spark, _validate_bzip2_complete, bzip2_files)
    return csv_df


def _validate_bzip2_complete(part: Location) -> None:
    """Check the end-of-stream marker. Spark scans for bzip2 blocks and silently accepts files missing some or all."""
    trailer = int.from_bytes(part.last_bytes(11))
    if all(
        (trailer >> 32 + padding) % 2**48 != _BZIP2_END_MARKER for padding in range(8)
    ):
        raise ValueError(f"{part} is cut off, or is no bzip2 file")


def _to_records(csv_df: DataFrame, year: Column) -> DataFrame:
    source_columns = set(csv_df.columns)

    def build_column_sql(header: str) -> str:
        return (
            f"`{header.replace('`', '``')}`"
            if header in source_columns
            else "string(NULL)"
        )

    known_fields = [
        name
        for name, header in HEADER_NAMES.items()
        if header in source_columns or name not in CATEGORY_FIELDS
    ]
    fields = [
        expr(f"{build_column_sql(HEADER_NAMES[name])} AS {name}")
        for name in known_fields
    ]
    for index, header in enumerate(
        sorted(source_columns - {LINE_ID_HEADER, *HEADER_NAMES.values()}), 1
    ):
        name = f"{EXTRA_PREFIX}{index}_{re.sub('[^a-z0-9]', '_', header.lower())}"
        fields.append(
            expr(build_column_sql(header)).alias(name, metadata={"header": header})
        )
    line_id = expr(build_column_sql(LINE_ID_HEADER)).try_cast("bigint")
    return csv_df.select(line_id.alias("line_id"), year.alias("file_year"), *fields)
