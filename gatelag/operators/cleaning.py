"""Clean and parse raw text records into usable flights.

A record is usable if the flight was flown, no categorical field is null, and every integer and clock field parses.
Columns that are neither record fields nor categories, such as ids and timestamps, pass through without validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

from gatelag.functions.parsing import parse_numeric_field
from gatelag.schema import (
    CANCELLATION_FIELDS,
    CATEGORY_FIELDS,
    CLOCK_FIELDS,
    EXTRA_PREFIX,
    HEADER_NAMES,
    INTEGER_FIELDS,
    KEPT_FIELDS,
    LEAKAGE_FIELDS,
    NUMERIC_FIELDS,
    TAKEOFF_FIELDS,
)


def was_flown() -> Column:
    """Return a null-safe predicate that checks whether the cancellation flag is exactly ``0``."""
    return col("cancelled").eqNullSafe("0")


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that checks whether all ``columns`` are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def get_category_columns(records: DataFrame) -> dict[str, str]:
    """Map the standard and extra categorical columns of ``records`` to their header names."""
    return {
        field.name: field.metadata.get(
            "header", HEADER_NAMES.get(field.name, field.name)
        )
        for field in records.schema
        if field.name in CATEGORY_FIELDS or field.name.startswith(EXTRA_PREFIX)
    }


def drop_leakage(records: DataFrame) -> DataFrame:
    """Drop the fields that are known only after landing, if present."""
    return records.drop(*LEAKAGE_FIELDS)


def filter_flown(records: DataFrame) -> DataFrame:
    """Keep the flights that weren't cancelled, and drop the cancellation fields."""
    return records.where(was_flown()).drop(*CANCELLATION_FIELDS)


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Drop records with a null in any numeric or categorical field, even one that no model uses."""
    return records.where(
        all_not_null([*NUMERIC_FIELDS, *get_category_columns(records)])
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Return flown, complete records without leakage fields. Values remain unparsed strings."""
    return drop_incomplete(filter_flown(drop_leakage(records)))


def parse_fields(fields: Sequence[str], prefix: str = "") -> Column:
    """Return a ``select`` expression that parses each field into a ``<prefix><field>`` column, null if invalid.

    The values come from a single-row generator. With a plain projection, Catalyst would inline the parsing into
    every downstream filter on them, and each field would be parsed multiple times.
    """
    return inline(
        array(
            struct(*[parse_numeric_field(name).alias(prefix + name) for name in fields])
        )
    )


def parse_numbers(
    records: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Parse integer and clock strings, converting clock times to minutes of the day. Invalid values become null."""
    columns = records.columns
    passthrough_columns = [name for name in columns if name not in fields]
    return records.select(
        *passthrough_columns, parse_fields([name for name in fields if name in columns])
    ).selectExpr(columns)


def get_usable_flights(records: DataFrame) -> DataFrame:
    """Return the usable records, cleaned and parsed. Duplicates are kept."""
    return drop_incomplete(parse_numbers(clean_records(records)))


def get_usable_file_records(records: DataFrame) -> DataFrame:
    """Apply ``get_usable_flights`` to records from yearly files, and fill in any missing ``line_id``.

    The fallback id is a hash of the file's year and the parsed fields, so duplicate records share it. A record's
    train/test assignment therefore depends neither on its position in a file nor on what other data is read.
    """
    flights = get_usable_flights(records)
    content_hash = xxhash64(
        "file_year", *NUMERIC_FIELDS, *sorted(get_category_columns(flights))
    )
    return flights.withColumn("line_id", coalesce("line_id", content_hash))


def validate_records(records: DataFrame) -> DataFrame:
    """Return all records, parsed where possible, with an ``is_usable`` flag."""
    parsed_df = parse_numbers(drop_leakage(records))
    return parsed_df.withColumn(
        "is_usable", was_flown() & all_not_null(KEPT_FIELDS)
    ).drop(*CANCELLATION_FIELDS)


def validate_takeoffs(takeoffs: DataFrame) -> DataFrame:
    """Return all takeoff messages, parsed where possible, with an ``is_usable`` flag."""
    return parse_numbers(takeoffs).withColumn("is_usable", all_not_null(TAKEOFF_FIELDS))


def get_usable_takeoffs(
    takeoffs: DataFrame, fields: Sequence[str] = TAKEOFF_FIELDS
) -> DataFrame:
    """Return the id and parsed ``fields`` of the usable takeoffs, deduplicating redelivered messages."""
    return (
        validate_takeoffs(takeoffs)
        .where("is_usable")
        .select("flight_id", *fields)
        .distinct()
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return unusable records in full, with the first failed check's ``reason``, ``field_name`` and ``raw_value``."""
    checks = {
        "not_flown": (["cancelled"], array(~was_flown())),
        "null_field": (KEPT_FIELDS, _null_flags(KEPT_FIELDS)),
        "bad_clock": (
            CLOCK_FIELDS,
            _null_flags([f"read_{name}" for name in CLOCK_FIELDS]),
        ),
        "bad_integer": (
            INTEGER_FIELDS,
            _null_flags([f"read_{name}" for name in INTEGER_FIELDS]),
        ),
    }
    reasons, fields = zip(
        *[(reason, name) for reason, (names, _) in checks.items() for name in names]
    )
    failure_flags = concat(*[flags for _, flags in checks.values()])

    is_usable = was_flown() & all_not_null(
        [*CATEGORY_FIELDS, *[f"read_{name}" for name in NUMERIC_FIELDS]]
    )
    rejected_df = records.select("*", parse_fields(NUMERIC_FIELDS, "read_")).where(
        ~is_usable
    )
    return rejected_df.withColumn(
        "first", array_position(failure_flags, True).cast("int")
    ).select(
        *records.columns,
        element_at(lit(list(reasons)), col("first")).alias("reason"),
        element_at(lit(list(fields)), col("first")).alias("field_name"),
        element_at(array(*fields), col("first")).alias("raw_value"),
    )


def _null_flags(columns: Sequence[str]) -> Column:
    return transform(array(*columns), lambda value: value.isNull())
