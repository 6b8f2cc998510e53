"""Inspect the structure of raw CSV lines without parsing them into records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

# Matches an entire double-quoted field, in which quotes are escaped by doubling.
_QUOTED_FIELD = r'(?<![^,])(?:"[^"]*+")++(?![^,])'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line) == ""


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quoted fields."""
    stripped = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        octet_length(stripped) - octet_length(replace(stripped, lit(","), lit(""))) + 1
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields and strip their enclosing quotes."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*),")
    )
    return transform(
        fields, lambda field: regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )
