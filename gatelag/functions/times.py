"""UTC hour and date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_HOUR = 60 * 60 * 10**6
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(f"timestamp_micros({_micros_floor(column, MICROS_PER_HOUR)})")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int({_micros_floor(column, MICROS_PER_DAY)} DIV {MICROS_PER_DAY}))"
    )


def _micros_floor(column: str, period: int) -> str:
    return f"(unix_micros({column}) - pmod(unix_micros({column}), {period}))"
