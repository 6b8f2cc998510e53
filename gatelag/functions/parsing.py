"""Parse numbers from string fields. Malformed values become null regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gatelag.schema import CLOCK_FIELDS


def parse_integer(column: str) -> Column:
    """Parse a string column as a 32-bit integer: optional sign and ASCII digits, with any fraction truncated.

    Surrounding whitespace is allowed; exponents and non-ASCII digits are not. Nearly all values
    are plain digits, so the first branch is a fast path that skips the more expensive patterns.
    """
    quoted_col = f"`{column}`"
    return expr(rf"""try_cast(CASE
            WHEN {quoted_col} RLIKE r'\A[-0-9]*\z' THEN {quoted_col}
            WHEN {quoted_col} RLIKE r'\A\s*[+-]?\d+(\.\d*)?\s*\z' THEN substring_index({quoted_col}, '.', 1)
            WHEN {quoted_col} RLIKE r'\A\s*[+-]?\.\d+\s*\z' THEN '0'
        END AS INT)""")


def parse_clock_minutes(column: str) -> Column:
    """Parse an hhmm time of one to four ASCII digits as minutes since midnight. No wraparound: ``2400`` is 1440."""
    quoted_col = f"`{column}`"
    hhmm = f"try_cast({quoted_col} AS INT)"
    return expr(
        rf"if({quoted_col} RLIKE r'\A\d{{1,4}}\z', int({hhmm} DIV 100) * 60 + {hhmm} % 100, NULL)"
    )


def parse_numeric_field(field: str) -> Column:
    """Parse a clock field as minutes since midnight, and any other field as an integer."""
    return parse_clock_minutes(field) if field in CLOCK_FIELDS else parse_integer(field)
