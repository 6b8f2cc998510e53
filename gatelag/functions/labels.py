"""Delay classes used as classification labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, least, lit, when

DEFAULT_CLASS_WIDTH = 10
# Delays of at least this many minutes all fall into the highest class.
DELAY_CEILING = 180


def validate_class_width(width: int) -> int:
    """Return ``width`` (in minutes) if it is a positive integer; otherwise raise ``ValueError``."""
    if not isinstance(width, int) or width < 1:
        raise ValueError(
            f"the class width must be a whole number of at least 1 minute, not {width!r}"
        )
    return width


def max_delay_class(width: int = DEFAULT_CLASS_WIDTH) -> int:
    """Return the highest delay class."""
    return DELAY_CEILING // validate_class_width(width) + 1


def delay_class(delay: Column | str, width: int = DEFAULT_CLASS_WIDTH) -> Column:
    """Bucket delays into classes of ``width`` minutes. Early or on-time flights get class 0; nulls are preserved."""
    validate_class_width(width)
    minutes = col(delay) if isinstance(delay, str) else delay
    late_class = floor(least(minutes, lit(DELAY_CEILING)) / width) + 1
    return when(minutes <= 0, 0).when(minutes > 0, late_class).cast("int")
