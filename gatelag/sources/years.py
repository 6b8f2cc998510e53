"""Select the years that a job processes."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from gatelag.functions.parsing import parse_integer

# The years for which on-time records are published.
PUBLISHED_YEARS = range(1987, 2009)

log = logging.getLogger(__name__)


def parse_year_selection(
    selection: str | Iterable[int], available_years: range = PUBLISHED_YEARS
) -> tuple[int, ...]:
    """Parse a string such as ``1991-1994,1999``, or an iterable of integers, into sorted, distinct available years.

    Ranges are inclusive. An item that matches no available year is skipped with a warning, and a selection
    that matches none at all raises ``ValueError``.
    """
    bounds = f"{available_years[0]}-{available_years[-1]}"
    selected_years: set[int] = set()
    for item in (
        selection.split(",") if isinstance(selection, str) else map(str, selection)
    ):
        endpoints = [endpoint.strip() for endpoint in item.split("-")]
        if len(endpoints) > 2 or not all(
            endpoint.isdecimal() for endpoint in endpoints
        ):
            raise ValueError(f"{item!r} is neither a year nor a range of years")
        matched_years = {
            year
            for year in available_years
            if int(endpoints[0]) <= year <= int(endpoints[-1])
        }
        if not matched_years:
            log.warning(
                "Skipping %s, which names no year within %s", item.strip(), bounds
            )
        selected_years |= matched_years
    if not selected_years:
        raise ValueError(f"{selection!r} leaves no year within {bounds}")
    return tuple(sorted(selected_years))


def filter_years(
    records: DataFrame,
    selection: str | Iterable[int],
    available_years: range = PUBLISHED_YEARS,
) -> DataFrame:
    """Return the raw records whose ``flight_year`` parses to a selected year, leaving their values unchanged."""
    return records.where(
        parse_integer("flight_year").isin(
            *parse_year_selection(selection, available_years)
        )
    )
