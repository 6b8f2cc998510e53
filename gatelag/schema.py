"""Schema of the on-time flight records, with fields grouped by role."""

from __future__ import annotations

from collections.abc import Iterable

# Maps column name to CSV header name for the 29 record fields, in the expected column order.
HEADER_NAMES = {
    "flight_year": "Year",
    "flight_month": "Month",
    "day_of_month": "DayofMonth",
    "day_of_week": "DayOfWeek",
    "dep_time": "DepTime",
    "crs_dep_time": "CRSDepTime",
    "arr_time": "ArrTime",
    "crs_arr_time": "CRSArrTime",
    "unique_carrier": "UniqueCarrier",
    "flight_num": "FlightNum",
    "tail_num": "TailNum",
    "actual_elapsed_time": "ActualElapsedTime",
    "crs_elapsed_time": "CRSElapsedTime",
    "air_time": "AirTime",
    "arr_delay": "ArrDelay",
    "dep_delay": "DepDelay",
    "origin": "Origin",
    "dest": "Dest",
    "distance": "Distance",
    "taxi_in": "TaxiIn",
    "taxi_out": "TaxiOut",
    "cancelled": "Cancelled",
    "cancellation_code": "CancellationCode",
    "diverted": "Diverted",
    "carrier_delay": "CarrierDelay",
    "weather_delay": "WeatherDelay",
    "nas_delay": "NASDelay",
    "security_delay": "SecurityDelay",
    "late_aircraft_delay": "LateAircraftDelay",
}
RECORD_FIELDS = tuple(HEADER_NAMES)

# Integer fields: date parts, durations in minutes and distance in miles.
INTEGER_FIELDS = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "crs_elapsed_time",
    "arr_delay",
    "dep_delay",
    "distance",
    "taxi_out",
)
# Local times of day in hhmm format.
CLOCK_FIELDS = ("dep_time", "crs_dep_time", "crs_arr_time")
# Categorical string fields, compared by exact match.
CATEGORY_FIELDS = ("unique_carrier", "flight_num", "tail_num", "origin", "dest")
# Known only after landing, so using them as features would cause target leakage.
LEAKAGE_FIELDS = (
    "arr_time",
    "actual_elapsed_time",
    "air_time",
    "taxi_in",
    "diverted",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
CANCELLATION_FIELDS = ("cancelled", "cancellation_code")
# Prefix for CSV columns outside the record schema, which are treated as additional categorical fields.
EXTRA_PREFIX = "extra_"

NUMERIC_FIELDS = tuple(
    name for name in RECORD_FIELDS if name in INTEGER_FIELDS + CLOCK_FIELDS
)
KEPT_FIELDS = tuple(
    name for name in RECORD_FIELDS if name in NUMERIC_FIELDS + CATEGORY_FIELDS
)

# The label column, and the feature columns in feature vector order.
LABEL = "arr_delay"
FEATURES = (
    "dep_time",
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "dep_delay",
    "distance",
    "taxi_out",
)

TAKEOFF_FIELDS = tuple(name for name in KEPT_FIELDS if name != LABEL)

# DDL schema of a cleaned and typed record.
TYPED_SCHEMA = ", ".join(
    f"{name} {'int' if name in NUMERIC_FIELDS else 'string'}" for name in KEPT_FIELDS
)

# Sentinel string for missing values.
MISSING = "NA"

SHORT_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def build_schema_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string in which all ``columns`` have the same type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


def smallest_integer_type(min_value: int, max_value: int) -> str:
    """Return the narrowest SQL integer type that holds the range from ``min_value`` to ``max_value``."""
    candidate_types = (
        data_type
        for data_type, bits in SHORT_INTEGER_BITS.items()
        if max(-1 - min_value, max_value) < 2 ** (bits - 1)
    )
    return next(candidate_types, "bigint")
