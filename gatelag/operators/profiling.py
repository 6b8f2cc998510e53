"""Data quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from gatelag.functions.parsing import parse_clock_minutes, parse_integer
from gatelag.operators.cleaning import all_not_null, parse_fields, was_flown
from gatelag.operators.counting import value_counts, pad_with_all_fields
from gatelag.schema import (
    CLOCK_FIELDS,
    INTEGER_FIELDS,
    KEPT_FIELDS,
    MISSING,
    NUMERIC_FIELDS,
    RECORD_FIELDS,
)
from gatelag.sources.scratch import materialize


def cleaning_funnel(records: DataFrame) -> DataFrame:
    """Count the records that pass each cleaning stage, per year. Unparseable years are grouped under null."""
    is_clean = was_flown() & all_not_null(KEPT_FIELDS)
    is_usable = is_clean & all_not_null([f"read_{name}" for name in NUMERIC_FIELDS])
    return (
        records.select("*", parse_fields(NUMERIC_FIELDS, "read_"))
        .groupBy(col("read_flight_year").alias("flight_year"))
        .agg(
            count("*").alias("raw_rows"),
            count_if(was_flown()).alias("flown_rows"),
            count_if(is_clean).alias("clean_rows"),
            count_if(is_usable).alias("usable_rows"),
        )
        .withColumn("usable_share", col("usable_rows") / col("raw_rows"))
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute exact missing, unparseable and distinct value counts and the numeric range per field in one scan.

    Values are counted before parsing, so each distinct string is parsed only once.
    """
    field = col("field_name")
    raw_value = col("value")
    parsed = when(field.isin(*CLOCK_FIELDS), parse_clock_minutes("value")).when(
        field.isin(*INTEGER_FIELDS), parse_integer("value")
    )
    counts = pad_with_all_fields(
        value_counts(records, RECORD_FIELDS), RECORD_FIELDS
    ).withColumn("number", parsed)

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n"))), lit(0))

    unparseable_count = count_rows_where((raw_value != MISSING) & isnull("number"))
    return counts.groupBy("field_name").agg(
        count_rows_where(raw_value.isNull()).alias("null_rows"),
        count_rows_where(raw_value == MISSING).alias("na_rows"),
        count("value").alias("distinct_values"),
        when(field.isin(*NUMERIC_FIELDS), unparseable_count).alias("unreadable_rows"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def check_departure_time_consistency(flights: DataFrame) -> DataFrame:
    """Count usable flights per carrier by how far ``dep_time - crs_dep_time`` deviates from ``dep_delay``.

    All three are features, and cleaning does not cross-check them. A one-minute discrepancy indicates rounding,
    one hour suggests a time zone or daylight saving issue, and anything else suggests an incorrect time.
    """
    wrapped_diff_sql = "pmod(bigint(dep_time) - crs_dep_time - dep_delay, 1440)"
    discrepancy = col("gap")
    return (
        flights.withColumn("gap", expr(f"720 - abs({wrapped_diff_sql} - 720)"))
        .groupBy("unique_carrier")
        .agg(
            count("*").alias("n"),
            count_if(discrepancy == 0).alias("agreeing"),
            count_if(discrepancy == 1).alias("off_by_a_minute"),
            count_if(discrepancy == 60).alias("off_by_an_hour"),
            count_if(~discrepancy.isin(0, 1, 60)).alias("off_otherwise"),
        )
    )


def infer_route_timezone_offsets(flights: DataFrame) -> DataFrame:
    """Infer each route's time zone offset from its schedule and count the flights that disagree with it.

    A flight's offset is its scheduled local arrival time minus its scheduled local departure time and duration,
    wrapped to [-720, 719] minutes. ``return_agrees`` indicates whether the most common offsets of the route and
    its reverse cancel out, and is null if the reverse route has no flights.
    """
    tz_offset = expr(
        "int(pmod(bigint(crs_arr_time) - crs_dep_time - crs_elapsed_time + 720, 1440) - 720)"
    )
    offset_counts = flights.groupBy("origin", "dest", tz_offset.alias("shift")).count()
    routes = materialize(
        offset_counts.groupBy("origin", "dest").agg(
            F.sum("count").alias("n"),
            min_by("shift", struct(-col("count"), "shift")).alias("usual_shift"),
            (F.sum("count") - F.max("count")).alias("n_disagree"),
        ),
        "routes",
    )
    reverse_routes = routes.selectExpr(
        "dest AS origin", "origin AS dest", "usual_shift AS return_shift"
    )
    return routes.join(reverse_routes, ["origin", "dest"], "left").select(
        *routes.columns,
        expr("(usual_shift + return_shift) % 1440 = 0").alias("return_agrees"),
    )
