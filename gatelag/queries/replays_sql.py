"""DuckDB reference SQL for the final results of the ``replays`` queries, computed over the full recorded feeds."""

from __future__ import annotations

from gatelag.queries.inputs_sql import (
    LATEST_REPORTS,
    REPORTS,
    TAKEOFFS,
    WITH_HISTORY,
    delay_class,
    format_each,
    least_squares,
    linear_predictions,
)
from gatelag.schema import CATEGORY_FIELDS

_PREDICTED_TAKEOFFS = linear_predictions("history", TAKEOFFS)

CURRENT_REPORTS = f"""
SELECT flight_id, report_id, reported_at, is_usable, if(is_usable, arr_delay, NULL) AS arr_delay,
    if(is_usable, dep_delay, NULL) AS dep_delay, n_reports
FROM {LATEST_REPORTS}"""

DAILY_CLASS_COUNTS = f"""
SELECT flight_year, flight_month, day_of_month, {delay_class("arr_delay")} AS class_label, count(*) AS n
FROM {LATEST_REPORTS} WHERE is_usable GROUP BY ALL"""

TAKEOFF_PREDICTIONS = f"""{WITH_HISTORY}
SELECT *, {delay_class("prediction")} AS predicted_class
FROM (SELECT flight_id, took_off_at, if(is_usable, prediction, NULL) AS prediction FROM {_PREDICTED_TAKEOFFS})"""

LIVE_ERRORS = f"""{WITH_HISTORY},
matched AS (
    SELECT t.flight_id, t.took_off_at, t.unique_carrier,
        first(t.prediction - r.arr_delay ORDER BY r.reported_at, r.report_id) AS error
    FROM {_PREDICTED_TAKEOFFS} t LEFT JOIN {REPORTS} r ON r.flight_id = t.flight_id AND r.is_usable
        AND epoch_us(r.reported_at) - epoch_us(t.took_off_at) BETWEEN 0 AND 86400000000
    WHERE t.is_usable AND t.took_off_at IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(epoch_us(took_off_at))::DATE AS takeoff_date, unique_carrier, count(*) AS n_takeoffs,
    count(error) AS n_matched, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM matched GROUP BY ALL"""

_OUT_OF_RANGE = format_each(
    "{0} NOT BETWEEN (SELECT min({0}) FROM history) AND (SELECT max({0}) FROM history)",
    glue=" OR ",
)
_UNSEEN = format_each("{0} NOT IN (SELECT {0} FROM history)", CATEGORY_FIELDS, " OR ")

FEATURE_DRIFT = f"""{WITH_HISTORY}
SELECT to_timestamp(floor(epoch(took_off_at) / 3600) * 3600) AS hour_start, count(*) AS n_takeoffs,
    count(*) FILTER (is_usable) AS n_usable, count(*) FILTER (is_usable AND out_of_range) AS n_out_of_range,
    count(*) FILTER (is_usable AND unseen) AS n_unseen, avg(dep_delay) FILTER (is_usable) AS mean_dep_delay
FROM (SELECT *, {_OUT_OF_RANGE} AS out_of_range, {_UNSEEN} AS unseen FROM {TAKEOFFS})
WHERE took_off_at IS NOT NULL GROUP BY 1"""

REFITTED_COEFFICIENTS = f"""{WITH_HISTORY}
SELECT unnest(['intercept', {format_each("'{0}'")}]) AS term, unnest([intercept, {format_each("coef_{0}")}]) AS coefficient, n
FROM {least_squares("(SELECT 0 AS fit, * FROM history)")}"""
