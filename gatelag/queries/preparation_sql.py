"""DuckDB reference SQL for the ``preparation`` queries."""

from __future__ import annotations

from gatelag.queries.inputs_sql import (
    LATEST_REPORTS,
    WITH_HISTORY,
    validated_rows,
    delay_class,
    format_each,
    number,
)
from gatelag.schema import (
    CLOCK_FIELDS,
    HEADER_NAMES,
    INTEGER_FIELDS,
    KEPT_FIELDS,
    LEAKAGE_FIELDS,
    NUMERIC_FIELDS,
    RECORD_FIELDS,
)

_KEPT_COLUMNS = ", ".join(KEPT_FIELDS)
_IS_CLEAN = (
    f"cancelled = '0' AND {format_each('{0} IS NOT NULL', KEPT_FIELDS, ' AND ')}"
)


def csv_fields(line: str) -> str:
    """Build a SQL expression that splits a CSV line into a list of fields and strips enclosing quotes."""
    return f"""list_transform(regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1), lambda f: trim(f, '"'))"""


def _field_profile_sql(field: str) -> str:
    value_expr = number(field)
    numeric_aggs = f"count(*) FILTER ({field} <> 'NA' AND {value_expr} IS NULL), min({value_expr}), max({value_expr})"
    return f"""SELECT '{field}', count(*) - count({field}), count(*) FILTER ({field} = 'NA'), count(DISTINCT {field}),
        {numeric_aggs if field in NUMERIC_FIELDS else "NULL, NULL, NULL"} FROM flights"""


YEAR_FILE_AUDIT = f"""
WITH files AS (SELECT *, {csv_fields("header_line")} AS names, {list(HEADER_NAMES.values())} AS usual FROM year_files),
lines AS (SELECT *, regexp_matches(line_text, '[^ ]') AS filled, len({csv_fields("line_text")}) AS n FROM flight_lines)
SELECT file_name, file_name IN (SELECT year || '.csv' FROM range(1987, 2009) r(year)) AS selectable,
    len(list_filter(usual, lambda name: name NOT IN names))::INTEGER AS missing_names,
    len(list_filter(names, lambda name: name NOT IN usual))::INTEGER AS extra_names,
    names = usual AS usual_order,
    count(*) FILTER (filled) AS records,
    count(*) FILTER (NOT filled) AS blank_lines,
    count(*) FILTER (filled AND n < len(names)) AS short_lines,
    count(*) FILTER (filled AND n > len(names)) AS long_lines,
    count(*) FILTER (filled AND line_text = header_line) AS header_repeats
FROM files LEFT JOIN lines USING (file_name) GROUP BY file_name, names, usual"""

SELECTED_YEARS = f"""
SELECT * FROM flights
WHERE {number("flight_year")} IN (1987, 1988, 1991, 1992, 1993, 1994, 1999, 2001, 2002, 2003, 2007, 2008)"""

RECORDS_WITHOUT_LEAKAGE = f"SELECT * EXCLUDE ({', '.join(LEAKAGE_FIELDS)}) FROM flights"

FLOWN_RECORDS = (
    "SELECT * EXCLUDE (cancelled, cancellation_code) FROM flights WHERE cancelled = '0'"
)

CLEAN_FLIGHTS = f"SELECT flight_id, {_KEPT_COLUMNS} FROM flights WHERE {_IS_CLEAN}"

CLOCK_MINUTES = f"SELECT flight_id, {', '.join(f'{number(name)} AS {name}' for name in CLOCK_FIELDS)} FROM flights"

INTEGER_VALUES = f"SELECT flight_id, {', '.join(f'{number(name)} AS {name}' for name in INTEGER_FIELDS)} FROM flights"

TYPED_FLIGHTS = f"{WITH_HISTORY} SELECT flight_id, {_KEPT_COLUMNS} FROM history"

DELAY_CLASSES = f"""
SELECT *, {delay_class("arr_delay")} AS class_label, {delay_class("arr_delay", 1)} AS class_w1,
    {delay_class("arr_delay", 7)} AS class_w7, {delay_class("arr_delay", 15)} AS class_w15
FROM (SELECT flight_id, {number("arr_delay")} AS arr_delay FROM flights)"""

CLEANING_FUNNEL = f"""
SELECT flight_year, count(*) AS raw_rows, count(*) FILTER (cancelled = '0') AS flown_rows,
    count(*) FILTER (is_clean) AS clean_rows, count(*) FILTER (is_usable) AS usable_rows,
    usable_rows / raw_rows AS usable_share
FROM {validated_rows("flights", f"cancelled, {_IS_CLEAN} AS is_clean")} GROUP BY flight_year"""

FIELD_PROFILE = f"""
SELECT * FROM ({" UNION ALL ".join(map(_field_profile_sql, RECORD_FIELDS))})
    AS profile(field_name, null_rows, na_rows, distinct_values, unreadable_rows, min_value, max_value)"""

DEPARTURE_TIME_CONSISTENCY = f"""{WITH_HISTORY}
SELECT unique_carrier, count(*) AS n, count(*) FILTER (gap = 0) AS agreeing,
    count(*) FILTER (gap IN (1, 1439)) AS off_by_a_minute, count(*) FILTER (gap IN (60, 1380)) AS off_by_an_hour,
    n - agreeing - off_by_a_minute - off_by_an_hour AS off_otherwise
FROM (SELECT *, abs(dep_time::BIGINT - crs_dep_time - dep_delay) % 1440 AS gap FROM history) GROUP BY 1"""

ROUTE_TIMEZONE_OFFSETS = f"""{WITH_HISTORY},
gaps AS (SELECT origin, dest, crs_arr_time::BIGINT - crs_dep_time - crs_elapsed_time AS gap FROM history),
shifts AS (SELECT origin, dest, (gap - 1440 * floor((gap + 720) / 1440))::INTEGER AS shift FROM gaps),
usual AS (SELECT origin, dest, first(shift ORDER BY n DESC, shift) AS usual_shift
          FROM (SELECT *, count(*) AS n FROM shifts GROUP BY ALL) GROUP BY ALL)
SELECT s.origin, s.dest, count(*) AS n, u.usual_shift, count(*) FILTER (shift <> u.usual_shift) AS n_disagree,
    (u.usual_shift + back.usual_shift) IN (0, -1440) AS return_agrees
FROM shifts s JOIN usual u ON (s.origin, s.dest) = (u.origin, u.dest)
LEFT JOIN usual back ON (s.origin, s.dest) = (back.dest, back.origin) GROUP BY ALL"""

REJECTED_RECORDS = f"""
SELECT flight_id, why[1] AS reason, why[2] AS field_name, why[3] AS raw_value
FROM (SELECT flight_id, CASE
    WHEN cancelled IS DISTINCT FROM '0' THEN ['not_flown', 'cancelled', cancelled]
    {format_each("WHEN {0} IS NULL THEN ['null_field', '{0}', NULL]", KEPT_FIELDS, " ")}
    {" ".join(f"WHEN {number(name)} IS NULL THEN ['bad_clock', '{name}', {name}]" for name in CLOCK_FIELDS)}
    {" ".join(f"WHEN {number(name)} IS NULL THEN ['bad_integer', '{name}', {name}]" for name in INTEGER_FIELDS)}
    END AS why FROM flights)
WHERE why IS NOT NULL"""

MERGED_HISTORY = f"""{WITH_HISTORY}
SELECT flight_id, NULL::BIGINT AS report_id, {_KEPT_COLUMNS} FROM history ANTI JOIN flight_reports USING (flight_id)
UNION ALL SELECT flight_id, report_id, {_KEPT_COLUMNS} FROM {LATEST_REPORTS} WHERE is_usable"""
