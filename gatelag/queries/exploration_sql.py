"""DuckDB reference SQL for the queries in ``exploration``."""

from __future__ import annotations

from gatelag.queries.inputs_sql import WITH_HISTORY, correlations, format_each
from gatelag.schema import CATEGORY_FIELDS, INTEGER_FIELDS

CLASS_COUNTS = (
    f"{WITH_HISTORY} SELECT class_label, count(*) AS n FROM history GROUP BY ALL"
)

CORRELATION_MATRIX = (
    f"{WITH_HISTORY} SELECT * EXCLUDE (n) FROM {correlations('history')}"
)

CORRELATION_HEATMAP = f"""{WITH_HISTORY}
SELECT list_position({list(INTEGER_FIELDS)}, col_a) - 1 AS row_pos,
    list_position({list(INTEGER_FIELDS)}, col_b) - 1 AS col_pos,
    col_a AS row_label, col_b AS col_label, round_even(correlation, 2) + 0.0 AS correlation
FROM {correlations("history")}"""

CORRELATION_BY_YEAR = (
    f"{WITH_HISTORY} SELECT * FROM {correlations('history', by='flight_year,')}"
)

DELAY_SCATTER = f"{WITH_HISTORY} SELECT arr_delay, dep_delay, count(*) AS n FROM history GROUP BY ALL"

VARIANCE_EXPLAINED = f"""{WITH_HISTORY},
long AS (
    SELECT field_name, text, arr_delay::DOUBLE AS delay, arr_delay::DOUBLE - dep_delay AS gain
    FROM history UNPIVOT (text FOR field_name IN ({", ".join(CATEGORY_FIELDS)}))),
means AS (
    SELECT *, count(*) OVER same AS n, avg(delay) OVER same AS delay_mean, avg(gain) OVER same AS gain_mean,
        avg(delay) OVER () AS delay_overall, avg(gain) OVER () AS gain_overall
    FROM long WINDOW same AS (PARTITION BY field_name, text))
SELECT field_name, count(DISTINCT text) AS n_values, count(*) FILTER (n = 1) AS single_values,
    sum(pow(delay_mean - delay_overall, 2)) / nullif(sum(pow(delay - delay_overall, 2)), 0) AS delay_explained,
    sum(pow(gain_mean - gain_overall, 2)) / nullif(sum(pow(gain - gain_overall, 2)), 0) AS gain_explained
FROM means GROUP BY field_name"""

FEATURE_BINS = f"""{WITH_HISTORY},
ranked AS (
    SELECT feature, edge, row_number() OVER (PARTITION BY feature ORDER BY edge) AS place,
        count(*) OVER (PARTITION BY feature) AS n
    FROM history UNPIVOT (edge FOR feature IN ({format_each("{0}")})))
SELECT feature, k::INTEGER AS edge_no, edge, n FROM ranked JOIN range(1, 32) r(k) ON place = ceil(k * n / 32)"""
