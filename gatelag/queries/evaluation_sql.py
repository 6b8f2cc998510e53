"""DuckDB reference SQL for the baseline and linear model queries in ``evaluation``."""

from __future__ import annotations

from gatelag.queries.inputs_sql import (
    LATEST_REPORTS,
    LINEAR_PREDICTION,
    WITH_HISTORY,
    classification_scores,
    delay_class,
    format_each,
    least_squares,
    linear_predictions,
    regression_scores,
)

_TEST_PREDICTIONS = linear_predictions(
    "history WHERE is_train", "history WHERE NOT is_train"
)
_SQUARED_ERROR = f"pow({LINEAR_PREDICTION} - arr_delay, 2)"

BASELINE_REGRESSION_METRICS = f"""{WITH_HISTORY}
SELECT * FROM {regression_scores("(SELECT arr_delay, dep_delay AS prediction FROM history)")}"""

BASELINE_CLASSIFICATION_METRICS = f"""{WITH_HISTORY},
guesses AS (SELECT class_label, {delay_class("dep_delay")} AS prediction FROM history)
SELECT * FROM {classification_scores("guesses")}"""

REGRESSOR_AS_CLASSIFIER = f"""{WITH_HISTORY},
pairs AS (SELECT class_label AS actual, {delay_class("prediction")} AS guess FROM {_TEST_PREDICTIONS}),
counts AS (
    SELECT k AS class_label, count(*) FILTER (actual = k) AS label_rows, count(*) FILTER (guess = k) AS predicted_rows,
        count(*) FILTER (actual = k AND guess = k) AS hits
    FROM pairs, (SELECT actual AS k FROM pairs UNION SELECT guess FROM pairs) GROUP BY k)
SELECT *, hits / greatest(predicted_rows, 1) AS class_precision, hits / greatest(label_rows, 1) AS class_recall,
    2 * hits / (label_rows + predicted_rows) AS f1
FROM counts"""

ERROR_BY_SEGMENT = f"""{WITH_HISTORY},
errors AS (
    SELECT prediction - arr_delay AS error,
        unnest(['unique_carrier', 'origin', 'dest', 'flight_year', 'flight_month', 'all']) AS field_name,
        unnest([unique_carrier, origin, dest, flight_year::VARCHAR, flight_month::VARCHAR, 'all']) AS segment
    FROM {_TEST_PREDICTIONS})
SELECT field_name, segment, count(*) AS n, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL"""

FEATURE_ABLATION = f"""{WITH_HISTORY},
variants AS (
    SELECT fit, is_train, arr_delay, {format_each("if(fit = '{0}', 0, {0}) AS {0}")}
    FROM history, (SELECT unnest(['none', {format_each("'{0}'")}]) AS fit)),
errors AS (
    SELECT fit AS left_out, sqrt(avg({_SQUARED_ERROR}) FILTER (is_train)) AS train_rmse,
        sqrt(avg({_SQUARED_ERROR}) FILTER (NOT is_train)) AS test_rmse
    FROM variants JOIN {least_squares("variants WHERE is_train")} USING (fit) GROUP BY fit)
SELECT *, test_rmse / (SELECT nullif(test_rmse, 0) FROM errors WHERE left_out = 'none') AS test_ratio FROM errors"""

FEATURE_COLLINEARITY = f"""{WITH_HISTORY},
variants AS (
    SELECT fit, CASE fit {format_each("WHEN '{0}' THEN {0}", glue=" ")} END AS arr_delay,
        {format_each("if(fit = '{0}', 0, {0}) AS {0}")}
    FROM history, (SELECT unnest([{format_each("'{0}'")}]) AS fit))
SELECT fit AS feature, 1 - avg({_SQUARED_ERROR}) / var_pop(arr_delay) AS r2, 1 / (1 - r2) AS inflation
FROM variants JOIN {least_squares("variants")} USING (fit) GROUP BY fit"""

NEXT_YEAR_BACKTEST = f"""{WITH_HISTORY},
published AS (SELECT * FROM history WHERE flight_year BETWEEN 1987 AND 2008),
earlier AS (SELECT * FROM published JOIN (SELECT DISTINCT flight_year AS fit FROM published) ON flight_year < fit)
SELECT fit AS test_year, n AS train_rows, count(*) AS test_rows, sqrt(avg({_SQUARED_ERROR})) AS rmse,
    1 - avg({_SQUARED_ERROR}) / nullif(var_pop(arr_delay), 0) AS r2,
    sqrt(avg(pow(dep_delay::DOUBLE - arr_delay, 2))) AS baseline_rmse
FROM published JOIN {least_squares("earlier")} ON flight_year = fit GROUP BY fit, n"""

LINEAR_BY_ORIGIN = f"""{WITH_HISTORY},
by_origin AS (SELECT origin AS fit, * FROM history WHERE is_train)
SELECT origin, n AS train_rows, count(*) - n AS test_rows, intercept, {format_each("coef_{0}")},
    sqrt(avg({_SQUARED_ERROR}) FILTER (NOT is_train)) AS test_rmse
FROM history JOIN {least_squares("by_origin", penalty=0.1)} ON origin = fit
GROUP BY origin, n, intercept, {format_each("coef_{0}")}"""

# Test residuals, whose quantiles ``error_quantiles`` approximates.
TEST_ERRORS = f"{WITH_HISTORY} SELECT unique_carrier, arr_delay - prediction AS error FROM {_TEST_PREDICTIONS}"

# Expected ``evaluate_on_new_reports`` rows for the linear model.
LINEAR_SCORES_ON_NEW_REPORTS = f"""{WITH_HISTORY},
fresh AS (SELECT * FROM {LATEST_REPORTS} ANTI JOIN flights USING (flight_id) WHERE is_usable)
SELECT 'lr' AS model, *, (SELECT count(*) FROM fresh) AS n
FROM {regression_scores(linear_predictions("history", "fresh"))}"""

# Expected ``evaluation_report`` rows for the linear model.
LINEAR_TEST_SCORES = f"""{WITH_HISTORY}
SELECT 'lr' AS model, *, (SELECT count(*) FROM history WHERE NOT is_train) AS n FROM {regression_scores(_TEST_PREDICTIONS)}"""
