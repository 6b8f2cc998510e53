"""DuckDB reference SQL for the ``modelling`` queries, covering the two models with a closed-form solution."""

from __future__ import annotations

from gatelag.queries.inputs_sql import (
    TAKEOFFS,
    WITH_HISTORY,
    bayes_predictions,
    best_trial,
    format_each,
    cross_validation_scores,
    least_squares,
    linear_predictions,
)

_TRAIN = "history WHERE is_train"

LINEAR_PREDICTIONS = f"""{WITH_HISTORY}
SELECT flight_id, is_train, arr_delay, prediction FROM {linear_predictions(_TRAIN, "history")}"""

BAYES_PREDICTIONS = (
    f"{WITH_HISTORY} SELECT * FROM {bayes_predictions(_TRAIN, 'history')}"
)

PREDICTION_PREVIEW = f"""{WITH_HISTORY},
shown AS (SELECT * FROM history WHERE NOT is_train ORDER BY flight_id LIMIT 20)
SELECT 'lr' AS model, flight_id, {format_each("{0}")}, arr_delay AS label, prediction
FROM {linear_predictions(_TRAIN, "shown")}
UNION ALL SELECT 'nbc', flight_id, {format_each("{0}")}, shown.class_label, prediction
FROM {bayes_predictions(_TRAIN, "shown")} JOIN shown USING (flight_id)"""

LEARNED_TERMS = f"""{WITH_HISTORY},
classes AS (
    SELECT class_label, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS prior, {format_each("sum(scaled_{0}) AS {0}")},
        {format_each("sum(scaled_{0})", glue=" + ")} AS total
    FROM {_TRAIN} GROUP BY class_label)
SELECT 'lr' AS model, 'arr_delay' AS target, unnest(['intercept', {format_each("'{0}'")}]) AS term,
    unnest([intercept, {format_each("coef_{0}")}]) AS value
FROM {least_squares(f"(SELECT 0 AS fit, {format_each('scaled_{0} AS {0}')}, arr_delay FROM {_TRAIN})")}
UNION ALL SELECT 'nbc', 'class_' || class_label, unnest(['prior', {format_each("'{0}'")}]),
    unnest([prior, {format_each("ln(({0} + 1) / (total + 7))")}])
FROM classes"""

BEST_LINEAR_AND_BAYES_PARAMS = f"""{WITH_HISTORY}
SELECT model, params, mean_score, (SELECT count(*) FROM {_TRAIN}) AS train_rows
FROM (SELECT 'lr' AS model, * FROM {best_trial("lr", "history")}
      UNION ALL SELECT 'nbc', * FROM {best_trial("nbc", "history")})"""

LINEAR_TRIALS = f"{WITH_HISTORY} SELECT params, mean_score FROM {cross_validation_scores('lr', 'history')}"

BAYES_TRIALS = f"{WITH_HISTORY} SELECT params, mean_score FROM {cross_validation_scores('nbc', 'history')}"

LINEAR_TAKEOFF_DELAYS = f"""{WITH_HISTORY}
SELECT flight_id, prediction AS lr_delay FROM {linear_predictions("history", TAKEOFFS)} WHERE is_usable"""
