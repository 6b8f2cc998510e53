"""SQL builders for the DuckDB reference queries that the tests compare the Spark results against.

They implement the definitions directly, row by row, without the optimisations used in the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from gatelag.schema import (
    CLOCK_FIELDS,
    FEATURES,
    INTEGER_FIELDS,
    KEPT_FIELDS,
    TAKEOFF_FIELDS,
)

# Hyperparameter grids: penalty for linear regression, smoothing for Naive Bayes.
PARAM_GRIDS = {"lr": (0.0, 0.1), "nbc": (0.8, 1.0)}


def format_each(
    template: str, names: Sequence[str] = FEATURES, glue: str = ", "
) -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``glue``."""
    return glue.join(template.format(name) for name in names)


def number(field: str) -> str:
    """Build an expression that parses an integer or clock field, or yields null. Other fields pass through."""
    if field in CLOCK_FIELDS:
        hhmm = f"TRY_CAST({field} AS INTEGER)"
        return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,4}}') THEN {hhmm} // 100 * 60 + {hhmm} % 100 END"
    if field in INTEGER_FIELDS:
        is_numeric = rf"regexp_full_match({field}, '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[[:space:]]*')"
        integer_part = f"regexp_extract({field}, '-') || '0' || regexp_extract(split_part({field}, '.', 1), '[0-9]+')"
        return f"CASE WHEN {is_numeric} THEN TRY_CAST({integer_part} AS INTEGER) END"
    return field


def delay_class(delay: str, width: int = 10) -> str:
    late_class = f"floor(least({delay}, 180) / {width}) + 1"
    return f"(CASE WHEN {delay} <= 0 THEN 0 WHEN {delay} > 0 THEN {late_class} END)::INTEGER"


def validated_rows(
    source: str,
    passthrough_cols: str,
    fields: Sequence[str] = KEPT_FIELDS,
    flown: str = "cancelled = '0'",
) -> str:
    """Build SQL that parses all rows of ``source`` into typed columns and adds an ``is_usable`` flag."""
    typed_cols = ", ".join(f"{number(name)} AS {name}" for name in fields)
    return f"""(SELECT * EXCLUDE (flown), flown AND {format_each("{0} IS NOT NULL", fields, " AND ")} AS is_usable
        FROM (SELECT {passthrough_cols}, {typed_cols}, coalesce({flown}, false) AS flown FROM {source}))"""


def usable_rows(source: str, passthrough_cols: str) -> str:
    return f"(SELECT * EXCLUDE (is_usable) FROM {validated_rows(source, passthrough_cols)} WHERE is_usable)"


def split(source: str, id_column: str = "flight_id") -> str:
    """Build SQL that adds ``class_label``, ``is_train`` and ``fold`` to ``source``."""
    return f"""(SELECT * EXCLUDE (h), {delay_class("arr_delay")} AS class_label, h % 100 < 70 AS is_train,
            CASE WHEN h % 100 < 70 THEN h // 100 % 3 END::INTEGER AS fold
        FROM (SELECT *, ('0x' || substr(md5('42:' || {id_column}), 1, 8))::BIGINT AS h FROM {source}))"""


def scaled(source: str) -> str:
    """Build SQL that adds min-max scaled features to ``source``, using the ranges of all rows."""
    min_expr = "min({0}) OVER ()"
    max_expr = "max({0}) OVER ()"
    template = f"coalesce(({{0}}::DOUBLE - {min_expr}) / nullif({max_expr}::DOUBLE - {min_expr}, 0), 0.5) AS scaled_{{0}}"
    return f"(SELECT *, {format_each(template)} FROM {source})"


def correlations(source: str, by: str = "") -> str:
    """Build SQL for ``(col_a, col_b, n, correlation)``, preceded by the grouping column ``by`` if given.

    A non-empty ``by`` must include a trailing comma.
    """

    def build_pair_query(a: str, b: str) -> str:
        corr_expr = (
            "1"
            if a == b
            else f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
        )
        columns = f"{by} '{a}' AS col_a, '{b}' AS col_b, count(*) AS n, ({corr_expr})::DOUBLE AS correlation"
        return f"SELECT {columns} FROM {source} {'GROUP BY 1' if by else ''}"

    return (
        "("
        + " UNION ALL ".join(
            build_pair_query(a, b) for a in INTEGER_FIELDS for b in INTEGER_FIELDS
        )
        + ")"
    )


def least_squares(source: str, penalty: float = 0.0) -> str:
    """Build SQL that solves for ``(fit, n, intercept, coef_...)`` per ``fit`` group by Gauss-Jordan elimination."""
    n_features = len(FEATURES)
    columns = [*FEATURES, "arr_delay"]

    def build_matrix_entry(i: int, j: int) -> str:
        a, b = columns[i], columns[j]
        ridge = (
            f" * (1 + coalesce({penalty} / nullif(stddev_pop(arr_delay), 0), 1))"
            if i == j
            else ""
        )
        has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return f"CASE WHEN {has_variance} THEN covar_pop({a}, {b}){ridge} ELSE {int(i == j)} END AS a{i}_{j}"

    entries = ", ".join(
        build_matrix_entry(i, j)
        for i in range(n_features)
        for j in range(n_features + 1)
    )
    sql = f"SELECT fit, count(*) AS n, {format_each('avg({0}) AS mean_{0}', columns)}, {entries} FROM {source} GROUP BY fit"
    for k in range(n_features):
        entries = ", ".join(
            (
                f"m.a{k}_{j} / m.a{k}_{k} AS a{i}_{j}"
                if i == k
                else f"m.a{i}_{j} - m.a{i}_{k} * m.a{k}_{j} / m.a{k}_{k} AS a{i}_{j}"
            )
            for i in range(n_features)
            for j in range(k + 1, n_features + 1)
        )
        sql = f"SELECT fit, n, {format_each('mean_{0}', columns)}, {entries} FROM ({sql}) m"
    coefficients = ", ".join(
        f"a{i}_{n_features} AS coef_{name}" for i, name in enumerate(FEATURES)
    )
    intercept = f"mean_arr_delay - {format_each('coef_{0} * mean_{0}', glue=' - ')}"
    return f"(SELECT fit, n, {coefficients}, {intercept} AS intercept FROM ({sql}))"


LINEAR_PREDICTION = f"(intercept + {format_each('coef_{0} * {0}', glue=' + ')})"


def linear_predictions(
    train_source: str, scoring_source: str, penalty: float = 0.0
) -> str:
    """Build SQL that fits a linear model on ``train_source`` and adds its ``prediction`` to ``scoring_source``."""
    model = least_squares(f"(SELECT 0 AS fit, * FROM {train_source})", penalty)
    return f"(SELECT r.*, {LINEAR_PREDICTION} AS prediction FROM (SELECT * FROM {scoring_source}) r, {model})"


def bayes_predictions(
    train_source: str,
    scoring_source: str,
    id_column: str = "flight_id",
    smoothing: float = 1.0,
) -> str:
    """Build SQL that fits Naive Bayes on ``train_source`` and scores ``scoring_source``. Both must be scaled."""
    total = f"({format_each('sum(scaled_{0})', glue=' + ')} + 7 * {smoothing})"
    model = f"""SELECT class_label AS k, ln((count(*) + {smoothing}) / sum(count(*) + {smoothing}) OVER ()) AS prior,
        {format_each(f"ln((sum(scaled_{{0}}) + {smoothing}) / {total}) AS w_{{0}}")} FROM {train_source} GROUP BY class_label"""
    return f"""(SELECT {id_column}, is_train, class_label, first(k ORDER BY odds DESC, k) AS prediction,
            max(odds) / sum(odds) AS confidence, sum(if(k = class_label, odds, 0)) / sum(odds) AS label_probability
        FROM (SELECT *, exp(prior + {format_each("w_{0} * scaled_{0}", glue=" + ")}) AS odds
              FROM (SELECT * FROM {scoring_source}), ({model}))
        GROUP BY ALL)"""


def regression_scores(predictions: str) -> str:
    """Build SQL that computes ``(metric, value)`` rows from ``arr_delay`` and ``prediction``."""
    return f"""(SELECT unnest(['rmse', 'mse', 'r2']) AS metric, unnest([sqrt(mse), mse, 1 - mse / spread]) AS value
        FROM (SELECT avg(pow(prediction::DOUBLE - arr_delay, 2)) AS mse, nullif(var_pop(arr_delay), 0) AS spread
              FROM {predictions}))"""


def classification_scores(predictions: str) -> str:
    """Build SQL that computes ``(metric, value)`` from ``class_label`` and ``prediction``, averaging over rows."""
    return f"""(SELECT unnest(['f1', 'accuracy', 'weightedPrecision']) AS metric, unnest(scores) AS value
        FROM (SELECT [avg(hit * 2 * n / (n + m)), avg(hit), avg(hit * n / m)] AS scores
              FROM (SELECT (class_label = prediction)::INTEGER AS hit, count(*) OVER (PARTITION BY class_label) AS n,
                        count(*) OVER (PARTITION BY prediction) AS m FROM {predictions})))"""


def cross_validation_scores(
    model: str, source: str, id_column: str = "flight_id"
) -> str:
    """Build SQL for ``(setting, params, mean_score)``, cross-validating both ``lr`` or ``nbc`` settings.

    ``source`` must have scaled features and fold assignments.
    """

    def build_trial_query(setting: float, fold: int) -> str:
        train_source = f"{source} WHERE fold <> {fold}"
        validation_source = f"{source} WHERE fold = {fold}"
        if model == "lr":
            param_name, metric = "penalty", "rmse"
            scores = regression_scores(
                linear_predictions(train_source, validation_source, setting)
            )
        else:
            param_name, metric = "smoothing", "f1"
            scores = classification_scores(
                bayes_predictions(train_source, validation_source, id_column, setting)
            )
        columns = f"{setting} AS setting, '{param_name}={setting}' AS params, value"
        return f"SELECT {columns} FROM {scores} WHERE metric = '{metric}'"

    trials = " UNION ALL ".join(
        build_trial_query(setting, fold)
        for setting in PARAM_GRIDS[model]
        for fold in range(3)
    )
    return f"(SELECT setting::DOUBLE AS setting, params, avg(value) AS mean_score FROM ({trials}) GROUP BY ALL)"


def best_trial(model: str, source: str, id_column: str = "flight_id") -> str:
    """Build SQL that selects the best-scoring row of ``cross_validation_scores``."""
    order_by = "round(mean_score, 12)" + ("" if model == "lr" else " DESC")
    return f"(SELECT * FROM {cross_validation_scores(model, source, id_column)} ORDER BY {order_by}, setting LIMIT 1)"


# Defines the ``history`` CTE: the usable flights, split and scaled.
WITH_HISTORY = (
    f"WITH history AS MATERIALIZED {scaled(split(usable_rows('flights', 'flight_id')))}"
)

TAKEOFFS = validated_rows(
    "(SELECT DISTINCT * FROM takeoffs)",
    "flight_id, took_off_at",
    TAKEOFF_FIELDS,
    flown="true",
)
REPORTS = validated_rows(
    "(SELECT DISTINCT * FROM flight_reports)", "flight_id, report_id, reported_at"
)
LATEST_REPORTS = f"""(SELECT *, count(*) OVER (PARTITION BY flight_id) AS n_reports FROM {REPORTS}
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1)"""
