"""Tests for models without a closed-form solution: invariants, test-set performance, and brute-force checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor

from gatelag.concurrency import map_concurrently
from gatelag.models import blocks, diagnostics, inspection, scoring, trees
from gatelag.models.catalog import MODELS, choose_models
from gatelag.models.logistic import fit_logistic, penalised_coefficients
from gatelag.models.predictor import class_index
from gatelag.models.training import get_predictors, train_model, train_models
from gatelag.models.training_set import NoTrainingRowsError, TrainingSet
from gatelag.operators.metrics import calibration, confusion_matrix
from gatelag.queries import evaluation, evaluation_sql, modelling
from gatelag.queries.inputs import materialize_training_set
from gatelag.schema import FEATURES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    session_setting,
    make_typed_flights,
)

TREE_REGRESSORS = ("dtr", "rfr", "gbtr")
PREDICTION_QUERIES = {
    modelling.decision_tree_regression: "dtr_delay",
    modelling.random_forest_regression: "rfr_delay",
    modelling.gbt_regression: "gbtr_delay",
    modelling.logistic_classification: "mlr_class",
    modelling.decision_tree_classification: "dtc_class",
    modelling.random_forest_classification: "rfc_class",
}


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return materialize_training_set(spark, data_dir)


@pytest.fixture(scope="module")
def models(data):
    return train_models(data, choose_models())


@pytest.fixture(scope="module")
def scored(data, models) -> pd.DataFrame:
    return scoring.predict_wide(data.rows, get_predictors(models)).toArrow().to_pandas()


def weighted_f1(labels, predictions) -> float:
    def f1(k):
        return (
            2
            * ((labels == k) & (predictions == k)).sum()
            / ((labels == k).sum() + (predictions == k).sum())
        )

    return sum((labels == k).mean() * f1(k) for k in set(labels))


def rmse(flights: pd.DataFrame, column: str) -> float:
    return np.sqrt(((flights[column] - flights.arr_delay) ** 2).mean())


def test_choose_models_selects_by_family():
    assert choose_models() == tuple(MODELS)
    assert choose_models("gbtr, lr,lr", "none") == ("lr", "gbtr")
    assert choose_models([], ["nbc"]) == ("nbc",)
    with pytest.raises(ValueError, match=r"unknown regressor \['nbc'\]"):
        choose_models("lr,nbc")


@pytest.mark.parametrize("key", TREE_REGRESSORS)
def test_regressors_nearly_halve_mae_of_mean_baseline(scored, key):
    train = scored[scored.is_train]
    test = scored[~scored.is_train]
    mae = (test.arr_delay - test[f"{key}_delay"]).abs().mean()
    baseline_mae = (test.arr_delay - train.arr_delay.mean()).abs().mean()
    assert mae <= 0.55 * baseline_mae


@pytest.mark.parametrize(
    ("key", "margin"), [("mlr", 0.18), ("dtc", 0.14), ("rfc", 0.1)]
)
def test_classifiers_outperform_majority_class_baseline(scored, key, margin):
    test = scored[~scored.is_train]
    baseline = np.full(len(test), scored[scored.is_train].class_label.mode()[0])
    assert (
        weighted_f1(test.class_label, test[f"{key}_class"])
        >= weighted_f1(test.class_label, baseline) + margin
    )


@pytest.mark.parametrize("key", choose_models("none"))
def test_predicted_class_has_highest_probability(scored, key):
    probabilities = np.stack(scored[f"{key}_probabilities"])
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) == scored[f"{key}_class"]).all()


def test_leaf_values_match_training_mean_or_class_proportion(data, models, scored):
    leaf_means = scored[scored.is_train].groupby("dtr_delay").arr_delay.mean()
    assert len(leaf_means) <= 32
    assert leaf_means.to_numpy() == pytest.approx(leaf_means.index.to_numpy())

    classified = scoring.classify(data.train, models["dtc"].predictor).toPandas()
    correct = (classified.prediction == classified.class_label).groupby(
        [classified.prediction, classified.confidence]
    )
    assert len(correct) <= 32
    assert correct.transform("mean").to_numpy() == pytest.approx(
        classified.confidence.to_numpy()
    )
    assert (classified.label_probability <= classified.confidence).all()


@pytest.mark.parametrize(
    ("key", "estimator"),
    [
        ("dtr", lambda: DecisionTreeRegressor(labelCol="arr_delay")),
        ("gbtr", lambda: GBTRegressor(labelCol="arr_delay", maxIter=3)),
        ("dtc", lambda: DecisionTreeClassifier(labelCol="class_label")),
    ],
)
@pytest.mark.parametrize(("depth", "bins"), [(3, 4), (5, 32)])
def test_tree_fit_on_aggregated_cells_matches_row_level_fit(
    data, monkeypatch, key, estimator, depth, bins
):
    monkeypatch.setattr(trees, "TREES", 3)
    predictor = MODELS[key].fit(data, depth=depth, bins=bins)
    binned_df = predictor.with_features(data.train)
    cell_counts_df = binned_df.groupBy("features").count().select("count")
    assert collect_sorted_rows(
        data.cells(bins).select("weight")
    ) == collect_sorted_rows(cell_counts_df)

    actual_df = predictor.predict_from_features(binned_df).selectExpr(
        "features", "prediction AS ours"
    )
    comparison_df = estimator().setMaxDepth(depth).fit(binned_df).transform(actual_df)
    assert comparison_df.selectExpr("max(abs(ours - prediction))").first()[0] < 1e-8


@pytest.mark.parametrize("key", ["dtr", "rfr", "rfc"])
def test_model_is_independent_of_test_labels_and_row_order(data, scored, key):
    masked_df = data.rows.selectExpr(
        "flight_id", *FEATURES, "if(is_train, arr_delay, 999) AS arr_delay"
    ).repartition(5)
    refitted = MODELS[key].fit(TrainingSet.of(masked_df).stored())
    merged = (
        refitted.predict(data.rows)
        .select("flight_id", "prediction")
        .toPandas()
        .merge(scored)
    )
    assert merged.prediction.to_numpy() == pytest.approx(
        merged.filter(regex=f"{key}_(delay|class)").squeeze().to_numpy()
    )


def test_random_forest_is_independent_of_partitioning_on_large_input(spark):
    flights_df = make_typed_flights(spark, 400_000)
    parallelism = spark.sparkContext.defaultParallelism
    model_dumps = []
    for input_df in (flights_df, flights_df.repartition(2 * parallelism + 1)):
        with TrainingSet.of(input_df, train_percent=100).stored() as data:
            model_dumps.append(
                trees.fit_forest_regressor(
                    data, depth=2
                ).model.toDebugString.splitlines()[1:]
            )
    assert model_dumps[0] == model_dumps[1]


@pytest.mark.parametrize("key", ["rfr", "rfc"])
def test_random_forest_bootstraps_small_input(spark, key):
    forest = MODELS[key].fit(
        TrainingSet.of(make_typed_flights(spark, 19), train_percent=100)
    )
    assert len(set(trees.tree_sample_sizes(forest.model))) > 3


@pytest.mark.parametrize("key", ["rfr", "rfc"])
def test_random_forest_samples_three_of_seven_features_per_split(models, key):
    # A tree splits its root on departure delay whenever that feature is in the sampled subset.
    root_features = [
        nodes[0].feature for nodes in inspection._parse_trees(models[key].predictor)
    ]
    assert 4 <= root_features.count("dep_delay") <= 14
    assert models[key].predictor.model.getFeatureSubsetStrategy() == "3"


def test_model_terms_include_all_features(spark, models):
    terms = inspection.extract_model_terms(spark, models.values()).toPandas()
    assert all(set(FEATURES) <= set(terms[terms.model == key].term) for key in MODELS)


def test_evaluation_metrics_match_predictions(data, models, scored):
    scores = scoring.evaluate(data.test, get_predictors(models))
    test = scored[~scored.is_train]
    for key in choose_models(classifiers="none"):
        assert scores[key]["rmse"] == pytest.approx(rmse(test, f"{key}_delay"))
    for key in choose_models(regressors="none"):
        assert scores[key]["f1"] == pytest.approx(
            weighted_f1(test.class_label, test[f"{key}_class"])
        )
    empty_metrics_df = scoring.build_metrics_table(
        data.test.where("flight_id < 0"), get_predictors(models)
    )
    assert [row[2:] for row in collect_sorted_rows(empty_metrics_df)] == [
        (None, 0)
    ] * 24


def test_normalised_raw_scores_match_class_probabilities(data, models, scored):
    classifiers = {key: models[key].predictor for key in choose_models("none")}
    scores = scoring.predict_class_scores(
        data.test, classifiers, ["flight_id"]
    ).toPandas()
    test = scored[~scored.is_train]
    for key, model_scores in scores.groupby("model"):
        pivoted = model_scores.pivot(index="flight_id", columns="scored_class").loc[
            test.flight_id
        ]
        raw_scores = pivoted.raw_score
        weights = (
            np.exp(raw_scores.sub(raw_scores.max(axis=1), axis=0))
            if key in ("mlr", "nbc")
            else raw_scores
        )
        assert tuple(raw_scores.columns) == data.classes()
        assert np.allclose(
            weights.div(weights.sum(axis=1), axis=0), pivoted.probability
        )
        assert np.allclose(
            np.stack(test[f"{key}_probabilities"])[:, data.classes()],
            pivoted.probability,
        )
    leaf_sizes = scores.query("model == 'dtc'").groupby("flight_id").raw_score.sum()
    assert set(leaf_sizes) <= set(
        inspection._count_rows_per_leaf(data.train, classifiers["dtc"]).values()
    )


def test_compare_models_uses_paired_per_flight_losses(data, models, scored):
    test = scored[~scored.is_train]
    pairs = scoring.compare_models(data.test, get_predictors(models)).collect()
    losses = {
        key: (test[f"{key}_delay"] - test.arr_delay) ** 2
        for key in choose_models(classifiers="none")
    }
    losses |= {
        key: 1.0 * (test[f"{key}_class"] != test.class_label)
        for key in choose_models(regressors="none")
    }
    assert len(pairs) == 12
    for model_a, model_b, *actual in pairs:
        a, b = losses[model_a], losses[model_b]
        assert actual == pytest.approx(
            [len(test), a.mean(), b.mean(), (a < b).sum(), (b < a).sum(), (a - b).sem()]
        )


def test_confusion_matrix_includes_all_class_pairs(data, models, scored):
    predictions_df = (
        models["mlr"]
        .predictor.predict(data.test)
        .withColumnRenamed("class_label", "label")
    )
    test = scored[~scored.is_train]
    counts = pd.crosstab(test.class_label, test.mlr_class).reindex(
        range(20), columns=range(20), fill_value=0
    )
    assert collect_sorted_rows(confusion_matrix(predictions_df, 20)) == [
        (label, prediction, n, row.sum(), n / row.sum() if row.sum() else None)
        for label, row in counts.iterrows()
        for prediction, n in row.items()
    ]


def test_calibration_reports_accuracy_per_confidence_bin(data, models):
    predictions_df = scoring.predict_with_labels(
        data.test, {key: models[key].predictor for key in ("mlr", "dtc")}
    )
    rows = (
        predictions_df.drop("probabilities")
        .toPandas()
        .eval("hit = label == prediction")
    )
    bins = rows.groupby(
        ["model", np.floor(rows.confidence * 10).clip(upper=9).rename("band") / 10]
    )
    expected = bins.agg(
        n=("hit", "size"), confidence=("confidence", "mean"), accuracy=("hit", "mean")
    ).reset_index()
    actual = (
        calibration(predictions_df, ["model"])
        .orderBy("model", "confidence_from")
        .toPandas()
    )
    assert actual.iloc[:, 1:].to_numpy() == pytest.approx(
        expected.iloc[:, 1:].to_numpy()
    )


def test_departure_delay_has_highest_importance_in_all_tree_models(spark, models):
    tree_models = {
        key: models[key].predictor for key in (*TREE_REGRESSORS, "dtc", "rfc")
    }
    for key, ranking in (
        inspection.feature_importances(spark, tree_models).toPandas().groupby("model")
    ):
        assert ranking.importance.sum() == pytest.approx(1)
        assert ranking.importance_rank.tolist() == [1, 2, 3, 4, 5, 6, 7]
        assert ranking.importance.is_monotonic_decreasing
        assert ranking.feature.iloc[0] == "dep_delay"
        assert key == "gbtr" or ranking.importance.iloc[0] > 0.5


@pytest.mark.parametrize("key", TREE_REGRESSORS)
def test_exported_tree_rules_reproduce_predictions(data, models, scored, key):
    rules = inspection.extract_tree_rules(
        data.train, {key: models[key].predictor}
    ).collect()
    nodes = {(rule.tree_no, rule.node_no): rule for rule in rules}
    predictions = np.zeros(len(scored))

    def traverse(tree_no: int, node_no: int, mask: pd.Series) -> None:
        rule = nodes.pop((tree_no, node_no))
        assert rule.train_rows == (mask & scored.is_train).sum()
        if rule.feature is None:
            predictions[mask] += rule.contribution
        else:
            traverse(
                tree_no, 2 * node_no, mask & (scored[rule.feature] <= rule.threshold)
            )
            traverse(
                tree_no, 2 * node_no + 1, mask & (scored[rule.feature] > rule.threshold)
            )

    for tree_no in range(1, 2 if key == "dtr" else 21):
        traverse(tree_no, 1, pd.Series(True, scored.index))
    assert not nodes
    assert predictions == pytest.approx(scored[f"{key}_delay"].to_numpy())


def test_boosting_curve_decreases_to_full_model_rmse(data, scored):
    curve = diagnostics.boosting_curve(data).toPandas()
    assert curve.n_trees.tolist() == list(range(1, 21))
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve[curve.is_best].index.tolist() == [curve.test_rmse.idxmin()]
    full_model_rmse = [
        rmse(scored[scored.is_train == is_train], "gbtr_delay")
        for is_train in (True, False)
    ]
    assert [curve.train_rmse.iloc[-1], curve.test_rmse.iloc[-1]] == pytest.approx(
        full_model_rmse
    )


def test_class_width_sweep_matches_direct_counts_and_fits(spark, data_dir, scored):
    sweep = {
        row.class_width: row
        for row in evaluation.class_width_sweep(spark, data_dir).collect()
    }
    assert tuple(sweep) == (1, 5, 10, 15, 30, 60)
    for width, row in sweep.items():
        classes = (scored.arr_delay.clip(upper=180) // width + 1).where(
            scored.arr_delay > 0, 0
        )
        train = classes[scored.is_train]
        test = classes[~scored.is_train]
        assert (row.n_classes, row.commonest_class) == (
            train.nunique(),
            train.mode()[0],
        )
        assert row.baseline_accuracy == pytest.approx(
            (test == row.commonest_class).mean()
        )
        assert row.train_accuracy >= (train == row.commonest_class).mean()
        assert row.test_accuracy >= row.baseline_accuracy + (
            0.04 if width >= 10 else -0.02
        )
    assert sweep[10].train_accuracy == pytest.approx(
        (scored.dtc_class == scored.class_label)[scored.is_train].mean()
    )


@pytest.mark.parametrize(("penalty", "iterations"), [(0.0, 20), (0.1, 100)])
def test_blockwise_logistic_regression_matches_mllib(
    spark, monkeypatch, mllib_fits, penalty, iterations
):
    monkeypatch.setattr(blocks, "_FEWEST_ROWS_PER_TASK", 500)
    delay_expr = "20 * int((dep_delay - taxi_out + flight_id % 90) / 50)"
    data = TrainingSet.of(
        make_typed_flights(spark, 2000, distance="7", arr_delay=delay_expr)
    ).stored()
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        actual = fit_logistic(data, [0, 1], penalty, iterations)
    assert not mllib_fits

    train_df = actual.with_features(data.in_folds([0, 1])).select(
        class_index(actual.classes), "features"
    )
    expected = LogisticRegression(
        family="multinomial", regParam=penalty, maxIter=iterations
    ).fit(train_df)
    assert actual.model.coefficientMatrix.toArray() == pytest.approx(
        expected.coefficientMatrix.toArray(), abs=1e-8
    )
    assert actual.model.interceptVector.toArray() == pytest.approx(
        expected.interceptVector.toArray(), abs=1e-8
    )


def test_penalised_logistic_regression_converges_to_newton_optimum(data, scored):
    fitted = penalised_coefficients(data).toPandas()
    train = scored[scored.is_train]
    assert (
        fitted.train_rows.tolist()
        == train.class_label.value_counts().sort_index().tolist()
    )
    assert fitted.intercept.sum() == pytest.approx(0, abs=1e-6)

    x = np.column_stack([np.ones(len(train)), train[list(FEATURES)]])
    one_hot = train.class_label.to_numpy()[:, None] == fitted.class_label.to_numpy()
    ridge = 0.1 * x.var(axis=0, ddof=1)

    def predict_proba(coefs):
        exp_logits = np.exp(x @ coefs.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(coefs):
        return (
            -np.log(predict_proba(coefs)[one_hot]).mean() + (ridge * coefs**2).sum() / 2
        )

    actual = best = fitted.iloc[:, 2:].to_numpy()
    for _ in range(5):
        p = predict_proba(best)
        weighted_x = (p[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        block_diag = sum(
            np.kron(np.diag(unit), x.T @ (x * p[:, [k]]))
            for k, unit in enumerate(np.eye(len(best)))
        )
        hessian = (block_diag - weighted_x.T @ weighted_x) / len(x) + np.diag(
            np.tile(ridge, len(best)) + 1e-9
        )
        best = best - np.linalg.solve(
            hessian, ((p - one_hot).T @ x / len(x) + ridge * best).ravel()
        ).reshape(best.shape)
    assert objective(best) <= objective(actual) <= 1.001 * objective(best)


@pytest.mark.parametrize("key", choose_models("none"))
def test_classifiers_predict_original_labels_when_most_classes_are_missing(spark, key):
    exprs = {
        "dep_delay": "flight_id % 2 * 500",
        "taxi_out": "1 - flight_id % 2",
        "arr_delay": "flight_id % 2 * 500",
    }
    data = TrainingSet.of(make_typed_flights(spark, 200, **exprs), class_width=1)
    classified = scoring.classify(data.test, train_model(data, key).predictor).collect()
    assert {(row.class_label, row.prediction) for row in classified} == {
        (0, 0),
        (181, 181),
    }
    assert all(row.label_probability == row.confidence > 0.5 for row in classified)


def test_all_models_fit_on_single_row(spark):
    data = TrainingSet.of(
        make_typed_flights(spark, 1, arr_delay="25"), train_percent=100
    )
    test_df = TrainingSet.of(make_typed_flights(spark, 5)).rows
    predictions_df = scoring.predict_with_labels(
        test_df, get_predictors(train_models(data, choose_models()))
    )
    assert {(row.prediction, row.confidence) for row in predictions_df.collect()} == {
        (25, None),
        (3, 1),
    }
    assert collect_sorted_rows(penalised_coefficients(data)) == [(3, 1, *[0.0] * 8)]


@pytest.mark.parametrize("key", MODELS)
def test_fit_raises_on_empty_training_set(spark, key):
    with pytest.raises(NoTrainingRowsError):
        MODELS[key].fit(TrainingSet.of(make_typed_flights(spark, 0)).stored())


@pytest.mark.slow
def test_prediction_queries_match_corresponding_models(spark, data_dir, scored):
    results = map_concurrently(
        spark, lambda query: query(spark, data_dir).toPandas(), PREDICTION_QUERIES
    )
    for result, column in zip(results, PREDICTION_QUERIES.values()):
        merged = result.merge(scored)
        assert len(merged) == len(result) == len(scored)
        assert np.allclose(merged.prediction, merged[column])


@pytest.mark.slow
def test_multi_model_reports_are_consistent(spark, odd_dir):
    queries = [
        modelling.score_models,
        evaluation.evaluation_report,
        evaluation.confusion_matrix,
        evaluation.classifier_calibration,
        evaluation.gbt_error_by_round,
        modelling.export_tree_models,
        modelling.tree_feature_importance,
        modelling.logistic_penalised_fit,
    ]
    results = map_concurrently(spark, lambda query: query(spark, odd_dir), queries)
    assert_matches_sql(
        results[1].where("model = 'lr'"),
        connect_duckdb(odd_dir),
        evaluation_sql.LINEAR_TEST_SCORES,
    )
    predictions, report, confusion, bins, curve, rules, importances, logistic = (
        df.toPandas() for df in results
    )

    last_round = curve.iloc[-1]
    assert predictions.model.value_counts().to_dict() == dict.fromkeys(
        MODELS, last_round.test_rows
    )
    assert {*report.n, confusion.n.sum(), *bins.groupby("model").n.sum()} == {
        last_round.test_rows
    }
    assert {*rules[rules.node_no == 1].train_rows, logistic.train_rows.sum()} == {
        last_round.train_rows
    }
    assert report.query(
        "model == 'gbtr' and metric == 'rmse'"
    ).value.item() == pytest.approx(last_round.test_rmse)
    for key in TREE_REGRESSORS:
        split_features = set(rules[rules.model == key].feature.dropna())
        assert split_features == set(
            importances[
                (importances.model == key) & (importances.importance > 0)
            ].feature
        )
