from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from gatelag.operators import metrics, sketches
from gatelag.operators.exploration import correlations, heatmap_cells, uniform_sample
from gatelag.operators.moments import collect_moments
from gatelag.queries import evaluation, evaluation_sql, exploration, preparation
from gatelag.queries.inputs_sql import WITH_HISTORY
from gatelag.schema import CATEGORY_FIELDS
from gatelag.sources.tables import create_small_dataframe
from tests.support import (
    connect_duckdb,
    record,
    collect_sorted_rows,
    write_parquet_atomically,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(tables):
    return connect_duckdb(tables).sql(f"{WITH_HISTORY} SELECT * FROM history").df()


def test_product_sums_are_exact_across_int32_range(spark):
    rows = [(2**31 - 1, -(2**31))] * 50 + [
        (-(2**31), 3),
        (32767, -32768),
        (1, 2),
        (1, 2),
    ]
    design_matrix = np.array([(1, *row) for row in rows], dtype=object)
    for num_partitions in (1, 5):
        moments = collect_moments(
            create_small_dataframe(spark, rows, "a int, b int").repartition(
                num_partitions
            ),
            ["a", "b"],
        )
        assert (
            list(map(list, moments.sums)) == (design_matrix.T @ design_matrix).tolist()
        )


def test_correlation_is_stable_with_large_offset_and_null_for_constant_column(spark):
    df = create_small_dataframe(
        spark, [(2_000_000_000 + i, -i, 7) for i in range(3)], "a int, b int, c int"
    )
    actual = {
        (row.col_a, row.col_b): row.correlation
        for row in correlations(df, ["a", "b", "c"]).collect()
    }
    assert (actual["a", "b"], actual["b", "a"], actual["a", "c"], actual["c", "c"]) == (
        -1,
        -1,
        None,
        1,
    )


def test_heatmap_cells_round_half_to_even_and_normalise_negative_zero(spark):
    pairs_df = create_small_dataframe(
        spark,
        [("a", "a", r) for r in (0.125, 0.375, -0.001)],
        "col_a string, col_b string, r double",
    )
    cells_df = heatmap_cells(pairs_df.withColumnRenamed("r", "correlation"), ["a"])
    assert [repr(cell[-1]) for cell in collect_sorted_rows(cells_df)] == [
        "0.0",
        "0.12",
        "0.38",
    ]


def test_metrics_match_known_values(spark):
    schema = "label int, prediction int"
    regression = metrics.regression_metrics(
        create_small_dataframe(spark, [(1, 1), (2, 2), (3, 5)], schema)
    ).first()
    assert (regression.mse, regression.rmse, regression.r2) == pytest.approx(
        (4 / 3, math.sqrt(4 / 3), -1)
    )
    extreme = metrics.regression_metrics(
        create_small_dataframe(spark, [(2**31 - 1, -(2**31))] * 3, schema)
    ).first()
    assert (extreme.rmse, extreme.r2) == (2**32 - 1, None)
    multiclass = metrics.classification_metrics(
        create_small_dataframe(spark, [(0, 0), (0, 1), (1, 1), (2, 1)], schema)
    ).first()
    assert (
        multiclass.accuracy,
        multiclass.weightedPrecision,
        multiclass.f1,
    ) == pytest.approx((1 / 2, 7 / 12, 11 / 24))


def test_metrics_match_mllib(spark):
    df = spark.range(500).selectExpr(
        "double(id % 7) AS label", "double(id * id % 9) AS prediction"
    )
    for compute_metrics, names, evaluator in [
        (metrics.regression_metrics, metrics.REGRESSION_METRICS, RegressionEvaluator),
        (
            metrics.classification_metrics,
            metrics.CLASSIFICATION_METRICS,
            MulticlassClassificationEvaluator,
        ),
    ]:
        actual = compute_metrics(df).first()
        for name in names:
            assert actual[name] == pytest.approx(
                evaluator(metricName=name).evaluate(df)
            )


def test_explained_variance_is_accurate_for_large_delays(spark, tmp_path):
    delays = [("A", 0), ("A", 2), ("B", 2), ("B", 4)]
    records = [
        record(i, origin=origin, arr_delay=str(2_000_000_000 + delay))
        for i, (origin, delay) in enumerate(delays)
    ]
    write_parquet_atomically(tmp_path / "flights.parquet", "flights", records)
    ratios = {
        row[0]: row[3:]
        for row in collect_sorted_rows(
            exploration.category_variance_explained(spark, tmp_path)
        )
    }
    assert (ratios["origin"], ratios["dest"]) == ((0.5, 0.5), (0, 0))


def test_reports_have_expected_shape_on_empty_input(spark, tmp_path):
    write_parquet_atomically(tmp_path / "flights.parquet", "flights", [])
    for query, expected_count in [
        (preparation.field_profile, 29),
        (exploration.correlation_heatmap, 81),
        (exploration.category_variance_explained, 5),
        (exploration.frequent_categories, 0),
        (exploration.delay_scatter_sample, 0),
    ]:
        assert len(collect_sorted_rows(query(spark, tmp_path))) == expected_count
    for query in (evaluation.regression_metrics, evaluation.classification_metrics):
        assert [value for _, value in collect_sorted_rows(query(spark, tmp_path))] == [
            None
        ] * 3


def test_scatter_sample_has_expected_size_and_distribution(spark, tables, history):
    sample = exploration.delay_scatter_sample(spark, tables).toPandas()
    assert (
        len(sample)
        == sample.flight_id.nunique()
        == len(sample.merge(history))
        == min(len(history), 10_000)
    )
    assert sample.weight.sum() == pytest.approx(len(history))
    for column in ("flight_id", "flight_year", "arr_delay", "dep_delay"):
        ecdfs = [
            np.searchsorted(np.sort(rows[column]), history[column], "right") / len(rows)
            for rows in (sample, history)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.03


@pytest.mark.parametrize("size", [1, 64, 999])
def test_uniform_sample_matches_full_sort(spark, size):
    df = spark.range(1000).repartition(7)
    expected_df = (
        df.selectExpr("id", "shiftrightunsigned(xxhash64(42, id), 1) AS draw")
        .orderBy("draw")
        .limit(size)
    )
    assert collect_sorted_rows(
        uniform_sample(df, size, "id").select("id")
    ) == collect_sorted_rows(expected_df.select("id"))


def test_cardinality_estimates_are_within_five_percent(spark, tables, history):
    estimates = exploration.category_sizes(spark, tables).collect()
    assert len(estimates) == history.flight_year.nunique() * len(CATEGORY_FIELDS)
    for year, field, n, yearly, cumulative in estimates:
        assert n == (history.flight_year == year).sum()
        assert yearly == pytest.approx(
            history[history.flight_year == year][field].nunique(), rel=0.05
        )
        assert cumulative == pytest.approx(
            history[history.flight_year <= year][field].nunique(), rel=0.05
        )


def test_frequent_categories_have_no_false_negatives(spark, tables, history):
    actual = exploration.frequent_categories(spark, tables).toPandas()
    total = len(history)
    assert set(actual.total_rows) == {total}
    for field in CATEGORY_FIELDS:
        exact, estimates = history[field].value_counts(), actual[
            actual.field_name == field
        ].set_index("category_value")
        required, allowed = (
            set(exact[exact >= threshold * total].index) for threshold in (0.005, 0.004)
        )
        assert required <= set(estimates.index) <= allowed
        assert (
            (estimates.estimate - exact[estimates.index]).abs() <= 0.001 * total
        ).all()


def test_merged_sketches_stay_within_error_bounds_beyond_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_PARTITIONS_PER_MERGE", 2)
    df = spark.range(600_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 198 = 1 THEN '' WHEN id % 255 = 2 THEN 'rare' ELSE string(id) END x",
        "2008 AS flight_year",
        "double(id * 7919 % 600000) AS error",
    )
    frequent = {
        row.category_value: row.estimate
        for row in sketches.approx_frequent_values(df, ["x"]).collect()
    }
    assert frequent == pytest.approx({"hub": 200_000, "": 3031}, abs=600)
    assert sketches.approx_category_cardinalities(
        df, ["x"]
    ).first().values_in_year == pytest.approx(394_619, rel=0.05)
    quantiles = sketches.approx_quantiles_by(
        df, "flight_year", "error", {"low": 0.05, "high": 0.99}
    ).first()
    assert (quantiles.n, quantiles.low, quantiles.high) == pytest.approx(
        (600_000, 30_000, 594_000), abs=1200
    )


def test_error_quantiles_are_within_rank_tolerance(spark, tables):
    errors = connect_duckdb(tables).sql(evaluation_sql.TEST_ERRORS).df()
    quantile_rows = evaluation.error_quantiles(spark, tables).collect()
    assert {row.unique_carrier for row in quantile_rows} == set(errors.unique_carrier)
    for carrier, n, *quantiles in quantile_rows:
        sorted_errors = np.sort(errors[errors.unique_carrier == carrier].error)
        assert n == len(sorted_errors)
        for q, value in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            min_rank, max_rank = np.clip(
                [math.floor((q - 0.002) * n), math.ceil((q + 0.002) * n) + 1], 1, n
            )
            assert (
                sorted_errors[min_rank - 1] - 1e-6
                <= value
                <= sorted_errors[max_rank - 1] + 1e-6
            )
