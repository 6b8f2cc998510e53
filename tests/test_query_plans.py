"""Tests for physical plan structure, which determines how the queries scale to large tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from gatelag.operators.joins import salted_join
from gatelag.queries import evaluation, exploration, features, preparation
from tests.support import collect_sorted_rows, session_setting

ROW_LEVEL_QUERIES = [
    preparation.select_years,
    preparation.clean_flights,
    preparation.typed_flights,
    preparation.delay_classes,
    features.train_test_split,
    features.minmax_scale,
    features.minmax_scale_train_only,
]
AGGREGATE_QUERIES = [
    preparation.cleaning_funnel,
    preparation.field_profile,
    exploration.class_counts,
    exploration.correlation_by_year,
    exploration.category_variance_explained,
    exploration.feature_bins,
    exploration.category_sizes,
    exploration.frequent_categories,
    evaluation.regression_metrics,
    evaluation.classification_metrics,
    evaluation.error_by_segment,
    evaluation.linear_by_origin,
]
# The JVM does not JIT-compile methods above this size, so they run several times slower.
JIT_LIMIT_BYTES = 8000


def get_max_method_code_size(codegen_output: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str) -> str:
        df.collect()
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query", ROW_LEVEL_QUERIES + AGGREGATE_QUERIES, ids=lambda query: query.__name__
)
def test_plan_scans_once_without_python_udfs_and_fits_jit_limit(
    spark, tiny_dir, explain, query
):
    result_df = query(spark, tiny_dir)
    plan = explain(result_df, "simple").partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)
    assert ("Exchange" in plan) == ("partial_" in plan) == (query in AGGREGATE_QUERIES)
    assert get_max_method_code_size(explain(result_df, "codegen")) < JIT_LIMIT_BYTES


def test_cleaning_pushes_down_filters_and_parses_each_field_once(
    spark, tiny_dir, explain
):
    plan = explain(preparation.typed_flights(spark, tiny_dir), "formatted")
    assert re.search(r"PushedFilters: .*\(cancelled,0\).*IsNotNull\(tail_num\)", plan)
    assert "air_time" not in re.search("ReadSchema: .*", plan)[0]
    assert plan.count("substring_index(arr_delay") == 1


def test_one_hot_encode_broadcasts_index_without_shuffling_flights(
    spark, tiny_dir, explain
):
    result_df = features.one_hot_encode(spark, tiny_dir)
    plan = explain(result_df, "simple")
    assert get_max_method_code_size(explain(result_df, "codegen")) < JIT_LIMIT_BYTES
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_balances_skewed_key(spark, how):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, "key", ["id"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partition_ids_df = salted_join(
            skewed_df, lookup_df, "key", ["id"], how
        ).selectExpr("spark_partition_id()")
        partition_sizes = Counter(collect_sorted_rows(partition_ids_df)).values()
    assert max(partition_sizes) < 1.5 * min(partition_sizes)
