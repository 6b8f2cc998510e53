from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler

from gatelag.operators import encoding
from gatelag.operators.binning import FeatureBins, compute_quantile_edges
from gatelag.operators.cleaning import get_usable_flights
from gatelag.operators.encoding import CategoryIndex
from gatelag.operators.scaling import FeatureRanges, build_training_vectors
from gatelag.operators.split import with_split
from gatelag.queries.inputs import read_usable_history
from gatelag.schema import FEATURES
from gatelag.sources.tables import create_small_dataframe
from tests.support import make_dataframe, record, collect_sorted_rows, session_setting


def create_origins_df(spark, values):
    return create_small_dataframe(
        spark, enumerate(values), "flight_id bigint, origin string"
    )


def test_category_index_matches_mllib(spark, data_dir):
    flights = read_usable_history(spark, data_dir)
    index_df = CategoryIndex.fit(flights, ["dest"]).table.select(
        "idx", "category_value"
    )
    assert collect_sorted_rows(index_df) == list(
        enumerate(StringIndexer(inputCol="dest", outputCol="idx").fit(flights).labels)
    )


def test_ranks_are_contiguous_across_sorted_partitions(spark):
    values = ["HUB"] * 1000 + [str(i**2 % 1500) for i in range(2000)]
    ranked = sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))
    df = create_origins_df(spark, values).selectExpr("*", "origin AS dest")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        index = CategoryIndex.fit(df, ["origin", "dest"])
    assert len(index.table.inputFiles()) > 4
    assert collect_sorted_rows(
        index.table.select("field_name", "idx", "category_value", "n")
    ) == [
        (field, rank, *entry)
        for field in ("dest", "origin")
        for rank, entry in enumerate(ranked)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 500])
def test_lookup_above_broadcast_threshold_matches_broadcast_lookup(
    spark, broadcast_bytes
):
    known_values = ["HUB"] * 300 + [str(i % 200) for i in range(600)]
    index = CategoryIndex.fit(create_origins_df(spark, known_values), ["origin"])
    df = create_origins_df(spark, [*known_values, "new", None, "900"])
    joined = index.look_up(df, broadcast_bytes=broadcast_bytes)
    assert collect_sorted_rows(
        joined.select("flight_id", "origin_idx")
    ) == collect_sorted_rows(index.look_up(df).drop("origin"))


@pytest.mark.parametrize("most_named_slots", [2, 3])
def test_one_hot_has_one_slot_per_category_and_encodes_unseen_as_zeros(
    spark, monkeypatch, most_named_slots
):
    monkeypatch.setattr(encoding, "_MOST_NAMED_SLOTS", most_named_slots)
    index = CategoryIndex.fit(
        create_origins_df(spark, ["b", "b", "9", "10"]), ["origin"]
    )
    df = create_origins_df(spark, ["b", "10", "9", "B"])
    assembled = VectorAssembler(
        inputCols=["origin_vec"], outputCol="features"
    ).transform(index.one_hot(df))
    vectors_by_origin = {
        row.origin: row.features.toArray().tolist() for row in assembled.collect()
    }
    assert vectors_by_origin == {
        "b": [1, 0, 0],
        "10": [0, 1, 0],
        "9": [0, 0, 1],
        "B": [0, 0, 0],
    }
    assert index.encode(df).count() == 3


def test_one_hot_vector_has_length_one_for_single_category(spark):
    df = create_origins_df(spark, ["only"])
    assert CategoryIndex.fit(df, ["origin"]).one_hot(
        df
    ).first().origin_vec.toArray().tolist() == [1]


def test_scaling_matches_mllib(spark, odd_dir):
    flights = read_usable_history(spark, odd_dir)
    vectors = build_training_vectors(flights, FeatureRanges.fit(flights))
    scaled_rows = (
        MinMaxScaler(inputCol="raw_features", outputCol="theirs")
        .fit(vectors)
        .transform(vectors)
        .collect()
    )
    assert np.allclose(
        [row.features for row in scaled_rows],
        [row.theirs.toArray() for row in scaled_rows],
        atol=1e-12,
    )


def test_scaling_handles_constant_extreme_and_out_of_range_values(spark):
    def make_flights(*delays):
        records = [
            record(i, dep_delay=str(delay), taxi_out=str(i))
            for i, delay in enumerate(delays)
        ]
        return get_usable_flights(make_dataframe(spark, "flights", records))

    ranges = FeatureRanges.fit(make_flights(-(2**31), 2**31 - 1))
    scaled = make_flights(-(2**31), 2**31 - 1, 2**31 - 1).select(
        *ranges.scaled()[-3:], ranges.exceeded()
    )
    assert collect_sorted_rows(scaled) == [
        (0.0, 0.5, 0.0, False),
        (1.0, 0.5, 1.0, False),
        (1.0, 0.5, 1.0, True),
    ]


def test_split_assignment_depends_only_on_id(spark):
    assignments = collect_sorted_rows(
        with_split(spark.range(-5000, 5000, numPartitions=3), "id")
    )
    assert set(
        collect_sorted_rows(with_split(spark.range(-99, 99, 7).repartition(5), "id"))
    ) <= set(assignments)
    split_counts = Counter((is_train, fold) for _, is_train, fold in assignments)
    assert split_counts == pytest.approx(
        {(False, None): 3000, (True, 0): 2333, (True, 1): 2333, (True, 2): 2333},
        rel=0.06,
    )


def test_quantile_edges_are_exact_across_full_integer_range(spark):
    values = np.concatenate(
        [np.random.default_rng(1).integers(-(2**31), 2**31, 700), np.zeros(301, int)]
    )
    edges = compute_quantile_edges(
        create_small_dataframe(spark, values[:, None].tolist(), "x int"), 16, ["x"]
    )
    expected = np.quantile(values, np.arange(1, 16) / 16, method="inverted_cdf")
    assert collect_sorted_rows(edges) == [
        ("x", i, edge, 1001) for i, edge in enumerate(expected.tolist(), 1)
    ]


def test_bin_upper_edge_is_inclusive(spark):
    bins = FeatureBins(((0, 10),) * len(FEATURES))
    df = create_small_dataframe(
        spark, [[-1], [0], [1], [10], [11]], "x int"
    ).selectExpr(*[f"x AS {name}" for name in FEATURES])
    assert collect_sorted_rows(bins.with_bin_numbers(df).select("distance_bin")) == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
    ]
