"""Tests for the blocks cached by iterative fits, which make many passes over the training data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from gatelag.models import blocks, boosting, forests, logistic
from gatelag.models.catalog import grid
from gatelag.models.predictor import class_index
from gatelag.models.scoring import evaluate
from gatelag.models.training import cross_validate
from gatelag.models.training_set import TrainingSet
from gatelag.operators.scaling import feature_vector
from gatelag.schema import smallest_integer_type
from tests.support import make_typed_flights


def test_penalty_search_reuses_fold_blocks_and_matches_separate_fits(
    spark, monkeypatch
):
    data = TrainingSet.of(make_typed_flights(spark, 600))
    packed_row_counts = []
    monkeypatch.setattr(
        logistic,
        "as_blocks",
        lambda df, n, dtype: packed_row_counts.append(n)
        or blocks.as_blocks(df, n, dtype),
    )
    trials = cross_validate(
        data, "mlr", grid(penalty=[0.0, 0.1], iterations=[5]), held_out=[2]
    )
    assert packed_row_counts == [data.count([0, 1])]

    separate_fits = {
        f"own{i}": logistic.fit_logistic(data, [0, 1], **trial.setting)
        for i, trial in enumerate(trials)
    }
    assert [trial.score for trial in trials] == [
        metrics["f1"]
        for metrics in evaluate(data.in_folds([2]), separate_fits).values()
    ]


@pytest.mark.parametrize(
    ("numbers", "size"),
    [
        ([0], 1),
        ([-128, 127], 1),
        ([128], 2),
        ([-129], 2),
        ([-1, 32_768], 4),
        ([2**31], 8),
    ],
)
def test_downcasting_preserves_values(numbers, size):
    downcast = blocks.narrowed(np.array(numbers, float))
    assert (downcast.tolist(), downcast.itemsize) == (numbers, size)


@pytest.mark.parametrize(("distance", "size"), [("4000", 16), ("2000000000", 32)])
def test_logistic_blocks_are_cached_in_smallest_sufficient_dtype(spark, distance, size):
    data = TrainingSet.of(make_typed_flights(spark, 100, distance=distance))
    with logistic._cached_blocks(data, [0, 1]) as blocks_rdd:
        assert blocks_rdd.map(lambda block: block.nbytes).sum() == size * data.count(
            [0, 1]
        )


def test_numbered_blocks_share_partitions_and_track_source_table(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MOST_ROWS_PER_TASK", 150)
    tables = [
        spark.range(100 * i, 100 * i + 100, numPartitions=9).selectExpr("id", "-id")
        for i in range(3)
    ]
    partitions = blocks.as_numbered_blocks(tables, np.int32).glom().collect()
    actual = [
        (table_index, *row)
        for partition in partitions
        for table_index, block in partition
        for row in block.T.tolist()
    ]
    assert len(partitions) == 2
    assert sorted(actual) == [(value // 100, value, -value) for value in range(300)]


def test_logistic_blocks_omit_labels_and_are_cached_deserialized(spark):
    data = TrainingSet.of(make_typed_flights(spark, 100))
    with logistic._cached_blocks(data, [0, 1]) as blocks_rdd:
        assert set(blocks_rdd.flatMap(lambda block: block[-1].tolist()).collect()) == {
            1
        }
        assert (
            blocks_rdd.getStorageLevel().deserialized,
            blocks_rdd.getStorageLevel().useDisk,
        ) == (True, True)


@pytest.mark.parametrize("reach", [0.01, 1, 1000])
def test_loss_and_gradient_match_per_row_reference_even_when_exp_overflows(
    spark, reach
):
    rng = np.random.default_rng(1)
    row_indices = np.arange(6000)
    block = np.vstack([rng.integers(-200, 200, (7, 6000)), np.ones(6000, int)])
    labels = rng.integers(0, 20, 6000)
    weights = rng.normal(0, reach, (20, 8))
    feature_means = np.append(rng.normal(size=7), 0)
    inputs = block.T - feature_means
    one_hot_labels = np.eye(20)[labels]
    logits = inputs @ weights.T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    blocks_rdd = spark.sparkContext.parallelize(np.hsplit(block, 2), 3)
    loss, gradient = logistic._loss_and_gradient(
        weights, feature_means, one_hot_labels.T @ inputs, blocks_rdd
    )
    assert loss == pytest.approx(-log_probs[row_indices, labels].sum(), rel=1e-12)
    assert gradient == pytest.approx(
        (np.exp(log_probs) - one_hot_labels).T @ inputs, abs=1e-7
    )


def test_logistic_fit_matches_mllib_after_same_number_of_iterations(spark):
    data = TrainingSet.of(
        make_typed_flights(spark, 600, arr_delay="dep_delay / 5 + flight_id % 30")
    )
    train_df = data.train.select(
        class_index(data.classes()), feature_vector().alias("features")
    )
    mllib_model = LogisticRegression(maxIter=8, family="multinomial").fit(train_df)
    model = logistic.fit_logistic(data, iterations=8).model
    assert model.coefficientMatrix.toArray() == pytest.approx(
        mllib_model.coefficientMatrix.toArray(), abs=1e-10
    )
    assert model.interceptVector.toArray() == pytest.approx(
        mllib_model.interceptVector.toArray(), abs=1e-10
    )


def test_blocks_are_downcast_for_shuffle_and_restored_losslessly(spark):
    df = spark.range(5000, numPartitions=1).selectExpr("id % 32", "-id", "id / 7")
    (packed,) = blocks._pack_blocks(df).collect()
    assert len(packed.block) < 12 * 5000
    assert blocks.as_blocks(df, 5000, float).first().T.tolist() == [
        [i % 32, -i, i / 7] for i in range(5000)
    ]


def test_features_are_bit_packed_into_one_or_two_words_for_arrow_transfer(
    spark, monkeypatch
):
    data = TrainingSet.of(make_typed_flights(spark, 100))
    column_counts = []
    df_class = type(data.rows)
    map_in_arrow = type(data.rows).mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: column_counts.append(len(df.columns))
        or map_in_arrow(df, *args),
    )
    with logistic._cached_blocks(data, [0, 1]):
        boosting._build_blocks([(data.flat_cells(32, folds=[0, 1]), [5])])
        forests._blocks(
            [forests.CellTable.of(data, [0, 1], 32, by_class=False, forest=False)], None
        )
    assert column_counts == [2, 3, 3]


def test_bit_packed_columns_preserve_boundary_values(spark):
    ranges = [
        (-128, 127),
        (-129, 0),
        (-(2**31), 2**31 - 1),
        (-1, 0),
        (0, 128),
        (-32_768, 32_767),
        (-1, 32_768),
    ]
    ranges += [(0, 1), (-(2**31) - 1, 0), (-5, 5), (0, 2**31)]
    data_types = [smallest_integer_type(*bounds) for bounds in ranges]
    assert (
        data_types
        == "tinyint smallint int tinyint smallint smallint int tinyint bigint tinyint bigint".split()
    )
    columns = [
        f"{data_types[i]}(if(getbit(id, {i}) = 0, {low}, {high})) AS c{i}"
        for i, (low, high) in enumerate(ranges)
    ]
    actual = blocks.as_blocks(
        spark.range(2048, numPartitions=1).selectExpr(columns), 2048, np.int64
    ).first()
    assert actual.T.tolist() == [
        [bounds[row_id >> i & 1] for i, bounds in enumerate(ranges)]
        for row_id in range(2048)
    ]
