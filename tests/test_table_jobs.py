from __future__ import annotations

import pytest

from gatelag import cli
from gatelag.plans import forecast, ingest
from gatelag.plans.history import FlightHistory
from gatelag.queries import evaluation, evaluation_sql, modelling, modelling_sql
from gatelag.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    crash_before_publishing,
    make_dataframe,
    record,
    make_report,
    collect_sorted_rows,
    write_csv,
)


def make_delay_records(*minutes: int) -> list[dict]:
    return [record(0, arr_delay=str(delay), dep_delay=str(delay)) for delay in minutes]


def test_raw_table_is_partitioned_by_file_year(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "1999.csv", [record(0, flight_year="1970", cancelled="1")]
    )
    raw_df = ingest.load_raw_table(spark, tmp_path / "in", "1999", tmp_path / "raw")
    assert collect_sorted_rows(raw_df.select("file_year", "flight_year")) == [
        (1999, "1970")
    ]
    assert (tmp_path / "raw" / "file_year=1999").is_dir()


def test_training_table_contains_feature_vectors_and_both_labels(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "1999.csv",
        [*make_delay_records(0, 30, 120), record(0, cancelled="1")],
    )
    ingest.build_training_table(
        spark, tmp_path / "in", "1999", tmp_path / "table", class_width=60
    )
    rows = (
        spark.read.parquet(str(tmp_path / "table"))
        .orderBy("regression_label")
        .collect()
    )
    scaled = [(row.features[4], row.features[5], row.class_label) for row in rows]
    assert scaled == [(0, 0.5, 0), (0.25, 0.5, 1), (1, 0.5, 3)]
    assert rows[1].raw_features.toArray().tolist() == [575, 570, 660, 90, 30, 400, 11]


def test_quarantine_routes_each_record_to_exactly_one_table(spark, tmp_path):
    records_df = make_dataframe(
        spark, "flights", [record(1), record(2, cancelled="1", cancellation_code="A")]
    )
    usable_df, rejected_df = ingest.quarantine(records_df, tmp_path / "checked")
    assert collect_sorted_rows(usable_df.select("flight_id", "dep_time")) == [(1, 575)]
    assert collect_sorted_rows(
        rejected_df.select("flight_id", "dep_time", "cancellation_code")
    ) == [(2, "935", "A")]


def test_load_overwrites_only_target_year_partitions(spark, tmp_path):
    input_dir = tmp_path / "in"
    table = ingest.YearTable(spark, tmp_path / "table")
    for name, rows in {
        "2007": make_delay_records(7, 7),
        "2008": make_delay_records(8),
        "draft": make_delay_records(1, 2),
        "void": [],
    }.items():
        write_csv(input_dir / f"{name}.csv", rows)

    def read_stored_rows():
        return collect_sorted_rows(
            table.read().select("file_year", "load_no", "arr_delay")
        )

    cli.main(["load", str(input_dir), str(tmp_path / "table"), "--years", "2007"])
    partition_dirs_2007 = table.storage.folders([2007])
    table.load_files({2008: input_dir / "draft.csv"})
    with crash_before_publishing("manifests"):
        table.load_years(input_dir, "2008")
    assert read_stored_rows() == [
        (2007, 1, 7),
        (2007, 1, 7),
        (2008, 2, 1),
        (2008, 2, 2),
    ]
    table.load_years(input_dir, "2008")
    assert read_stored_rows() == [(2007, 1, 7), (2007, 1, 7), (2008, 3, 8)]
    table.load_files({2008: input_dir / "void.csv"})
    assert read_stored_rows() == [(2007, 1, 7), (2007, 1, 7)]
    assert table.storage.folders() == partition_dirs_2007


def test_merge_handles_crashes_replays_and_out_of_order_reports(spark, tmp_path):
    history = FlightHistory(spark, tmp_path)
    history.seed(
        make_dataframe(
            spark,
            "flights",
            [record(1, flight_year="1999"), record(2, flight_year="2007"), record(3)],
        )
    )
    seed_dirs = history.table.storage.folders()
    newer_df = make_dataframe(
        spark,
        "flight_reports",
        [
            make_report(10, 2, 5),
            make_report(11, 3, 5, cancelled="1"),
            make_report(12, 4, None),
        ],
    )
    older_df = make_dataframe(
        spark,
        "flight_reports",
        [
            make_report(20, 2, 1, arr_delay="99"),
            make_report(21, 3, 1),
            make_report(9, 4, None),
        ],
    )

    with crash_before_publishing("manifests"):
        history.merge(newer_df)
    for reports_df in (newer_df, older_df, newer_df):
        history.merge(reports_df)

    merged_df = history.read().select("flight_id", "report_id", "flight_year")
    assert collect_sorted_rows(merged_df) == [
        (1, None, 1999),
        (2, 10, 2008),
        (4, 12, 2008),
    ]
    assert history.table.storage.folders()[:-1] == seed_dirs


def test_single_flight_update_writes_one_row(spark, tmp_path):
    history = FlightHistory(spark, tmp_path)
    history.table.rows_per_range = 25
    history.seed(make_dataframe(spark, "flights", map(record, range(100))))
    seed_dirs = history.table.storage.folders()
    history.merge(
        make_dataframe(spark, "flight_reports", [make_report(1, 60, 1, arr_delay="99")])
    )
    *existing_dirs, new_dir = history.table.storage.folders()
    assert (existing_dirs, len(existing_dirs), spark.read.parquet(new_dir).count()) == (
        seed_dirs,
        4,
        1,
    )
    assert collect_sorted_rows(history.read().groupBy("arr_delay").count()) == [
        (12, 99),
        (99, 1),
    ]


def test_saved_models_score_takeoffs_and_are_evaluated_on_new_reports(
    spark, odd_dir, tmp_path, capsys
):
    models_dir = str(tmp_path / "models")
    predictions_dir = str(tmp_path / "predictions")
    duck = connect_duckdb(odd_dir)
    cli.main(["fit", odd_dir, models_dir, "--regressors", "lr", "--classifiers", "nbc"])
    cli.main(["predict", odd_dir, models_dir, predictions_dir])
    cli.main(["check", odd_dir, models_dir])

    assert "weightedPrecision" in capsys.readouterr().out
    predictions_df = spark.read.parquet(predictions_dir).select("flight_id", "lr_delay")
    assert_matches_sql(predictions_df, duck, modelling_sql.LINEAR_TAKEOFF_DELAYS)
    reports_df, history_df = (
        read_table(spark, odd_dir, name) for name in ("flight_reports", "flights")
    )
    metrics_df = forecast.evaluate_on_new_reports(reports_df, history_df, models_dir)
    assert_matches_sql(
        metrics_df.where("model = 'lr'"),
        duck,
        evaluation_sql.LINEAR_SCORES_ON_NEW_REPORTS,
    )


@pytest.mark.slow
def test_serving_models_agree_on_takeoff_predictions(spark, data_dir):
    predictions = modelling.score_takeoffs(spark, data_dir).toPandas()
    linear_class = (predictions.lr_delay.clip(upper=180) // 10 + 1).where(
        predictions.lr_delay > 0, 0
    )
    assert predictions.flight_id.is_unique
    assert (predictions.gbtr_delay - predictions.lr_delay).abs().median() <= 5
    assert (predictions.mlr_class == linear_class).mean() >= 0.75


@pytest.mark.slow
def test_serving_models_meet_expected_metrics_on_new_reports(spark, data_dir, duck):
    metrics_df = evaluation.evaluate_on_new_reports(spark, data_dir)
    assert_matches_sql(
        metrics_df.where("model = 'lr'"),
        duck,
        evaluation_sql.LINEAR_SCORES_ON_NEW_REPORTS,
    )
    metrics = {row[:2]: row[2:] for row in collect_sorted_rows(metrics_df)}
    assert len(metrics) == 9
    assert metrics["gbtr", "r2"][0] >= 0.35
    assert metrics["mlr", "f1"][0] >= 0.55
