from __future__ import annotations

import random

import pytest

from gatelag import cli
from gatelag.models.training_set import NoTrainingRowsError
from gatelag.plans import study as study_module
from gatelag.plans.study import OptionsChangedError, Study, run_study
from gatelag.schema import RECORD_FIELDS
from tests.odd_tables import make_edge_case_record
from tests.support import (
    crash_before_publishing,
    record,
    collect_sorted_rows,
    write_csv,
)


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("input")
    rng = random.Random(3)
    write_csv(folder / "2006.csv", [record(0, taxi_out="NA")] * 5)
    write_csv(
        folder / "2007.csv",
        [make_edge_case_record(rng, 0) for _ in range(400)],
        RECORD_FIELDS[::-1],
    )
    write_csv(folder / "2008.csv", [make_edge_case_record(rng, 0) for _ in range(400)])
    return folder


def test_study_produces_all_outputs(spark, files, tmp_path):
    run_study(
        spark, files, tmp_path, "2006-2008", "lr", "nbc", class_width=15, tune=True
    )
    study = Study(spark, tmp_path)
    usable_count = study.training_table().count()
    scores = study.scores().collect()

    assert [row.metric for row in scores] == [
        "rmse",
        "mse",
        "r2",
        "f1",
        "accuracy",
        "weightedPrecision",
    ]
    assert {row.train_rows + row.test_rows for row in scores} == {usable_count}
    assert scores[0].cv_score == min(trial.score for trial in study.model("lr").trials)
    best_trials_df = (
        study.trials().where("is_best").select("model", "params", "mean_score")
    )
    assert set(collect_sorted_rows(best_trials_df)) == {
        (row.model, row.params, row.cv_score) for row in scores
    }
    assert (
        study.exploration("correlations").count()
        == study.exploration("heatmap").count()
        == 81
    )
    for report in ("scatter", "class_counts"):
        assert sum(row.n for row in study.exploration(report).collect()) == usable_count

    predictions = study.predictions().toPandas()
    errors = predictions.query("model == 'lr'").eval("prediction - label")
    assert (len(errors), (errors**2).mean()) == pytest.approx(
        (scores[0].test_rows, scores[1].value)
    )
    first_ids = sorted(set(predictions.line_id))[:20]
    assert collect_sorted_rows(study.previews().select("model", "line_id")) == [
        (m, line_id) for m in ("lr", "nbc") for line_id in first_ids
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        {"regressors": "svm"},
        {"classifiers": "lr"},
        {"class_width": 0},
        {"years": "2012"},
    ],
)
def test_invalid_options_are_rejected_before_any_io(spark, tmp_path, mistake):
    with pytest.raises(ValueError):
        run_study(
            spark,
            tmp_path / "absent",
            tmp_path / "study",
            **{"years": "2008", **mistake},
        )
    assert not list(tmp_path.iterdir())


def test_study_raises_without_usable_records(spark, files, tmp_path):
    with pytest.raises(NoTrainingRowsError):
        run_study(spark, files, tmp_path, "2006", "lr", "none")


def test_restart_skips_completed_steps_and_reruns_incomplete_steps(
    spark, files, tmp_path, monkeypatch
):
    def run(**options):
        return run_study(spark, files, tmp_path, "2008", "lr", "nbc", **options)

    with crash_before_publishing("options.json"):
        run()
    first_scores = collect_sorted_rows(run(max_models=1).scores())
    monkeypatch.setattr(
        study_module, "read_years", lambda *_: pytest.fail("the files were read again")
    )
    with crash_before_publishing("models/nbc"):
        run()
    assert Study(spark, tmp_path).finished_models() == ["lr"]

    scores_df = run().scores()
    assert collect_sorted_rows(scores_df.where("model = 'lr'")) == first_scores
    assert set(collect_sorted_rows(scores_df.select("model", "fitted_in_run"))) == {
        ("lr", 1),
        ("nbc", 3),
    }
    with pytest.raises(OptionsChangedError):
        run(class_width=5)


def test_cli_runs_study(spark, files, tmp_path, capsys):
    command = [
        "study",
        str(files),
        str(tmp_path),
        "--years",
        "2008",
        "--regressors",
        "lr",
        "--classifiers",
        "none",
    ]
    cli.main([*command, "--tune"])
    assert "penalty=0." in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        cli.main(command)
    assert "other options" in capsys.readouterr().err


def test_tuning_evaluates_nine_tree_configs_with_three_fits_per_fold(
    spark, tmp_path, mllib_fits
):
    write_csv(
        tmp_path / "in/2008.csv",
        [record(i, dep_delay=str(i), arr_delay=str(i)) for i in range(60)],
    )
    study = run_study(
        spark, tmp_path / "in", tmp_path / "out", "2008", "none", "dtc", tune=True
    )
    assert (study.trials().count(), len(mllib_fits)) == (9, 10)
