"""Tests for the label model and the quality and toxicity classifiers trained from it. Abusive text is synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gatelag.llm import label_model, queries
from gatelag.llm.label_model import (
    describe_voters,
    fit_label_model,
    encode_vote_patterns,
    build_votes,
)
from gatelag.llm.linear_scorer import bounded_sample
from gatelag.llm.quality import classify_quality, fit_quality_model, filter_by_quality
from gatelag.llm.toxicity import classify_toxicity, fit_toxicity_model
from gatelag.sources.scratch import ScratchTables
from gatelag.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ACCURACIES = {"a": 0.95, "b": 0.9, "c": 0.85, "d": 0.8, "e": 0.7}


def simulate_votes(num_texts: int = 50_000) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    rng = np.random.default_rng(0)
    true_labels = rng.random(num_texts) < 0.3
    votes = {}
    for name, accuracy in ACCURACIES.items():
        has_vote = rng.random(num_texts) < 0.9
        predicted = true_labels ^ (rng.random(num_texts) > accuracy)
        votes[name] = build_votes(
            flags=has_vote & predicted, clears=has_vote & ~predicted
        )
    return true_labels, votes


def fit(spark, votes, **options) -> label_model.LabelModel:
    rows = [
        (pattern, None, count)
        for pattern, count in Counter(encode_vote_patterns(votes).tolist()).items()
    ]
    return fit_label_model(
        create_small_dataframe(spark, rows, "pattern long, label int, count long"),
        list(votes),
        **options,
    )


def test_recovers_voter_accuracies_without_labels(spark):
    model = fit(spark, simulate_votes()[1])
    assert model.accuracies == pytest.approx(list(ACCURACIES.values()), abs=0.01)
    assert model.prior == pytest.approx(0.3, abs=0.01)


def test_correlated_voter_is_detected_and_not_double_counted(spark):
    true_labels, votes = simulate_votes()
    votes["echo"] = votes["e"]
    naive_model = fit(spark, votes)
    correlated_model = fit(spark, votes, correlated=True)
    errors = [
        np.abs(model.posterior(encode_vote_patterns(votes)) - true_labels).mean()
        for model in (naive_model, correlated_model)
    ]
    assert errors[1] < 0.8 * errors[0]
    (dependent_voter,) = (
        describe_voters(spark, correlated_model).where("correlation > 0.5").collect()
    )
    assert {dependent_voter.voter, dependent_voter.depends_on} == {"e", "echo"}
    assert dependent_voter.accuracy == pytest.approx(0.7, abs=0.02)


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    df = spark.range(6000).selectExpr("id % 2000 AS value")
    input_dfs = df, df.repartition(5)
    first_df, second_df = (
        bounded_sample(input_df, "value", 2000, 100, ScratchTables())
        for input_df in input_dfs
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df.distinct())
    assert 70 < first_df.count() <= 100


def test_quality_predictions_match_unseen_labels(spark, data_dir):
    scored_pdf = queries.quality_scores(spark, data_dir).toPandas()
    labeled_pdf = scored_pdf.merge(
        queries.read_corpus_table(spark, data_dir, "labels").toPandas()
    )
    assert len(scored_pdf) == queries.read_corpus_table(spark, data_dir).count()
    assert labeled_pdf.query("quality == 1").kept.mean() > 0.99
    assert labeled_pdf.query("quality == 0").kept.mean() < 0.05


def test_quality_model_keeps_all_clean_documents_and_scores_edge_cases(spark):
    rng = random.Random(0)
    clean_texts = [random_text(rng, length) for length in [*range(3, 300, 2), 150_000]]
    rows = [
        *[(None, text) for text in clean_texts + clean_texts[:5]],
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "Kept", "quality_score", "target", "pattern"
    )
    model = fit_quality_model(docs)
    scored_pdf = classify_quality(docs, model).toPandas()
    assert len(scored_pdf) == len(rows) and scored_pdf.quality_score.between(0, 1).all()
    assert scored_pdf[scored_pdf.doc_id.isna()].kept.all()
    assert scored_pdf.query("doc_id < 4").quality_score.tolist() == [0] * 4
    assert (
        filter_by_quality(docs, model).columns,
        filter_by_quality(docs, model).count(),
    ) == (docs.columns, scored_pdf.kept.sum())


@pytest.mark.slow
def test_toxicity_model_is_accurate_on_held_out_multilingual_documents(
    spark, large_dir
):
    scored_pdf = queries.toxicity_scores(spark, large_dir).toPandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    test_pdf = scored_pdf[scored_pdf.held_out].merge(
        queries.read_corpus_table(spark, large_dir, "labels").toPandas()
    )
    # Garbled documents may be labeled toxic even though they no longer contain any abusive words.
    assert test_pdf.query("toxic == 1 and quality == 1").predicted.mean() > 0.95
    assert test_pdf.query("toxic == 0").predicted.mean() < 0.01


def test_held_out_labels_and_metadata_do_not_leak_into_toxicity_scores(
    spark, tiny_dir, tmp_path
):
    docs, labels_df = (
        queries.read_corpus_table(spark, tiny_dir, name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs.repartition(3).drop("lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    before_df, after_df = (
        queries.toxicity_scores(spark, corpus_dir)["doc_id", "score"]
        for corpus_dir in (tiny_dir, tmp_path)
    )
    assert dict(collect_sorted_rows(after_df)) == pytest.approx(
        dict(collect_sorted_rows(before_df))
    )


def test_toxicity_model_trains_without_labels_and_generalizes_beyond_lexicons(spark):
    rng = random.Random(1)
    toxic_phrases = [
        "You idiot, you are worthless",
        "stupid scum",
        "Shut up, moron",
        "pathetic loser",
    ]
    texts = [
        f"{random_text(rng, 40)} {rng.choice(toxic_phrases)} zorblat."
        for _ in range(60)
    ]
    texts += [random_text(rng, 50) for _ in range(300)]
    model = fit_toxicity_model(
        with_conflicting_columns(
            numbered(spark, texts + EDGE_CASE_TEXTS), "id", "label"
        )
    )

    benign_text = random_text(rng, 100_000)
    test_texts = [
        benign_text + " STUPID!! scum, zorblat",
        "a zorblat",
        "a",
        benign_text,
        None,
        "",
    ]
    scored_pdf = (
        classify_toxicity(
            with_conflicting_columns(numbered(spark, test_texts), "score"), model
        )
        .orderBy("doc_id")
        .toPandas()
    )
    assert scored_pdf.predicted[[0, 2, 3, 4]].tolist() == [1, 0, 0, 0]
    assert (
        scored_pdf.score[1] > 5 * scored_pdf.score[2]
        and scored_pdf.score[4] == scored_pdf.score[5]
    )


def test_toxicity_score_is_neutral_without_documents_or_valid_labels(spark):
    labels_df = create_small_dataframe(
        spark, [(1, 0), (1, 1), (2, None), (None, 1), (3, 7)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(numbered(spark, []), labels_df)
    assert collect_sorted_rows(
        classify_toxicity(numbered(spark, ["a"]), model).select("score", "predicted")
    ) == [(0.5, 1)]
