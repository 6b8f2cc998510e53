from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm.host_rules import COUNT_COLUMNS, fit_prior, evaluate_documents
from gatelag.llm.measures import TextMetrics
from gatelag.llm.queries import host_rule_verdicts, read_corpus_table
from gatelag.operators.joins import BROADCAST_CONF_KEY
from gatelag.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, session_setting


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "A ", "é#\n", "\r\n", "a\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_metrics_match_python_reference(texts):
    metrics = TextMetrics(pa.array(texts))
    counts = zip(
        metrics.n_words,
        metrics.n_word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    )
    assert list(counts) == [brute_force(text)[:5] for text in texts]


def test_computes_counts_and_drops_low_quality_documents_in_sample_corpus(
    spark, data_dir
):
    result_df = host_rule_verdicts(spark, data_dir)
    texts = collect_sorted_rows(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    expected = [(doc_id, *brute_force(text)) for doc_id, text in texts]
    assert (
        collect_sorted_rows(result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"))
        == expected
    )
    labelled_pdf = result_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert not labelled_pdf.query("base_failed").kept.any()
    assert labelled_pdf.query("quality == 1 and not base_failed").kept.all()
    assert labelled_pdf.query("quality == 0").kept.mean() < 0.05


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_blocks_large_failing_host_but_not_host_with_small_sample(
    spark, broadcast_bytes
):
    passing_text = random_text(random.Random(0), 40)
    counts_by_host = {f"fine{i}": (30, i % 8) for i in range(40)}
    counts_by_host |= {"farm": (5, 95), "new": (1, 2), None: (1, 50)}
    rows = [
        (1, text, host)
        for host, (n_passed, n_failed) in counts_by_host.items()
        for text in [passing_text] * n_passed + ["x"] * n_failed
    ]
    with session_setting(spark, BROADCAST_CONF_KEY, broadcast_bytes):
        result_pdf = evaluate_documents(
            with_conflicting_columns(
                make_documents(spark, rows), "host", "kept", "counts"
            )
        ).toPandas()
    assert len(result_pdf) == len(rows)
    assert set(result_pdf[result_pdf.host_blocked].host) == {"farm"}
    assert (result_pdf.kept == (~result_pdf.failed & (result_pdf.host != "farm"))).all()
    assert result_pdf[result_pdf.host.isna()].host_failure_rate.isna().all()


def test_fit_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    failures = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    prior = fit_prior(
        create_small_dataframe(
            spark,
            zip(doc_counts.tolist(), failures.tolist()),
            "documents long, failures long",
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.08)


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, "a b c d e f\n" * 100_000], []], ids=["odd", "none"]
)
def test_rejects_edge_case_texts_and_handles_empty_input(spark, texts):
    result_df = evaluate_documents(numbered(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, *brute_force(text), False) for doc_id, text in enumerate(texts)
    ]


def test_text_exactly_at_all_thresholds_passes(spark):
    text = "a b c d e 1 a b c d e # # $ % & " + " ".join(f"w{i}" for i in range(34))
    (row,) = evaluate_documents(numbered(spark, [text])).collect()
    assert (row.n_words, row.n_repeat_words, row.n_symbols, row.kept) == (
        50,
        10,
        5,
        True,
    )
