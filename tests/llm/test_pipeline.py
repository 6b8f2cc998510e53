"""The addresses and benchmark passages in these tests are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from gatelag.llm.personal_data import base_spans
from gatelag.llm.queries import read_corpus_table
from gatelag.sources.scratch import materialize
from tests.llm.corpus import make_documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def test_each_stage_removes_or_modifies_only_expected_rows(spark, tiny_dir):
    rng = random.Random(0)
    clean_texts = [random_text(rng, 80) for _ in range(60)]
    benchmark_text = read_corpus_table(spark, tiny_dir, "benchmark").first().text
    dirty_texts = {
        100: None,
        101: "",
        102: clean_texts[0].upper().replace(" ", "!! "),
        103: clean_texts[1],
        104: f"{clean_texts[2]} Again.",
        105: f"{random_text(rng, 30)} {benchmark_text}",
        106: f"{random_text(rng, 50_000)} Write to zed@example.org today.",
    }
    rows = [
        (doc_id, text, "large" if doc_id % 4 else None)
        for doc_id, text in [*enumerate(clean_texts), *dirty_texts.items()]
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[5]]), "position", "quality_score"
    )

    expected_ids = [row[0] for row in rows] + [5]
    columns = docs.columns
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[100, 101, 102], [5, 103, 104], [105], []]
    ):
        docs = materialize(stage(spark, docs, tiny_dir), "test")
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert (docs.columns, collect_sorted_rows(docs.select("doc_id"))) == (
            columns,
            [(doc_id,) for doc_id in sorted(expected_ids)],
        )

    expected_texts = [
        *clean_texts,
        dirty_texts[106].replace("zed@example.org", "[EMAIL]"),
    ]
    assert collect_sorted_rows(docs.select("text", "n_chars")) == [
        (text, len(text)) for text in sorted(expected_texts)
    ]
    source_counts = dict(
        collect_sorted_rows(
            corpus_pipeline.mix(spark, docs, tiny_dir).groupBy("source").count()
        )
    )
    assert (
        source_counts[None] == 12 and source_counts["large"] < 2.5 * source_counts[None]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, tiny_dir, stage):
    assert stage(spark, make_documents(spark, []), tiny_dir).collect() == []


@pytest.mark.slow
def test_pipeline_produces_clean_corpus_with_contiguous_positions(spark, data_dir):
    mixture_pdf = corpus_pipeline.run(spark, data_dir).toPandas()
    assert sorted(mixture_pdf.position) == list(range(len(mixture_pdf)))
    assert (
        mixture_pdf.text.is_unique
        and len(mixture_pdf) > 0.5 * read_corpus_table(spark, data_dir).count()
    )
    assert not any(map(base_spans, mixture_pdf.text))
    benchmark_texts = read_corpus_table(spark, data_dir, "benchmark").toPandas().text
    assert not any(
        benchmark_text in text
        for benchmark_text in benchmark_texts
        for text in mixture_pdf.text
    )
    assert (
        mixture_pdf.merge(
            read_corpus_table(spark, data_dir, "labels").toPandas()
        ).quality.mean()
        > 0.99
    )
