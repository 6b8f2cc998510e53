"""Run every report query on empty tables and edge-case rows. The email address and credential are synthetic."""

from __future__ import annotations

import random

import pytest

from gatelag.llm import queries
from gatelag.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

REPORT_QUERIES = [
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.host_rule_verdicts,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.source_schedule,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.token_counts,
]
CONFLICTING_COLUMNS = "kept score predicted host path spans secrets personal_data block position item n_tokens component_id"

PASSAGE = random_text(random.Random(0), 40)
TEXTS = [*EDGE_CASE_TEXTS, PASSAGE, f"{PASSAGE} zed@example.org token=Qx7Lm2Vb9Rt4"]
ROWS = [*enumerate(TEXTS), (None, PASSAGE), (None, None), (0, PASSAGE), (0, PASSAGE)]
TABLES = {
    "documents": (
        [(doc_id, text, None, text and "web", None) for doc_id, text in ROWS],
        DOCUMENTS_SCHEMA,
    ),
    "pages": (
        [(page_id, text and f"http://a.net/{text}") for page_id, text in ROWS],
        "page_id long, url string",
    ),
    "benchmark": (ROWS, "item_id long, text string"),
    "labels": (
        [(None, 1), (1, None), (2, 0), (2, 1), (10, 0), (11, 1), (11, 1)],
        "doc_id long, toxic int",
    ),
}


@pytest.fixture(scope="module", params=[0, len(ROWS)], ids=["empty", "odd"])
def folder_and_ids(request, spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, (rows, schema) in TABLES.items():
        df = create_small_dataframe(spark, rows[: request.param], schema).coalesce(2)
        with_conflicting_columns(df, *CONFLICTING_COLUMNS.split()).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return corpus_dir, collect_sorted_rows(
        queries.read_corpus_table(spark, corpus_dir).select("doc_id")
    )


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_report_returns_one_row_per_input_row(spark, folder_and_ids, report):
    corpus_dir, expected_ids = folder_and_ids
    result_df = report(spark, corpus_dir)
    rows = collect_sorted_rows(result_df)
    assert [row[:1] for row in rows] == expected_ids
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert not any("clash" in row for row in rows)
