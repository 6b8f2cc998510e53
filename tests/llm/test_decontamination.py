"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm import edit_search
from gatelag.llm.decontamination import (
    MatchSettings,
    find_contamination,
    remove_contaminated,
)
from gatelag.llm.edit_search import PieceIndex, substring_distance
from gatelag.llm.queries import benchmark_contamination, read_corpus_table
from gatelag.operators.joins import BROADCAST_CONF_KEY
from gatelag.sources.scratch import materialize
from gatelag.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, session_setting

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs past the old mill of Zarn in spring?"
SEQUENCES = st.lists(st.text("abc", max_size=25), min_size=1, max_size=4)


def brute_force(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_token != text_token),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@settings(deadline=None)
@given(st.text("abc", max_size=150), st.text("abc", max_size=150))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(pattern, text) == brute_force(pattern, text)


@settings(max_examples=300, deadline=None)
@given(
    SEQUENCES, SEQUENCES, st.sampled_from([0, 10, 20, 45]), st.sampled_from([3, 1000])
)
def test_piece_index_finds_all_matches_within_edit_threshold(
    items, texts, max_edit_percent, hit_batch_size
):
    expected = [
        {
            item_index: distance
            for item_index, item in enumerate(items)
            if len(item) >= 2
            and (distance := brute_force(item, text))
            <= len(item) * max_edit_percent // 100
        }
        for text in texts
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_search, "_HITS_AT_ONCE", hit_batch_size)
        index = PieceIndex(
            pa.array(map(" ".join, items)), max_edit_percent, min_words=2
        )
        assert index.search(pa.array(map(" ".join, texts))) == expected


def test_flags_exactly_the_contaminated_documents_in_sample_corpus(spark, data_dir):
    def load_normalized_texts(table_name: str, id_column: str) -> dict[int, str]:
        rows = collect_sorted_rows(
            read_corpus_table(spark, data_dir, table_name).select(id_column, "text")
        )
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower())) for row_id, text in rows
        }

    texts = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    results = benchmark_contamination(spark, data_dir).collect()
    assert len(results) == len(texts) and any(row.contaminated for row in results)
    for row in results:
        assert {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        } <= set(row.item_ids)
        distances = [
            brute_force(items[item_id].split(), texts[row.doc_id].split())
            for item_id in row.item_ids
        ]
        assert (row.contaminated, row.least_distance) == (
            bool(distances),
            min(distances, default=None),
        )


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_bytes"), [(40, "0"), (10_000, "10000")]
)
def test_finds_fuzzy_matches_in_edge_case_tables_for_any_block_size(
    spark, block_bytes, broadcast_bytes
):
    other_question = "Name three moons of the planet Oolu"
    item_rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (None, other_question),
        (3, None),
        (4, "one"),
        (5, "?!"),
    ]
    items = with_conflicting_columns(
        create_small_dataframe(spark, item_rows, ITEMS_SCHEMA), "item", "block"
    )
    two_edit_variant = "WHICH stream runs past\nthe mill of Zarn, in spring"
    rows = [
        (20, f"{random_text(random.Random(0), 100_000)} {two_edit_variant}"),
        (21, two_edit_variant.replace("Zarn", "Morn")),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *rows,
                (None, other_question),
                (None, other_question),
                *enumerate(EDGE_CASE_TEXTS),
            ],
        ),
        "item",
    )

    with session_setting(spark, BROADCAST_CONF_KEY, broadcast_bytes):
        result_df = find_contamination(
            docs, items, settings=MatchSettings(block_bytes=block_bytes)
        )
        clean_docs = remove_contaminated(
            docs, items, settings=MatchSettings(block_bytes=block_bytes)
        )
    assert collect_sorted_rows(result_df.where("contaminated")) == [
        (None, True, [None], 0)
    ] * 2 + [(20, True, [1, 2], 2)]
    assert result_df.count() == docs.count()
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        docs.where("doc_id != 20")
    )


def test_single_block_decontamination_avoids_join_and_shuffle(spark, capsys):
    docs = materialize(
        numbered(spark, [QUESTION] * 20 + ["Nothing of the kind.", None]), "test"
    )
    with session_setting(spark, BROADCAST_CONF_KEY, "0"):
        clean_docs = remove_contaminated(
            docs, create_small_dataframe(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        )
    clean_docs.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)
    assert collect_sorted_rows(clean_docs.select("doc_id")) == [(20,), (21,)]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        numbered(spark, [QUESTION]), create_small_dataframe(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(0, False, [], None)]
