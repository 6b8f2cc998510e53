from __future__ import annotations

import random
from itertools import combinations

import pytest

from gatelag.llm import jaccard_join, shingles
from gatelag.llm.components import connected_components
from gatelag.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gatelag.llm.queries import near_duplicate_classes, read_corpus_table
from gatelag.sources.scratch import ScratchTables
from gatelag.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    with_conflicting_columns,
    random_word,
    split_words,
)
from tests.support import collect_sorted_rows

# Small enough to force many buckets, blocks and tiles with only a hundred documents.
SMALL_LIMITS = {"shingles_per_bucket": 500, "block_weight": 1500, "edges_per_task": 100}


def brute_force(texts, width=5, percent=80) -> list[tuple[int, int, int, int]]:
    """Return (doc ID, shingle count, component ID, link count) for each text by comparing all pairs."""

    def get_shingles(text: str | None) -> set[tuple]:
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + bool(words))
        }

    shingle_sets = list(map(get_shingles, texts))
    labels, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), labels, link_counts)
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            random_word(rng) for _ in range(rng.randint(0, 1))
        ]
    return words


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Near-duplicates above and below the threshold, a chain with dissimilar ends, boilerplate, and edge cases."""
    rng, word_lists = random.Random(1), []
    boilerplate = [random_word(rng) for _ in range(30)]
    for length in (8, 40, 90, 150):
        original = [random_word(rng) for _ in range(length)] + boilerplate
        word_lists += [
            apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(25)
        ]
    stream = [random_word(rng) for _ in range(200)]
    word_lists += [stream[start : start + 60] for start in range(0, 140, 5)]
    tie = [random_word(rng) for _ in range(14)]
    word_lists += [
        tie,
        tie[:12],
        tie[:9],
        tie[:8],
        tie[:4],
        tie[:4] + ["X"],
        tie[:4] + ["x"],
        ["É"],
        tie * 3,
        tie * 9,
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_corpus_clusters_match_brute_force(spark, tiny_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_corpus_table(spark, tiny_dir).select("doc_id", "text")
        )
    ]
    clusters_df = near_duplicate_classes(spark, tiny_dir)
    assert clusters_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert collect_sorted_rows(clusters_df) == [row[:3] for row in brute_force(texts)]


def test_finds_all_links_across_buckets_blocks_and_hot_shingles(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(shingles, "_NOMINATION_ODDS", 3)
    docs = with_conflicting_columns(
        numbered(spark, texts), "size", "summary", "component_id"
    )
    clusters_df = cluster_near_duplicates(docs, settings=JoinSettings(**SMALL_LIMITS))
    assert collect_sorted_rows(clusters_df) == [row[:3] for row in brute_force(texts)]


def test_link_counts_are_exact_with_custom_threshold(spark, texts):
    clusters_df = cluster_near_duplicates(
        numbered(spark, texts),
        settings=JoinSettings(2, 55, **SMALL_LIMITS),
        count_links=True,
    )
    assert collect_sorted_rows(clusters_df) == brute_force(texts, 2, 55)


def test_shuffle_volume_is_linear_in_cluster_size(spark, monkeypatch):
    rng, visit_counts = random.Random(2), []
    original_compare = jaccard_join._GroupedJoin._compare

    def compare_spy(join, records, visits, **options):
        visit_counts.append(visits.count())
        return original_compare(join, records, visits, **options)

    monkeypatch.setattr(jaccard_join._GroupedJoin, "_compare", compare_spy)
    original = [random_word(rng) for _ in range(300)]
    docs = numbered(
        spark, [" ".join(apply_random_edits(rng, original, 2)) for _ in range(3000)]
    )
    clusters_df = cluster_near_duplicates(
        docs, settings=JoinSettings(block_weight=20_000)
    )
    assert collect_sorted_rows(clusters_df.groupBy("component_id").count()) == [
        (0, 3000)
    ]
    assert sum(visit_counts) <= 3000


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        (7, long_text + " end"),
        (9, long_text),
        (None, long_text),
        (3, "a b"),
        (3, "a b"),
        (3, "c d"),
        (None, "e"),
        (None, "E"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (1, None), (1, None), (2, None), (4, "")]),
        "stays",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = collect_sorted_rows(deduplicated_df.selectExpr("doc_id", "lower(text)"))
    assert actual == [
        (None, "e"),
        (1, None),
        (2, None),
        (3, "a b"),
        (3, "c d"),
        (4, ""),
        (7, long_text + " end"),
    ]


def test_finds_components_when_edges_span_multiple_tasks(spark):
    nodes = random.Random(3).sample(range(1000, 9000), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *[(leaf, 500) for leaf in range(400, 700) if leaf != 500],
    ]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = {node: min(nodes) for node in nodes} | dict.fromkeys(
        range(400, 700), 400
    )
    actual = collect_sorted_rows(
        connected_components(edges_df, ScratchTables(), edges_per_task=100)
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="percent"):
        JoinSettings(percent=101)
