from __future__ import annotations

import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest

from gatelag.llm.mixing import (
    SCHEDULE_COLUMNS,
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from gatelag.llm.queries import read_corpus_table, source_schedule
from gatelag.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_source_documents(spark, sizes: dict):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return make_documents(
        spark, [(doc_id, "text", name) for doc_id, name in enumerate(sources)]
    )


def brute_force(
    weights: dict[str, int], num_slots: int
) -> list[tuple[str, int, int, int]]:
    """Return (source, block, release, deadline) for each slot by simulating the schedule sequentially."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in sorted(weights.items())
    }
    next_block, schedule = Counter(), []
    for slot in range(num_slots):
        heads = [
            (
                name,
                next_block[name],
                next_block[name] // share,
                math.ceil((next_block[name] + 1) / share),
            )
            for name, share in shares.items()
        ]
        schedule.append(
            min((head for head in heads if head[2] <= slot), key=lambda head: head[3])
        )
        next_block[schedule[-1][0]] += 1
    return schedule


def assert_earliest_deadline_first(rows, weights: dict[str, float]) -> None:
    """Check every row, selected or not, against a priority queue simulation that uses exact fractions."""
    total_weight = sum(map(Fraction, weights.values()))
    shares = {name: Fraction(weight) / total_weight for name, weight in weights.items()}
    pending = [(0, name, 0) for name in sorted(shares)]
    released = []
    schedule = []
    for slot in range(max(row.slot for row in rows) + 1):
        while pending and pending[0][0] <= slot:
            release, name, block = heapq.heappop(pending)
            heapq.heappush(
                released, (math.ceil((block + 1) / shares[name]), name, block, release)
            )
        schedule.append(heapq.heappop(released))
        _, name, block, _ = schedule[-1]
        heapq.heappush(pending, ((block + 1) // shares[name], name, block + 1))
    for row in rows:
        assert (row.deadline, row.source, row.block, row.release) == schedule[row.slot]
        assert row.release <= row.slot < row.deadline
        assert math.isclose(row.target_share, shares[row.source], rel_tol=1e-12)


# Sorting by deadline alone would let a heavily weighted source run many blocks ahead.
@pytest.mark.parametrize(
    "weights",
    [{"web": 12} | dict.fromkeys("abcdefghijk", 1), {"a": 14, "b": 10, "c": 6, "d": 4}],
)
def test_schedule_is_earliest_deadline_first_and_within_one_block_of_target(
    spark, weights
):
    docs = make_source_documents(
        spark, {name: 20 * weight + 1 for name, weight in weights.items()}
    )
    mixture = (
        mix_sources(docs, weights, block_rows=3, rows_per_task=10)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in mixture] == list(range(len(mixture)))
    assert len(mixture) > 0.9 * docs.count()
    expected = [
        slot for slot in brute_force(weights, len(mixture) // 3) for _ in range(3)
    ]
    assert [
        (row.source, row.block, row.release, row.deadline) for row in mixture
    ] == expected

    counts = Counter()
    for total, row in enumerate(mixture, 1):
        counts[row.source] += 1
        assert row.release <= row.slot < row.deadline
        assert all(
            abs(counts[name] - total * weight / sum(weights.values())) < 3
            for name, weight in weights.items()
        )


def test_mixture_ends_at_first_exhausted_source_regardless_of_partitioning(spark):
    docs = make_source_documents(spark, {"a": 50, "b": 5, "unwanted": 3})
    weights = {"a": 2, "b": 1, "absent": 5}
    schedule_df = schedule_sources(docs, weights, block_rows=1)
    summary_df = (
        schedule_df.groupBy("source", "selected", "target_share")
        .count()
        .select("source", "selected", "count")
    )
    assert collect_sorted_rows(summary_df) == [
        ("a", False, 38),
        ("a", True, 12),
        ("b", True, 5),
        ("unwanted", False, 3),
    ]
    assert collect_sorted_rows(schedule_df) == collect_sorted_rows(
        schedule_sources(docs.repartition(7), weights, block_rows=1, rows_per_task=4)
    )


def test_preserves_edge_case_rows_and_handles_conflicting_columns(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "rank", "Slot", "stream", "column_0"
    )
    mixture_df = mix_sources(docs, compute_temperature_weights(docs))
    assert mixture_df.columns == [
        name for name in docs.columns if name != "Slot"
    ] + list(SCHEDULE_COLUMNS[:-1])
    assert collect_sorted_rows(
        mixture_df.drop(*SCHEDULE_COLUMNS)
    ) == collect_sorted_rows(docs.drop("Slot"))
    assert collect_sorted_rows(mixture_df.select("position")) == [
        (i,) for i in range(2 * len(EDGE_CASE_TEXTS))
    ]


def test_temperature_weights_downweight_dominant_source_and_cap_small_sources(spark):
    tiny_sources = [None, *(f"tiny{i}" for i in range(99))]
    docs = make_source_documents(
        spark, {"hot": 900, "mid": 400, "rare": 25} | dict.fromkeys(tiny_sources, 1)
    )
    weights = dict(compute_temperature_weights(docs).collect())
    # Out of 1,425 rows, small sources are capped at twice their row count and the large ones split the rest 30:20.
    expected = {"hot": 705, "mid": 470, "rare": 50} | dict.fromkeys(tiny_sources, 2)
    assert {
        name: 1425 * weight / sum(weights.values()) for name, weight in weights.items()
    } == pytest.approx(expected)


def test_many_small_sources_get_individual_shares_and_deadlines(spark):
    sizes = {"hot": 2800} | {f"small{i}": 8 for i in range(700)}
    docs = make_source_documents(spark, sizes)
    rows = schedule_sources(docs, compute_temperature_weights(docs)).collect()
    assert Counter(row.source for row in rows) == sizes
    assert {round(row.target_share, 3) for row in rows if row.source == "hot"} == {
        0.026
    }
    assert_earliest_deadline_first(
        rows, {name: math.sqrt(size) for name, size in sizes.items()}
    )


def test_sources_smaller_than_a_block_do_not_truncate_mixture_or_leave_gaps(spark):
    sizes = {"a": 3000, "b": 2500} | {f"tiny{i}": 1 + i % 3 for i in range(60)}
    docs = make_source_documents(spark, sizes)
    weights_df = compute_temperature_weights(docs)
    rows = schedule_sources(docs, weights_df).orderBy("position").collect()
    assert_earliest_deadline_first(rows, dict(weights_df.collect()))
    assert len({row.position for row in rows}) == sum(sizes.values())
    assert [row.slot for row in rows] == sorted(row.slot for row in rows)
    mixture = [row for row in rows if row.selected]
    assert [row.position for row in mixture] == list(range(len(mixture)))
    assert len(mixture) > len(rows) / 2
    assert all(row.selected for row in rows if sizes[row.source] == 3)


def test_mixture_includes_rare_source(spark):
    sizes = {"rare": 8} | {f"large{i}": 1000 for i in range(21)}
    docs = make_source_documents(spark, sizes)
    weights_df = compute_temperature_weights(docs)
    mixture = mix_sources(docs, weights_df).collect()
    assert [
        row.target_share for row in mixture if row.source == "rare"
    ] == pytest.approx([2 * 8 / 21_008] * 8)
    assert_earliest_deadline_first(mixture, dict(weights_df.collect()))


def test_temperature_weights_are_not_rounded(spark):
    docs = make_source_documents(
        spark, {"hot": 1200} | {f"small{i}": 4 for i in range(600)}
    )
    weights = dict(compute_temperature_weights(docs).collect())
    assert weights["hot"] / sum(weights.values()) == pytest.approx(
        1200**0.5 / (1200**0.5 + 600 * 2), rel=1e-12
    )


def test_report_covers_all_documents_without_python_udfs(spark, data_dir, capsys):
    schedule_df = source_schedule(spark, data_dir)
    assert (
        schedule_df.select("position").distinct().count()
        == read_corpus_table(spark, data_dir).count()
    )
    schedule_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "ExistingRDD", "SinglePartition")
    )


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}, {"a": 10_000, "b": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        schedule_sources(make_source_documents(spark, {"a": 1, "b": 1}), weights)


@pytest.mark.parametrize(
    "rows", [[("a", -1.0)], [("a", math.nan)], [("a", 1.0), ("a", 2.0)]]
)
def test_rejects_invalid_weights_dataframe(spark, rows):
    with pytest.raises(ValueError, match="weights"):
        schedule_sources(
            make_source_documents(spark, {"a": 1}),
            create_small_dataframe(spark, rows, "source string, weight double"),
        )
