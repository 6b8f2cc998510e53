"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm import crf, personal_data
from gatelag.llm.personal_data import (
    BASE_KINDS,
    base_spans,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from gatelag.llm.personal_data_examples import generate_synthetic_examples
from gatelag.llm.queries import personal_data_spans, read_corpus_table
from gatelag.llm.spans import SPANS_TYPE, mask_spans
from gatelag.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*"a_@.- +(é1", "b.c", "255", "256", "0001.", "1.2.3.", "4111" + "1" * 12]


def brute_force(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return sum(extract_digits(str(weighted))) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(tagger, text):
    ((regex_spans, all_spans),) = personal_data._find_spans(tagger, pa.array([text]))
    assert regex_spans == brute_force(text)
    assert set(regex_spans) <= set(all_spans)


def test_detects_adjacent_email_addresses():
    assert (
        base_spans("a@b.c_d@e.f")
        == brute_force("a@b.c_d@e.f")
        == [("email", 0, 5), ("email", 5, 11)]
    )


@pytest.mark.parametrize("run", ["a", "1", "1.", "+1 ", "a@"])
def test_scans_long_repetitive_text_in_linear_time(run):
    assert base_spans(run * 300_000 + "x @ 1.2.3.4")[-1][0] == "ip"


def test_viterbi_and_log_partition_function_match_brute_force():
    rng = np.random.default_rng(0)
    lines = crf._TokenizedLines(pa.array(["a b\n\nc d e f", "", "g\nh i j"]))
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    best_tags, log_partition = [], 0.0
    for start, end in pairwise([0, 2, 6, 7, 10]):
        path_scores = {
            tags: emissions[range(start, end), tags].sum()
            + sum(transitions[pair] for pair in pairwise((0, *tags, 0)))
            for tags in product(range(3), repeat=end - start)
        }
        best_tags += max(path_scores, key=path_scores.get)
        log_partition += np.logaddexp.reduce(list(path_scores.values()))
    steps = lines.whole()
    assert (
        crf.viterbi(emissions[steps.order], transitions, steps.bounds).tolist()
        == np.array(best_tags)[steps.order].tolist()
    )
    assert crf._forward_backward(
        np.exp(emissions[steps.order]), np.exp(transitions), steps
    )[0] == pytest.approx(log_partition)


@pytest.mark.parametrize("lead_of_outside", [0, 3, 6, 100])
def test_decoding_only_ambiguous_tokens_matches_full_viterbi(lead_of_outside):
    rng = np.random.default_rng(lead_of_outside)
    lines = crf._TokenizedLines(
        pa.array(
            ["".join(rng.choice(["w ", "\n"], 400, p=[0.9, 0.1])) for _ in range(5)]
        )
    )
    steps = lines.whole()
    for _ in range(25):
        emissions = rng.standard_t(3, (len(steps.order), 5))
        transitions = rng.normal(size=(5, 5))
        emissions[:, 0] += lead_of_outside
        expected_tags = crf.viterbi(emissions[steps.order], transitions, steps.bounds)
        assert (
            crf._decode(emissions, transitions, lines)[steps.order].tolist()
            == expected_tags.tolist()
        )


def test_decodes_long_line_in_few_viterbi_steps(tagger, monkeypatch):
    line = (
        random_text(random.Random(0), 100_000).replace("\n", " ")
        + " call (555) 010-4477 today."
    )
    step_counts, original_viterbi = [], crf.viterbi

    def viterbi_spy(emissions, transitions, steps):
        step_counts.append(len(steps))
        return original_viterbi(emissions, transitions, steps)

    monkeypatch.setattr(crf, "viterbi", viterbi_spy)
    [spans] = tagger.tag(pa.array([line]))
    assert [(kind, line[start:end]) for kind, start, end in spans] == [
        ("phone", "(555) 010-4477")
    ]
    assert sum(step_counts) < 200


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, rows=500, seed=1).collect()
    predictions = tagger.tag(pa.array([row.text for row in examples]))
    assert (
        np.mean(
            [
                spans == list(map(tuple, row.spans))
                for spans, row in zip(predictions, examples)
            ]
        )
        > 0.97
    )


def test_corpus_base_spans_match_brute_force_and_clean_documents_have_no_spans(
    spark, data_dir
):
    texts = dict(
        collect_sorted_rows(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    )
    report_rows = personal_data_spans(spark, data_dir).collect()
    assert len(report_rows) == len(texts)
    for doc_id, *counts, digest, all_spans in report_rows:
        regex_spans = [":".join(map(str, span)) for span in brute_force(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in regex_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        assert set(regex_spans) <= set(all_spans.split(","))
        assert not all_spans or re.search("@|[0-9]{3}|[0-9.]{7}", texts[doc_id])


def test_masking_includes_tagger_spans_and_preserves_edge_case_rows(spark, tagger):
    filler = random_text(random.Random(0), 100_000)
    cases = {
        "Écris à Dr. Quorla Venn, at 12 Zimb Street or (555) 555-0142.": "Écris à Dr. [NAME], at [ADDRESS] or [PHONE].",
        "mail zed [at] example [dot] com\nor zed@example.org, SSN 000-12-3456": "mail [EMAIL]\nor [EMAIL], SSN [SSN]",
        "Version 2.0.1 of 2019-04-11 costs $12.50 in New York.": None,
        f"{filler} from 10.0.0.7": f"{filler} from [IP]",
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    docs = with_conflicting_columns(
        make_documents(spark, list(enumerate(cases)) * 2), "personal_data"
    )
    masked_df = mask_personal_data(docs, tagger)
    assert masked_df.columns == docs.columns
    expected = [
        (doc_id, masked_text or text)
        for doc_id, (text, masked_text) in enumerate(cases.items())
    ]
    assert collect_sorted_rows(masked_df.select("doc_id", "text")) == sorted(
        expected * 2, key=lambda row: row[0]
    )
    assert find_personal_data(docs, tagger).where(
        "size(personal_data.all) = 0"
    ).count() == 2 * (len(EDGE_CASE_TEXTS) + 1)


def test_masking_merges_overlapping_spans():
    assert (
        mask_spans("0123456789", [("b", 3, 7), ("a", 1, 5), ("c", 7, 8)]) == "0[A][C]89"
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, (None, 0, 1), ("name", None, 1)])]]
)
def test_tagger_trained_without_valid_spans_predicts_no_spans(spark, rows):
    empty_tagger = fit_tagger(
        create_small_dataframe(spark, rows, f"text string, spans {SPANS_TYPE}")
    )
    assert empty_tagger.tag(pa.array(["Dr. Venn", ""])) == [[], []]
    assert find_personal_data(numbered(spark, []), empty_tagger).collect() == []
