"""All credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
from operator import attrgetter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm import secret_scan
from gatelag.llm.queries import read_corpus_table, secret_spans
from gatelag.llm.secret_scan import BASE_KINDS, PrevalenceThresholds, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import collect_sorted_rows

FRAGMENTS = [
    "token",
    "API_key",
    "Passwd",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "é",
    "AKIA",
    "Q7" * 4,
    "0f" * 6,
    "-",
]


def brute_force(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[1]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_candidates_match_reference_regexes(text):
    (candidates,) = secret_scan._find_candidates(pa.array([text])).to_pylist()
    assert [
        (span["kind"], span["start"], span["end"])
        for span in candidates
        if span["kind"] in BASE_KINDS
    ] == brute_force(text)


def test_corpus_base_spans_match_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ):
        spans = ",".join(":".join(map(str, span)) for span in brute_force(text))
        expected.append(
            (
                doc_id,
                *map(spans.count, BASE_KINDS),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert (
        collect_sorted_rows(secret_spans(spark, data_dir).drop("n_live", "n_example"))
        == expected
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_text = "token = k3Jd92hfPq and ghp_Zq81Lm40Xc72Vb93Nd"
    live_text = "token = Hw73mZp0Qa and ghp_Tt52Ke19Yu64Ra08Wx"
    rows = [
        (1, example_text, "ann"),
        (2, example_text, "bo"),
        (3, example_text, None),
        (7, "password: changeme", "bo"),
    ]
    rows += [
        (4, live_text, "ann"),
        (4, live_text, "ann"),
        (5, live_text, "ann"),
        (6, live_text, "ann"),
        (None, "db://u:Fp29xLq7@h", None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "owner", "digest", "row", "secrets"
    )
    results = scan_secrets(
        docs, "source", "doc_id", spread=PrevalenceThresholds(owners=3, repositories=2)
    ).collect()
    get_summary = attrgetter("kind", "n_repositories", "n_owners", "verdict")
    assert len(results) == len(rows)
    assert {row.doc_id: list(map(get_summary, row.secrets)) for row in results} == {
        **dict.fromkeys([1, 2, 3], [("assign", 3, 3, "example")]),
        **dict.fromkeys(
            [4, 5, 6], [("assign", 3, 1, "live"), ("vendor", 3, 1, "live")]
        ),
        7: [("assign", 1, 1, "placeholder")],
        None: [("url_password", 1, 1, "live")],
    }


@pytest.mark.parametrize(
    "texts",
    [[*EDGE_CASE_TEXTS, "é " * 500_000 + "secret=abcdefg"], []],
    ids=["odd", "none"],
)
def test_scans_edge_case_texts_in_full_and_handles_empty_input(spark, texts):
    results = (
        scan_secrets(make_documents(spark, enumerate(texts)), "source", "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(secret)[:3] for secret in row.secrets] for row in results] == [
        brute_force(text or "") for text in texts
    ]
