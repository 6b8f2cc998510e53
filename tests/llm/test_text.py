from __future__ import annotations

import os
import pickle
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from gatelag.llm import arrays
from gatelag.llm.optimize import minimize
from gatelag.llm.shingles import shingle_sets
from gatelag.llm.text import (
    TextBuffer,
    iter_chunks,
    map_texts,
    tokenize_words,
    small_batches,
)
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("ab\0é😀 \n\t", max_size=40), min_size=1, max_size=6)


def decode_spans(spans) -> list[str]:
    return [
        spans.raw[start:end].decode() for start, end in zip(spans.starts, spans.ends)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_text_buffer_splits_words_and_lines_per_text(texts):
    buffer = TextBuffer(pa.array(texts))
    assert decode_spans(buffer.words()) == [
        word for text in texts for word in split_words(text)
    ]
    assert buffer.words().counts.tolist() == [len(split_words(text)) for text in texts]
    assert decode_spans(buffer.lines()) == [
        line for text in texts for line in text.split("\n")
    ]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_bytes_are_equal(texts):
    lines = TextBuffer(pa.array(texts + texts[::-1])).lines()
    pairs = set(zip(decode_spans(lines), lines.hashes().tolist()))
    assert (
        len(pairs) == len(set(decode_spans(lines))) == len(set(lines.hashes().tolist()))
    )


def test_tokenize_words_ignores_case_and_punctuation_across_scripts():
    words = tokenize_words(pa.array(["“Élan”—IT'S\u00a0№ 7!", "日本go"]))
    assert decode_spans(words) == ["élan", "it", "s", "7", "日", "本", "go"]


def test_chunks_are_bounded_without_splitting_texts():
    texts = ["a" * length for length in (3, 3, 50, 0, 4, 4, 4)]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 10)]
    assert chunks == [texts[:2], texts[2:3], texts[3:5], texts[5:]]


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_exactly_the_indexed_keys(keys, extra_keys):
    lookup_keys = np.array([*extra_keys, *keys], np.uint64)
    index = arrays.HashIndex(np.array(list(keys), np.uint64))
    positions, slots = index.find(lookup_keys)
    assert positions.tolist() == [
        i for i, key in enumerate(lookup_keys.tolist()) if key in keys
    ]
    assert (index.keys[slots] == lookup_keys[positions]).all()


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 20)
    target = np.arange(20.0)
    solution = minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)), 20, 500
    )
    assert np.allclose(solution, target, atol=0.01)


def test_map_texts_sanitizes_nulls_and_invalid_utf8(spark):
    df = spark.sql("SELECT string(X'61FF62') AS text UNION ALL SELECT NULL")
    result_df = df.select(
        map_texts("text", lambda strings: pa.array(strings.to_pylist()), "string")
    )
    assert sorted(text for (text,) in result_df.collect()) == ["", "a\ufffdb"]


def test_small_batches_limits_batch_size_and_restores_session_config(spark):
    df = spark.range(12, numPartitions=1).selectExpr("repeat(hex(id), 1000000) AS text")
    batch_size = map_texts(
        "text",
        lambda strings: pa.array([len(strings)] * len(strings)),
        "long",
        chunk_bytes=1 << 30,
    )
    with small_batches(spark):
        assert max(df.select(batch_size).collect())[0] <= 5
    assert max(df.select(batch_size).collect())[0] == 12


def test_pickled_task_runs_without_library_installed(tmp_path):
    program = "import pickle, sys; work, arguments = pickle.load(sys.stdin.buffer); print(work(*arguments)[1])"
    task = cloudpickle.dumps(
        (shingle_sets, (pa.array(["a b c"]), 2)), pickle.HIGHEST_PROTOCOL
    )
    isolation_kwargs = {"cwd": tmp_path, "env": os.environ | {"PYTHONPATH": ""}}
    result = subprocess.run(
        [sys.executable, "-c", program],
        input=task,
        capture_output=True,
        **isolation_kwargs,
    )
    assert result.stdout.strip() == b"[0 2]", result.stderr
