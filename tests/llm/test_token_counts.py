from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece

from gatelag.llm import token_counts
from gatelag.llm.queries import CONTEXT_TOKENS, TOKENIZER_FILE, read_corpus_table
from gatelag.llm.queries import token_counts as token_report
from gatelag.llm.token_counts import count_tokens, load_counter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    numbered,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def counter():
    return load_counter(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(counter):
    return sentencepiece.SentencePieceProcessor(model_proto=counter.model)


def test_corpus_token_counts_match_sentencepiece(spark, data_dir, tokenizer):
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(token_report(spark, data_dir)) == [
        (*row, row[2] > CONTEXT_TOKENS) for row in counts
    ]


def test_counts_are_exact_for_concatenated_vocabulary_pieces_and_edge_cases(
    spark, counter, tokenizer
):
    rng = random.Random(0)
    pieces = tokenizer.id_to_piece(list(range(tokenizer.get_piece_size())))
    pieces += [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "<s>",
        "\U0010ffff",
        "\u0301",
    ] * 2000
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(20_000)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " " * 1000, random_text(rng, 200_000)]
    counts_df = count_tokens(
        with_conflicting_columns(numbered(spark, texts), "N_Tokens"), counter
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(counts_df.select("doc_id", "n_tokens")) == expected
    assert count_tokens(numbered(spark, []), counter).collect() == []
    assert collect_sorted_rows(
        count_tokens(numbered(spark, [None]), counter).select("n_bytes", "n_tokens")
    ) == [(0, 0)]


def test_whole_tokens_bypass_tokenizer(counter):
    cache = token_counts._TokenCountCache(counter)
    cache._merger = None
    pre_tokens, _ = counter.pre_tokens(pa.array(["The house of the king."]))
    assert cache.of(pre_tokens.to_pylist()).tolist() == [1] * 6
    assert b"<s>" not in counter.whole_tokens


def test_rejects_model_with_text_normalization(counter, tmp_path):
    # Appends ``normalizer_spec { remove_extra_whitespaces: true }``.
    (tmp_path / "tidy.model").write_bytes(counter.model + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="normalises"):
        load_counter("tidy.model", str(tmp_path))
