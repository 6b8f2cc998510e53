"""Exact token counts for a SentencePiece BPE model, without running the tokenizer over most of the text.

Two invariants are derived from the vocabulary before any text is read:

* No merge can join two characters that are never adjacent in a vocabulary piece. Splitting a text at all such
  boundaries gives *pre-tokens* that encode independently, so their counts can be summed.
* A vocabulary piece that encodes to one token on its own counts as 1 wherever it is a pre-token. Not all pieces do.

Only the remaining pre-tokens are passed to the tokenizer, and their counts are cached per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, zeroifnull

from gatelag.llm import arrays
from gatelag.llm.text import iter_chunks, sanitize_text

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Protobuf encoding of ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_CHUNK_BYTES = 1 << 21
_MAX_CACHED_PRE_TOKENS = 200_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64


@dataclass(frozen=True)
class TokenCounter:
    """A model and its lookup tables. ``cuts[256 * a + b]`` flags a pre-token boundary between bytes a and b."""

    model: bytes
    prefix: str
    whole_tokens: tuple[bytes, ...]
    cuts: np.ndarray

    def pre_tokens(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as a flat binary array, and the per-text offsets."""
        texts = (
            pc.replace_substring(strings, _SPACE_MARK, " ")
            .cast(pa.large_binary())
            .to_pylist()
        )
        prefixed = [text and self.prefix.encode() + text for text in texts]
        raw = b"".join(prefixed)
        bounds = arrays.lengths_to_offsets(np.array([len(text) for text in prefixed]))
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = self.cuts.take(
            np.ndarray(max(len(raw) - 1, 0), ">u2", raw, strides=(1,))
        )
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(raw)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ), np.searchsorted(starts, bounds)


def load_counter(model_file: str, model_dir: str | None = None) -> TokenCounter:
    """Load a model from ``model_dir`` (default: ``$TOKENIZER_DIR``) and precompute its lookup tables.

    The invariants hold for BPE with byte fallback and no text normalisation; other models are rejected.
    """
    model = Path(
        model_dir or os.environ.get("TOKENIZER_DIR", ""), model_file
    ).read_bytes()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = _merger(model)
    probe = (
        "  " + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x20000)])) + "  "
    )
    if encoder.normalize(probe) != probe.replace(
        " ", _SPACE_MARK
    ) or encoder.unk_id() in encoder.encode(probe[-99:]):
        raise ValueError(
            f"{model_file} normalises text or lacks byte fallback, so pre-tokens might not add up"
        )

    special_checks = (encoder.is_byte, encoder.is_control, encoder.is_unknown)
    piece_ids = [
        piece_id
        for piece_id in range(encoder.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    pieces = [
        piece.replace(_SPACE_MARK, " ") for piece in encoder.id_to_piece(piece_ids)
    ]
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
        is_boundary[left.encode()[-1], right.encode()[0]] = False
    whole_tokens = [
        piece.encode()
        for piece, ids in zip(pieces, encoder.encode(pieces, num_threads=1))
        if len(ids) == 1
    ]
    prefix = " " if tokenizer.normalize("a") == _SPACE_MARK + "a" else ""
    return TokenCounter(model, prefix, tuple(whole_tokens), is_boundary.ravel())


def token_count(counter: TokenCounter, text_column: str = "text") -> Column:
    """Count each text's tokens without truncation, excluding BOS and EOS. Null or empty text has a count of 0."""

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _TokenCountCache(counter)
        for strings in batches:
            totals = []
            for chunk in iter_chunks(strings, _CHUNK_BYTES):
                pre_tokens, offsets = counter.pre_tokens(chunk)
                encoded = pre_tokens.dictionary_encode()
                counts = cache.of(encoded.dictionary.to_pylist()).take(
                    encoded.indices.to_numpy()
                )
                totals.append(arrays.segment_sums(counts, offsets))
            yield pa.array(np.concatenate(totals))

    return arrow_udf(count_batches, "long")(sanitize_text(text_column))


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, replacing any existing columns with those names.

    Both are 0 for null or empty text. Duplicate rows and other columns, including nulls, are preserved. Empty input
    produces empty output.
    """
    n_bytes = zeroifnull(octet_length(text_column)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(counter, text_column)}
    )


def _merger(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """Build a tokenizer without the dummy prefix space, since a pre-token can occur anywhere in a text."""
    return sentencepiece.SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX)


class _TokenCountCache:
    """A bounded per-task cache of token counts by pre-token. Single-token vocabulary pieces are never evicted."""

    def __init__(self, counter: TokenCounter):
        self._merger = _merger(counter.model)
        self._whole = dict.fromkeys(counter.whole_tokens, 1)
        self._known = dict(self._whole)

    def of(self, pre_tokens: list[bytes]) -> np.ndarray:
        if len(self._known) > len(self._whole) + _MAX_CACHED_PRE_TOKENS:
            self._known = dict(self._whole)
        counts = np.fromiter(
            map(self._known.get, pre_tokens, repeat(0)), np.int64, len(pre_tokens)
        )
        if miss_indices := np.flatnonzero(counts == 0).tolist():
            uncached = [pre_tokens[index] for index in miss_indices]
            counts[miss_indices] = new_counts = list(
                map(len, self._merger.encode(uncached, num_threads=1))
            )
            self._known.update(
                entry
                for entry in zip(uncached, new_counts)
                if len(entry[0]) <= _MAX_CACHED_PRE_TOKEN_LENGTH
            )
        return counts
