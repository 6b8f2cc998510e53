"""Detect and mask personal data (PII).

Regexes with validation checks detect the four base kinds. A conditional random field (CRF) also tags every word to add
what the regexes miss: names after titles, street addresses, national phone numbers, obfuscated emails and so on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from gatelag.llm.crf import CrfTagger, train_tagger
from gatelag.llm.spans import SPANS_TYPE, Span, mask_spans
from gatelag.llm.text import map_texts, sanitize_text

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# If no match begins at the start of a character run, none begins inside it. The lookbehind keeps the search linear.
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# (min, max) digit counts for regex matches and for tagged spans. They differ because the tagger also uses context.
_BASE_DIGIT_LIMITS = {"card": (16, 19), "phone": (8, 15)}
_TAGGED_DIGIT_LIMITS = {"card": (13, 19), "phone": (8, 15), "ssn": (9, 9)}
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def fit_tagger(
    examples: DataFrame,
    max_rows: int = 5_000,
    penalty: float = 0.05,
    max_iter: int = 80,
) -> CrfTagger:
    """Train on at most ``max_rows`` rows of ``(text, spans)``, sampled by hash. Texts should be a few lines each.

    Null texts, spans and span fields are ignored. A tagger trained without any spans detects nothing.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    cleaned_df = examples.select(
        sanitize_text("text").alias("text"), valid_spans.alias("spans")
    )
    sample = cleaned_df.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
    spans = [
        [(span.kind, span.start, span.end) for span in row.spans or []]
        for row in sample
    ]
    return train_tagger([row.text for row in sample], spans, penalty, max_iter)


def personal_data_spans(tagger: CrfTagger, text_column: str = "text") -> Column:
    """Return a struct of the ``base`` spans and ``all`` spans in the full, untruncated text. A null text has no spans.

    Both are sorted by kind, base kinds first, and then by start offset. Base spans are the leftmost non-overlapping
    matches of each kind, excluding those that fail validation. Tagged spans covered by base spans are dropped.
    """

    def detect_batch(strings: pa.Array) -> pa.Array:
        return pa.array(
            list(_find_spans(tagger, strings)),
            pa.struct({"base": _ARROW_SPANS_TYPE, "all": _ARROW_SPANS_TYPE}),
        )

    return map_texts(text_column, detect_batch, f"base {SPANS_TYPE}, all {SPANS_TYPE}")


def find_personal_data(
    docs: DataFrame, tagger: CrfTagger, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``personal_data`` column with the result of ``personal_data_spans``.

    Duplicate rows and other columns, including nulls, are preserved. Empty input gives empty output. Ties between tags
    resolve to "outside".
    """
    return docs.withColumn("personal_data", personal_data_spans(tagger, text_column))


def mask_personal_data(
    docs: DataFrame, tagger: CrfTagger, text_column: str = "text"
) -> DataFrame:
    """Replace every detected span in the full text with a placeholder such as ``[EMAIL]``.

    Duplicate rows, null and empty texts, and other columns are preserved. Empty input gives empty output.
    """

    def mask_batch(strings: pa.Array) -> pa.Array:
        detections = zip(strings, _find_spans(tagger, strings))
        return pa.array(
            [
                mask_spans(text.as_py(), spans) if spans else None
                for text, (_, spans) in detections
            ],
            pa.string(),
        )

    return docs.withColumn(
        text_column,
        coalesce(map_texts(text_column, mask_batch, "string"), col(text_column)),
    )


def base_spans(text: str) -> list[Span]:
    """Return the spans of the valid regex matches in a text."""
    spans = (
        [("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    for kind, pattern in _NUMBER_PATTERNS.items():
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if _is_valid(kind, match[0], _BASE_DIGIT_LIMITS)
        ]
    return spans


def _find_spans(
    tagger: CrfTagger, strings: pa.Array
) -> Iterator[tuple[list[Span], list[Span]]]:
    may_match = pc.match_substring_regex(strings, r"@|[0-9][ ().0-9-]{5}").to_pylist()
    kinds = [*BASE_KINDS, *tagger.kinds]
    for string, is_candidate, tagged_spans in zip(
        strings, may_match, tagger.tag(strings)
    ):
        text = string.as_py() if is_candidate or tagged_spans else ""
        regex_spans = base_spans(text)
        covered = bytearray(len(text))
        for _, start, end in regex_spans:
            covered[start:end] = b"\1" * (end - start)
        extra_spans = [
            (kind, start, end)
            for kind, start, end in tagged_spans
            if 0 in covered[start:end]
            and _is_valid(kind, text[start:end], _TAGGED_DIGIT_LIMITS)
        ]
        yield regex_spans, sorted(
            regex_spans + extra_spans,
            key=lambda span: (kinds.index(span[0]), *span[1:]),
        )


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_valid(kind: str, value: str, digit_limits: dict[str, tuple[int, int]]) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
        )
    if kind not in digit_limits:
        return True
    digits = re.sub("[^0-9]", "", value)
    min_digits, max_digits = digit_limits[kind]
    return min_digits <= len(digits) <= max_digits and (
        kind != "card" or _passes_luhn(digits)
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
