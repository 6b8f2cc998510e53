"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatelag.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "é",
    "a\x00b",
    "x\u00a0y\u2003z\x1c",
    "😀 😀",
    "w" * 70_000,
]

_SYLLABLES = "ba do fi gu ka le mo ni pu ra se ti vo wa ze lé mü".split()
_STOP_WORDS = "the of and to in it".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, grouped into sentences and lines."""
    words = [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else random_word(rng)
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    document_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return create_small_dataframe(spark, document_rows, DOCUMENTS_SCHEMA).repartition(3)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(
        dict.fromkeys([*column_names, "salt", "count", "key", "odd.name"], lit("clash"))
    )
