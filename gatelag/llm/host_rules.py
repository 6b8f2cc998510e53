"""Document quality rules, and host-level blocking based on each host's failure rate.

Each host's failure rate is shrunk towards the corpus mean using a beta prior fitted to all hosts. This keeps a host
from being blocked on a sample of just three bad pages, while three thousand are enough to block it.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gatelag.llm.arrays import to_struct_array
from gatelag.llm.measures import TextMetrics
from gatelag.llm.text import map_texts
from gatelag.operators.joins import look_up
from gatelag.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, of which the first two define the base rules.

    Percentages are relative to a text's word count or, for lines, to the number of lines that contain a word.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, equivalent to observing ``strength`` documents failing at rate ``mean``."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the output of ``apply_rules`` with ``host_failure_rate``, ``host_blocked`` and ``kept`` added.

    A document is kept if it passes every rule and its host is not blocked. A document with a null host gets a null
    rate and is evaluated on the document rules only. A null text has no words and therefore fails. Texts are not
    truncated, and duplicate rows are counted and preserved. A rate or percentage equal to its threshold passes.
    Other columns are ignored, and empty input returns an empty result.
    """
    results = materialize(
        apply_rules(docs, host_column, id_column, text_column, rules), "rule-failures"
    )
    host_stats = evaluate_hosts(results, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    joined = look_up(
        results, host_stats, "host", [id_column, *COUNT_COLUMNS], "left"
    ).fillna({"host_blocked": False})
    is_kept = ~col("failed") & ~col("host_blocked")
    return joined.select(
        *results.columns, "host_failure_rate", "host_blocked", is_kept.alias("kept")
    )


def apply_rules(
    docs: DataFrame,
    host_column: str,
    id_column: str,
    text_column: str,
    rules: QualityRules,
) -> DataFrame:
    """Return each document's id, ``host``, ``COUNT_COLUMNS``, ``base_failed`` and ``failed`` (any rule failed).

    Words are delimited by ASCII whitespace, and symbols are the characters ``#*$%&|<>``.
    """
    metrics = map_texts(
        text_column,
        _count,
        ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lines")),
    )
    counts = docs.select(
        id_column, col(host_column).alias("host"), metrics.alias("counts")
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    symbols_failed = 100 * col("n_symbols") > rules.max_symbol_percent * n_words
    lines_failed = 100 * col("n_dup_lines") > rules.max_dup_line_percent * col(
        "n_lines"
    )
    return counts.select(id_column, "host", "counts.*").select(
        id_column,
        "host",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (base_failed | symbols_failed | lines_failed).alias("failed"),
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate the output of ``apply_rules`` by host.

    Returns one row per ``host`` with ``documents``, ``failures``, ``host_failure_rate`` and ``host_blocked``.
    """
    by_host = rule_results.where("host IS NOT NULL").groupBy("host")
    hosts = materialize(
        by_host.agg(
            count("*").alias("documents"), count_if("failed").alias("failures")
        ),
        "hosts",
    )
    prior = fit_prior(hosts)
    rate = (col("failures") + prior.mean * prior.strength) / (
        col("documents") + prior.strength
    )
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model by the method of moments, attributing overdispersion in host rates to the prior."""
    documents = col("documents").cast("double")
    failures = col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = hosts.agg(
        count("*"),
        F.sum(documents),
        F.sum(failures),
        F.sum(documents**2),
        F.sum(failures**2 / documents),
    ).first()
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_docs or mean in (0.0, 1.0):
        return BetaPrior(mean, _STRONGEST_PRIOR)
    overdispersion = (weighted_sum_sq_rates - n_docs * mean**2) / (
        mean * (1 - mean)
    ) - (n_hosts - 1)
    correlation = overdispersion / (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    # Round so that floating-point summation order does not affect the rates.
    return BetaPrior(
        mean, round(min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 3)
    )


def _count(strings: pa.Array) -> pa.Array:
    metrics = TextMetrics(strings)
    return to_struct_array(
        n_words=metrics.n_words,
        word_chars=metrics.n_word_chars,
        n_symbols=metrics.n_symbols,
        n_dup_lines=metrics.n_dup_lines,
        n_repeat_words=metrics.n_repeat_words,
        n_lines=metrics.n_lines,
    )
