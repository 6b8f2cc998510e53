"""Predefined corpus reports. Each takes ``(spark, data_dir)`` and processes a whole table.

The data directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from gatelag.llm import (
    decontamination,
    host_rules,
    jaccard_join,
    mixing,
    personal_data,
    quality,
    secret_scan,
    toxicity,
)
from gatelag.llm.personal_data_examples import generate_synthetic_examples
from gatelag.llm.spans import filter_spans_by_kind, format_spans
from gatelag.llm.token_counts import count_tokens, load_counter
from gatelag.llm.url_filter import evaluate_urls
from gatelag.sources.tables import create_small_dataframe

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag, using a model trained on the unlabelled corpus."""
    docs = read_corpus_table(spark, data_dir)
    return quality.classify_quality(docs, quality.fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join.cluster_near_duplicates(read_corpus_table(spark, data_dir))


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and verdict, treating its source as the host."""
    evaluated_df = host_rules.evaluate_documents(read_corpus_table(spark, data_dir))
    host_columns = ["host", "host_failure_rate", "host_blocked"]
    return evaluated_df.select(
        "doc_id", *host_rules.COUNT_COLUMNS, "base_failed", "kept", *host_columns
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of the personal-data spans in each document."""
    tagger = personal_data.fit_tagger(generate_synthetic_examples(spark))
    tagged_df = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir), tagger
    )
    base_spans = col("personal_data.base")
    all_spans = col("personal_data.all")
    return tagged_df.select(
        "doc_id", *_span_summary(base_spans, all_spans, personal_data.BASE_KINDS)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and live/example counts, treating it as a repository owned by its source."""
    scanned_df = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir), "source", "doc_id"
    )
    secrets = col("secrets")

    def count_secrets(verdict: str) -> Column:
        return (
            size(F.filter(secrets, lambda secret: secret.verdict == verdict))
            .cast("long")
            .alias(f"n_{verdict}")
        )

    summary = _span_summary(
        filter_spans_by_kind(secrets, *secret_scan.BASE_KINDS),
        secrets,
        secret_scan.BASE_KINDS,
    )
    return scanned_df.select(
        "doc_id", *summary, count_secrets("live"), count_secrets("example")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that weights each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir)
    scheduled_df = mixing.schedule_sources(
        docs, mixing.compute_temperature_weights(docs)
    )
    return scheduled_df.select("doc_id", "source", *mixing.SCHEDULE_COLUMNS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, allowing edits to up to 20% of an item's words."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(read_corpus_table(spark, data_dir), items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. 20% of the ids are marked ``held_out`` and excluded from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    return toxicity.classify_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), load_counter(TOKENIZER_FILE)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _span_summary(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return a count per base kind, a digest of the base spans for comparing runs, and all spans formatted as text."""
    counts = [
        size(filter_spans_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
