"""Evaluate URLs against allowlists and blocklists of any size.

Each URL is expanded into the ``host suffix + path prefix`` expressions that a rule could match. These are joined to the
rules on the first four bytes of their SHA-256 digests, matches are verified against the full digest, and the longest
matching rule applies. To limit fan-out, only suffixes and prefixes with the same shape as some rule are generated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    flatten,
    get,
    inline,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from gatelag.operators.joins import look_up
from gatelag.sources.scratch import materialize

VERDICTS = ("allow", "block")

_URL = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, _URL, 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return coalesce(regexp_extract(url, _URL, 2), lit(""))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return one row per page with its id, ``host``, ``path``, matching ``rule`` (host + path) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's. The longest rule takes precedence; ties go to the longer host, then to ``block``.
    Rules with a missing host or an unknown verdict are ignored, and a null path is treated as empty.

    If no rule matches the original URL, ``rule`` is null and the verdict comes from the canonical URL, which drops
    user info, port and trailing dots and uses ``/`` for an empty path, so these variants cannot bypass the lists. If
    that has no match either, as with a null URL or one without ``://``, the verdict is ``default``. URLs may have any
    length, duplicate rows are preserved, other columns are ignored, and either table may be empty. ``prefix_bytes``
    affects only performance.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes from 1 to 7"
        )
    prepared_rules = materialize(_prepare_rules(rules), "url-rules")
    by_prefix = prepared_rules.groupBy(
        _prefix(col("digest"), prefix_bytes).alias("prefix")
    )
    buckets = materialize(
        by_prefix.agg(collect_list(struct("digest", "ruling")).alias("bucket")),
        "url-prefixes",
    )

    url = col(url_column).cast("string")
    page = struct(
        col(id_column).alias("id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ).alias("page")
    parsed = pages.select(page)
    expressions = parsed.distinct().select(
        "page", inline(_build_lookup_expressions(prepared_rules))
    )
    hashed = expressions.select(
        "page", "as_written", _digest(col("host"), col("path")).alias("digest")
    )
    probes = hashed.withColumn("prefix", _prefix(col("digest"), prefix_bytes))
    candidates = look_up(probes, buckets, "prefix", ["page"])

    exact_match = get(
        F.filter("bucket", lambda rule: rule.digest == col("digest")), 0
    ).ruling
    matches = candidates.select(
        "page", "as_written", exact_match.alias("ruling")
    ).where("ruling IS NOT NULL")
    best_matches = matches.groupBy("page").agg(
        F.max(struct("as_written", "ruling")).alias("best")
    )
    # Materialize so Spark knows the table size and can split join partitions skewed by heavily duplicated rows.
    return parsed.join(materialize(best_matches, "url-rulings"), "page", "left").select(
        col("page.id").alias(id_column),
        "page.host",
        "page.path",
        when(col("best.as_written"), col("best.ruling.rule")).alias("rule"),
        coalesce("best.ruling.verdict", lit(default)).alias("verdict"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``(host, path)`` and add a ``digest`` and a ``ruling`` struct that sorts by precedence."""
    host, path = col("host"), col("path")
    normalized = rules.select(
        _ascii_lower(host).alias("host"),
        coalesce(path, lit("")).alias("path"),
        "verdict",
    )
    valid_rules = normalized.where((host != "") & col("verdict").isin(*VERDICTS))
    rule = concat(host, path).alias("rule")
    precedence = struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule,
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated.select(
        "host", "path", _digest(host, path).alias("digest"), precedence.alias("ruling")
    )


def _build_lookup_expressions(rules: DataFrame) -> Column:
    """Build an array of ``(host, path, as_written)`` lookup expressions for the ``page`` column.

    Rule shapes are collected as three lists of distinct lengths, each bounded in size by the longest rule's length.
    """
    is_directory = col("path").endswith("/")
    rule_shapes = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(when(is_directory, F.length("path"))),
        collect_set(when(~is_directory, F.length("path"))),
    ).first()
    label_counts, directory_lengths, other_lengths = (
        lit(sorted(lengths)).cast("array<int>") for lengths in rule_shapes
    )

    def expand_url(host: Column, path: Column, as_written: bool) -> Column:
        suffixes = array_distinct(
            transform(label_counts, lambda count: _last_labels(host, count))
        )
        lengths = concat(
            F.filter(
                directory_lengths, lambda length: substring(path, length, 1) == "/"
            ),
            F.filter(other_lengths, lambda length: length <= F.length(path)),
        )

        def pair_with_prefixes(suffix: Column) -> Column:
            def build_expression(length: Column) -> Column:
                prefix = left(path, length).alias("path")
                return struct(
                    suffix.alias("host"), prefix, lit(as_written).alias("as_written")
                )

            return transform(lengths, build_expression)

        return flatten(transform(suffixes, pair_with_prefixes))

    host = col("page.host")
    path = col("page.path")
    canonical_host = rtrim(
        regexp_replace(substring_index(host, "@", -1), r":[0-9]*\z", ""), lit(".")
    )
    canonical_path = when(path == "", "/").otherwise(path)
    original_expressions = expand_url(host, path, as_written=True)
    all_expressions = concat(
        original_expressions,
        expand_url(canonical_host, canonical_path, as_written=False),
    )
    return when(
        (canonical_host == host) & (canonical_path == path), original_expressions
    ).otherwise(all_expressions)


def _last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _prefix(digest: Column, length: int) -> Column:
    return conv(F.hex(substring(digest, 1, length)), 16, 10).cast("long")
