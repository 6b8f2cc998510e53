"""Detect credentials and distinguish widely copied examples from potentially live secrets.

Candidates are detected with regex patterns and entropy checks. Each candidate value is hashed, and the distinct
repositories and owners are counted per digest across the corpus. A value shared by many owners comes from documentation
or a template; a random-looking value with one owner may be live. Only digests are shuffled or stored, never raw values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from gatelag.llm.text import map_texts
from gatelag.operators.joins import salted_join
from gatelag.sources.scratch import materialize

BASE_KINDS = ("assign", "access", "hex")

# A candidate spans the full match. Its value is the "value" capture group if present, otherwise the full match.
_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "vendor": r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    "url_password": r"://[^\s:/@]+:(?P<value>[^\s/@]+)@",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]+)-----END [A-Z ]*PRIVATE KEY-----",
    "random": r"[A-Za-z0-9+_-]{32,}={0,2}",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()
}
_MIN_VALUE_LENGTH = 6
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|placeholder|changeme|your|password|secret|123456|abcdef|(.)\1{5}"
)
# Minimum entropy (bits per character) to treat a value as generated, and to flag a string with no other indicator.
_LIVE_ENTROPY, _RANDOM_ENTROPY = 2.5, 4.2

_CANDIDATE_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "digest": pa.string(),
    "random": pa.bool_(),
}
_CANDIDATES_TYPE = (
    "array<struct<kind string, start int, end int, digest string, random boolean>>"
)


@dataclass(frozen=True)
class PrevalenceThresholds:
    """Minimum counts to classify a value as an example: ``owners``, or ``repositories`` if it has multiple owners."""

    owners: int = 3
    repositories: int = 20


def scan_secrets(
    docs: DataFrame,
    owner_column: str,
    repository_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    spread: PrevalenceThresholds = PrevalenceThresholds(),
) -> DataFrame:
    """Return one row per document with its id and its ``secrets``, ordered by start and then by kind.

    Each secret has a ``kind``, ``start`` and ``end`` in code points, the ``digest`` of its value, the value's
    ``n_repositories`` and ``n_owners``, and a ``verdict``: ``example`` if widespread, else ``live`` if it looks
    generated, else ``placeholder``. Base kinds are always reported; other kinds are reported only if live.

    Texts are never truncated, and null text is treated as empty. A null owner counts as one owner, and a null
    repository as one repository of its owner. Duplicate rows are preserved and do not inflate the counts. Other
    columns are ignored, and empty input produces empty output.
    """
    scanned = docs.select(
        col(id_column).alias("id"),
        col(owner_column).alias("owner"),
        col(repository_column).alias("repository"),
        map_texts(text_column, _find_candidates, _CANDIDATES_TYPE).alias("candidates"),
    )
    indexed_docs = materialize(
        scanned.withColumn("row", monotonically_increasing_id()), "secret-candidates"
    )
    candidates = indexed_docs.select(
        "row",
        "id",
        "owner",
        "repository",
        posexplode("candidates").alias("place", "candidate"),
    )
    candidates = candidates.select("*", "candidate.*").drop("candidate")

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= spread.owners) | (
        (n_owners > 1) & (n_repositories >= spread.repositories)
    )
    verdict = (
        when(is_example, "example").when(col("random"), "live").otherwise("placeholder")
    )
    classified = salted_join(
        candidates, compute_prevalence(candidates), "digest", ["row", "place"]
    ).withColumn("verdict", verdict)

    secret = struct(
        "kind", "start", "end", "digest", "n_repositories", "n_owners", "verdict"
    ).alias("secret")
    reported = when(
        col("kind").isin(*BASE_KINDS) | (col("verdict") == "live"),
        struct("place", secret),
    )
    with_secrets = classified.groupBy("row", "id").agg(
        sort_array(collect_list(reported))["secret"].alias("secrets")
    )
    without_secrets = indexed_docs.where(size("candidates") == 0).select(
        "id", array().alias("secrets")
    )
    return with_secrets.drop("row").union(without_secrets).toDF(id_column, "secrets")


def compute_prevalence(candidates: DataFrame) -> DataFrame:
    """Return ``(digest, n_repositories, n_owners)``, aggregating in stages to avoid skew on common values."""
    locations = candidates.select("digest", "owner", "repository").distinct()
    by_owner = locations.groupBy("digest", "owner").count()
    return by_owner.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _find_candidates(strings: pa.Array) -> pa.Array:
    """Find secret candidates per text, prefiltering with Arrow's regex engine so only matching texts are decoded."""
    candidates_by_row: list[list[tuple]] = [[] for _ in range(len(strings))]
    for kind, pattern in _COMPILED_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(strings, pattern.pattern)
        ).to_pylist():
            for match in pattern.finditer(strings[row].as_py()):
                value = match.groupdict().get("value", match[0])
                if len(value) >= _MIN_VALUE_LENGTH and (
                    kind != "random" or _is_random_string(value)
                ):
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    candidates_by_row[row].append(
                        (kind, *match.span(), digest, _looks_generated(value))
                    )
    return pa.array(
        [_sort_and_drop_nested(candidates) for candidates in candidates_by_row],
        pa.list_(pa.struct(_CANDIDATE_FIELDS)),
    )


def _sort_and_drop_nested(candidates: list[tuple]) -> list[tuple]:
    """Sort candidates by start and drop those contained in an earlier one, except for base kinds."""
    retained, max_end = [], 0
    for candidate in sorted(candidates, key=lambda candidate: candidate[1]):
        kind, _, end, *_ = candidate
        if kind in BASE_KINDS or end > max_end:
            retained.append(candidate)
            max_end = max(max_end, end)
    return retained


def _entropy(value: str) -> float:
    return -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)


def _looks_generated(value: str) -> bool:
    return _entropy(value) >= _LIVE_ENTROPY and not _PLACEHOLDER.search(value)


def _is_random_string(value: str) -> bool:
    return (
        all(re.search(char_class, value) for char_class in ("[0-9]", "[a-z]", "[A-Z]"))
        and _entropy(value) >= _RANDOM_ENTROPY
    )
