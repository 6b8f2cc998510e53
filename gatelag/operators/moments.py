"""Exact Gram matrices of integer columns: the sufficient statistics for correlations and linear models.

The sums are integers, so they can be merged across folds, years and micro-batches without rounding error, and
derived results are independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

# Products of values below this magnitude can be summed over 2^33 rows without 64-bit overflow.
_SMALL_VALUE_LIMIT = 2**15


def compute_gram_matrix(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Gram matrix ``sums`` of a constant 1 and the non-null 32-bit ``fields`` for each group.

    ``sums[0][0]`` is the row count and ``sums[0][i]`` is the sum of the i-th field (1-based). Each input partition
    is aggregated in fast 64-bit arithmetic, and only the subtotals are summed as decimals. The rare rows that
    risk overflow are counted by value instead, and their products are computed in that second stage.
    """
    terms = ["1L", *[f"bigint({name})" for name in fields]]
    size = len(terms)
    pairs = list(combinations_with_replacement(range(size), 2))

    within_limit_sql = f"greatest({', '.join(f'abs({term})' for term in terms)}) < {_SMALL_VALUE_LIMIT}"
    terms_df = df.withColumn("is_ordinary", expr(within_limit_sql)).selectExpr(
        *by,
        "spark_partition_id() AS task",
        f"if(is_ordinary, NULL, array({', '.join(terms)})) AS outsized",
        *[f"if(is_ordinary, {term}, 0L) AS x{i}" for i, term in enumerate(terms)],
    )
    products_sql = ", ".join(
        f"struct({i} AS i, {j} AS j, sum(x{i} * x{j}) AS subtotal)" for i, j in pairs
    )
    subtotals = (
        terms_df.groupBy(*by, "task", "outsized")
        .agg(
            count("*").cast("decimal(17, 0)").alias("copies"),
            expr(f"array({products_sql}) AS products"),
        )
        .selectExpr(*by, "outsized", "copies", "inline(products)")
    )
    totals = subtotals.groupBy(*by, "i", "j").agg(
        expr(
            "sum(if(outsized IS NULL, subtotal, copies * (outsized[i] * outsized[j]))) AS total"
        )
    )
    indices_sql = f"sequence(0, {size - 1})"
    entry_sql = f"coalesce(totals[least(i, j) * {size} + greatest(i, j)], 0)"
    return (
        totals.groupBy(*by)
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(i * {size} + j, total))) AS totals"
            )
        )
        .selectExpr(
            *by,
            f"transform({indices_sql}, i -> transform({indices_sql}, j -> {entry_sql})) AS sums",
        )
    )


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of a single group, as returned by ``compute_gram_matrix``."""

    fields: tuple[str, ...]
    sums: tuple[tuple[int, ...], ...]

    @classmethod
    def of(
        cls, fields: Sequence[str], sums: Iterable[Iterable] | None = None
    ) -> Moments:
        """Build from a collected or stored matrix, defaulting to the zero matrix of an empty dataset."""
        size = len(fields) + 1
        return cls(
            tuple(fields),
            tuple(tuple(map(int, row)) for row in sums or [[0] * size] * size),
        )

    def __add__(self, other: Moments) -> Moments:
        return Moments.of(
            self.fields,
            [map(sum, zip(*rows)) for rows in zip(self.sums, other.sums, strict=True)],
        )

    @property
    def n(self) -> int:
        return self.sums[0][0]

    def mean(self, field: str) -> float:
        return self.sums[0][self.fields.index(field) + 1] / self.n

    def covariance(self, field_a: str, field_b: str) -> float:
        """Return the population covariance, centred in integer arithmetic so it is exactly 0 for a constant field."""
        i = self.fields.index(field_a) + 1
        j = self.fields.index(field_b) + 1
        return (
            self.n * self.sums[i][j] - self.sums[0][i] * self.sums[0][j]
        ) / self.n**2

    def variance(self, field: str) -> float:
        return self.covariance(field, field)


def collect_moments(df: DataFrame, fields: Sequence[str]) -> Moments:
    """Compute the moments over all rows and collect them to the driver."""
    return Moments.of(fields, compute_gram_matrix(df, fields).collect()[0].sums)


def collect_moments_by(
    df: DataFrame, fields: Sequence[str], key: str
) -> dict[Any, Moments]:
    """Collect the moments grouped by ``key``, which must be a low-cardinality column such as the fold."""
    return {
        row[key]: Moments.of(fields, row.sums)
        for row in compute_gram_matrix(df, fields, [key]).collect()
    }
