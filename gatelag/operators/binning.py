"""Quantile binning of features. The bin edges are the candidate split points for the tree models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from gatelag.operators.counting import value_counts
from gatelag.schema import FEATURES

DEFAULT_BINS = 32
BIN_COLUMNS = tuple(f"{name}_bin" for name in FEATURES)


def compute_quantile_edges(
    flights: DataFrame, n_bins: int = DEFAULT_BINS, fields: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``(feature, edge_no, edge, n)`` rows with the exact quantile edges of each field.

    Edge k is the smallest value that at least k/``n_bins`` of the flights do not exceed. Features are
    low-cardinality integers, so counting their values is cheaper than a quantile sketch and is deterministic.
    """
    return _compute_edges_from_counts(value_counts(flights, fields), n_bins)


def _compute_edges_from_counts(counts: DataFrame, n_bins: int) -> DataFrame:
    if n_bins < 2:
        raise ValueError(f"a feature needs at least 2 bins, not {n_bins}")
    edge_ranges = _with_running_total(counts).selectExpr(
        "*",
        f"int(preceding * {n_bins} DIV total) + 1 AS first_edge",
        f"least(int((preceding + n) * {n_bins} DIV total), {n_bins - 1}) AS last_edge",
    )
    return edge_ranges.where("first_edge <= last_edge").selectExpr(
        "field_name AS feature",
        "explode(sequence(first_edge, last_edge)) AS edge_no",
        "value AS edge",
        "total AS n",
    )


def _with_running_total(counts: DataFrame) -> DataFrame:
    """Add the count of flights with a smaller value of the field (``preceding``) and the overall count (``total``).

    Running sums are computed within blocks of 2^16 values and offset by the totals of earlier blocks, so no window
    partition exceeds 2^16 rows, even if every 32-bit value occurs.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    field_window = Window.partitionBy("field_name")
    # A non-nullable join key lets both sides of the join keep the same plan and share one scan.
    counts = counts.withColumn("block", expr("coalesce(shiftright(value, 16), 0)"))
    block_offsets = counts.groupBy("field_name", "block").agg(
        F.sum(F.sum("n"))
        .over(field_window.orderBy("block").rowsBetween(*preceding_frame))
        .alias("before_block"),
        F.sum(F.sum("n")).over(field_window).alias("total"),
    )
    preceding_in_block = F.sum("n").over(
        Window.partitionBy("field_name", "block")
        .orderBy("value")
        .rowsBetween(*preceding_frame)
    )
    preceding = zeroifnull("before_block") + zeroifnull(preceding_in_block)
    return counts.join(block_offsets, ["field_name", "block"]).withColumn(
        "preceding", preceding
    )


@dataclass(frozen=True)
class FeatureBins:
    """Ascending bin edges for each feature, in feature order. Bin k covers the interval (edge k-1, edge k]."""

    edges: tuple[tuple[int, ...], ...]

    @classmethod
    def of_counts(cls, counts: DataFrame, n_bins: int = DEFAULT_BINS) -> FeatureBins:
        """Build up to ``n_bins`` bins per feature from ``value_counts``. Duplicate edges are dropped."""
        edge_rows = _compute_edges_from_counts(counts, n_bins).collect()
        return cls(
            tuple(
                tuple(sorted({row.edge for row in edge_rows if row.feature == name}))
                for name in FEATURES
            )
        )

    def with_bin_numbers(self, flights: DataFrame) -> DataFrame:
        """Add each feature's bin index as ``<feature>_bin``."""
        splits = [
            [-math.inf, *[edge + 0.5 for edge in edges], math.inf]
            for edges in self.edges
        ]
        return Bucketizer(
            splitsArray=splits, inputCols=list(FEATURES), outputCols=list(BIN_COLUMNS)
        ).transform(flights)
