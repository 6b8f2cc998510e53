"""Single-pass approximate aggregations using fixed-size, mergeable sketches.

Sketches are merged in two stages, first per group of input partitions and then globally, so that no task receives
a sketch from every partition of a large table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from gatelag.schema import CATEGORY_FIELDS

_PARTITIONS_PER_MERGE = 256
# 2^14 HyperLogLog buckets give a relative standard error of 0.8%.
_HLL_BUCKET_BITS = 14
# KLL sketches of this size have a normalized rank error below 0.0007 with 99% confidence.
_KLL_SIZE = 4096


def _group_for_partial_merge(rows: DataFrame, *keys: str) -> GroupedData:
    return rows.withColumn(
        "merge", expr(f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE}")
    ).groupBy(*keys, "merge")


def approx_category_cardinalities(
    flights: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Estimate the distinct count of each categorical field, both per year and cumulatively through that year."""
    # Hash values first: the sketch ignores empty strings, which are valid values here.
    sketches = [
        hll_sketch_agg(xxhash64(name), _HLL_BUCKET_BITS).alias(name) for name in fields
    ]
    cumulative_window = Window.partitionBy("field_name").orderBy("flight_year")
    return (
        _group_for_partial_merge(flights, "flight_year")
        .agg(count("*").alias("n"), *sketches)
        .unpivot(["flight_year", "n"], list(fields), "field_name", "sketch")
        .groupBy("flight_year", "field_name")
        .agg(F.sum("n").alias("n"), hll_union_agg("sketch").alias("sketch"))
        .select(
            "flight_year",
            "field_name",
            "n",
            hll_sketch_estimate("sketch").alias("values_in_year"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "values_to_date"
            ),
        )
    )


def approx_frequent_values(
    flights: DataFrame,
    fields: Sequence[str] = CATEGORY_FIELDS,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find all values of each categorical field with a relative frequency of at least ``min_share``.

    Values below ``min_share - error`` are excluded. Each ``estimate`` is accurate to ``error / 2 * total_rows``.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must be positive and smaller than the share")
    cutoff = min_share - error / 2
    # A frequent-items sketch with m counters has a maximum error of 3.5/m times the row count.
    n_counters = math.ceil(3.5 / (error / 2))
    return (
        _group_for_partial_merge(flights)
        .agg(
            count("*").alias("n"),
            *[
                expr(f"approx_top_k_accumulate({f}, {n_counters}) AS {f}")
                for f in fields
            ],
        )
        .unpivot(["n"], list(fields), "field_name", "sketch")
        .groupBy("field_name")
        .agg(
            F.sum("n").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {n_counters})) AS (category_value, estimate)",
        )
        .where(col("estimate") >= cutoff * col("total_rows"))
        .select("field_name", "category_value", "estimate", "total_rows")
    )


def approx_quantiles_by(
    rows: DataFrame, key: str, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of a floating-point column per ``key``, along with the exact row count ``n``."""
    return (
        _group_for_partial_merge(rows, key)
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double(column, _KLL_SIZE).alias("sketch"),
        )
        .groupBy(key)
        .agg(
            F.sum("n").alias("n"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select(
            key,
            "n",
            *[
                kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
                for name, rank in quantiles.items()
            ],
        )
    )
