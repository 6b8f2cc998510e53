"""Exploratory analysis of usable flights: correlations, delay scatter plot data and class counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bround,
    col,
    count_if,
    expr,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    var_pop,
    xxhash64,
)

from gatelag.functions.labels import DEFAULT_CLASS_WIDTH, delay_class
from gatelag.operators.counting import unpivot_fields, pad_with_all_fields
from gatelag.operators.moments import compute_gram_matrix
from gatelag.schema import CATEGORY_FIELDS, INTEGER_FIELDS, LABEL
from gatelag.sources.scratch import materialize


def correlations(
    flights: DataFrame, fields: Sequence[str] = INTEGER_FIELDS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(col_a, col_b, n, correlation)`` per group and ordered pair of fields in a single pass.

    The Pearson correlation is 1 for a field with itself, and otherwise null if either field is constant.
    """
    posexplode_sql = "posexplode(array({}))".format(
        ", ".join(f"'{name}'" for name in fields)
    )
    pairs = (
        compute_gram_matrix(flights, fields, by)
        .selectExpr("*", f"{posexplode_sql} AS (a, col_a)")
        .selectExpr("*", f"{posexplode_sql} AS (b, col_b)")
        .selectExpr(
            *by,
            "col_a",
            "col_b",
            "bigint(sums[0][0]) AS n",
            f"{_scaled_covariance_sql('a + 1', 'b + 1')} AS together",
            f"sqrt({_scaled_covariance_sql('a + 1', 'a + 1')} * {_scaled_covariance_sql('b + 1', 'b + 1')}) AS apart",
        )
    )
    pearson = "CASE WHEN col_a = col_b THEN 1D WHEN apart > 0 THEN greatest(-1D, least(1D, together / apart)) END"
    return pairs.selectExpr(*by, "col_a", "col_b", "n", f"{pearson} AS correlation")


def _scaled_covariance_sql(i: str, j: str) -> str:
    """Build SQL for n^2 times the covariance from ``sums``: exact up to 38 digits, floating point on overflow."""
    n = "sums[0][0]"
    sum_xy = f"sums[{i}][{j}]"
    sum_x = f"sums[0][{i}]"
    sum_y = f"sums[0][{j}]"
    exact_sql = (
        f"try_subtract(try_multiply({n}, {sum_xy}), try_multiply({sum_x}, {sum_y}))"
    )
    return f"coalesce(double({exact_sql}), double({n}) * {sum_xy} - double({sum_x}) * {sum_y})"


def heatmap_cells(
    correlations_df: DataFrame, fields: Sequence[str] = INTEGER_FIELDS
) -> DataFrame:
    """Convert ``correlations`` output to heatmap cells with positions, labels and values rounded to two decimals."""
    axis_labels = lit(list(fields))
    return correlations_df.select(
        (array_position(axis_labels, col("col_a")) - 1).cast("int").alias("row_pos"),
        (array_position(axis_labels, col("col_b")) - 1).cast("int").alias("col_pos"),
        col("col_a").alias("row_label"),
        col("col_b").alias("col_label"),
        bround("correlation", 2).alias("correlation"),
    )


def delay_scatter(flights: DataFrame) -> DataFrame:
    """Count flights per (arrival delay, departure delay) pair for a scatter plot."""
    return flights.groupBy(LABEL, "dep_delay").agg(F.count("*").alias("n"))


def class_counts(
    flights: DataFrame, class_width: int = DEFAULT_CLASS_WIDTH
) -> DataFrame:
    """Count flights per observed arrival delay class."""
    return flights.groupBy(delay_class(LABEL, class_width).alias("class_label")).agg(
        F.count("*").alias("n")
    )


def uniform_sample(
    df: DataFrame, size: int, id_column: str = "flight_id", seed: int = 42
) -> DataFrame:
    """Sample exactly ``size`` rows (all if there are fewer) and add ``weight``, the inverse sampling fraction.

    Rows with the lowest id hashes are selected, so the sample is deterministic. A first pass builds a log2 histogram
    of the hashes to find a cutoff that retains about ``size`` to ``2 * size`` rows. Only those rows are sorted.
    """
    hashed_df = df.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), id_column), 1)
    )
    hash_bucket = floor(log2(col("draw") + 1.0))
    histogram = sorted(hashed_df.groupBy(hash_bucket).count().collect())
    cumulative_counts = list(accumulate(count for _, count in histogram))
    total_rows = cumulative_counts[-1] if cumulative_counts else 0
    if total_rows > size:
        cutoff = next(
            bucket
            for (bucket, _), total in zip(histogram, cumulative_counts)
            if total >= size
        )
        hashed_df = (
            hashed_df.where(hash_bucket <= cutoff)
            .orderBy("draw", id_column)
            .limit(size)
        )
    return hashed_df.drop("draw").withColumn("weight", lit(max(total_rows / size, 1.0)))


def variance_explained(
    flights: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Compute the ratio of between-group to total variance (eta squared) for each categorical field.

    ``delay_explained`` is the ratio for arrival delay, and ``gain_explained`` for arrival minus departure delay.
    Values that occur only once have no within-group variance and inflate it, so ``single_values`` counts them.
    """
    measures = {"delay": f"bigint({LABEL})", "gain": f"bigint({LABEL}) - dep_delay"}
    measures_df = flights.withColumns(
        {name: expr(sql) for name, sql in measures.items()}
    )
    sums = [
        F.sum(col(name).cast("decimal(18, 0)")).alias(f"{name}_sum")
        for name in measures
    ]
    variances = [var_pop(name).alias(f"{name}_spread") for name in measures]
    grouped = unpivot_fields(measures_df, fields, keep=list(measures)).groupBy(
        "field_name", "value"
    )
    group_stats = materialize(
        grouped.agg(F.count("*").alias("n"), *sums, *variances), "category-means"
    )
    means = group_stats.selectExpr(
        *[f"bigint(sum({name}_sum) / sum(n)) AS {name}" for name in measures]
    ).first()

    def explained_variance_ratio(name: str) -> Column:
        # Centre the sums while they are still exact decimals to avoid catastrophic cancellation.
        centred = f"double({name}_sum - CAST(n AS DECIMAL(19)) * {means[name] or 0})"
        ss_between = f"greatest(0D, sum({centred} * {centred} / n) - sum({centred}) * sum({centred}) / sum(n))"
        return expr(f"try_divide({ss_between}, {ss_between} + sum(n * {name}_spread))")

    return (
        pad_with_all_fields(group_stats, fields)
        .groupBy("field_name")
        .agg(
            F.count("n").alias("n_values"),
            count_if(col("n") == 1).alias("single_values"),
            *[
                explained_variance_ratio(name).alias(f"{name}_explained")
                for name in measures
            ],
        )
    )
