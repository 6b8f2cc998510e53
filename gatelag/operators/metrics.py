"""Model evaluation metrics. Each family of metrics is computed in one aggregation, for any number of models.

The input must have ``label`` and ``prediction`` columns; ``by`` lists the columns that identify a model or segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, least, lit, try_divide

REGRESSION_METRICS = ("rmse", "mse", "r2")
CLASSIFICATION_METRICS = ("f1", "accuracy", "weightedPrecision")


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean_error`` (prediction minus label), ``rmse``, ``mse`` and ``r2`` per group.

    ``r2`` is ``1 - mse / var_pop(label)``, or null if the label is constant.
    """
    errors = predictions.withColumn(
        "error", col("prediction").cast("double") - col("label")
    )
    return errors.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr("avg(error) AS mean_error"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr("avg(error * error) AS mse"),
        expr(
            "if(min(label) < max(label), 1 - try_divide(avg(error * error), var_pop(label)), NULL) AS r2"
        ),
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each observed ``(class_label, predicted_class)`` pair."""
    class_columns = [
        expr("int(label) AS class_label"),
        expr("int(prediction) AS predicted_class"),
    ]
    return predictions.groupBy(*by, *class_columns).agg(count("*").alias("n"))


def confusion_matrix(predictions: DataFrame, n_classes: int) -> DataFrame:
    """Return the full confusion matrix, including zero-count cells, with ``share`` normalized by true label."""
    empty_grid = predictions.sparkSession.range(
        n_classes**2, numPartitions=1
    ).selectExpr(
        f"int(id DIV {n_classes}) AS class_label",
        f"int(id % {n_classes}) AS predicted_class",
        "0L AS n",
    )
    return (
        confusion_counts(predictions)
        .unionByName(empty_grid)
        .groupBy("class_label", "predicted_class")
        .agg(F.sum("n").alias("n"))
        .withColumn("label_rows", F.sum("n").over(Window.partitionBy("class_label")))
        .withColumn("share", try_divide("n", "label_rows"))
    )


def class_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class that occurs as a label or a prediction."""
    stack_sql = """stack(2,
        class_label, n, 0L, if(class_label = predicted_class, n, 0L),
        predicted_class, 0L, n, 0L
    ) AS (class_label, label_rows, predicted_rows, hits)"""
    return (
        confusion_counts(predictions, by)
        .selectExpr(*by, stack_sql)
        .groupBy(*by, "class_label")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("label_rows", "predicted_rows", "hits")
            ]
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(hits, predicted_rows), 0D) AS class_precision",
            "coalesce(try_divide(hits, label_rows), 0D) AS class_recall",
            "2 * hits / (label_rows + predicted_rows) AS f1",
        )
    )


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``accuracy``, and support-weighted ``f1`` and ``weightedPrecision`` per group."""

    def weighted_mean(metric: str) -> Column:
        # Decimal sums are order-independent, so models with identical predictions get identical scores.
        return expr(
            f"double(sum(CAST(label_rows * {metric} AS DECIMAL(38, 18)))) / sum(label_rows)"
        )

    return (
        class_report(predictions, by)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(label_rows), 0) AS n"),
            weighted_mean("f1").alias("f1"),
            expr("sum(hits) / sum(label_rows) AS accuracy"),
            weighted_mean("class_precision").alias("weightedPrecision"),
        )
    )


def calibration(
    predictions: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute mean confidence and accuracy per ``confidence`` bin. The two match for a well-calibrated model."""
    bin_index = least(floor(col("confidence") * n_bins), lit(n_bins - 1))
    return predictions.groupBy(*by, (bin_index / n_bins).alias("confidence_from")).agg(
        count("*").alias("n"),
        avg("confidence").alias("mean_confidence"),
        expr("avg(int(label = prediction)) AS accuracy"),
    )


def unpivot_metrics(
    scores: DataFrame, metrics: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metric columns into ``(metric, value)`` rows."""
    return scores.unpivot(list(id_columns), list(metrics), "metric", "value")
