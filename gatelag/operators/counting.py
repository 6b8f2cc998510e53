"""Aggregate multiple fields in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from gatelag.sources.tables import create_small_dataframe


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into ``(field_name, value)`` rows, retaining the ``keep`` columns."""
    return df.unpivot(list(keep), list(fields), "field_name", "value")


def value_counts(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, field_name, value, n)`` per distinct value, with partial aggregation before the shuffle."""
    return (
        unpivot_fields(df, fields, by)
        .groupBy(*by, "field_name", "value")
        .agg(count("*").alias("n"))
    )


def pad_with_all_fields(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Append a null-filled row per field so that fields with no values still appear in per-field aggregations."""
    fields_df = create_small_dataframe(
        counts.sparkSession, [[name] for name in fields], "field_name string"
    )
    return counts.unionByName(fields_df, allowMissingColumns=True)
