"""Deterministic train/test split and cross-validation fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SEED = 42
TRAIN_PERCENT = 70
FOLDS = (0, 1, 2)


def with_split(
    df: DataFrame,
    id_column: str = "flight_id",
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add the ``is_train`` and ``fold`` columns. ``fold`` is null for test rows.

    Both are derived from an MD5 hash of the row id. This requires no shuffle, and a row's assignment is stable
    regardless of partitioning, other rows or task retries.
    """
    hash_sql = f"bigint(conv(substr(md5(concat('{seed}:', string({id_column}))), 1, 8), 16, 10))"
    is_train_sql = f"draw % 100 < {train_percent}"
    fold_sql = f"if({is_train_sql}, int(draw DIV 100 % {len(FOLDS)}), NULL)"
    split_columns = {"is_train": expr(is_train_sql), "fold": expr(fold_sql)}
    return df.withColumn("draw", expr(hash_sql)).withColumns(split_columns).drop("draw")
