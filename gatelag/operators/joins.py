"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, pmod, struct, to_json

BROADCAST_CONF_KEY = "spark.gatelag.broadcastBytes"
_BROADCAST_BYTES = 32 * 2**20
_NUM_SALT_BUCKETS = 4096


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size of ``df`` is within ``spark.gatelag.broadcastBytes`` (default 32 MB).

    This triggers a full scan, so ``df`` should already be materialized.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(_BROADCAST_BYTES))
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``lookup_df`` if it is small enough; otherwise fall back to ``salted_join``."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted ``inner`` or ``left`` join of ``df`` with ``lookup_df``, which must have one row per key.

    The salt is a hash of the ``salt_by`` columns and distributes each key's rows across tasks. Lookup rows are
    replicated only for the salts that occur with their key, so non-skewed keys add little overhead.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(*salt_by), lit(_NUM_SALT_BUCKETS)))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")
