"""Row keys for joining per-document results back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64

from gatelag.operators.joins import fits_broadcast


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Keys sort by id, nulls last."""
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def filter_by_key(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join of their ``row_key`` against the ``key`` column of ``keys``.

    The documents are shuffled only if the measured size of the keys is too large to broadcast.
    """
    join_keys = keys.select("key")
    if fits_broadcast(join_keys):
        join_keys = broadcast(join_keys)
    return docs.join(
        join_keys, row_key(docs[id_column], docs[text_column]) == join_keys["key"], how
    )
