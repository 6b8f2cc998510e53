"""Frequency-ordered indexing and one-hot encoding of categorical fields.

Dirty data can make a field's cardinality unbounded, so the index is joined as a table rather than collected to
the driver. Only a subset of known size is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    from_json,
    octet_length,
)
from pyspark.sql.types import StructType

from gatelag.operators.cleaning import all_not_null
from gatelag.operators.counting import value_counts
from gatelag.schema import CATEGORY_FIELDS
from gatelag.sources.scratch import materialize
from gatelag.sources.tables import create_small_dataframe

BROADCAST_BYTES = 32 * 2**20
# Per-entry overhead in a broadcast table, in addition to the string itself.
_ENTRY_OVERHEAD_BYTES = 64
# MLlib's OneHotEncoder is faster, but it stores schema metadata for every vector slot.
_MOST_NAMED_SLOTS = 100_000


@dataclass(frozen=True)
class VocabularySize:
    values: int
    total_bytes: int
    largest_entry_bytes: int


@dataclass(frozen=True)
class CategoryIndex:
    """Index table of ``(field_name, category_value, idx, n)``; ``idx`` is 0-based, by descending ``n``, then value."""

    table: DataFrame
    sizes: dict[str, VocabularySize]

    @classmethod
    def fit(
        cls, flights: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS
    ) -> CategoryIndex:
        """Index all ``fields`` in one scan.

        Value counts are range-partitioned, then sorted and numbered within each partition. Offsetting each
        partition by the sizes of the preceding ones gives global ranks without a window over an entire field.
        """
        sort_keys = ["field_name", desc("n"), "value"]
        sorted_df = (
            value_counts(flights, fields)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        numbered = materialize(
            sorted_df.selectExpr(
                "*",
                "spark_partition_id() AS block",
                "monotonically_increasing_id() AS place",
            ),
            "index",
        )
        entry_bytes = octet_length("value") + _ENTRY_OVERHEAD_BYTES
        partition_stats = numbered.groupBy("field_name", "block").agg(
            F.min("place").alias("start"),
            count("*").alias("values"),
            F.sum(entry_bytes).alias("total_bytes"),
            F.max(entry_bytes).alias("largest"),
        )
        # Safe to collect: about one row per shuffle partition, regardless of cardinality.
        partition_stats = sorted(partition_stats.collect())

        sizes, offsets = {}, []
        for field in fields:
            field_stats = [
                stats for stats in partition_stats if stats.field_name == field
            ]
            start_ranks = list(
                accumulate((stats.values for stats in field_stats), initial=0)
            )
            offsets += [
                (field, stats.block, rank - stats.start)
                for stats, rank in zip(field_stats, start_ranks)
            ]
            sizes[field] = VocabularySize(
                values=start_ranks[-1],
                total_bytes=sum(stats.total_bytes for stats in field_stats),
                largest_entry_bytes=max(
                    (stats.largest for stats in field_stats), default=0
                ),
            )
        offsets_df = create_small_dataframe(
            flights.sparkSession, offsets, "field_name string, block int, shift bigint"
        )
        ranked = numbered.join(broadcast(offsets_df), ["field_name", "block"])
        return cls(
            ranked.selectExpr(
                "field_name",
                "value AS category_value",
                "int(place + shift) AS idx",
                "n",
            ),
            sizes,
        )

    @property
    def index_columns(self) -> list[str]:
        return [f"{field}_idx" for field in self.sizes]

    def look_up(
        self,
        rows: DataFrame,
        id_column: str = "flight_id",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``<field>_idx`` per categorical field, null for unseen values. Also supports streaming DataFrames."""
        for field in self.sizes:
            rows = self._look_up_field(rows, field, id_column, broadcast_bytes)
        return rows

    def encode(self, rows: DataFrame, id_column: str = "flight_id") -> DataFrame:
        """Add ``<field>_idx`` per categorical field and drop rows with unseen values."""
        return self.look_up(rows, id_column).where(all_not_null(self.index_columns))

    def one_hot(self, rows: DataFrame, id_column: str = "flight_id") -> DataFrame:
        """Add a sparse ``<field>_vec`` per field, with one slot per indexed value. Unseen values get a zero vector."""
        encoded = self.look_up(rows, id_column)
        for field, size in self.sizes.items():
            encode = (
                _one_hot_encode_named
                if 0 < size.values <= _MOST_NAMED_SLOTS
                else _one_hot_encode_unnamed
            )
            encoded = encode(encoded, f"{field}_idx", f"{field}_vec", size.values)
        return encoded.select(*rows.columns, *[f"{field}_vec" for field in self.sizes])

    def _look_up_field(
        self, rows: DataFrame, field: str, id_column: str, broadcast_bytes: int
    ) -> DataFrame:
        size, idx_col = self.sizes[field], f"{field}_idx"
        entries = self.table.where(col("field_name") == field)
        lookup_df = entries.selectExpr(
            f"category_value AS {field}", f"idx AS {idx_col}"
        )
        if size.total_bytes <= broadcast_bytes:
            return rows.join(broadcast(lookup_df), field, "left")

        # Broadcast-join the most frequent values to avoid skew. Matched rows are then shuffled by their own id,
        # so only rows with rare values are partitioned by value.
        frequent_lookup_df = lookup_df.where(
            col(idx_col) < broadcast_bytes // size.largest_entry_bytes
        )
        fallback_lookup_df = entries.selectExpr(
            "concat('value:', category_value) AS lookup_key", "idx AS rare_idx"
        )
        lookup_key = f"if({idx_col} IS NULL AND {field} IS NOT NULL, concat('value:', {field}), string({id_column}))"
        return (
            rows.join(broadcast(frequent_lookup_df), field, "left")
            .withColumn("lookup_key", expr(lookup_key))
            .join(fallback_lookup_df.hint("merge"), "lookup_key", "left")
            .withColumn(idx_col, coalesce(idx_col, "rare_idx"))
            .drop("lookup_key", "rare_idx")
        )


def _one_hot_encode_named(
    rows: DataFrame, index: str, target: str, slots: int
) -> DataFrame:
    # Map unseen values to an extra last slot, which the encoder drops. Declaring the cardinality in the column
    # metadata saves the encoder a pass over the data.
    prepared = rows.fillna({index: slots}).withMetadata(
        index, {"ml_attr": {"type": "nominal", "num_vals": slots + 1}}
    )
    return (
        OneHotEncoder(inputCol=index, outputCol=target)
        .fit(prepared)
        .transform(prepared)
    )


def _one_hot_encode_unnamed(
    rows: DataFrame, index: str, target: str, slots: int
) -> DataFrame:
    # from_json is the only built-in function that can construct a sparse vector from its components.
    entries_sql = f"array_compact(array({index})) AS indices, array_repeat(1, int({index} IS NOT NULL)) AS values"
    vector_json = expr(
        f"to_json(struct(struct(0 AS type, {slots} AS size, {entries_sql}) AS code))"
    )
    encoded = rows.withColumn(
        target, from_json(vector_json, StructType().add("code", VectorUDT()))["code"]
    )
    return encoded.withMetadata(target, {"ml_attr": {"num_attrs": slots}})
