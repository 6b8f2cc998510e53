"""Distributed connected components. The graph does not have to fit in a single task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, stack, xxhash64

from gatelag.operators.joins import salted_join
from gatelag.sources.scratch import ScratchTables


def connected_components(
    edges: DataFrame, scratch: ScratchTables, edges_per_task: int
) -> DataFrame:
    """Map each node to its component's smallest node, given materialized edges ``(node, root)`` with ``node > root``.

    The smallest node has no row of its own. Each iteration hash-partitions the edges by their larger endpoint,
    contracts each partition to stars, and then repoints every edge to its root's root (pointer jumping). Depths
    halve, the edge count never grows, and a high-degree node's edges stay spread across all tasks. Every iteration
    is checkpointed in ``scratch`` to truncate the lineage.
    """
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        grouped_edges = edges.withColumn(
            "share", pmod(xxhash64("node"), lit(num_partitions))
        ).groupBy("share")
        stars_df = scratch.store(
            grouped_edges.applyInArrow(_contract_to_stars, "node long, root long"),
            "components",
        )
        if _has_converged(stars_df):
            return stars_df
        parents_df = (
            stars_df.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        joined_df = salted_join(stars_df, parents_df, "root", ["node"], "left")
        edges = joined_df.select("node", coalesce("above", "root").alias("root"))


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: no leaf has multiple roots or is itself a root."""
    endpoints_df = stars_df.select(
        stack(lit(2), "node", lit(1), "root", lit(0)).alias("end", "is_leaf")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return degrees_df.where("is_leaf = 1 AND edges > 1").count() == 0


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
