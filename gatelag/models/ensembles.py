"""Build an MLlib ensemble from given trees, by way of MLlib's format for saved models."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import PredictionModel
from pyspark.sql import SparkSession

from gatelag.schema import FEATURES
from gatelag.sources.scratch import create_scratch_folder
from gatelag.sources.tables import create_small_dataframe

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""
# How a leaf's record ends.
NO_SPLIT = -1.0, -1, -1, (-1, [], -1)


def load_ensemble(
    spark: SparkSession,
    kind: type[PredictionModel],
    tree_kind: type[PredictionModel],
    trees: Sequence[tuple[float, Sequence[tuple]]],
    params: Mapping,
    **details: int,
) -> PredictionModel:
    """A model of some ``kind`` from its trees' weights and node records. ``params`` include the ``impurity``."""

    def metadata(own_kind: type, own_params: Mapping, **own_details: int) -> str:
        name = own_kind.__name__
        package = own_kind.__module__.replace("pyspark", "org.apache.spark")
        identity = {"class": f"{package}.{name}", "uid": f"{name}_{uuid.uuid4().hex}"}
        common = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "numFeatures": len(FEATURES),
            "defaultParamMap": {},
        }
        return json.dumps(
            identity | common | {"paramMap": dict(own_params)} | own_details
        )

    whole = [(metadata(kind, params, numTrees=len(trees), **details),)]
    tree_params = {
        name: value for name, value in params.items() if hasattr(tree_kind, name)
    }
    weights = [
        (no, metadata(tree_kind, tree_params), weight)
        for no, (weight, _) in enumerate(trees)
    ]
    nodes = [
        (no, record) for no, (_, records) in enumerate(trees) for record in records
    ]
    folder = create_scratch_folder(spark, "ensemble")
    try:
        create_small_dataframe(spark, whole, "value string").coalesce(1).write.text(
            str(folder / "metadata")
        )
        create_small_dataframe(spark, weights, _TREE_SCHEMA).coalesce(1).write.parquet(
            str(folder / "treesMetadata")
        )
        create_small_dataframe(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
            str(folder / "data")
        )
        return kind.read().session(spark).load(str(folder))
    finally:
        folder.remove_temporary()
