"""Export histogram trees as an MLlib model that scores raw features and can be saved."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from panelcast.models.histogram_trees import Node, Tree
from panelcast.sources import files
from panelcast.sources.scratch import new_scratch_path

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def to_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], edges: Sequence[np.ndarray]
) -> GBTRegressionModel:
    """Build a model that sums the trees. MLlib only accepts nodes via a saved model, so write one."""
    path = new_scratch_path(spark, "trees")
    metadata = _build_metadata_json(
        spark, "GBTRegressionModel", numFeatures=len(edges), numTrees=len(trees)
    )
    files.write_text(spark, f"{path}/metadata/part-00000", metadata)
    metadata = _build_metadata_json(spark, "DecisionTreeRegressionModel")
    tree_rows = [
        {"treeID": tree_id, "metadata": metadata, "weights": 1.0}
        for tree_id in range(len(trees))
    ]
    node_rows = [
        {"treeID": tree_id, "nodeData": _build_node_data(node_id, node, edges)}
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    for name, records, schema in (
        ("treesMetadata", tree_rows, _TREES_SCHEMA),
        ("data", node_rows, _NODES_SCHEMA),
    ):
        df = spark.createDataFrame(pa.Table.from_pylist(records), schema)
        df.coalesce(1).write.parquet(f"{path}/{name}")
    return GBTRegressionModel.load(path)


def _build_node_data(
    node_id: int, node: Node, edges: Sequence[np.ndarray]
) -> dict[str, Any]:
    """Build an MLlib node record. Impurity is 0, as predictions and importances do not use it."""
    total = node.n_rows * node.mean
    is_split = node.left > 0
    return {
        "id": node_id,
        "prediction": node.value,
        "impurity": 0.0,
        "impurityStats": [float(node.n_rows), total, total * node.mean],
        "rawCount": node.n_rows,
        "gain": node.gain,
        "leftChild": node.left,
        "rightChild": node.left + 1 if is_split else -1,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": (
                [edges[node.feature][node.cut]] if is_split else []
            ),
            "numCategories": -1,
        },
    }


def _build_metadata_json(
    spark: SparkSession, class_name: str, **extra_metadata: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "sparkVersion": spark.version,
    }
    params = {"paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
    return json.dumps(
        {**header, "uid": "boosted", "timestamp": 0, **params, **extra_metadata}
    )
