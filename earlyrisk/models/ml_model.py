"""Convert trained trees to a Spark ML model by writing them in Spark ML's persistence format."""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from earlyrisk.models.impurity import impurity_gain, gini
from earlyrisk.models.trees import TreeArrays
from earlyrisk.session import (
    new_scratch_path,
    short_lived_scratch,
    run_concurrently,
    create_small_df,
)
from earlyrisk.settings import Settings
from earlyrisk.sources.folders import HadoopFolder

_NODE_DATA_SQL = """struct(
    int(id) as id, double(passes > fails) as prediction, impurity, array(fails, passes) as impurityStats,
    bigint(rows) as rawCount, if(is_leaf, -1D, gain) as gain,
    int(if(is_leaf, -1, left_id)) as leftChild, int(if(is_leaf, -1, right_id)) as rightChild,
    struct(
        int(if(is_leaf, -1, feature)) as featureIndex,
        if(is_leaf, array(), array(threshold)) as leftCategoriesOrThreshold,
        -1 as numCategories) as split) as nodeData"""


@dataclass(frozen=True, eq=False)
class TrainedForestModel:
    """A trained forest that can be saved in Spark ML format without instantiating a Spark ML model.

    Attributes:
        rows: The number of training rows in each node.
    """

    spark: SparkSession
    trees: TreeArrays
    rows: np.ndarray
    features: int
    settings: Settings

    def build(self) -> RandomForestClassificationModel:
        with short_lived_scratch(self.spark):
            self.save(path := new_scratch_path(self.spark))
            return RandomForestClassificationModel.load(path)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.spark
        forest_config = self.settings.forest
        tree_params = {
            "maxDepth": forest_config.max_depth,
            "maxBins": forest_config.max_bins,
            "minInstancesPerNode": forest_config.min_leaf_rows,
            "impurity": "gini",
            "seed": self.settings.seed,
        }

        def build_metadata(
            model_type: str, uid: str, params: dict[str, object], **extra_metadata: int
        ) -> str:
            class_name = (
                f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
            )
            header = {
                "class": class_name,
                "uid": uid,
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
            }
            return json.dumps(
                {**header, "paramMap": params, "defaultParamMap": {}, **extra_metadata}
            )

        ensemble_params = {
            "numTrees": forest_config.trees,
            "featureSubsetStrategy": "sqrt",
            "bootstrap": True,
        }
        dimensions = {
            "numFeatures": self.features,
            "numClasses": 2,
            "numTrees": forest_config.trees,
        }
        forest_metadata = build_metadata(
            "RandomForest", "risk_forest", tree_params | ensemble_params, **dimensions
        )
        tree_metadata = [
            (i, build_metadata("DecisionTree", f"tree_{i}", tree_params), 1.0)
            for i in range(forest_config.trees)
        ]
        tree_metadata_df = create_small_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        nodes_df = spark.createDataFrame(
            _build_node_table(self.trees, self.rows)
        ).selectExpr("int(tree) as treeID", _NODE_DATA_SQL)
        HadoopFolder(spark, f"{path}/metadata").write_text(
            "part-00000", forest_metadata
        )
        run_concurrently(
            spark,
            lambda: tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata"),
            lambda: nodes_df.write.parquet(f"{path}/data"),
        )


def _build_node_table(trees: TreeArrays, row_counts: np.ndarray) -> pa.Table:
    """Build a table of the nodes reachable from the roots, with IDs assigned in pre-order within each tree."""
    layers, (left, right) = trees.layers(), trees.children.T
    parents_by_depth = [nodes[left[nodes] >= 0] for nodes in layers]
    subtree_size = np.ones(len(left), int)
    node_ids = np.zeros(len(left), int)
    tree_ids = np.zeros(len(left), int)
    for nodes in reversed(parents_by_depth):
        subtree_size[nodes] += subtree_size[left[nodes]] + subtree_size[right[nodes]]
    tree_ids[trees.roots] = np.arange(len(trees.roots))
    for nodes in parents_by_depth:
        node_ids[left[nodes]], node_ids[right[nodes]] = (
            node_ids[nodes] + 1,
            node_ids[nodes] + 1 + subtree_size[left[nodes]],
        )
        tree_ids[left[nodes]] = tree_ids[right[nodes]] = tree_ids[nodes]
    columns = {
        "tree": tree_ids,
        "id": node_ids,
        "is_leaf": left < 0,
        "left_id": node_ids[left],
        "right_id": node_ids[right],
        "feature": trees.feature,
        "threshold": trees.threshold,
        "fails": trees.weights[:, 0],
        "passes": trees.weights[:, 1],
        "rows": row_counts,
        "impurity": gini(trees.weights),
        "gain": impurity_gain(trees.weights, trees.weights[left], trees.weights[right]),
    }
    return pa.table(columns).take(np.concatenate(layers))
