"""Array representation of fitted trees for vectorised batch scoring on executors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from earlyrisk.operators.one_hot import FeatureSpace
from earlyrisk.session import parallel_map, new_scratch_path

# Rows per chunk when traversing all trees at once; small enough for the node indices to fit in the CPU cache.
_ROWS_PER_WALK = 256

# Saving makes several in-memory copies of a model, so larger forests are saved one tree at a time.
MAX_NODES_PER_SAVE = 500_000


def read_model_nodes(spark: SparkSession, model: MLWritable) -> DataFrame:
    """Save a Spark ML tree model to a scratch path and read back its node table."""
    path = new_scratch_path(spark)
    model.save(path)
    return spark.read.parquet(f"{path}/data")


@dataclass(frozen=True, eq=False)
class TreeArrays:
    """A binary classification forest stored as parallel arrays with one entry per node.

    Attributes:
        roots: The index of each tree's root node.
        children: The left and right child indices; -1 for a leaf.
        feature: The split feature index. A row goes right if its value exceeds ``threshold``.
        weights: The total training weight of each class in the node.
    """

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> TreeArrays:
        """Extract the trees from a fitted Spark ML forest."""
        if model.totalNumNodes <= MAX_NODES_PER_SAVE:
            return cls.from_saved(read_model_nodes(spark, model))
        scratch_dir = new_scratch_path(spark)
        trees = model.trees
        parallel_map(
            spark,
            lambda tree_id: trees[tree_id].save(f"{scratch_dir}/{tree_id}"),
            range(len(trees)),
        )
        tree_id_expr = "int(element_at(split(_metadata.file_path, '/'), -3)) as treeID"
        return cls.from_saved(
            spark.read.parquet(f"{scratch_dir}/*/data").selectExpr(
                tree_id_expr, "struct(*) as nodeData"
            )
        )

    @classmethod
    def from_saved(cls, nodes_df: DataFrame) -> TreeArrays:
        """Build the arrays from a saved forest's node table."""
        flat_df = nodes_df.select("treeID", "nodeData.*").selectExpr(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "split.featureIndex",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) as threshold",
            "impurityStats[0] as fails",
            "impurityStats[1] as passes",
        )
        columns = (
            flat_df.toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
            .columns
        )
        _, node_ids, left, right, feature, threshold, *weights = (
            column.to_numpy() for column in columns
        )
        children = (
            np.column_stack([left, right])
            + (np.arange(len(node_ids)) - node_ids)[:, None]
        )
        children[left < 0] = -1
        return cls(
            np.flatnonzero(node_ids == 0),
            children,
            feature,
            threshold,
            np.column_stack(weights),
        )

    @classmethod
    def from_grown(cls, nodes: np.ndarray, thresholds: list[np.ndarray]) -> TreeArrays:
        """Build the arrays from ``nodes`` trained on binned features, given each feature's bin ``thresholds``."""
        is_split = nodes["left"] > 0
        offsets = np.cumsum([0, *map(len, thresholds)])
        children = np.where(is_split[:, None], nodes["left"][:, None] + [0, 1], -1)
        threshold = np.concatenate([*thresholds, [0]])[
            np.where(is_split, offsets[nodes["feature"]] + nodes["bin"], -1)
        ]
        feature = np.where(is_split, nodes["feature"], -1)
        return cls(
            np.flatnonzero(nodes["depth"] == 0),
            children,
            feature,
            threshold,
            nodes["totals"][:, :2],
        )

    def cut_at(self, depth: int) -> TreeArrays:
        """Return the trees truncated as if they had been trained with a maximum depth of ``depth``.

        As in a regular fit, sibling leaves that predict the same class are merged.
        """
        children = self.children.copy()
        predictions = self.weights.argmax(axis=1)
        layers = self.layers()
        for nodes in layers[depth:]:
            children[nodes] = -1
        for nodes in reversed(layers[:depth]):
            parents = nodes[children[nodes, 0] >= 0]
            left, right = children[parents].T
            both_leaves = (children[left, 0] < 0) & (children[right, 0] < 0)
            children[
                parents[both_leaves & (predictions[left] == predictions[right])]
            ] = -1
        return replace(self, children=children)

    def scorer(self, spark: SparkSession, space: FeatureSpace) -> Callable[..., Column]:
        """Return an Arrow UDF that maps the predictors in ``space`` to the probability of class 1.

        Numeric predictors must not be missing. Each distinct split condition is evaluated
        once per row, and rows in a batch that no condition distinguishes are scored once.
        Votes are summed in tree order, so the result matches the Spark ML model exactly.
        """
        layers = self.layers()
        nodes = np.concatenate(layers)
        max_depth = len(layers) - 1
        n_trees = len(self.roots)
        is_split = self.children[nodes, 0] >= 0
        # In breadth-first order, right child = left child + 1. A leaf points to itself, with an always-false condition.
        left_children = np.where(
            is_split, n_trees + 2 * (np.cumsum(is_split) - 1), np.arange(len(nodes))
        )
        thresholds, threshold_ids = np.unique(
            np.where(is_split, self.threshold[nodes], np.inf), return_inverse=True
        )
        split_features = np.where(is_split, self.feature[nodes], 0).astype(np.intp)
        conditions, node_conditions = np.unique(
            split_features * len(thresholds) + threshold_ids, return_inverse=True
        )
        ranges = _splits_to_ranges(
            space,
            conditions // len(thresholds),
            thresholds[conditions % len(thresholds)],
        )
        node_votes = (
            self.weights[nodes]
            / np.maximum(self.weights[nodes].sum(axis=1), np.finfo(float).tiny)[:, None]
        )
        model_bc = spark.sparkContext.broadcast(
            (
                left_children,
                node_conditions,
                node_votes,
                ranges,
                list(space.levels.values()),
            )
        )
        n_numeric = len(space.numeric)

        def predict_probability(*predictors: pa.Array) -> pa.Array:
            left, condition_ids, votes, (predictor_ids, lower, upper), levels = (
                model_bc.value
            )
            level_indices = [
                pc.index_in(
                    categorical, pa.array(known_levels, categorical.type)
                ).fill_null(-1)
                for categorical, known_levels in zip(predictors[n_numeric:], levels)
            ]
            rows = np.column_stack([*predictors[:n_numeric], *level_indices])
            bins = np.empty(rows.shape, np.int32)
            for column in range(rows.shape[1]):
                bin_edges = np.union1d(
                    lower[predictor_ids == column], upper[predictor_ids == column]
                )
                bins[:, column] = bin_edges.searchsorted(rows[:, column])
            row_keys = bins.view(f"V{bins.itemsize * bins.shape[1]}").ravel()
            _, unique_indices, inverse_indices = np.unique(
                row_keys, return_index=True, return_inverse=True
            )
            rows = rows[unique_indices]
            vote_totals = np.empty((len(rows), 2))
            for start in range(0, len(rows), _ROWS_PER_WALK):
                values = rows[start : start + _ROWS_PER_WALK].take(
                    predictor_ids, axis=1
                )
                goes_right = ((values > lower) & (values <= upper)).ravel()
                row_offsets = np.arange(len(values)) * len(predictor_ids)
                current_nodes = np.arange(n_trees)[:, None].repeat(len(values), axis=1)
                for _ in range(max_depth):
                    flat_indices = condition_ids.take(current_nodes, mode="wrap")
                    flat_indices += row_offsets
                    current_nodes = left.take(current_nodes, mode="wrap")
                    current_nodes += goes_right.take(flat_indices, mode="wrap")
                vote_totals[start : start + len(values)] = votes.take(
                    current_nodes, axis=0
                ).sum(axis=0)
            return pa.array(
                (vote_totals[:, 1] / vote_totals.sum(axis=1))[inverse_indices]
            )

        return arrow_udf(predict_probability, "double")

    def layers(self) -> list[np.ndarray]:
        """Return the node indices at each depth, with siblings adjacent."""
        layers, nodes = [], self.roots
        while len(nodes):
            layers.append(nodes)
            children = self.children[nodes].ravel()
            nodes = children[children >= 0]
        return layers


def _splits_to_ranges(
    space: FeatureSpace, features: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each split's predictor index and the (lower, upper] range of values or level indices that go right."""
    widths = [1] * len(space.numeric) + [
        len(levels) for levels in space.levels.values()
    ]
    predictor_ids = np.repeat(np.arange(len(widths)), widths)[features]
    level_indices = features - (np.cumsum(widths) - widths)[predictor_ids]
    is_numeric = predictor_ids < len(space.numeric)
    lower = np.where(is_numeric, thresholds, level_indices - 1 + thresholds)
    return predictor_ids, lower, np.where(is_numeric, np.inf, level_indices)
