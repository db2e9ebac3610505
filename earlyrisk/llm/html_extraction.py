"""Main-text extraction from web pages using gradient-boosted trees over DOM nodes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from earlyrisk.errors import InputError
from earlyrisk.llm.batches import (
    Columns,
    map_batches,
    slice_by_bytes,
    to_valid_utf8,
    with_computed_columns,
)
from earlyrisk.llm.html_features import NodeFeatures
from earlyrisk.llm.html_tree import BlockTrees
from earlyrisk.llm.ragged import RaggedArray
from earlyrisk.session import cached, new_scratch_path

_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class NodeModel:
    """A GBT model stored as flat arrays, so one task can both parse and score nodes. Leaves point to themselves."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> NodeModel:
        path = new_scratch_path(spark)
        model.save(path)
        saved_nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        split_exprs = [
            "split.featureIndex",
            "get(split.leftCategoriesOrThreshold, 0)",
            "leftChild",
            "rightChild",
        ]
        nodes = saved_nodes.selectExpr(
            "treeID", "id", "prediction", *split_exprs
        ).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_id, node_id, prediction, feature, threshold, left, right = (
            column.to_numpy() for column in nodes.columns
        )
        roots = np.flatnonzero(node_id == 0)
        children = (
            np.where(left < 0, node_id, [left, right]) + roots[tree_id]
        ).T.ravel()
        values = prediction * np.array(model.treeWeights)[tree_id]
        return cls(
            roots,
            np.maximum(feature, 0),
            threshold,
            children,
            values,
            model.getMaxDepth(),
        )

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's margin: half the log-odds that its node contains main text."""
        total = np.zeros(len(matrix))
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        for root in self.roots:
            current = np.full(len(matrix), root)
            for _ in range(self.depth):
                goes_right = matrix.take(
                    row_offsets + self.features.take(current)
                ) > self.thresholds.take(current)
                current = self.children.take(2 * current + goes_right)
            total += self.values.take(current)
        return total


def fit_node_model(
    labelled_pages: DataFrame,
    max_pages: int = 5000,
    n_trees: int = 20,
    depth: int = 7,
    seed: int = 42,
) -> NodeModel:
    """Train the main-text node classifier on up to ``max_pages`` rows of ``html`` and ``main_text``.

    A block is labelled as main text if it matches a line of ``main_text``.

    Raises:
        InputError: If the pages contain no text to train on.
    """

    def build_training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pages in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["html"])
        ):
            trees = BlockTrees.of(pages["html"].to_pylist())
            main_lines = [
                set((text or "").split("\n")) - {""}
                for text in pages["main_text"].to_pylist()
            ]
            page_indices = np.cumsum(trees.depths == 0) - 1
            features = NodeFeatures(trees)
            labels = features.holding(
                np.array(
                    [
                        text in main_lines[i]
                        for text, i in zip(trees.texts, page_indices)
                    ]
                )
            )
            matrix = features.matrix()[features.chars > 0]
            rows = RaggedArray.of_sizes(
                matrix.ravel(), np.full(len(matrix), matrix.shape[1])
            )
            yield {
                "features": rows.lists,
                "label": labels[features.chars > 0].astype(float),
            }

    pages = labelled_pages.select(
        to_valid_utf8("html").alias("html"),
        to_valid_utf8("main_text").alias("main_text"),
    )
    sample = (
        pages.orderBy(xxhash64("html"))
        .limit(max_pages)
        .repartition(_TRAINING_PARTITIONS)
    )
    nodes = map_batches(
        sample, build_training_rows, "features array<float>, label double"
    )
    with cached(
        nodes.withColumn("features", array_to_vector("features"))
    ) as training_df:
        if not training_df.count():
            raise InputError("The labelled pages have no text to learn from")
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.3,
            minInstancesPerNode=10,
            seed=seed,
        )
        return NodeModel.of(labelled_pages.sparkSession, gbt.fit(training_df))


def select_best_subtrees(trees: BlockTrees, gains: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total gain. Roots are always selected; other nodes require their parent."""
    best_gains = gains.astype(float)
    levels = trees.levels()
    for level in reversed(levels):
        np.add.at(best_gains, trees.parents[level], np.maximum(best_gains[level], 0))
    selected = trees.depths == 0
    for level in levels:
        selected[level] = selected[trees.parents[level]] & (best_gains[level] > 0)
    return selected


def extract_main_text(pages: DataFrame, model: NodeModel) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length in code points, ``n_chars``, without a shuffle.

    Each node's model score is weighted by the text length of its subtree. The
    highest-scoring selection is used, where dropping an element also drops its descendants.

    Input is never truncated. Scripts, styles, form controls and hidden elements are excluded.
    Character references are decoded, whitespace within a block is collapsed, and blocks
    are trimmed and joined with ``\\n`` in document order; ``<br>`` ends a block. Null or
    empty HTML yields an empty string. Rows are processed independently, and duplicate
    rows and other columns are preserved. Empty input returns an empty DataFrame.
    """

    def extract_batch(html: pa.Array) -> Columns:
        trees = BlockTrees.of(html.to_pylist())
        features = NodeFeatures(trees)
        mask = select_best_subtrees(
            trees, model.margins(features.matrix()) * features.chars
        ).tolist()
        spans = zip(trees.roots.tolist(), trees.stops[trees.roots].tolist())
        texts = [
            "\n".join(filter(None, compress(trees.texts[root:stop], mask[root:stop])))
            for root, stop in spans
        ]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return with_computed_columns(
        pages, to_valid_utf8("html"), extract_batch, "text string, n_chars long"
    )
