"""Histogram-based training of all trees in a forest at once, one level per pass over the data.

In each pass, every task counts the labels of its rows per active node, candidate
feature and bin. The histograms are shuffled by tree and summed, and only each
node's best split is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earlyrisk.models.binning import BinnedRows
from earlyrisk.models.draws import sample_candidate_features, get_node_queue_order
from earlyrisk.models.impurity import impurity_gain, gini
from earlyrisk.session import cached
from earlyrisk.settings import Settings

# ``totals`` holds the two class weights and the sampled row count. ``left`` is the index of the left child, or 0 for
# a leaf. The left child takes the bins up to and including ``bin``; the right child is at ``left + 1``.
NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("tree", "depth", "left", "feature", "bin")]
    + [("totals", "f8", 3)]
)

_SPLIT_DTYPE = np.dtype(
    [
        ("gain", "f8"),
        ("feature", "i4"),
        ("bin", "i4"),
        ("totals", "f8", 3),
        ("sides", "f8", (2, 3)),
    ]
)

# Limits memory per task. Nodes that don't fit into a pass are deferred to a later one.
MAX_BINS_PER_PASS = 2**24

# Rows per vectorised tree traversal. The chunk size is reduced when there are very many features.
_ROWS_PER_WALK = 32_768
_VALUES_PER_TRAVERSAL = 2**24

_NODES_PER_TASK = 1_000


def grow_trees(rows: BinnedRows, settings: Settings) -> np.ndarray:
    """Train bootstrapped Gini trees and return their nodes, roots first."""
    params = settings.forest
    bin_counts = np.array([len(edges) + 1 for edges in rows.thresholds])
    nodes = np.zeros(params.trees, NODE_DTYPE)
    nodes["tree"] = np.arange(params.trees)
    node_stack, rng_offset = np.arange(params.trees)[::-1], 0
    with cached(rows.blocks):
        while len(node_stack):
            candidates = sample_candidate_features(
                settings.seed, rng_offset, len(node_stack), len(bin_counts)
            )
            n_active = max(
                bin_counts[candidates]
                .sum(axis=1)
                .cumsum()
                .searchsorted(MAX_BINS_PER_PASS, "right"),
                1,
            )
            rng_offset += min(n_active + 1, len(node_stack))
            tree_ids = nodes["tree"][node_stack[:n_active]]
            idx_by_tree = {
                tree: np.flatnonzero(tree_ids == tree)
                for tree in get_node_queue_order(np.unique(tree_ids).tolist())
            }
            active_nodes = {
                tree: (node_stack[idx], candidates[idx])
                for tree, idx in idx_by_tree.items()
            }
            best_splits = _find_best_splits(
                _build_histograms(rows, bin_counts, nodes, active_nodes),
                bin_counts,
                nodes,
                active_nodes,
                params.min_leaf_rows,
            )

            node_ids = node_stack[np.concatenate(list(idx_by_tree.values()))]
            nodes["totals"][node_ids] = best_splits["totals"]
            should_split = (best_splits["gain"] > 0) & (
                nodes["depth"][node_ids] < params.max_depth
            )
            children = _apply_splits(
                nodes, node_ids[should_split], best_splits[should_split]
            )
            is_splittable = (children["depth"] < params.max_depth) & (
                abs(gini(children["totals"])) >= np.finfo(float).eps
            )
            node_stack = np.concatenate(
                [
                    len(nodes) + np.flatnonzero(is_splittable)[::-1],
                    node_stack[n_active:],
                ]
            )
            nodes = np.concatenate([nodes, children])
    return nodes


def _apply_splits(
    nodes: np.ndarray, parents: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Record the splits on ``parents`` in place and return their children, which must be appended to ``nodes``."""
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    nodes["feature"][parents], nodes["bin"][parents] = splits["feature"], splits["bin"]
    children = np.zeros(2 * len(parents), NODE_DTYPE)
    children["tree"], children["depth"] = (
        nodes["tree"][parents].repeat(2),
        nodes["depth"][parents].repeat(2) + 1,
    )
    children["totals"] = splits["sides"].reshape(-1, 3)
    return children


def _build_histograms(
    rows: BinnedRows,
    bin_counts: np.ndarray,
    nodes: np.ndarray,
    active_nodes: dict[int, tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Aggregate ``counts`` and ``weights`` per ``tree`` and ``part``, by active node, candidate feature, bin and label."""
    code_type = rows.code_type
    is_weighted = rows.weighted
    n_trees = nodes["tree"].max() + 1
    n_numeric = len(rows.space.numeric)
    n_codes = len(rows.space.predictors) + 1
    row_stride = len(bin_counts) + 1
    chunk_size = min(_ROWS_PER_WALK, _VALUES_PER_TRAVERSAL // row_stride + 1)
    depth_by_tree = {
        tree: nodes["depth"][node_ids].max()
        for tree, (node_ids, _) in active_nodes.items()
    }
    # Feature values are encoded as 2 * bin + label. Leaf nodes point to themselves.
    is_internal = nodes["left"] > 0
    traversal_arrays = (
        np.where(is_internal, nodes["left"], np.arange(len(nodes), dtype=np.int32)),
        nodes["feature"].copy(),
    )
    thresholds = np.where(
        is_internal, 2 * nodes["bin"].astype(code_type) + 1, np.iinfo(code_type).max
    )
    # Rows in inactive nodes map to slot 0, which counts them by the first feature in padding cells that are never emitted.
    padding = 2 * bin_counts[0]

    def encode_values(codes: np.ndarray) -> np.ndarray:
        values = np.zeros((len(codes), row_stride), code_type)
        values[:, :n_numeric] = 2 * codes[:, 1 : n_numeric + 1]
        np.put_along_axis(values, codes[:, n_numeric + 1 :], 2, axis=1)
        return (values + codes[:, :1]).ravel()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        left_child, split_feature = (
            array.astype(np.intp) for array in traversal_arrays
        )
        slot_by_node = np.zeros(len(left_child), np.intp)
        layouts = {}
        counts = {}
        weights = {}
        for tree, (node_ids, candidates) in active_nodes.items():
            slot_by_node[node_ids] = np.arange(len(node_ids)) + 1
            hist_sizes = 2 * bin_counts[candidates]
            offsets = (
                padding + hist_sizes.cumsum().reshape(hist_sizes.shape) - hist_sizes
            )
            layouts[tree] = np.pad(
                np.stack([candidates.T, offsets.T], axis=1), [(0, 0), (0, 0), (1, 0)]
            ).copy()
            counts[tree] = np.zeros(padding + hist_sizes.sum(), np.int32)
            weights[tree] = np.zeros(padding + hist_sizes.sum() * is_weighted)

        def update_histograms(
            tree: int,
            values: np.ndarray,
            sample_counts: np.ndarray,
            row_weights: np.ndarray,
        ) -> None:
            in_bag_idx = np.flatnonzero(sample_counts != 0)
            sample_counts = sample_counts.take(in_bag_idx).astype(np.int32)
            row_offsets = in_bag_idx * row_stride
            row_weights = (
                sample_counts * row_weights.take(in_bag_idx) if is_weighted else None
            )
            node = np.full(len(in_bag_idx), tree)
            for _ in range(depth_by_tree[tree]):
                value_idx = split_feature.take(node, mode="wrap")
                value_idx += row_offsets
                goes_right = values.take(value_idx, mode="wrap") > thresholds.take(
                    node, mode="wrap"
                )
                node = left_child.take(node, mode="wrap")
                node += goes_right
            slot = slot_by_node.take(node, mode="wrap")
            for feature, offset in layouts[tree]:
                value_idx = feature.take(slot, mode="wrap")
                value_idx += row_offsets
                hist_idx = offset.take(slot, mode="wrap")
                hist_idx += values.take(value_idx, mode="wrap")
                np.add.at(counts[tree], hist_idx, sample_counts)
                if is_weighted:
                    np.add.at(weights[tree], hist_idx, row_weights)

        def flush_histograms(partition_id: int) -> Iterator[pa.RecordBatch]:
            for tree in active_nodes:
                serialized = {
                    "counts": [counts[tree][padding:].tobytes()],
                    "weights": [weights[tree][padding:].tobytes()],
                }
                counts[tree][:] = weights[tree][:] = 0
                yield pa.record_batch(
                    {
                        "tree": pa.array([tree], pa.int32()),
                        "part": [partition_id],
                        **serialized,
                    }
                )

        block = None
        for block in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            codes = np.frombuffer(block["codes"], code_type).reshape(-1, n_codes)
            sample_counts = np.frombuffer(block["counts"], np.uint8).reshape(
                n_trees, -1
            )
            for start in range(0, len(codes), chunk_size):
                chunk = slice(start, min(start + chunk_size, len(codes)))
                values = encode_values(codes[chunk])
                for tree in active_nodes:
                    update_histograms(
                        tree,
                        values,
                        sample_counts[tree, chunk],
                        np.frombuffer(block["weights"])[chunk],
                    )
            # Flush weights per block so that floating-point rounding doesn't depend on which blocks share a task.
            if is_weighted:
                yield from flush_histograms(block["part"])
        if block and not is_weighted:
            yield from flush_histograms(block["part"])

    return rows.blocks.mapInArrow(
        aggregate_partition, "tree int, part long, counts binary, weights binary"
    )


def _find_best_splits(
    histograms: DataFrame,
    bin_counts: np.ndarray,
    nodes: np.ndarray,
    active_nodes: dict[int, tuple[np.ndarray, np.ndarray]],
    min_leaf_rows: int,
) -> np.ndarray:
    """Return the split with the highest impurity gain for each active node, in order. Ties go to the first split."""
    totals_by_tree = {
        tree: nodes["totals"][node_ids] for tree, (node_ids, _) in active_nodes.items()
    }

    def find_tree_splits(
        tree: int, counts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        candidates = active_nodes[tree][1]
        totals = totals_by_tree[tree]
        sizes = bin_counts[candidates].ravel()
        node_sizes = bin_counts[candidates].sum(axis=1)
        offsets = sizes.cumsum() - sizes
        node_offsets = node_sizes.cumsum() - node_sizes
        left = np.empty((sizes.sum(), 3))
        left[:, :2], left[:, 2] = (weights if len(weights) else counts).reshape(
            -1, 2
        ), counts[::2] + counts[1::2]
        for bin_idx in range(1, sizes.max()):
            idx = offsets[sizes > bin_idx] + bin_idx
            left[idx] += left[idx - 1]
        right = left[offsets + sizes - 1].repeat(sizes, axis=0) - left
        if not totals.any():
            # A root has no totals yet, so derive them from its histogram.
            totals = (left + right)[[offsets[np.argmax(sizes > 1)]]]
        gain = impurity_gain(totals.repeat(node_sizes, axis=0), left, right)
        gain[np.minimum(left[:, 2], right[:, 2]) < min_leaf_rows] = -np.inf
        max_gain_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, node_offsets).repeat(node_sizes)
        )
        idx = max_gain_idx[max_gain_idx.searchsorted(node_offsets)]
        candidate_idx = offsets.searchsorted(idx, "right") - 1
        best = np.zeros(len(idx), _SPLIT_DTYPE)
        best["gain"], best["feature"], best["bin"] = (
            gain[idx],
            candidates.ravel()[candidate_idx],
            idx - offsets[candidate_idx],
        )
        best["totals"], best["sides"] = totals, np.stack(
            [left[idx], right[idx]], axis=1
        )
        return best

    def merge_and_find_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree, partial_hists in groupby(
            (hist for batch in batches for hist in batch.to_pylist()),
            itemgetter("tree"),
        ):
            counts = weights = np.int64(0)
            for hist in partial_hists:
                counts = counts + np.frombuffer(hist["counts"], np.int32)
                weights = weights + np.frombuffer(hist["weights"])
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "splits": [find_tree_splits(tree, counts, weights).tobytes()],
                }
            )

    parallelism = histograms.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        parallelism,
        len(active_nodes),
        sum(map(len, totals_by_tree.values())) // _NODES_PER_TASK + 1,
    )
    partitioned_df = histograms.repartitionById(
        n_partitions, "tree"
    ).sortWithinPartitions("tree", "part")
    splits_by_tree = dict(
        partitioned_df.mapInArrow(
            merge_and_find_splits, "tree long, splits binary"
        ).collect()
    )
    return np.concatenate(
        [np.frombuffer(splits_by_tree[tree], _SPLIT_DTYPE) for tree in active_nodes]
    )
