"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from earlyrisk.llm.salting import SaltedGroups
from earlyrisk.session import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    No row is emitted for the root itself. The edge count never grows, and a chain of length n
    converges in about log2(n) iterations. Each iteration is materialised to shared storage.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    ).filter("node != other")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) as (node, other)"
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("other > node")
    return larger_neighbours.select(
        col("other").alias("node"), least("least", "node").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = least, node, other) as node", "least as other"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return SaltedGroups(edges, ["node"], "other").with_summary(
        F.min("other").alias("least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) as (node, has_lesser)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_lesser) and count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of ``src[i]`` and ``dst[i]`` within a task, updating ``roots`` in place.

    ``roots`` maps each node to the smallest node in its component.
    """
    while True:
        src, dst = roots[src], roots[dst]
        is_disjoint = src != dst
        if not is_disjoint.any():
            return
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
