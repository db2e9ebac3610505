"""Approximate nearest-neighbour search by cosine similarity, using one robustly pruned graph per shard.

Every query searches every shard. To avoid quadratic cost, the shard size grows
with the square root of the row count, up to a limit set by task memory.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from earlyrisk.llm.batches import Columns, repartition_round_robin, map_groups
from earlyrisk.llm.pruned_graph import GraphSettings, PrunedGraph
from earlyrisk.llm.ragged import RaggedArray, ragged_ranges

# For n rows, each shard holds SHARD_FACTOR * sqrt(n) rows, capped at MAX_SHARD_COMPONENTS vector components or edges.
SHARD_FACTOR = 32
MAX_SHARD_COMPONENTS = 2**23
# The beam width for a graph of n nodes is BEAM_FACTOR * sqrt(n), which is enough even for unclustered vectors.
BEAM_FACTOR = 1.5
MIN_BEAM = 64

_QUERY_BATCH_SIZE = 512

_INDEX_SCHEMA = "dimension int, shard int, node int, vector {}, vec_ids array<long>, edges array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int | None = None,
) -> DataFrame:
    """Build a sharded graph index from ``vec_id`` and ``embedding``, returning one row per node.

    Rows are hash-partitioned, so a heavily duplicated vector is spread across all
    shards. Within a shard, identical vectors share one node. A larger ``shard_rows`` makes
    searches cheaper but tasks longer. Duplicate rows are dropped, as are rows with a null id
    and vectors that are null, all zeros, or contain a null or non-finite component.
    """

    def build_shard_graph(shard: pa.Table) -> Columns:
        shard = shard.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        nodes = np.argsort(order)[inverse]
        ids_by_node = RaggedArray.of_sizes(
            shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
            np.bincount(nodes),
        )
        return {
            "dimension": shard["dimension"].to_numpy()[: len(order)],
            "shard": shard["shard"].to_numpy()[: len(order)],
            "node": np.arange(len(order)),
            "vector": _to_list_array(unique_vectors[order]),
            "vec_ids": ids_by_node.lists,
            "edges": _to_list_array(
                PrunedGraph.build(_l2_normalise(unique_vectors[order]), settings).edges
            ),
        }

    n_rows, dimension = vectors.selectExpr(
        "count(*)", "coalesce(avg(array_size(embedding)), 0)"
    ).first()
    max_shard_rows = MAX_SHARD_COMPONENTS / max(dimension, 2 * settings.degree)
    shard_rows = shard_rows or min(SHARD_FACTOR * math.sqrt(n_rows), max_shard_rows)
    n_shards = _parts(n_rows, shard_rows)
    sharded = repartition_round_robin(
        _filter_valid_vectors(vectors).withColumn("shard", _part(n_shards)),
        "shard",
        n_shards,
    )
    return map_groups(
        ["dimension", "shard"],
        build_shard_graph,
        _INDEX_SCHEMA.format(_vector_type(vectors)),
        sharded,
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` needs ``vec_id`` and ``embedding`` and is filtered like the indexed rows;
    other columns are ignored. Queries are split into blocks, shard-sized by default, and each
    block runs a beam search of ``beam_width`` on every shard. ``score`` is the double-precision
    cosine similarity of the original vectors, with ties broken by the smaller id.

    A query never matches its own id or vectors of a different dimension. An id with several
    vectors gets its highest score. Fewer than ``k`` rows are returned if there are too few
    candidates, and none for empty input. ``index`` is read twice, so persist it first.
    """

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> Columns:
        if not len(nodes) or not len(query_block):
            return {}
        nodes = nodes.sort_by("node")
        vectors = _rescale_vectors(_to_matrix(nodes["vector"]))
        ids_by_node = nodes["vec_ids"].combine_chunks()
        graph = PrunedGraph(_l2_normalise(vectors), _to_matrix(nodes["edges"]))
        norms = np.linalg.norm(vectors, axis=1)
        search_width = max(
            beam_width or max(MIN_BEAM, round(BEAM_FACTOR * math.sqrt(len(nodes)))),
            k + 1,
        )

        def search_batch(query_batch: pa.Table) -> pd.DataFrame:
            query_vectors = _rescale_vectors(_to_matrix(query_batch["vector"]))
            candidates = graph.search(_l2_normalise(query_vectors), search_width)
            dot_products = np.array(
                [
                    (vectors[hits] * query).sum(axis=1)
                    for query, hits in zip(query_vectors, candidates)
                ]
            )
            cosines = dot_products / (
                norms[candidates] * np.linalg.norm(query_vectors, axis=1)[:, None]
            )

            # The first k + 1 ids per node suffice: they are sorted, share a score, and at most one is the query's own.
            hits = candidates[candidates >= 0]
            sizes = np.minimum(ids_by_node.value_lengths().to_numpy()[hits], k + 1)
            vec_ids = ids_by_node.values.to_numpy()[
                ragged_ranges(ids_by_node.offsets.to_numpy()[hits], sizes).values
            ]
            query_ids = np.repeat(
                query_batch["vec_id"].to_numpy()[np.nonzero(candidates >= 0)[0]], sizes
            )
            return _top_k_excluding_self(
                query_ids, vec_ids, np.repeat(cosines[candidates >= 0], sizes), k
            )

        batch_starts = range(0, len(query_block), _QUERY_BATCH_SIZE)
        top_k = pd.concat(
            [
                search_batch(query_block.slice(start, _QUERY_BATCH_SIZE))
                for start in batch_starts
            ]
        )
        return {name: top_k[name].to_numpy() for name in top_k}

    n_nodes, n_shards = index.selectExpr(
        "count(*)", "coalesce(max(shard), 0) + 1"
    ).first()
    n_blocks = _parts(
        queries.count(), block_rows or max(n_nodes / n_shards, _QUERY_BATCH_SIZE)
    )
    shards = index.withColumn("block", explode(expr(f"sequence(0, {n_blocks - 1})")))
    blocks = _filter_valid_vectors(queries).withColumn("block", _part(n_blocks))
    blocks = blocks.withColumn("shard", explode(expr(f"sequence(0, {n_shards - 1})")))
    cogroup_key = col("shard") * n_blocks + col("block")
    inputs = [
        repartition_round_robin(
            df.withColumn("visit", cogroup_key), "visit", n_shards * n_blocks
        )
        for df in (shards, blocks)
    ]
    shard_results = map_groups(
        ["dimension", "visit"], search_shard, _RESULT_SCHEMA, *inputs
    )

    scores = (
        shard_results.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _top_k_excluding_self(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pd.DataFrame:
    candidates = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
    ).filter(query_ids != vec_ids)
    ranked = candidates.to_pandas().sort_values(
        ["score", "vec_id"], ascending=[False, True]
    )
    return ranked.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)


def _vector_type(vectors: DataFrame) -> str:
    """Return the vector column type. Float32 is stored and shuffled as is, and only upcast within a task."""
    input_type = vectors.select("embedding").dtypes[0][1]
    return input_type if input_type == "array<float>" else "array<double>"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast(_vector_type(vectors)).alias("vector"),
    )
    is_valid = "vec_id is not null and forall(vector, x -> abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    return rows.where(is_valid).distinct().withColumn("dimension", size("vector"))


def _parts(n_rows: int, rows_per_partition: float) -> int:
    return math.ceil(n_rows / rows_per_partition) if n_rows else 1


def _part(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_partitions)).cast("int")


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return RaggedArray.of_sizes(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    ).lists


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two, to avoid overflow and underflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
