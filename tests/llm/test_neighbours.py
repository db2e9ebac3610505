"""Tests for graph-based approximate nearest neighbour search, checked against brute force."""

import numpy as np
import pytest

from earlyrisk.llm.neighbours import build_index, find_nearest_neighbours
from earlyrisk.llm.pruned_graph import GraphSettings, PrunedGraph
from earlyrisk.session import materialize, create_small_df
from tests.llm import brute_force
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, get_query_plan


def make_vectors_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def test_recall_with_duplicate_vectors_and_dense_cluster(spark, many_partitions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    ids = np.arange(6000)
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 0.02 * vectors[1::6]
    vectors_df = make_vectors_df(spark, list(zip(ids.tolist(), vectors.tolist())))
    index = materialize(build_index(vectors_df, shard_rows=2000))
    assert (
        sorted(row[0] for row in index.selectExpr("explode(vec_ids)").collect())
        == ids.tolist()
    )
    assert index.selectExpr("max(size(vec_ids))").first()[0] < 800

    neighbours = find_nearest_neighbours(
        index, vectors_df.where("vec_id % 50 = 0"), 5, block_rows=50
    ).toPandas()
    recalls = []
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        exact_scores = dict(brute_force.nearest(ids, vectors, query_id, len(ids)))
        recalls.append(len(set(rows["vec_id"]) & set(list(exact_scores)[:5])) / 5)
        assert (
            rows["rank"].tolist() == [1, 2, 3, 4, 5]
            and rows["score"].is_monotonic_decreasing
        )
        assert rows["score"].tolist() == pytest.approx(
            [exact_scores[vec_id] for vec_id in rows["vec_id"]], abs=1e-14
        )
    assert len(recalls) == 120 and np.mean(recalls) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        (9, [2.0, 0.0]),
        (8, [1e300, 0.0]),
        (7, [3.0, 4.0]),
        (7, [0.0, 1.0]),
        (6, [-1e-300, 0.0]),
        (None, [1.0, 0.0]),
        (-50, [1.0, 0.0, 0.0]),
        *[(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
    ]
    vectors_df = with_colliding_columns(make_vectors_df(spark, rows), "vector", "score")
    neighbours_df = find_nearest_neighbours(
        materialize(build_index(vectors_df)), vectors_df.where("vec_id % 50 = 0"), 5
    )
    assert_same_rows(
        neighbours_df.collect(),
        [(0, 1, 8, 1.0), (0, 2, 9, 1.0), (0, 3, 7, 0.6), (0, 4, 6, -1.0)],
    )


def test_builds_one_shard_per_partition_without_extra_shuffle(spark):
    vectors_df = spark.range(600).selectExpr(
        "id as vec_id", "array(sin(id), cos(id)) as embedding"
    )
    index = build_index(vectors_df, shard_rows=50)
    shard_partitions = index.selectExpr("shard", "spark_partition_id()").collect()
    assert set(shard_partitions) == {(shard, shard) for shard in range(12)}
    for df in (index, find_nearest_neighbours(materialize(index), vectors_df, 5)):
        assert "hashpartitioning(dimension" not in get_query_plan(df)


def test_float_vectors_are_stored_as_float_and_scored_as_double(spark):
    scales = np.resize([1e-42, 1.0, 1e37], (60, 1))
    vectors = (np.random.default_rng(2).normal(size=(60, 8)) * scales).astype(
        np.float32
    )
    ids = np.arange(60)
    vectors_df = make_vectors_df(spark, list(zip(ids.tolist(), vectors.tolist())))
    vectors_df = vectors_df.withColumn(
        "embedding", vectors_df.embedding.cast("array<float>")
    )
    index = materialize(build_index(vectors_df))
    neighbours = (
        find_nearest_neighbours(index, vectors_df.where("vec_id = 0"), 5)
        .orderBy("rank")
        .toPandas()
    )
    exact_scores = dict(brute_force.nearest(ids, vectors.astype(np.float64), 0, 5))
    assert dict(index.dtypes)["vector"] == "array<float>" and neighbours[
        "vec_id"
    ].tolist() == list(exact_scores)
    assert neighbours["score"].tolist() == pytest.approx(
        list(exact_scores.values()), abs=1e-14
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert (
        find_nearest_neighbours(
            materialize(build_index(vectors_df)), vectors_df, 5
        ).collect()
        == []
    )


def test_higher_alpha_keeps_more_edges_up_to_max_degree():
    points = np.random.default_rng(1).normal(size=(600, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    strict, relaxed = (
        PrunedGraph.build(points, GraphSettings(degree=24, alpha=alpha))
        for alpha in (1.0, 1.5)
    )
    assert (
        relaxed.edges.shape == (600, 24)
        and (strict.edges >= 0).sum() < 0.7 * (relaxed.edges >= 0).sum()
    )
    for graph in (strict, relaxed):
        assert not (graph.edges == np.arange(600)[:, None]).any()
        assert np.array_equal(graph.search(points, beam=8)[:, 0], np.arange(600))
