"""Tests for SimHash fingerprints, pivot search and connected components, checked against all-pairs brute force."""

import random

import numpy as np
import pytest

from earlyrisk.llm import pivots
from earlyrisk.llm.batches import document_key
from earlyrisk.llm.components import find_connected_components
from earlyrisk.llm.salting import SaltedGroups
from earlyrisk.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from earlyrisk.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    make_documents_df,
    make_prose,
    with_colliding_columns,
)
from tests.support import sort_rows, collect_sorted


def make_mutated_fingerprints(count, seed):
    """Generate chains, ties and near misses by flipping up to four bits of earlier fingerprints; about 2% are random."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.02
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "radius, slice_rows", [(2, 4096), (2, 8), (3, 4096), (0, 4096)]
)
def test_components_match_brute_force(spark, radius, slice_rows):
    fingerprints = make_mutated_fingerprints(1500, radius).tolist()
    ids = random.Random(0).sample(range(9000), 1500)
    members_df = create_small_df(
        spark, list(zip(ids, fingerprints)), "member bigint, fingerprint bigint"
    )
    components_df = cluster_fingerprints(members_df, radius, slice_rows).select(
        "member", "component"
    )
    assert collect_sorted(components_df) == sort_rows(
        zip(ids, brute_force.least_reachable(ids, fingerprints, radius))
    )


def test_candidate_pairs_match_brute_force_pivot_filter(monkeypatch):
    monkeypatch.setattr(pivots, "_PAIRS_AT_ONCE", 500)
    fingerprints = make_mutated_fingerprints(600, 5)
    groups = np.arange(600) % 2
    pivot_distances = pivots.hamming_distance(
        fingerprints[:, None], pivots.RANDOM_PIVOTS
    )
    is_candidate = (
        np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2) <= 2
    ) & (groups[:, None] == groups)
    actual = [
        sorted(pair)
        for a, b in pivots.iter_candidate_pairs(groups, pivot_distances, 2)
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(actual) == np.argwhere(np.triu(is_candidate, 1)).tolist()


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    # Each of these 4096 fingerprints has 78 neighbours within Hamming distance 2.
    assert (
        pivots.find_spanning_edges(spark.range(4096).toDF("fingerprint"), 2).count()
        < 6 * 4096
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 3000)],
        (7000, 7000),
        (5000, 1000),
    ]
    expected = [
        *[(node, 0) for node in range(1, 200)],
        *[(node, 1000) for node in [*range(1001, 3000), 5000]],
    ]
    assert (
        sorted(
            find_connected_components(
                create_small_df(spark, edges, "a bigint, b bigint")
            ).collect()
        )
        == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(8000).selectExpr("if(id < 7990, 0, id) as key", "id")
    joined = (
        SaltedGroups(skewed_df, ["key"], "id")
        .with_summary()
        .selectExpr("id", "spark_partition_id() task")
        .toPandas()
    )
    assert (
        sorted(joined["id"]) == list(range(8000))
        and joined["task"].value_counts().max() < 2400
    )


def test_edge_case_fingerprints_and_groups_match_brute_force(spark):
    groups = near_duplicate_groups(
        with_colliding_columns(make_documents_df(spark, EDGE_CASE_DOCS), "fingerprint")
    ).collect()
    min_doc_ids = {
        brute_force.simhash(None): 100,
        brute_force.simhash(make_prose(901)): 1,
    }
    doc_fingerprints = [
        (doc_id, brute_force.simhash(text)) for doc_id, text in EDGE_CASE_DOCS
    ]
    expected = [
        (doc_id, fingerprint, min_doc_ids.get(fingerprint, doc_id))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = make_prose(7, sentences=400)
    duplicates = [
        (20, long_text),
        (21, long_text.replace("ka", "KA").replace(". ", ".\n")),
        (22, f"{long_text} Extra"),
    ]
    rows = drop_near_duplicates(
        with_colliding_columns(make_documents_df(spark, EDGE_CASE_DOCS + duplicates))
    ).collect()
    assert_colliding_columns_preserved(rows)
    expected = {
        row
        for row in EDGE_CASE_DOCS + duplicates
        if row[0] not in (3, 21, 22, 101, 102) and row != (None, None)
    }
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(expected)


def test_document_keys_do_not_collide_for_distinct_texts_with_null_ids(spark):
    docs_df = spark.range(300_000).selectExpr(
        "bigint(null) as doc_id", "md5(string(id)) as text"
    )
    assert docs_df.select(document_key(docs_df.text)).distinct().count() == 300_000


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
