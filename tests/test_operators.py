"""Tests comparing DataFrame operators with brute-force results on multi-partition input."""

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from earlyrisk import ForestSettings, Settings
from earlyrisk.columns import ID_COL, LABEL_COL
from earlyrisk.models.forest import RiskForest
from earlyrisk.operators import joins
from earlyrisk.operators.correlation import compute_correlation_matrix, to_double_array
from earlyrisk.operators.crosstab import compute_association
from earlyrisk.operators.density import kernel_densities
from earlyrisk.operators.metrics import compute_classification_report, roc_auc
from earlyrisk.operators.one_hot import (
    FeatureSpace,
    get_indicator_levels,
    index_levels,
    encode_sparse_features,
)
from earlyrisk.operators.quantiles import (
    lower_quantile,
    quantile,
    compute_cumulative_counts,
    with_quantile_bins,
)
from earlyrisk.operators.ranking import with_row_numbers, with_running_totals, top
from earlyrisk.operators.sampling import (
    compute_train_class_sizes,
    with_stratified_split,
)
from earlyrisk.operators.scaling import Standardiser
from earlyrisk.session import create_small_df
from tests.support import assert_same_rows, pairwise_auc, get_query_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit, strategy", [(2**20, "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
def test_lookup_join_matches_plain_join_above_and_below_broadcast_limit(
    spark, monkeypatch, how, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    facts_df = create_small_df(
        spark,
        list(enumerate(["hot"] * 200 + ["twice", "unknown", None])),
        "id int, key string",
    )
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("twice", 2), ("twice", 3), (None, 4)],
        "key string, value int",
    )
    joined_df = joins.join_lookup(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert strategy in get_query_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    facts_df = spark.range(8000).withColumn("key", expr("if(id < 0, 'cold', 'hot')"))
    joined_df = joins.join_lookup(
        facts_df,
        create_small_df(spark, [("hot",)], "key string"),
        ["key"],
        spread_by=["id"],
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2400
    )


def test_running_totals_accumulate_across_partitions(spark):
    randrange = random.Random(1).randrange
    amounts = {
        "hot": [randrange(-5, 9) for _ in range(900)],
        "lone": [4],
        "small": [randrange(9) for _ in range(40)],
    }
    rows = [
        (group, position, amount)
        for group in amounts
        for position, amount in enumerate(amounts[group])
    ]
    df = create_small_df(spark, rows[::-1], "group string, place int, n bigint")
    totals_df = with_running_totals(df, ["group"], ["place"], ["n"]).select(
        "group", "place", "running_n", "total_n"
    )
    expected = [
        (group, position, running_total, sum(values))
        for group, values in amounts.items()
        for position, running_total in enumerate(accumulate(values))
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_row_numbers_support_mixed_sort_directions(spark):
    rows = [("all", i % 3, f"id{i}") for i in range(200)]
    numbered_df = with_row_numbers(
        create_small_df(spark, rows, "g string, risk int, id string"),
        ["g"],
        [desc("risk"), "id"],
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert_same_rows(
        numbered_df.collect(),
        [
            (*row, row_number, 200)
            for row_number, row in enumerate(sorted_rows, start=1)
        ],
    )


def test_top_breaks_ties_by_next_sort_column(spark):
    df = create_small_df(
        spark, [("b", 2), ("c", 1), ("a", 2)], "name string, score int"
    )
    assert collect_sorted(top(df, [desc("score"), "name"], 2)) == [
        ("a", 2, 1),
        ("b", 2, 2),
    ]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    samples = {
        "spread": rng.normal(size=501),
        "ties": rng.integers(0, 4, 90) * 1.0,
        "one": np.array([7.0]),
    }
    rows = [
        (group, value)
        for group in samples
        for value in [*samples[group].tolist(), None]
    ]
    probabilities = [0.0, 0.1, 0.25, 0.5, 1.0]
    cumulative_df = compute_cumulative_counts(
        create_small_df(spark, rows, "group string, value double"), ["group"]
    )
    actual_df = cumulative_df.groupBy("group").agg(
        *map(quantile, probabilities), lower_quantile(3, 10)
    )
    expected = [
        (
            group,
            *np.quantile(values, probabilities).tolist(),
            float(np.quantile(values, 0.3, method="inverted_cdf")),
        )
        for group, values in samples.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize(
    "values, edges, bins",
    [
        ([0, 0, 3, 5, 9, 20], [0, 0.75, 4, 8, 20], [1, 1, 2, 3, 4, 4]),
        ([1, 2, 2, 2, 4, 5, 6, 7, 8], [1, 2, 4, 6, 8], [1, 1, 1, 1, 2, 3, 3, 4, 4]),
    ],
)
def test_quantile_bins_are_right_closed(spark, values, edges, bins):
    df = create_small_df(spark, [(value,) for value in [*values, None]], "x int")
    expected = [
        (value, f"Q{k}", float(edges[k - 1]), float(edges[k]))
        for value, k in zip(values, bins)
    ]
    assert_same_rows(
        with_quantile_bins(df, "x", 4, "bin").collect(), [*expected, (None,) * 4]
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)), columns=["x", "y", "z"]).assign(
        constant=0.1, absent=np.nan
    )
    pdf["y"] += pdf["x"] + 1e4
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    columns = list(pdf)
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_small_df(spark, pdf.replace(np.nan, None).to_numpy().tolist(), schema)

    actual_df = compute_correlation_matrix(
        df.repartition(7), to_double_array(columns), columns
    ).select("name_a", "name_b", "n", "corr")
    pearson = pdf[["x", "y", "z"]].corr().stack().to_dict()
    expected = [
        (a, b, int((pdf[a] + pdf[b]).count()), pearson.get((a, b)))
        for a in columns
        for b in columns
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_correlations_handle_large_offsets_infinity_and_pairwise_constant_columns(
    spark,
):
    base_pdf = pd.DataFrame({"x": [1, 2, 4, 8, 3, 5.0], "y": [2, 1, 7, 6, 2, 9.0]})
    edge_case_values = [
        [0.1, 0.1, 0.1, 0.1, 0.1, 7],
        [1, 2, 3, 4, 5, None],
        [5, 4, 3, 2, 1, np.inf],
    ]
    columns = ["x", "y", "mostly", "partial", "endless"]
    rows = list(zip(base_pdf["x"] + 1e9, base_pdf["y"] - 1e9, *edge_case_values))
    df = create_small_df(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(2)
    actual = {
        (row.name_a, row.name_b): row.corr
        for row in compute_correlation_matrix(
            df, to_double_array(columns), columns
        ).collect()
    }
    assert actual["x", "y"] == pytest.approx(
        base_pdf["x"].corr(base_pdf["y"]), abs=1e-7
    )
    assert actual["endless", "partial"] == pytest.approx(-1)
    assert (
        actual["mostly", "partial"] is None
        and actual["endless", "x"] is None
        and actual["mostly", "mostly"] == 1
    )


def test_roc_auc_matches_pairwise_auc(spark):
    rng = random.Random(4)
    large_group = [
        (label, float(rng.randrange(40) + 5 * label))
        for label in rng.choices([0, 1], k=600)
    ]
    groups = {
        "large": [*large_group, (1, None)],
        "ties": [(0, 0.1), (0, 0.5), (0, 0.8), (1, 0.5), (1, 0.9)],
        "constant": [(0, 1.0), (1, 1.0)],
        "one class": [(1, 0.3)],
        "no scores": [(0, None)],
    }
    df = create_small_df(
        spark,
        [(name, *row) for name in groups for row in groups[name]],
        "g string, y int, s double",
    )
    assert_same_rows(
        roc_auc(df, ["g"], "s", "y").select("g", "roc_auc").collect(),
        zip(groups, [pairwise_auc(*zip(*large_group)), 0.75, 0.5, None, None]),
    )


def test_classification_report(spark):
    df = create_small_df(
        spark, [(0, 0), (0, 0), (0, 1), (1, 0), (1, 1)], "y int, guess int"
    )
    assert_same_rows(
        compute_classification_report(df, "y", "guess").collect(),
        [
            ("fail", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3, 0.6),
            ("pass", 2, 2, 1, 0.5, 0.5, 0.5, 0.6),
            ("macro_avg", 5, 5, 3, 7 / 12, 7 / 12, 7 / 12, 0.6),
            ("weighted_avg", 5, 5, 3, 0.6, 0.6, 0.6, 0.6),
        ],
    )


def test_never_predicted_class_has_zero_precision_recall_and_f1(spark):
    report_df = compute_classification_report(
        create_small_df(spark, [(0, 1), (1, 1)], "y int, guess int"), "y", "guess"
    )
    assert collect_sorted(report_df.where("scope = 'fail'")) == [
        ("fail", 1, 0, 0, 0.0, 0.0, 0.0, 0.5)
    ]


def test_association_for_identical_independent_constant_and_null_columns(spark):
    rows = [(y, str(y), str(other), "same", None) for y in (0, 1) for other in (0, 1)]
    df = create_small_df(
        spark,
        rows,
        "y int, copy string, unrelated string, constant string, absent string",
    )
    assert collect_sorted(compute_association(df, df.columns[1:], "y")) == [
        ("absent", 0, 0, None, None),
        ("constant", 4, 1, None, None),
        ("copy", 4, 2, 4.0, 1.0),
        ("unrelated", 4, 2, 0.0, 0.0),
    ]


def test_kernel_density_integrates_to_class_proportion_and_skips_constant_class(spark):
    rows = [
        (1, value) for value in np.random.default_rng(5).normal(size=300).tolist()
    ] + [(0, 0.1)] * 100
    df = create_small_df(spark, rows, "y int, x double")
    density_pdf = kernel_densities(df, ["x"], "y", 200).orderBy("grid_index").toPandas()
    assert density_pdf["y"].tolist() == [1] * 200
    assert np.trapezoid(density_pdf["density"], density_pdf["x"]) == pytest.approx(
        0.75, abs=1e-3
    )


def test_standardiser_maps_nulls_infinities_and_constants_to_zero(spark):
    df = create_small_df(
        spark,
        [(a, 0.1, None) for a in (1, 3, 5, None, np.inf)],
        "a double, b double, c int",
    )
    z_scores_df = df.select(Standardiser.fit(df, ["a", "b", "c"]).scores())
    assert [row[0] for row in z_scores_df.collect()] == [
        [a, 0, 0] for a in (-1, 0, 1, 0, 0)
    ]


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 4, 1: 7}, {0: 3, 1: 5}),
        ({0: 2, 1: 2}, {0: 2, 1: 1}),
        ({1: 10}, {1: 8}),
        ({0: 1}, {0: 0}),
        ({}, {}),
    ],
)
def test_train_class_sizes_use_largest_remainder_method(sizes, quotas):
    assert compute_train_class_sizes(sizes, 20) == quotas


def test_stratified_split_is_exact_random_and_independent_of_partitioning(spark):
    df = spark.range(10_001).selectExpr(
        "id as number", "concat('e', id) as id", "int(id % 3 = 0) as y"
    )
    split_pdf = (
        with_stratified_split(df, "y", "id", 20, 42)
        .toPandas()
        .set_index("number")
        .sort_index()
    )
    assert split_pdf[
        split_pdf.side == "train"
    ].y.value_counts().to_dict() == compute_train_class_sizes({0: 6667, 1: 3334}, 20)
    assert (
        (split_pdf.side == "test")[:10_000]
        .groupby(lambda index: index // 1000)
        .mean()
        .between(0.15, 0.25)
        .all()
    )

    def get_split_assignments(input_df, seed):
        return (
            with_stratified_split(input_df, "y", "id", 20, seed)
            .toPandas()
            .set_index("number")
            .sort_index()
            .side
        )

    assert get_split_assignments(df.orderBy(desc("id")).repartition(3), 42).equals(
        split_pdf.side
    )
    assert not get_split_assignments(df, 43).equals(split_pdf.side)


def test_one_hot_encoding_drops_first_level_in_code_point_order(spark, tmp_path):
    tilde = "\N{FULLWIDTH TILDE}"
    emoji = "\N{GRINNING FACE}"
    train_df = create_small_df(
        spark,
        [("b", "x"), ("B", "x"), (emoji, "x"), (tilde, "x"), (None, None)],
        "c string, d string",
    )
    FeatureSpace.fit(train_df, ["n"], ["c", "d"]).save(spark, tmp_path)
    feature_space = FeatureSpace.load(spark, tmp_path)
    assert feature_space.names == ["n", "c_b", f"c_{tilde}", f"c_{emoji}"]
    assert feature_space.without(["c"]).names == ["n"]

    rows = [(1, 2, "b", "x"), (2, None, "B", "x"), (3, 0, "new", "y")]
    test_df = create_small_df(spark, rows, "id int, n int, c string, d string")
    vectors = [
        list(row.features.toArray())
        for row in feature_space.with_vectors(test_df, fill=-1.0).collect()
    ]
    assert vectors == [[2, 1, 0, 0], [-1, 0, 0, 0], [0, 0, 0, 0]]
    assert test_df.select(
        feature_space.value("n"), feature_space.value("c_b")
    ).collect() == [(2, 1), (None, 0), (0, 0)]
    levels_df = index_levels(
        get_indicator_levels(train_df, ["c", "d"]), ["c", "d"], first_index=1
    )
    assert [
        row.feature for row in levels_df.orderBy("feature_index").collect()
    ] == feature_space.names[1:]
    sparse_df = encode_sparse_features(test_df, "id", ["n"], ["c", "d"], levels_df)
    assert collect_sorted(sparse_df) == [
        (1, 0, "n", 2.0),
        (1, 1, "c_b", 1.0),
        (2, 0, "n", None),
    ]


def test_forest_handles_high_cardinality_features_as_sparse_vectors(spark):
    df = spark.range(12_000).selectExpr(
        f"string(id) as {ID_COL}",
        f"int(id % 2) as {LABEL_COL}",
        "id % 2 + 1 as n",
        "concat('r', id) as region",
    )
    feature_space = FeatureSpace.fit(df, ["n"], ["region"])
    vector = (
        feature_space.with_vectors(df.where("region = 'r9999'"), fill=-1.0)
        .first()
        .features
    )
    assert (vector.size, vector.indices.tolist(), vector.values.tolist()) == (
        12_000,
        [0, 11_999],
        [2, 1],
    )

    train_df = df.where(f"int({ID_COL}) < 300")
    forest = RiskForest.fit(
        train_df, feature_space, Settings(forest=ForestSettings(trees=1, max_depth=2))
    )
    assert forest.model.numFeatures == 12_000
    assert forest.score(df).where("pass_probability between 0 and 1").count() == 12_000


def test_caching_node_ids_does_not_change_forest_scores(spark):
    df = spark.range(400).selectExpr(
        f"string(id) as {ID_COL}",
        f"int(hash(id) > 0) as {LABEL_COL}",
        "id as a",
        "id % 7 as b",
    )
    feature_space = FeatureSpace(["a", "b"], {})
    configs = [
        ForestSettings(trees=5, max_depth=4, cache_node_ids=cache)
        for cache in (True, False)
    ]
    with_cache, without_cache = (
        collect_sorted(
            RiskForest.fit(df, feature_space, Settings(forest=config)).score(df)
        )
        for config in configs
    )
    assert with_cache == without_cache
