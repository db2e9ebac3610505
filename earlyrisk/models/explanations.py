"""Model explanations for tutors: per-enrolment contributions from the forest and global rules from a shallow tree."""

from __future__ import annotations

from math import ceil

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, get, lit

from earlyrisk.columns import ID_COL, LABEL_COL, NUMERIC_PREDICTORS
from earlyrisk.models.forest import (
    MISSING_VALUE,
    PROBABILITY_COL,
    RiskForest,
    repartition_for_scoring,
)
from earlyrisk.models.holdout import HoldOut
from earlyrisk.models.trees import read_model_nodes
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.one_hot import FeatureSpace
from earlyrisk.operators.sampling import repartition_deterministically
from earlyrisk.plans.enrolments import build_labelled_features
from earlyrisk.plans.model_input import prepare_model_input
from earlyrisk.session import materialize, create_small_df
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

RULE_DEPTH = 4
RULE_MIN_PCT = 2
RULE_BINS = 128

_RULE_SCHEMA = "leaf_id int, feature string, lower_bound double, upper_bound double, n bigint, fail_count bigint, fail_rate double"


def forest_explanations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each enrolment's risk into a base rate and one contribution per predictor.

    Covers both labelled and unlabelled enrolments. See ``compute_risk_contributions`` for the output columns.
    """
    features, feature_space = prepare_model_input(Catalog(spark, source), settings)
    return compute_risk_contributions(
        features, HoldOut(features, feature_space, settings).forest
    )


def compute_risk_contributions(features: DataFrame, forest: RiskForest) -> DataFrame:
    """Return one row per enrolment and ``predictor``, such that ``base_risk`` plus the contributions equals ``risk``.

    Each split on the decision path from a tree's root to the enrolment's leaf changes
    the fail rate. The change is attributed to the split's predictor and averaged
    over the trees. ``position`` 1 is the predictor that adds the most risk.

    Contributions depend only on the leaf, so they are precomputed per leaf and joined as a lookup table.
    """
    predictors = forest.space.predictors
    n_trees = forest.model.getNumTrees
    nodes = read_model_nodes(features.sparkSession, forest.model).selectExpr(
        "treeID as tree",
        "nodeData.*",
        "nodeData.impurityStats[0] / (nodeData.impurityStats[0] + nodeData.impurityStats[1]) as fail_rate",
    )
    leaf_contributions = materialize(
        _build_leaf_paths(nodes, forest.model.getMaxDepth())
        .withColumn("predictor", get(lit(forest.space.origins), "feature_index"))
        .groupBy("tree", "leaf")
        .agg(
            *[
                expr(
                    f"sum(if(predictor = '{name}', change, 0)) / {n_trees} as {name}_credit"
                )
                for name in predictors
            ]
        )
    )
    leaf_assignments = forest.score(
        repartition_for_scoring(features, ID_COL, features.count()), leaves="leaves"
    ).selectExpr(ID_COL, PROBABILITY_COL, "posexplode(leaves) as (tree, leaf)")
    total_contributions = (
        join_lookup(
            leaf_assignments,
            leaf_contributions,
            ["tree", "leaf"],
            "left",
            spread_by=[ID_COL],
        )
        .groupBy(ID_COL)
        .agg(
            expr(f"1 - max({PROBABILITY_COL}) as risk"),
            *[
                expr(f"coalesce(sum({name}_credit), 0D) as {name}_credit")
                for name in predictors
            ],
        )
    )
    base_risk = nodes.filter("id = 0").agg(avg("fail_rate")).scalar().alias("base_risk")
    struct_exprs = [
        f"struct(-{name}_credit as relief, '{name}' as name, string({name}) as value)"
        for name in predictors
    ]
    ranked_contributions = expr(
        f"posexplode(sort_array(array({', '.join(struct_exprs)}))) as (index, line)"
    )
    return (
        total_contributions.join(features, ID_COL)
        .select(ID_COL, "risk", base_risk, ranked_contributions)
        .selectExpr(
            ID_COL,
            "risk",
            "base_risk",
            "line.name as predictor",
            "line.value",
            "-line.relief as contribution",
            "index + 1 as position",
        )
    )


def risk_rules_tree(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a shallow decision tree and extract rules that segment enrolments by risk.

    Each leaf is one rule, with one row per predictor it tests: greater than
    ``lower_bound`` and at most ``upper_bound``. Missing values are imputed as -1.
    """
    labelled_df = materialize(
        build_labelled_features(
            Catalog(spark, source), settings, [ID_COL, *NUMERIC_PREDICTORS]
        )
    )
    n_rows = labelled_df.count()
    if not n_rows:
        return create_small_df(spark, [], _RULE_SCHEMA)
    feature_space = FeatureSpace(NUMERIC_PREDICTORS, {})
    # The variance of a 0/1 label is half its Gini impurity, so a regressor finds the same splits. Spark's
    # classifier would also merge leaves with the same majority class, such as a 55% and a 95% risk.
    tree_model = DecisionTreeRegressor(
        labelCol=LABEL_COL,
        leafCol="leaf",
        maxDepth=RULE_DEPTH,
        maxBins=RULE_BINS,
        minInstancesPerNode=ceil(n_rows * RULE_MIN_PCT / 100),
        seed=settings.seed,
    ).fit(
        feature_space.with_vectors(
            repartition_deterministically(labelled_df, ID_COL, n_rows), MISSING_VALUE
        )
    )

    nodes = read_model_nodes(spark, tree_model).selectExpr(
        "0 as tree", "*", "1 - prediction as fail_rate"
    )
    conditions = (
        _build_leaf_paths(nodes, RULE_DEPTH)
        .groupBy("leaf", get(lit(NUMERIC_PREDICTORS), "feature_index").alias("feature"))
        .agg(
            expr("max(threshold) filter (where goes_right) as lower_bound"),
            expr("min(threshold) filter (where not goes_right) as upper_bound"),
        )
    )
    leaf_counts = (
        tree_model.transform(feature_space.with_vectors(labelled_df, MISSING_VALUE))
        .groupBy(col("leaf").cast("int").alias("leaf"))
        .agg(count("*").alias("n"), expr(f"count_if({LABEL_COL} = 0) as fail_count"))
    )
    return conditions.join(leaf_counts, "leaf").selectExpr(
        "leaf as leaf_id",
        "feature",
        "lower_bound",
        "upper_bound",
        "n",
        "fail_count",
        "fail_count / n as fail_rate",
    )


def _build_leaf_paths(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Return a row per ``tree``, ``leaf`` and ancestor split: ``feature_index``, ``threshold``, ``goes_right``, ``change``.

    Nodes are numbered in pre-order, so a leaf is in the right subtree of a split
    if and only if its id is at least that of the right child.
    """
    current_node = "nodes[element_at(path, -1)]"
    next_node_id = f"if(leaf.id < {current_node}.rightChild, {current_node}.leftChild, {current_node}.rightChild)"
    extended_path = (
        f"if({current_node}.id = leaf.id, path, array_append(path, {next_node_id}))"
    )
    path_to_leaf = f"aggregate(sequence(1, {max_depth}), array(0), (path, level) -> {extended_path})"
    splits_on_path = """transform(slice(path, 2, size(path)), (child, level) -> struct(
        nodes[path[level]].split.featureIndex as feature_index,
        nodes[path[level]].split.leftCategoriesOrThreshold[0] as threshold,
        nodes[path[level]].rightChild = child as goes_right,
        nodes[child].fail_rate - nodes[path[level]].fail_rate as change))"""
    return (
        nodes.groupBy("tree")
        .agg(
            expr(
                "sort_array(collect_list(struct(id, leftChild, rightChild, split, fail_rate))) as nodes"
            )
        )
        .withColumn(
            "paths",
            expr(
                f"transform(filter(nodes, node -> node.leftChild < 0), leaf -> {path_to_leaf})"
            ),
        )
        .selectExpr(
            "tree",
            f"posexplode(transform(paths, path -> {splits_on_path})) as (leaf, splits)",
        )
        .selectExpr("tree", "leaf", "inline(splits)")
    )
