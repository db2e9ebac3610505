"""Tests for batched, histogram-based tree training against Spark ML's RandomForestClassifier."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import expr

from earlyrisk import ForestSettings, Settings, models
from earlyrisk.columns import ID_COL, LABEL_COL
from earlyrisk.models import draws, growing
from earlyrisk.models.forest import MISSING_VALUE, RiskForest
from earlyrisk.models.trees import TreeArrays
from earlyrisk.operators.one_hot import FeatureSpace
from earlyrisk.operators.sampling import repartition_deterministically

FEATURE_SPACE = FeatureSpace(
    ["a", "b", "constant"], {"unused": [], "region": ["r1", "r2", "r3", "unseen"]}
)
TINY_FOREST_SETTINGS = Settings(forest=ForestSettings(trees=3, max_depth=2))


def make_enrolments_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"string(id) as {ID_COL}",
        f"int(pmod(hash(id), 9) + id % 7 + id % 5 > 9) as {LABEL_COL}",
        "if(id % 50 = 0, double('infinity'), hash(id, 1) % 500) as a",
        "nullif(id % 7, 3) as b",
        "4 as constant",
        "concat('r', nullif(id % 5, 0)) as region",
        "'x' as unused",
        "(1 + id % 3) / 4 as weight",
    )


@pytest.mark.parametrize(
    "count, weight, settings",
    [
        (11_000, None, Settings(forest=ForestSettings(trees=40, max_depth=5))),
        (
            1_500,
            "weight",
            Settings(
                seed=-7, forest=ForestSettings(trees=4, max_depth=6, min_leaf_rows=20)
            ),
        ),
        (
            900,
            None,
            Settings(forest=ForestSettings(trees=1, max_depth=4, max_bins=300)),
        ),
        (20, None, Settings(forest=ForestSettings(trees=40, max_depth=8))),
    ],
)
def test_batched_training_produces_same_trees_as_spark_ml(
    spark, monkeypatch, count, weight, settings
):
    df = make_enrolments_df(spark, count)
    forest_settings = settings.forest
    expected = RandomForestClassifier(
        labelCol=LABEL_COL,
        weightCol=weight or "",
        numTrees=forest_settings.trees,
        maxDepth=forest_settings.max_depth,
        minInstancesPerNode=forest_settings.min_leaf_rows,
        maxBins=forest_settings.max_bins,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
    ).fit(
        FEATURE_SPACE.with_vectors(
            repartition_deterministically(df, ID_COL, count), MISSING_VALUE
        )
    )
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("Counted row by row")
    )
    monkeypatch.setattr(growing, "_ROWS_PER_WALK", 700)
    model = RiskForest.fit(df, FEATURE_SPACE, settings, weight).model
    np.testing.assert_equal(
        vars(TreeArrays.of(spark, model)), vars(TreeArrays.of(spark, expected))
    )
    assert model.featureImportances == expected.featureImportances


@pytest.mark.parametrize(
    "column, value",
    [(LABEL_COL, "2"), (LABEL_COL, "null"), ("weight", "-1"), ("weight", "'nan'")],
)
def test_invalid_labels_and_weights_are_rejected(spark, column, value):
    df = make_enrolments_df(spark, 20).withColumn(
        column, expr(f"if({ID_COL} = '3', double({value}), {column})")
    )
    with pytest.raises(ValueError, match="Labels must be 0 or 1"):
        RiskForest.fit(df, FEATURE_SPACE, TINY_FOREST_SETTINGS, "weight")


def test_oversized_bootstrap_cache_gives_same_forest(spark):
    df = make_enrolments_df(spark, 1_500)
    uncached, cached = (
        RiskForest.fit(df, FEATURE_SPACE, TINY_FOREST_SETTINGS, None, cache)
        for cache in (None, draws.BootstrapCache(spark, 9_000))
    )
    np.testing.assert_equal(vars(cached.trees), vars(uncached.trees))


@pytest.mark.parametrize(
    "experiment",
    [
        models.feature_group_ablation,
        models.forest_cross_validation,
        models.accuracy_by_cutoff,
        models.forward_validation,
        models.class_weighted_forest,
    ],
)
def test_experiment_draws_bootstrap_samples_once(
    spark, planted, monkeypatch, experiment
):
    original_bootstrap_counts = draws.bootstrap_counts
    calls = []
    monkeypatch.setattr(
        draws,
        "bootstrap_counts",
        lambda *args: calls.append(args) or original_bootstrap_counts(*args),
    )
    assert experiment(spark, planted, TINY_FOREST_SETTINGS).count() and len(calls) == 1
