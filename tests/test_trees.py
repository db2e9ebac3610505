"""Tests for vectorized scoring from a forest's node arrays, using Spark ML predictions as the reference."""

from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import explode, lit

from earlyrisk import ForestSettings, Settings, models
from earlyrisk.columns import ID_COL, LABEL_COL, PREDICTORS
from earlyrisk.models import trees
from earlyrisk.models.forest import MISSING_VALUE, PROBABILITY_COL, RiskForest
from earlyrisk.models.importance import build_permuted_variants
from earlyrisk.operators.one_hot import FeatureSpace
from tests.support import get_query_plan, collect_sorted

FEATURE_SPACE = FeatureSpace(["a", "b"], {"unused": [], "region": ["r1", "r2", "r3"]})


def fit_forest(rows, depth):
    return RiskForest.fit(
        rows, FEATURE_SPACE, Settings(forest=ForestSettings(trees=12, max_depth=depth))
    )


def score_with_spark_ml(forest, rows):
    scored_df = forest.model.transform(forest.space.with_vectors(rows, MISSING_VALUE))
    return collect_sorted(scored_df.select(ID_COL, vector_to_array("probability")[1]))


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(900, numPartitions=2).selectExpr(
        f"string(id) as {ID_COL}",
        f"int(pmod(hash(id), 9) + id % 7 + id % 5 > 9) as {LABEL_COL}",
        "if(id % 50 = 0, double('infinity'), id) as a",
        "nullif(id % 7, 0) as b",
        "concat('r', nullif(id % 5, 0)) as region",
        "'x' as unused",
    )


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows, depth=7)


@pytest.mark.parametrize("depth", [1, 3, 5, 7])
def test_truncated_forest_matches_forest_trained_to_same_depth(
    spark, rows, forest, depth
):
    assert collect_sorted(
        rows.select(ID_COL, forest.probability(spark, depth))
    ) == score_with_spark_ml(fit_forest(rows, depth), rows)


def test_large_forest_is_extracted_one_tree_at_a_time(spark, rows, forest, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES_PER_SAVE", 0)
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "save",
        lambda *_: pytest.fail("Saved as a whole"),
    )
    rebuilt_forest = RiskForest(
        FEATURE_SPACE, forest.model, trees.TreeArrays.of(spark, forest.model)
    )
    assert collect_sorted(
        rows.select(ID_COL, rebuilt_forest.probability(spark))
    ) == score_with_spark_ml(forest, rows)


def test_tuning_fits_one_forest_per_leaf_size_plus_best_model(
    spark, planted, monkeypatch
):
    original_fit, fitted_settings = RiskForest.fit, []
    monkeypatch.setattr(
        RiskForest,
        "fit",
        lambda *args: fitted_settings.append(args[2].forest) or original_fit(*args),
    )
    forest_settings = ForestSettings(trees=3, max_depth=3)
    grid_df = models.forest_tuning(
        spark,
        planted,
        Settings(forest=forest_settings),
        depths=(1, 2, 3),
        leaf_rows=(1, 20),
    )
    assert grid_df.count() == 6 and len(fitted_settings) == 3
    assert set(fitted_settings[:2]) == {
        forest_settings,
        replace(forest_settings, min_leaf_rows=20),
    }


def test_vectorized_scores_match_spark_ml_exactly(rows, forest):
    scored_df = forest.score(rows).select(ID_COL, PROBABILITY_COL)
    assert get_query_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "UDF(" not in get_query_plan(scored_df)
    assert collect_sorted(scored_df) == score_with_spark_ml(forest, rows)


def test_permutation_importance_avoids_row_by_row_scoring(spark, planted, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("Scored one by one"),
    )
    importance_df = models.permutation_importance(
        spark, planted, Settings(forest=ForestSettings(trees=3, max_depth=3))
    )
    assert importance_df.filter("shuffled_auc between 0 and 1").count() == 16


def test_loaded_forest_uses_vectorized_scoring_on_stream(spark, rows, forest, tmp_path):
    model_path, input_path, output_path = (
        str(tmp_path / name) for name in ("model", "inbox", "output")
    )
    forest.save(spark, model_path)
    rows.write.parquet(input_path)
    scored_df = RiskForest.load(spark, model_path).score(
        spark.readStream.schema(rows.schema).parquet(input_path)
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(output_path).awaitTermination()
    assert "ArrowEvalPython" in get_query_plan(scored_df)
    assert collect_sorted(
        spark.read.parquet(output_path).select(ID_COL, PROBABILITY_COL)
    ) == score_with_spark_ml(forest, rows)


def test_scores_match_spark_ml_at_and_near_split_thresholds(rows, forest):
    thresholds = sorted(set(forest.trees.threshold[forest.trees.feature == 0].tolist()))
    values = [
        threshold + offset for threshold in thresholds for offset in (-0.1, 0, 0, 0.1)
    ]
    boundary_df = rows.filter(f"int({ID_COL}) < 35").withColumn(
        "a", explode(lit(values))
    )
    assert collect_sorted(
        forest.score(boundary_df).select(ID_COL, PROBABILITY_COL)
    ) == score_with_spark_ml(forest, boundary_df)


def test_permuted_variants_of_each_row_are_contiguous(spark):
    numbered_df = spark.range(200).selectExpr(
        f"string(id) as {ID_COL}",
        *[f"id as {name}" for name in [LABEL_COL, *PREDICTORS]],
    )
    source_row_ids = (
        build_permuted_variants(numbered_df, seed=1).toArrow()[LABEL_COL].to_pylist()
    )
    assert len(list(groupby(source_row_ids))) == 200


def test_save_avoids_spark_ml_serialization_round_trip(
    spark, rows, tmp_path, monkeypatch
):
    forest = fit_forest(rows, depth=2)
    with monkeypatch.context() as patcher:
        for method_name in ("load", "save"):
            patcher.setattr(
                RandomForestClassificationModel,
                method_name,
                lambda *_: pytest.fail("Copied node by node"),
            )
        forest.save(spark, str(tmp_path))
    loaded_forest = RiskForest.load(spark, str(tmp_path))
    assert collect_sorted(
        forest.score(rows).select(ID_COL, PROBABILITY_COL)
    ) == score_with_spark_ml(loaded_forest, rows)
