"""Tests for the random forest jobs that check holdout accuracy and recompute metrics from the scores.

These use a small forest; the study tests train the full-size model.
"""

from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from earlyrisk import Catalog, ForestSettings, Settings, models
from earlyrisk.columns import (
    COURSE_KEY,
    ID_COL,
    LABEL_COL,
    PREDICTOR_GROUPS,
    PREDICTORS,
)
from earlyrisk.models.forest import PROBABILITY_COL, RiskForest
from earlyrisk.models.holdout import HoldOut
from earlyrisk.models.importance import build_permuted_variants
from earlyrisk.models.outreach import FOREST_FOLDER
from earlyrisk.plans.enrolments import build_feature_table
from tests.support import (
    to_dataframes,
    assert_same_rows,
    run_jobs_concurrently,
    sort_rows,
    pairwise_auc,
    collect_sorted,
)
from tests.tiny_school import TABLES

SMALL_FOREST_SETTINGS = Settings(forest=ForestSettings(trees=20, max_depth=6))
SCORE_COLUMN = "early_weighted_avg_score"


@pytest.fixture(scope="module")
def result_of(spark, planted):
    jobs = [
        models.accuracy_by_cutoff,
        models.class_weighted_forest,
        models.corr_top_features,
        models.feature_group_ablation,
        models.forest_cross_validation,
        models.forest_explanations,
        models.forest_importances,
        models.forward_validation,
        models.outreach_gains,
        models.partial_dependence,
        models.risk_calibration,
        models.risk_model_metrics,
        models.subgroup_error_audit,
    ]
    results = run_jobs_concurrently(
        {
            job.__name__: partial(job, spark, planted, SMALL_FOREST_SETTINGS)
            for job in jobs
        }
    )
    return lambda job: results[job.__name__].result().to_pandas()


@pytest.fixture(scope="module")
def holdout(spark, planted):
    return HoldOut.of(Catalog(spark, planted), SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def test_side(holdout):
    return holdout.scored_test.toPandas().set_index(ID_COL)


def test_scores_are_independent_of_partitioning_and_use_stratified_split(
    spark, planted, test_side, many_partitions
):
    scores = models.risk_model(spark, planted, SMALL_FOREST_SETTINGS)
    assert collect_sorted(scores.select(ID_COL, LABEL_COL, "side")) == collect_sorted(
        models.stratified_split(spark, planted)
    )
    assert (
        dict(scores.where("side = 'test'").select(ID_COL, PROBABILITY_COL).collect())
        == test_side[PROBABILITY_COL].to_dict()
    )
    assert collect_sorted(
        scores.where("side = 'train'").select(PROBABILITY_COL, "prediction").distinct()
    ) == [(None, None)]


def test_feature_space_contains_only_predictors(holdout):
    assert sorted(holdout.space.predictors) == sorted(PREDICTORS)
    assert holdout.forest.model.numFeatures == len(holdout.space.names)


def test_random_labels_give_chance_level_auc(holdout):
    random_holdout = HoldOut(
        holdout.rows.withColumn(LABEL_COL, pmod(F.hash(ID_COL), lit(2))),
        holdout.space,
        SMALL_FOREST_SETTINGS,
    )
    scores = random_holdout.scored_test.toPandas()
    assert pairwise_auc(scores[LABEL_COL], scores[PROBABILITY_COL]) == pytest.approx(
        0.5, abs=0.07
    )


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_returns_probabilities(holdout, label):
    forest = RiskForest.fit(
        holdout.test.where(f"{LABEL_COL} = {label}"),
        holdout.space,
        SMALL_FOREST_SETTINGS,
    )
    assert collect_sorted(
        forest.score(holdout.test).select(PROBABILITY_COL).distinct()
    ) == [(float(label),)]


def test_training_and_scoring_handle_infinite_values(holdout):
    df = holdout.test.withColumn(
        SCORE_COLUMN, expr(f"if(gender = 1, double('infinity'), {SCORE_COLUMN})")
    )
    scored_df = RiskForest.fit(df, holdout.space, SMALL_FOREST_SETTINGS).score(df)
    assert scored_df.where(f"{PROBABILITY_COL} between 0 and 1").count() == df.count()


def test_empty_training_set_raises(holdout):
    with pytest.raises(ValueError, match="no labelled enrolments"):
        RiskForest.fit(holdout.train.limit(0), holdout.space, SMALL_FOREST_SETTINGS)


def test_metrics_and_importances_match_holdout_forest(result_of, holdout, test_side):
    metrics = result_of(models.risk_model_metrics)
    assert set(metrics["roc_auc"]) == {
        round(pairwise_auc(test_side[LABEL_COL], test_side[PROBABILITY_COL]), 3)
    }
    ranking = result_of(models.forest_importances).sort_values("position")
    assert (
        list(zip(ranking["feature"], ranking["importance"]))
        == holdout.forest.importances()
    )
    diagonal = result_of(models.corr_top_features).query("position_a == position_b")
    assert (
        diagonal.sort_values("position_a")["feature_a"].tolist()
        == ranking["feature"].tolist()[:15]
    )


def test_calibration_bands_match_recomputation_from_scores(result_of, test_side):
    bands = result_of(models.risk_calibration).set_index("risk_band").sort_index()
    scores = test_side.assign(
        risk=1 - test_side[PROBABILITY_COL], failed=1 - test_side[LABEL_COL]
    )
    expected = scores.groupby(np.minimum(scores["risk"] * 10 // 1, 9).astype(int))
    assert (
        bands["n"].tolist() == expected.size().reindex(range(10), fill_value=0).tolist()
    )
    means = expected[["risk", "failed"]].mean().reindex(range(10))
    np.testing.assert_allclose(bands[["mean_risk", "fail_rate"]], means)
    assert set(zip(bands["n_test"], bands["test_fail"])) == {
        (len(scores), scores["failed"].sum())
    }


def test_outreach_gains_match_per_course_risk_ranking(result_of, test_side):
    ranked = test_side.sort_values([PROBABILITY_COL, ID_COL])
    rank = ranked.groupby(COURSE_KEY).cumcount() + 1
    course_size = ranked.groupby(COURSE_KEY)[LABEL_COL].transform("size")
    failed, expected = ranked[LABEL_COL] == 0, []
    for pct in range(5, 101, 5):
        contacted = failed[rank <= np.ceil(course_size * pct / 100)]
        expected.append(
            (
                pct,
                len(contacted),
                int(contacted.sum()),
                contacted.mean(),
                contacted.sum() / failed.sum(),
            )
        )
    assert_same_rows(result_of(models.outreach_gains).itertuples(index=False), expected)


def test_forward_validation_requires_both_classes(spark):
    tables = to_dataframes(spark, TABLES)
    tables["student_info"] = tables["student_info"].where("final_result != 'Withdrawn'")
    assert (
        models.forward_validation(spark, tables, SMALL_FOREST_SETTINGS).collect() == []
    )


def test_later_cutoff_improves_auc(result_of, test_side):
    metrics = result_of(models.accuracy_by_cutoff).set_index("cutoff_pct")
    assert (
        metrics["roc_auc"].min() >= 0.6
        and metrics.loc[75, "roc_auc"] > metrics.loc[10, "roc_auc"]
    )
    assert metrics.loc[25, "roc_auc"] == pytest.approx(
        pairwise_auc(test_side[LABEL_COL], test_side[PROBABILITY_COL])
    )
    assert metrics.loc[25, "fail_recall"] == pytest.approx(
        1 - test_side.loc[test_side[LABEL_COL] == 0, "prediction"].mean()
    )


def test_ablation_removes_predictors_and_their_one_hot_features(result_of, holdout):
    ablation = result_of(models.feature_group_ablation).set_index("left_out")
    for group, predictors in {"none": [], **PREDICTOR_GROUPS}.items():
        assert ablation.loc[group, "n_features"] == sum(
            origin not in predictors for origin in holdout.space.origins
        )
    assert (
        ablation.loc["none", "auc_loss"] == 0
        and ablation.loc["assessment", "auc_loss"] > 0
    )


def test_class_weights_balance_classes(result_of, test_side):
    scores = result_of(models.class_weighted_forest).set_index(ID_COL)
    train, test = (scores[scores["side"] == split] for split in ("train", "test"))
    assert train.groupby(LABEL_COL)["class_weight"].sum().tolist() == pytest.approx(
        [len(train) / 2] * 2
    )
    assert train[["plain_probability", "weighted_probability"]].isna().all(axis=None)
    assert test["plain_probability"].to_dict() == test_side[PROBABILITY_COL].to_dict()
    assert abs(test["weighted_probability"].mean() - 0.5) < abs(
        test["plain_probability"].mean() - 0.5
    )


def test_permutation_changes_only_one_predictor(holdout, many_partitions):
    columns = [LABEL_COL, *PREDICTORS]
    other_columns = [name for name in columns if name != SCORE_COLUMN]
    variants = (
        build_permuted_variants(holdout.test, seed=1)
        .where(f"predictor = '{SCORE_COLUMN}'")
        .collect()
    )

    def select_sorted(rows, names):
        return sort_rows([row[name] for name in names] for row in rows)

    original = holdout.test.collect()
    first, second = (
        [row for row in variants if row.shuffle == repeat] for repeat in (1, 2)
    )
    assert select_sorted(first, [SCORE_COLUMN]) == select_sorted(
        original, [SCORE_COLUMN]
    ) and select_sorted(first, other_columns) == select_sorted(original, other_columns)
    assert (
        select_sorted(original, columns)
        != select_sorted(first, columns)
        != select_sorted(second, columns)
    )


def test_permutation_importance_is_high_for_score_and_zero_for_constant(spark, planted):
    tables = Catalog(spark, planted).open(*TABLES)
    tables["student_info"] = tables["student_info"].withColumn(
        "studied_credits", lit(60)
    )
    importances = (
        models.permutation_importance(spark, tables, SMALL_FOREST_SETTINGS)
        .toPandas()
        .set_index("predictor")
    )
    assert sorted(importances.index) == sorted(PREDICTORS)
    assert (
        importances.loc[SCORE_COLUMN, "auc_drop"] > 0
        and importances.loc[SCORE_COLUMN, "position"] <= 3
    )
    assert importances.loc["studied_credits", "auc_drop"] == 0
