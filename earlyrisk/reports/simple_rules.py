"""Single-predictor baselines that a model should outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earlyrisk.columns import CLICK_PREDICTORS, LABEL_COL, NUMERIC_PREDICTORS
from earlyrisk.operators.metrics import (
    compute_classification_report,
    compute_cumulative_class_counts,
    roc_auc,
)
from earlyrisk.operators.reshape import melt
from earlyrisk.plans.enrolments import build_labelled_features
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source


def classification_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of predicting course failure from a failed early assessment."""
    features = build_labelled_features(
        Catalog(spark, source), settings, ["early_failed_assessment"]
    )
    report = compute_classification_report(
        features.selectExpr(LABEL_COL, "1 - early_failed_assessment as prediction"),
        LABEL_COL,
        "prediction",
    )
    return report.select("scope", "precision", "recall", "f1", "support", "accuracy")


def predictor_roc_auc(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact ROC AUC of each numeric predictor as a score for passing.

    An AUC below 0.5 means that higher values indicate a higher risk of failing.
    """
    features = build_labelled_features(
        Catalog(spark, source), settings, NUMERIC_PREDICTORS
    )
    return roc_auc(
        melt(features, [LABEL_COL], NUMERIC_PREDICTORS, "feature"),
        ["feature"],
        "value",
        LABEL_COL,
    )


def engagement_threshold_sweep(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute flagged counts, precision, recall and false positive rate for every low-engagement threshold.

    Returns one row per distinct value of ``sum_click`` or ``days_clicked``. An enrolment is flagged if
    its value is at or below the threshold.
    """
    features = build_labelled_features(
        Catalog(spark, source), settings, CLICK_PREDICTORS
    )
    long_df = melt(features, [LABEL_COL], CLICK_PREDICTORS, "feature", "bigint")
    return compute_cumulative_class_counts(
        long_df, ["feature"], "value", LABEL_COL
    ).selectExpr(
        "feature",
        "value as threshold",
        "running_fails + running_passes as flagged",
        "running_fails as flagged_fail",
        "running_fails / (running_fails + running_passes) as precision",
        "try_divide(running_fails, total_fails) as recall",
        "try_divide(running_passes, total_passes) as false_alarm_rate",
    )
