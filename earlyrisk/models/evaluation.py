"""Train the random forest and evaluate it on the held-out test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from earlyrisk.columns import COURSE_KEY, ID_COL, LABEL_COL
from earlyrisk.functions.numbers import round_half_even
from earlyrisk.models.forest import PREDICTION_COL, PROBABILITY_COL
from earlyrisk.models.holdout import HoldOut
from earlyrisk.operators.metrics import compute_classification_report, roc_auc
from earlyrisk.operators.ranking import with_row_numbers
from earlyrisk.operators.reshape import explode_records, melt
from earlyrisk.operators.sampling import SPLIT_COLUMN, TEST
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

SCORE_COLUMNS = [ID_COL, LABEL_COL, SPLIT_COLUMN, PROBABILITY_COL, PREDICTION_COL]
N_RISK_BANDS = 10
GAINS_STEP_PCT = 5
AUDITED_ATTRIBUTES = ["gender", "age_band", "imd_band", "disability", "code_module"]


def risk_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the forest on the training set and predict the pass probability of each test enrolment.

    Returns one row per labelled enrolment. Probability and prediction are null for training rows.
    """
    return HoldOut.of(Catalog(spark, source), settings).scored.select(*SCORE_COLUMNS)


def risk_model_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the forest on the test set: per-class precision, recall and F1, plus accuracy and ROC AUC."""
    return compute_holdout_metrics(
        HoldOut.of(Catalog(spark, source), settings).scored_test
    )


def compute_holdout_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute the classification report and ROC AUC for the test rows of ``scored_df``."""
    test_df = scored_df.filter(col(SPLIT_COLUMN) == TEST)
    auc_df = roc_auc(test_df, [SPLIT_COLUMN], PROBABILITY_COL, LABEL_COL).agg(
        round_half_even(F.max("roc_auc"), 3)
    )
    return compute_classification_report(test_df, LABEL_COL, PREDICTION_COL).withColumn(
        "roc_auc", auc_df.scalar()
    )


def risk_calibration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check calibration by comparing predicted risk with the observed fail rate in ten risk bands.

    Band 0 holds the test rows with a risk below 0.1, and so on. For a well-calibrated model,
    ``mean_risk`` is close to ``fail_rate``.
    """
    test_df = HoldOut.of(Catalog(spark, source), settings).scored_test
    banded_df = test_df.selectExpr(
        LABEL_COL, f"1 - {PROBABILITY_COL} as risk"
    ).withColumn(
        "band", expr(f"least(floor({N_RISK_BANDS} * risk), {N_RISK_BANDS - 1})")
    )
    # Use conditional aggregates rather than groupBy so that empty bands are also reported.
    bands = range(N_RISK_BANDS)
    totals = banded_df.selectExpr(
        *[f"count_if(band = {band}) as n{band}" for band in bands],
        *[
            f"count_if(band = {band} and {LABEL_COL} = 0) as fails{band}"
            for band in bands
        ],
        *[f"avg(risk) filter (where band = {band}) as risk{band}" for band in bands],
        "count(*) as n_test",
        f"count_if({LABEL_COL} = 0) as test_fail",
    )
    band_records = explode_records(
        {
            "risk_band": str(band),
            "n": f"n{band}",
            "fail_count": f"fails{band}",
            "mean_risk": f"risk{band}",
            "fail_rate": f"try_divide(fails{band}, n{band})",
        }
        for band in bands
    )
    return totals.select(band_records, "n_test", "test_fail")


def outreach_gains(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative gains for sizing outreach: failures caught by contacting each course's riskiest 5%, 10%, etc.

    Measured on the test set. Each course's cutoff is rounded up to a whole number of enrolments.
    """
    test_df = HoldOut.of(Catalog(spark, source), settings).scored_test
    ranked_df = with_row_numbers(
        test_df.select(ID_COL, *COURSE_KEY, LABEL_COL, PROBABILITY_COL),
        COURSE_KEY,
        [PROBABILITY_COL, ID_COL],
    )
    # The smallest outreach percentage that includes this rank, after rounding up to whole enrolments.
    min_pct_sql = f"int(((row_number - 1) * 100 div (group_size * {GAINS_STEP_PCT}) + 1) * {GAINS_STEP_PCT})"
    return (
        ranked_df.groupBy(expr(min_pct_sql).alias("first_share"))
        .agg(count("*").alias("n"), expr(f"count_if({LABEL_COL} = 0) as fails"))
        .withColumn(
            "outreach_pct",
            expr(f"explode(sequence(first_share, 100, {GAINS_STEP_PCT}))"),
        )
        .groupBy("outreach_pct")
        .agg(F.sum("n").alias("contacted"), F.sum("fails").alias("caught"))
        .withColumn("precision", expr("caught / contacted"))
        .withColumn(
            "recall",
            try_divide(
                "caught", test_df.selectExpr(f"count_if({LABEL_COL} = 0)").scalar()
            ),
        )
    )


def subgroup_error_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare missed failures and false alarms across student subgroups to find where the model underperforms.

    Returns one row per attribute and level. ``n_labelled`` is the size of the whole subgroup; the other
    metrics use only its test rows.
    """
    scored_df = HoldOut.of(Catalog(spark, source), settings).scored
    return (
        melt(
            scored_df,
            [LABEL_COL, PREDICTION_COL],
            AUDITED_ATTRIBUTES,
            "attribute",
            "string",
        )
        .groupBy("attribute", expr("coalesce(value, 'unknown')").alias("level"))
        .agg(
            expr("count(*) as n_labelled"),
            expr(f"count_if({LABEL_COL} = 0 and {PREDICTION_COL} = 0) as caught"),
            expr(f"count_if({LABEL_COL} = 0 and {PREDICTION_COL} = 1) as missed"),
            expr(f"count_if({LABEL_COL} = 1 and {PREDICTION_COL} = 0) as false_alarms"),
            expr(f"count_if({LABEL_COL} = 1 and {PREDICTION_COL} = 1) as cleared"),
        )
        .selectExpr(
            "*",
            "try_divide(caught, caught + missed) as fail_recall",
            "try_divide(false_alarms, false_alarms + cleared) as false_alarm_rate",
        )
    )
