"""Course-relative and student history features for each enrolment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from earlyrisk.columns import COURSE_KEY, ENROLMENT_KEY, ID_COL
from earlyrisk.operators.scaling import with_group_zscore_and_percentile
from earlyrisk.plans import enrolments
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

# Mean scores that are equal when rounded to this many decimal places are treated as ties.
SCORE_DECIMALS = 6
WITHDRAWN = "Withdrawn"


def course_relative_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalise early clicks and scores to per-course z-scores and percentiles for comparison across courses.

    Ties get their average rank. The z-score is null for a course with zero variance.
    """
    columns = [ID_COL, *COURSE_KEY, "sum_click", "early_weighted_avg_score"]
    metrics = enrolments.build_feature_table(
        Catalog(spark, source), settings, columns
    ).selectExpr(
        ID_COL,
        *COURSE_KEY,
        "double(sum_click) as click",
        f"round(early_weighted_avg_score, {SCORE_DECIMALS}) as score",
    )
    normalised = with_group_zscore_and_percentile(
        materialize(metrics), COURSE_KEY, ["click", "score"], row_id=ID_COL
    )
    return normalised.select(
        ID_COL,
        *COURSE_KEY,
        "click_z",
        "click_percentile",
        "score_z",
        "score_percentile",
    )


def prior_history_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute student history per enrolment, using strictly earlier presentations to avoid target leakage.

    Prior enrolments, passes, withdrawals and clicks are summed across all modules.
    ``parallel_enrolments`` counts the student's other courses in the same presentation.
    """
    student_info, clicks = (
        Catalog(spark, source).open("student_info", "student_vle").values()
    )
    term_key = ["id_student", "code_presentation"]
    final_result = col("final_result")
    outcomes = student_info.select(
        *term_key,
        lit(True).alias("enrolled"),
        final_result.isin(*settings.passing_results).alias("passed"),
        (final_result == WITHDRAWN).alias("withdrew"),
    )
    term_totals = (
        outcomes.unionByName(
            clicks.select(*term_key, "sum_click").dropna(), allowMissingColumns=True
        )
        .groupBy(*term_key)
        .agg(
            expr("count_if(enrolled) as enrolments"),
            expr("count_if(passed) as passes"),
            expr("count_if(withdrew) as withdrawals"),
            expr("sum(sum_click) as clicks"),
        )
    )
    prior_window = (
        Window.partitionBy("id_student")
        .orderBy("code_presentation")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = {
        name: coalesce(F.sum(name).over(prior_window), lit(0)).alias(f"prior_{name}")
        for name in ("enrolments", "passes", "withdrawals", "clicks")
    }
    history = term_totals.select(
        *term_key,
        prior_totals["enrolments"],
        prior_totals["passes"],
        prior_totals["withdrawals"],
        F.max(expr("if(enrolments > 0, code_presentation, null)"))
        .over(prior_window)
        .alias("last_presentation"),
        prior_totals["clicks"],
        expr("enrolments - 1 as parallel_enrolments"),
    )
    return (
        student_info.select(*ENROLMENT_KEY)
        .join(history, term_key)
        .select(*ENROLMENT_KEY, *history.columns[len(term_key) :])
    )
