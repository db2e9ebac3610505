"""Approximate statistics with documented error bounds, computed from mergeable sketches and aggregates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    pandas_udf,
    percentile_approx,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from earlyrisk.columns import COURSE_KEY, KEY_PREDICTORS, LABEL_COL
from earlyrisk.functions.days import course_week
from earlyrisk.operators.reshape import explode_records
from earlyrisk.operators.sampling import draw
from earlyrisk.plans.enrolments import build_feature_table, build_labelled_features
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.store import TableStore

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Number of evenly spaced quantiles used to approximate each class's score distribution.
ROC_POINTS = 1250
# The theta sketch keeps the 2**14 smallest hashes: exact up to that cardinality, then a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Number of top-k counters. Keeps the count error of a frequent item below 0.04% of the rows.
TRACKED_ITEMS = 10_000
# Minimum estimated row share for an ID to be reported. Includes all IDs above 0.2% and none below 0.1%.
HEAVY_HITTER_SHARE = 0.0015
# Partial sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256

RESAMPLES = 1000


def approx_predictor_quartiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the key predictors' quartiles per module and overall in one pass, without sorting.

    Each ``edge`` is an observed value with a rank error of at most 0.02% of the rows. The overall
    rows have ``code_module`` set to ``*``.
    """
    features = build_feature_table(
        Catalog(spark, source), settings, ["code_module", *KEY_PREDICTORS]
    )
    quartiles_df = features.rollup("code_module").agg(
        expr("grouping(code_module) = 1 as overall"),
        *[expr(f"count({name}) as {name}_n") for name in KEY_PREDICTORS],
        *[
            expr(
                f"percentile_approx(double({name}), array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) as {name}_edges"
            )
            for name in KEY_PREDICTORS
        ],
    )
    per_feature = explode_records(
        {"feature": f"'{name}'", "n": f"{name}_n", "edges": f"{name}_edges"}
        for name in KEY_PREDICTORS
    )
    return (
        quartiles_df.select("overall", "code_module", per_feature)
        .select("*", posexplode("edges").alias("index", "edge"))
        .selectExpr(
            "if(overall, 'all', 'module') as scope",
            "if(overall, '*', code_module) as code_module",
            "feature",
            "index + 1 as quartile",
            "n",
            "edge",
        )
    )


def approx_active_learners(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct active students per course week, course, module and overall.

    The click log is scanned once and saved as one sketch per course week. Coarser counts are
    rolled up from these sketches, which can be reused later for any set of weeks.
    """
    sketches = weekly_learner_sketches(Catalog(spark, source)["student_vle"])
    return estimate_distinct_students(
        TableStore(spark, output).save("weekly_learner_sketches", sketches)
    )


def weekly_learner_sketches(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks into ``n_rows`` and a theta ``sketch`` of student IDs per course and week.

    The sketch is insensitive to duplicates and row order.
    """
    return (
        clicks.dropna(subset=["id_student", *COURSE_KEY, "date"])
        .groupBy(*COURSE_KEY, course_week("date").alias("week"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("id_student", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_students(sketches: DataFrame) -> DataFrame:
    """Union the weekly sketches to estimate distinct ``students`` for each ``scope``: week, course, module and all."""
    scope_sql = "case grouping_id() when 0 then 'week' when 1 then 'course' when 3 then 'module' else 'all' end"
    student_count = theta_sketch_estimate(
        theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    )
    return (
        sketches.rollup(*COURSE_KEY, "week")
        .agg(
            expr(scope_sql).alias("scope"),
            F.sum("n_rows").alias("n_rows"),
            student_count.alias("students"),
        )
        .select("scope", *COURSE_KEY, "week", "n_rows", "students")
    )


def approx_heavy_hitters(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent student and site IDs in the click log, such as shared logins, using top-k sketches.

    Every ID with at least 0.2% of the rows is reported, and none with less than 0.1%.
    """
    dimensions = ["id_student", "id_site"]
    partial_sketches = (
        Catalog(spark, source)["student_vle"]
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            *[expr(f"count({name}) as {name}_n") for name in dimensions],
            *[
                expr(
                    f"approx_top_k_accumulate({name}, {TRACKED_ITEMS}) as {name}_sketch"
                )
                for name in dimensions
            ],
        )
    )
    per_dimension = explode_records(
        {"dimension": f"'{name}'", "n": f"{name}_n", "sketch": f"{name}_sketch"}
        for name in dimensions
    )
    # Set k to twice the maximum number of IDs that can reach HEAVY_HITTER_SHARE.
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_ITEMS}), {int(2 / HEAVY_HITTER_SHARE)})"
    return (
        partial_sketches.select(per_dimension)
        .groupBy("dimension")
        .agg(F.sum("n").alias("n_total"), expr(top_k_sql).alias("frequent"))
        .selectExpr("dimension", "inline(frequent) as (id, est_rows)", "n_total")
        .where(f"id is not null and est_rows >= {HEAVY_HITTER_SHARE} * n_total")
    )


def approx_roc_auc(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the per-module ROC AUC of the early weighted average score as a predictor of passing, in one pass.

    Each class is approximated by evenly spaced quantiles of its scores. This shifts
    its CDF by at most half a quantile step plus the sketch error, so the AUC is
    within 0.0012 of the exact value for any distribution, including ties.
    """
    score_col = "early_weighted_avg_score"
    features = build_labelled_features(
        Catalog(spark, source), settings, ["code_module", score_col]
    )
    midpoints = ", ".join(f"{(step + 0.5) / ROC_POINTS}D" for step in range(ROC_POINTS))
    quantiles = percentile_approx(
        score_col, expr(f"array({midpoints})"), QUANTILE_ACCURACY
    )
    class_counts = (
        features.where(f"{score_col} is not null")
        .groupBy("code_module", LABEL_COL)
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select("code_module", LABEL_COL, "n", explode("quantiles").alias("value"))
        .groupBy("code_module", "value")
        .agg(
            expr(f"count_if({LABEL_COL} = 1) as passes"),
            expr(f"count_if({LABEL_COL} = 0) as fails"),
            expr(f"max(n * {LABEL_COL}) as n_pass"),
            expr(f"max(n * (1 - {LABEL_COL})) as n_fail"),
        )
    )
    return (
        class_counts.withColumn(
            "fails_so_far",
            F.sum("fails").over(Window.partitionBy("code_module").orderBy("value")),
        )
        .groupBy("code_module")
        .agg(
            F.max("n_pass").alias("n_pass"),
            F.max("n_fail").alias("n_fail"),
            expr(
                "try_divide(sum(passes * (fails_so_far - fails / 2)), sum(passes) * sum(fails)) as roc_auc"
            ),
        )
    )


def bootstrap_failure_gap(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each module's fail rate gap.

    The gap is the fail rate of enrolments with a failed early assessment minus that of the rest.
    The failure count in a resampled group is exactly binomial, so resamples are drawn from
    aggregated counts rather than from individual enrolments.
    """
    features = build_labelled_features(
        Catalog(spark, source), settings, ["code_module", "early_failed_assessment"]
    )
    module_stats = (
        features.groupBy("code_module")
        .agg(
            expr("count_if(early_failed_assessment = 1) as n_flagged"),
            expr("count_if(early_failed_assessment = 0) as n_other"),
            expr(
                f"avg(1 - {LABEL_COL}) filter (where early_failed_assessment = 1) as flagged_rate"
            ),
            expr(
                f"avg(1 - {LABEL_COL}) filter (where early_failed_assessment = 0) as other_rate"
            ),
        )
        .where("n_flagged > 0 and n_other > 0")
        .withColumn("seed", shiftrightunsigned(draw(settings.seed, "code_module"), 1))
    )
    gap = expr("flagged_rate - other_rate as gap")
    intervals_df = module_stats.withColumn(
        "ends", _gap_confidence_interval(struct("*"), RESAMPLES)
    )
    return intervals_df.select("code_module", "n_flagged", "n_other", gap, "ends.*")


def _gap_confidence_interval(module_stats: Column, num_resamples: int) -> Column:
    # A nested UDF is pickled by value, so the executors don't need this package installed.
    @pandas_udf("ci_low double, ci_high double")
    def bootstrap_interval(stats_pdf: pd.DataFrame) -> pd.DataFrame:
        bounds = []
        for row in stats_pdf.itertuples():
            rng = np.random.default_rng(row.seed)
            flagged_rates = (
                rng.binomial(row.n_flagged, row.flagged_rate, num_resamples)
                / row.n_flagged
            )
            other_rates = (
                rng.binomial(row.n_other, row.other_rate, num_resamples) / row.n_other
            )
            bounds.append(np.percentile(flagged_rates - other_rates, [2.5, 97.5]))
        return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])

    return bootstrap_interval(module_stats)
