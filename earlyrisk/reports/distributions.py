"""Predictor distributions by outcome, and their drift between consecutive presentations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, lead

from earlyrisk.columns import COURSE_KEY, KEY_PREDICTORS, LABEL_COL, NUMERIC_PREDICTORS
from earlyrisk.operators.density import kernel_densities, pair_histograms
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.metrics import compute_ks_distance
from earlyrisk.operators.quantiles import quantile
from earlyrisk.operators.ranking import with_running_totals
from earlyrisk.operators.reshape import explode_records, melt
from earlyrisk.plans.enrolments import build_feature_table, build_labelled_features
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

HISTOGRAM_BINS = 20
DENSITY_POINTS = 200


def pair_density(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 2D histogram of enrolments per key predictor pair and outcome, as a scalable alternative to a scatter plot.

    Each predictor has 20 equal-width bins between its minimum and maximum across both outcomes.
    Empty cells are omitted.
    """
    features = materialize(
        build_labelled_features(Catalog(spark, source), settings, KEY_PREDICTORS)
    )
    return pair_histograms(features, KEY_PREDICTORS, LABEL_COL, HISTOGRAM_BINS)


def class_density(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a kernel density estimate of each key predictor, separately for passing and failing enrolments.

    Each curve has 200 points and is scaled by its class proportion, so the areas under a
    predictor's two curves sum to about 1.
    """
    features = materialize(
        build_labelled_features(Catalog(spark, source), settings, KEY_PREDICTORS)
    )
    return kernel_densities(features, KEY_PREDICTORS, LABEL_COL, DENSITY_POINTS)


def predictor_summary_by_outcome(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each numeric predictor by outcome: counts, mean, standard deviation, min, max and exact quartiles."""
    features = build_labelled_features(
        Catalog(spark, source), settings, NUMERIC_PREDICTORS
    )
    group_cols = ["feature", LABEL_COL]
    value_counts = (
        melt(features, [LABEL_COL], NUMERIC_PREDICTORS, "feature")
        .groupBy(*group_cols, "value")
        .agg(count("value").alias("n"), expr("count_if(value is null) as n_missing"))
        .withColumn("amount", expr("coalesce(value * n, 0D)"))
    )
    squared_deviations = "sum(n * pow(value - try_divide(total_amount, total_n), 2))"
    return (
        with_running_totals(value_counts, group_cols, ["value"], ["n", "amount"])
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_missing").alias("n_missing"),
            expr("try_divide(sum(amount), sum(n)) as mean"),
            expr(f"sqrt(try_divide({squared_deviations}, sum(n) - 1)) as sd"),
            F.min("value").alias("minimum"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
            F.max("value").alias("maximum"),
        )
    )


def presentation_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each key predictor's drift since the module's previous presentation, which can degrade a model.

    ``ks_distance`` is the Kolmogorov-Smirnov statistic, the maximum difference between the two
    courses' empirical CDFs: 0 if the distributions are identical, 1 if they don't overlap.
    """
    features = build_feature_table(
        Catalog(spark, source), settings, [*COURSE_KEY, *KEY_PREDICTORS]
    )
    value_counts = materialize(
        melt(features, COURSE_KEY, KEY_PREDICTORS, "feature")
        .groupBy(*COURSE_KEY, "feature", "value")
        .agg(count("value").alias("n"))
    )
    module_window = Window.partitionBy("code_module").orderBy("code_presentation")
    previous_presentation = lag("code_presentation").over(module_window)
    next_presentation = lead("code_presentation").over(module_window)
    adjacent_presentations = materialize(
        value_counts.select(*COURSE_KEY)
        .distinct()
        .withColumns({"before": previous_presentation, "after": next_presentation})
    )

    # Emit each count twice: as the current sample for its own presentation, and as the baseline for the next.
    comparison_records = explode_records(
        [
            {
                "code_presentation": "code_presentation",
                "previous_presentation": "before",
                "n": "n",
                "n_previous": "0L",
            },
            {
                "code_presentation": "after",
                "previous_presentation": "code_presentation",
                "n": "0L",
                "n_previous": "n",
            },
        ]
    )
    comparison_key = [*COURSE_KEY, "feature", "previous_presentation"]
    paired_counts = (
        join_lookup(
            value_counts, adjacent_presentations, COURSE_KEY, spread_by=["value"]
        )
        .select("code_module", "feature", "value", comparison_records)
        .filter("code_presentation is not null and previous_presentation is not null")
        .groupBy(*comparison_key, "value")
        .agg(F.sum("n").alias("n"), F.sum("n_previous").alias("n_previous"))
    )
    return compute_ks_distance(paired_counts, comparison_key, "n", "n_previous")
