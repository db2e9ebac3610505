"""Enrolment fail rates by risk factor. Unlabelled enrolments (no final result yet) are not counted."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from earlyrisk.columns import COURSE_KEY, ID_COL, LABEL_COL
from earlyrisk.functions.encoding import outcome_caption
from earlyrisk.operators.crosstab import (
    compute_association,
    outcome_counts,
    outcome_rates,
)
from earlyrisk.operators.quantiles import with_quantile_bins
from earlyrisk.operators.reshape import explode_records, melt
from earlyrisk.plans.enrolments import (
    build_feature_table,
    filter_labelled,
    build_labelled_features,
)
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

CLICK_BIN = "click_bin"
RISK_FACTORS = [
    "early_failed_assessment",
    "num_of_prev_attempts",
    CLICK_BIN,
    "imd_band",
    *COURSE_KEY,
]
DISCRETE_PREDICTORS = [
    "gender",
    "age_band",
    "region",
    "imd_band",
    "highest_education",
    "disability",
    "num_of_prev_attempts",
    "has_early_assessment",
    "early_failed_assessment",
    *COURSE_KEY,
]


def _compute_rates_by_factor(
    factor: str, catalog: Catalog, settings: Settings
) -> DataFrame:
    return outcome_rates(
        build_labelled_features(catalog, settings, [factor]), [factor], LABEL_COL
    )


def rate_by_early_failure(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fail and pass rates for enrolments with and without a failed early assessment."""
    return _compute_rates_by_factor(
        "early_failed_assessment", Catalog(spark, source), settings
    )


def rate_by_prev_attempts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fail and pass rates by number of previous attempts at the module."""
    return _compute_rates_by_factor(
        "num_of_prev_attempts", Catalog(spark, source), settings
    )


def rate_by_imd_band(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fail and pass rates by encoded deprivation (IMD) band; -1 is an unlisted band and 10 is unknown."""
    return _compute_rates_by_factor("imd_band", Catalog(spark, source), settings)


def rate_by_module(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fail and pass rates by module."""
    return _compute_rates_by_factor("code_module", Catalog(spark, source), settings)


def rate_by_presentation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fail and pass rates by presentation, across all modules."""
    return _compute_rates_by_factor(
        "code_presentation", Catalog(spark, source), settings
    )


def outcome_counts_by_module(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count failing and passing enrolments per module to show class imbalance."""
    return outcome_counts(
        build_labelled_features(Catalog(spark, source), settings, ["code_module"]),
        ["code_module"],
        LABEL_COL,
    )


def with_click_bins(features: DataFrame, settings: Settings) -> DataFrame:
    """Add early-click quantile bins to materialized features. Unlabelled enrolments also affect the bin edges."""
    return with_quantile_bins(features, "sum_click", settings.click_bins, CLICK_BIN)


def click_quartile_bins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each enrolment to its exact quartile of early clicks.

    Raises:
        EqualEdgesError: If tied values produce duplicate quartile edges.
    """
    features = materialize(
        build_feature_table(
            Catalog(spark, source), settings, [ID_COL, LABEL_COL, "sum_click"]
        )
    )
    caption = outcome_caption(col(LABEL_COL)).alias("passed_course_label")
    return with_click_bins(features, settings).select(
        ID_COL, "sum_click", CLICK_BIN, "lower_edge", "upper_edge", caption
    )


def rate_by_click_quartile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fail and pass rates by quartile of early clicks."""
    features = materialize(
        build_feature_table(Catalog(spark, source), settings, [LABEL_COL, "sum_click"])
    )
    return click_bin_rates(features, settings)


def click_bin_rates(features: DataFrame, settings: Settings) -> DataFrame:
    """Compute outcome rates by early-click bin from materialized features."""
    return outcome_rates(with_click_bins(features, settings), [CLICK_BIN], LABEL_COL)


def _load_risk_factors(catalog: Catalog, settings: Settings) -> DataFrame:
    columns = [
        LABEL_COL,
        "sum_click",
        *[factor for factor in RISK_FACTORS if factor != CLICK_BIN],
    ]
    return filter_labelled(
        with_click_bins(
            materialize(build_feature_table(catalog, settings, columns)), settings
        )
    )


def outcome_rates_by_factor(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fail and pass rates for all six risk factors in one table, building the features only once."""
    long_df = melt(
        _load_risk_factors(Catalog(spark, source), settings),
        [LABEL_COL],
        RISK_FACTORS,
        "factor",
        "string",
    )
    return outcome_rates(
        long_df.withColumnRenamed("value", "level"), ["factor", "level"], LABEL_COL
    )


def risk_factor_pairs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate fail rates for every pair of risk factors; ``lift`` is the ratio to the overall fail rate.

    Returns one row per factor pair and combination of levels. Small cells are not filtered out, so
    interpret ``fail_rate`` together with ``n``.
    """
    features = _load_risk_factors(Catalog(spark, source), settings)
    overall_fail_rate = features.selectExpr(f"avg(1 - {LABEL_COL})").scalar()
    # Pre-aggregate by all factors so that only the few distinct combinations are exploded into pairs.
    count_exprs = [
        count("*").alias("n"),
        expr(f"count_if({LABEL_COL} = 0) as fail_count"),
    ]
    combination_counts = features.groupBy(*RISK_FACTORS).agg(*count_exprs)
    pairs = explode_records(
        {
            "factor_a": f"'{a}'",
            "level_a": f"string({a})",
            "factor_b": f"'{b}'",
            "level_b": f"string({b})",
        }
        for a, b in combinations(RISK_FACTORS, 2)
    )
    return (
        combination_counts.select(pairs, "n", "fail_count")
        .filter("level_a is not null and level_b is not null")
        .groupBy("factor_a", "level_a", "factor_b", "level_b")
        .agg(F.sum("n").alias("n"), F.sum("fail_count").alias("fail_count"))
        .withColumn("fail_rate", expr("fail_count / n"))
        .withColumn("lift", try_divide("fail_rate", overall_fail_rate))
    )


def factor_association(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the association between each discrete predictor and the outcome, on a scale from 0 to 1.

    Uses Cramer's V, derived from Pearson's chi-square statistic over the rows where the predictor is not
    null.
    """
    features = build_labelled_features(
        Catalog(spark, source), settings, DISCRETE_PREDICTORS
    )
    return compute_association(features, DISCRETE_PREDICTORS, LABEL_COL)
