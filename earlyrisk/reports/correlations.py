"""Correlations between features, and between each feature and the outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from earlyrisk.columns import (
    LABEL_COL,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    CATEGORICAL_PREDICTORS,
)
from earlyrisk.operators.correlation import (
    compute_correlation_matrix,
    compute_correlations,
    to_double_array,
    compute_indicator_correlations,
)
from earlyrisk.operators.ranking import top
from earlyrisk.operators.reshape import get_numeric_columns
from earlyrisk.plans.enrolments import build_feature_table, build_labelled_features
from earlyrisk.plans.model_input import get_predictor_levels
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

# Correlations are rounded to this many decimals for ranking. Ties are broken by feature name.
TIE_DECIMALS = 9


def corr_numeric(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations between the feature table's numeric columns, including the label.

    Returns one row per ordered pair, computed over the ``n`` rows that have both values. ``corr``
    is null if either column is constant over those rows.
    """
    return numeric_correlations(build_feature_table(Catalog(spark, source), settings))


def numeric_correlations(features: DataFrame) -> DataFrame:
    """Return the correlation matrix of the numeric columns in long format: ``col_a``, ``col_b``, ``n`` and ``corr``."""
    columns = get_numeric_columns(features)
    matrix = compute_correlation_matrix(features, to_double_array(columns), columns)
    return matrix.selectExpr("name_a as col_a", "name_b as col_b", "n", "corr")


def top_features_by_correlation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top model features, including one-hot indicators, by absolute correlation with the pass label.

    This is a model-free baseline for the random forest's feature ranking. Constant features are excluded.
    """
    tables = Catalog(spark, source)
    features = materialize(build_labelled_features(tables, settings, PREDICTORS))
    label_index = len(NUMERIC_PREDICTORS)
    feature_label_pairs = [(index, label_index) for index in range(label_index)]
    numeric_corrs = compute_correlations(
        features, to_double_array([*NUMERIC_PREDICTORS, LABEL_COL]), feature_label_pairs
    )
    indicator_corrs = compute_indicator_correlations(
        features, CATEGORICAL_PREDICTORS, LABEL_COL
    )
    candidates = (
        numeric_corrs.withColumn("feature", get(lit(NUMERIC_PREDICTORS), "a"))
        .unionByName(
            indicator_corrs.join(
                get_predictor_levels(tables, settings), ["column", "value"]
            ),
            allowMissingColumns=True,
        )
        .filter("corr is not null")
    )
    sort_order = [F.round(F.abs("corr"), TIE_DECIMALS).desc(), "feature"]
    return top(candidates, sort_order, settings.reported_features).select(
        "position", "feature", "n", "corr"
    )
