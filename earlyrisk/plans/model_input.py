"""Prepare the input features for model training.

Category levels are fitted on all enrolments, before any filter or split, so that every model has the same features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from earlyrisk.columns import (
    FEATURE_COLUMNS,
    NUMERIC_PREDICTORS,
    CATEGORICAL_PREDICTORS,
)
from earlyrisk.operators.one_hot import FeatureSpace, get_indicator_levels
from earlyrisk.plans.enrolments import (
    FEATURE_TABLES,
    build_feature_table,
    replace_aliases,
)
from earlyrisk.session import materialize, run_concurrently
from earlyrisk.settings import Settings
from earlyrisk.sources.catalog import Catalog


def get_predictor_levels(tables: Catalog, settings: Settings) -> DataFrame:
    """Return the categorical predictor levels that get a one-hot indicator."""
    return get_indicator_levels(
        replace_aliases(tables["student_info"], settings), CATEGORICAL_PREDICTORS
    )


def build_feature_space(tables: Catalog, settings: Settings) -> FeatureSpace:
    """Fit the feature vector layout from the numeric predictors and one-hot indicators."""
    return FeatureSpace.fit(
        replace_aliases(tables["student_info"], settings),
        NUMERIC_PREDICTORS,
        CATEGORICAL_PREDICTORS,
    )


def prepare_model_input(
    tables: Catalog, settings: Settings, *extra_columns: str
) -> tuple[DataFrame, FeatureSpace]:
    """Return the feature table, materialized for reuse across training passes, and its feature space."""
    tables.open(*FEATURE_TABLES)
    return run_concurrently(
        tables.spark,
        lambda: materialize(
            build_feature_table(tables, settings, [*FEATURE_COLUMNS, *extra_columns])
        ),
        lambda: build_feature_space(tables, settings),
    )
