"""Feature matrix and train/test split for training custom models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earlyrisk.columns import (
    ID_COL,
    LABEL_COL,
    NUMERIC_PREDICTORS,
    CATEGORICAL_PREDICTORS,
)
from earlyrisk.operators.one_hot import index_levels, encode_sparse_features
from earlyrisk.operators.sampling import SPLIT_COLUMN, with_stratified_split
from earlyrisk.plans.enrolments import build_feature_table, build_labelled_features
from earlyrisk.plans.model_input import get_predictor_levels
from earlyrisk.session import materialize, releases_scratch
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.store import TableStore

LEVELS_TABLE = "feature_levels"


@releases_scratch
def one_hot_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the sparse feature matrix, with region, module and presentation one-hot encoded.

    The category levels are fitted on the first run and saved to ``output``. Later
    runs reuse them so that new rows are encoded consistently.
    """
    catalog = Catalog(spark, source)
    store = TableStore(spark, output)
    features_df = build_feature_table(catalog, settings)
    if not store.has(LEVELS_TABLE):
        levels_df = index_levels(
            get_predictor_levels(catalog, settings),
            CATEGORICAL_PREDICTORS,
            len(NUMERIC_PREDICTORS),
        )
        store.save(LEVELS_TABLE, levels_df)
    return encode_sparse_features(
        features_df,
        ID_COL,
        NUMERIC_PREDICTORS,
        CATEGORICAL_PREDICTORS,
        store.read(LEVELS_TABLE),
    )


def stratified_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign labelled enrolments to the training or test set with a seeded random split, stratified by label.

    The test set gets exactly the configured percentage of rows, rounded up. The split is not grouped
    by student, so a student may appear in both sets.
    """
    labelled_df = materialize(
        build_labelled_features(Catalog(spark, source), settings, [ID_COL])
    )
    return with_stratified_split(
        labelled_df, LABEL_COL, ID_COL, settings.test_pct, settings.seed
    ).select(ID_COL, LABEL_COL, SPLIT_COLUMN)
