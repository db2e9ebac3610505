"""The train/test split and fitted forest shared by all model reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earlyrisk.columns import ID_COL, LABEL_COL
from earlyrisk.models.forest import RiskForest
from earlyrisk.operators.one_hot import FeatureSpace
from earlyrisk.operators.sampling import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    with_stratified_split,
)
from earlyrisk.plans.enrolments import filter_labelled
from earlyrisk.plans.model_input import prepare_model_input
from earlyrisk.session import materialize
from earlyrisk.settings import Settings
from earlyrisk.sources.catalog import Catalog


class HoldOut:
    """A stratified split of a materialized feature table's labelled rows, with a forest fitted on the training set.

    The forest is fitted and the test set is scored lazily, on first access.
    """

    def __init__(
        self, features: DataFrame, feature_space: FeatureSpace, settings: Settings
    ):
        self.space = feature_space
        self.settings = settings
        self.rows = with_stratified_split(
            filter_labelled(features),
            LABEL_COL,
            ID_COL,
            settings.test_pct,
            settings.seed,
        )
        self.train = self.rows.filter(col(SPLIT_COLUMN) == TRAIN)
        self.test = self.rows.filter(col(SPLIT_COLUMN) == TEST)

    @classmethod
    def of(cls, catalog: Catalog, settings: Settings) -> HoldOut:
        return cls(*prepare_model_input(catalog, settings), settings)

    @cached_property
    def forest(self) -> RiskForest:
        return RiskForest.fit(self.train, self.space, self.settings)

    @cached_property
    def scored_test(self) -> DataFrame:
        """The test rows with their ``pass_probability`` and ``prediction``."""
        return materialize(self.forest.predict(self.test))

    @property
    def scored(self) -> DataFrame:
        """All labelled rows. Training rows have null scores, as in-sample scores don't generalise to new enrolments."""
        return self.scored_test.unionByName(self.train, allowMissingColumns=True)
