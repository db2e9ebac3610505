"""Streaming risk scores, updated incrementally from the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earlyrisk.columns import CLICK_PREDICTORS, ENROLMENT_KEY, ID_COL, PREDICTORS
from earlyrisk.models.forest import RiskForest
from earlyrisk.plans.enrolments import build_feature_table
from earlyrisk.session import materialize, short_lived_scratch
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog
from earlyrisk.sources.store import Commit, TableStore, course_partition_exprs
from earlyrisk.streaming.base import StreamJob
from earlyrisk.streaming.features import (
    EngagementFeatures,
    upsert_engagement,
    select_early_clicks,
)

_STATIC_PREDICTORS_TABLE = "fixed_predictors"


class RiskScores(StreamJob):
    """Rescore each enrolment with a saved random forest whenever its early clicks change.

    The forest is loaded from ``model`` and never retrained. Each time the job is
    initialised, it stores the static predictors of any new enrolments in ``tables``
    and computes their initial scores, using any clicks already received for them.
    """

    table = "risk_scores"

    def __init__(
        self,
        clicks: DataFrame,
        tables: Catalog,
        model: str,
        store: TableStore,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(select_early_clicks(clicks, tables, settings), store)
        self._forest = RiskForest.load(tables.spark, model)
        static_cols = [
            "id_student",
            ID_COL,
            *[name for name in PREDICTORS if name not in CLICK_PREDICTORS],
        ]
        with short_lived_scratch(tables.spark):
            self._admit(build_feature_table(tables, settings, static_cols))

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        updated_df = upsert_engagement(batch, self.store, commit)
        self._score(
            updated_df.join(
                self.store.read(
                    _STATIC_PREDICTORS_TABLE, matching=updated_df.select(*ENROLMENT_KEY)
                ),
                ENROLMENT_KEY,
            ),
            commit,
        )

    def reconciled_with(self, features: DataFrame) -> DataFrame:
        """Join the stored scores with the same forest's ``batch_risk`` on ``features``, for reconciliation."""
        return self.result().join(
            self._forest.risk(features, "batch_risk").select(ID_COL, "batch_risk"),
            ID_COL,
            "left",
        )

    def _admit(self, enrolments_df: DataFrame) -> None:
        if self.store.has(_STATIC_PREDICTORS_TABLE):
            enrolments_df = materialize(
                enrolments_df.join(
                    self.store.read(_STATIC_PREDICTORS_TABLE),
                    ENROLMENT_KEY,
                    "left_anti",
                )
            )
            if enrolments_df.isEmpty():
                return
        with self.store.commit() as commit:
            inserted_df = commit.append(
                _STATIC_PREDICTORS_TABLE, enrolments_df, groups=course_partition_exprs()
            )
            if self.store.has(EngagementFeatures.table):
                engagement_df = self.store.read(
                    EngagementFeatures.table,
                    matching=inserted_df.select(*ENROLMENT_KEY),
                )
                self._score(
                    inserted_df.join(engagement_df, ENROLMENT_KEY, "left").fillna(
                        0, CLICK_PREDICTORS
                    ),
                    commit,
                )
            else:
                self._score(
                    inserted_df.withColumns(
                        {name: expr("0L") for name in CLICK_PREDICTORS}
                    ),
                    commit,
                )

    def _score(self, features: DataFrame, commit: Commit) -> None:
        commit.upsert(
            self.table,
            self._forest.risk(features).select(ID_COL, *CLICK_PREDICTORS, "risk"),
            [ID_COL],
        )
