"""Streaming early features and alerts per enrolment. Each batch writes only the enrolments it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from earlyrisk.columns import ENROLMENT_KEY
from earlyrisk.functions.days import count_days_sql, max_day_sql, merge_masks_sql
from earlyrisk.plans import early
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog
from earlyrisk.sources.store import Commit, TableStore, course_partition_exprs
from earlyrisk.streaming.base import StreamJob, merged_with_stored


def upsert_engagement(
    early_clicks: DataFrame, store: TableStore, commit: Commit
) -> DataFrame:
    """Merge a batch into the engagement table and return the updated rows of the affected enrolments."""
    merge_exprs = {
        "sum_click": "sum_click + stored_sum_click",
        "day_masks": merge_masks_sql("day_masks", "stored_day_masks"),
    }
    merged_state = merged_with_stored(
        early.aggregate_click_state(early_clicks),
        store,
        EngagementFeatures.table,
        merge_exprs,
    )
    day_features = {
        "days_clicked": expr(count_days_sql("day_masks")),
        "last_day": expr(max_day_sql("day_masks")),
    }
    return commit.upsert(
        EngagementFeatures.table,
        merged_state.withColumns(day_features),
        ENROLMENT_KEY,
        course_partition_exprs(),
    )


def select_early_clicks(
    clicks: DataFrame, tables: Catalog, settings: Settings
) -> DataFrame:
    """Return the early clicks with only the required columns, as column pruning does not cross ``foreachBatch``."""
    return early.filter_early_clicks(clicks, tables["courses"], settings).select(
        *ENROLMENT_KEY, "date", "sum_click"
    )


def _select_early_coursework(
    submissions: DataFrame, tables: Catalog, settings: Settings
) -> DataFrame:
    return early.filter_early_coursework(
        submissions, *tables.open("assessments", "courses").values(), settings
    )


class EngagementFeatures(StreamJob):
    """Maintain each enrolment's early click total, active day count and last active day."""

    table = "engagement_features"

    def __init__(
        self,
        clicks: DataFrame,
        tables: Catalog,
        store: TableStore,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(select_early_clicks(clicks, tables, settings), store)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        upsert_engagement(batch, self.store, commit)

    def result(self) -> DataFrame:
        return super().result().drop("day_masks")


class AssessmentFeatures(StreamJob):
    """Maintain each enrolment's early weighted average score and failure flag as scores arrive."""

    table = "assessment_features"
    output_mode = "update"

    def __init__(
        self,
        submissions: DataFrame,
        tables: Catalog,
        store: TableStore,
        settings: Settings = DEFAULTS,
    ):
        totals = early.aggregate_score_totals(
            _select_early_coursework(submissions, tables, settings)
        )
        columns = [
            *ENROLMENT_KEY,
            "n_submissions",
            "early_weighted_avg_score",
            "early_failed_assessment",
        ]
        super().__init__(totals.select(*columns), store)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        commit.upsert(self.table, batch, ENROLMENT_KEY)


class FailureAlerts(StreamJob):
    """Emit one alert per enrolment, in the first batch that contains a failed early assessment for it."""

    table = "failure_alerts"

    def __init__(
        self,
        submissions: DataFrame,
        tables: Catalog,
        store: TableStore,
        settings: Settings = DEFAULTS,
    ):
        failures = early.drop_null_enrolment_keys(
            _select_early_coursework(submissions, tables, settings)
        ).filter("failed_assessment = 1")
        super().__init__(
            failures.select(*ENROLMENT_KEY, "id_assessment", "date_submitted", "score"),
            store,
        )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        earliest_failure = F.min(
            struct("date_submitted", "id_assessment", "score")
        ).alias("first")
        alerts = (
            batch.groupBy(*ENROLMENT_KEY)
            .agg(earliest_failure)
            .select(*ENROLMENT_KEY, "first.*")
        )
        if self.store.has(self.table):
            alerts = materialize(alerts)
            existing_alerts = self.store.read(
                self.table, matching=alerts.select(*ENROLMENT_KEY)
            )
            alerts = alerts.join(existing_alerts, ENROLMENT_KEY, "left_anti")
        commit.append(
            self.table, alerts.select(*batch.columns), groups=course_partition_exprs()
        )
