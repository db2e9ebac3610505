"""Daily traffic metrics per course, computed from the click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from earlyrisk.columns import COURSE_KEY, ENROLMENT_KEY
from earlyrisk.functions.days import decode_day_mask
from earlyrisk.plans import early
from earlyrisk.session import cached, materialize
from earlyrisk.sources.store import Commit, TableStore, course_partition_exprs
from earlyrisk.streaming.base import StreamJob

MAX_DELAY_DAYS = 14

_COURSE_DAY_KEY = [*COURSE_KEY, "date"]
_METRIC_COLUMNS = ["n_rows", "sum_click", "active_students", "late_rows"]


class CourseDailyActivity(StreamJob):
    """Maintain each course's daily clicks and exact count of active students.

    Rows with a null course or day, and rows loaded more than ``max_delay_days`` days after
    the event, are quarantined in the ``set_aside`` table and not counted as activity.
    """

    table = "course_daily_activity"

    def __init__(
        self, clicks: DataFrame, store: TableStore, max_delay_days: int = MAX_DELAY_DAYS
    ):
        reject_reason_sql = f"""case
            when code_module is null or code_presentation is null or date is null then 'incomplete'
            when bigint(date_loaded) - date > {max_delay_days} then 'too_late' end"""
        super().__init__(clicks.withColumn("reason", expr(reject_reason_sql)), store)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            commit.append("set_aside", batch.filter("reason is not null"))
            self._count(batch, commit)

    def _count(self, batch: DataFrame, commit: Commit) -> None:
        traffic = batch.filter("not reason <=> 'incomplete'").selectExpr(
            *_COURSE_DAY_KEY,
            "int(reason is null) as n_rows",
            "if(reason is null, sum_click, null) as sum_click",
            "int(reason is not null) as late_rows",
        )
        new_active_days = self._first_visits_of_the_day(
            early.drop_null_enrolment_keys(batch.filter("reason is null")), commit
        )
        metrics = _sum_daily_metrics(
            traffic.unionByName(new_active_days, allowMissingColumns=True)
        )
        if self.store.has(self.table):
            metrics = materialize(metrics)
            metrics = _sum_daily_metrics(
                metrics.unionByName(
                    self.store.read(
                        self.table, matching=metrics.select(*_COURSE_DAY_KEY)
                    )
                )
            )
        commit.upsert(self.table, metrics, _COURSE_DAY_KEY, course_partition_exprs())

    def _first_visits_of_the_day(self, clicks: DataFrame, commit: Commit) -> DataFrame:
        """Upsert each enrolment's active days as bitmasks, and return one row per newly active enrolment and day."""
        key_columns = [*ENROLMENT_KEY, "block"]
        blocks = early.aggregate_click_blocks(clicks).select(*key_columns, "day_mask")
        if self.store.has("active_days"):
            blocks = materialize(blocks)
            stored_masks = self.store.read(
                "active_days", matching=blocks.select(*key_columns)
            )
            blocks = blocks.join(
                stored_masks.selectExpr(*key_columns, "day_mask as known"),
                key_columns,
                "left",
            ).fillna(0, "known")
        else:
            blocks = blocks.withColumn("known", lit(0))
        masks = blocks.selectExpr(
            *key_columns,
            "day_mask | known as day_mask",
            "day_mask & ~known as new_days",
        )
        updated_masks = commit.upsert(
            "active_days",
            masks.filter("new_days != 0"),
            key_columns,
            course_partition_exprs(),
        )
        day = explode(decode_day_mask("block", "new_days"))
        return updated_masks.select(
            *COURSE_KEY, day.alias("date"), lit(1).alias("active_students")
        )


def _sum_daily_metrics(df: DataFrame) -> DataFrame:
    return df.groupBy(*_COURSE_DAY_KEY).agg(
        *[expr(f"coalesce(sum({name}), 0) as {name}") for name in _METRIC_COLUMNS]
    )
