"""Click stream aggregations in which a late-arriving row can change the results for neighbouring days.

These jobs store one row per enrolment with its calendar: a map from each active
day to that day's clicks. Its size is bounded by the number of days in the course,
however many records an account produces. Each batch is merged into the calendars
of the affected enrolments, and their results are recomputed from those calendars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, struct

from earlyrisk.columns import COURSE_KEY, ENROLMENT_KEY
from earlyrisk.operators.joins import join_lookup
from earlyrisk.plans import early
from earlyrisk.session import cached
from earlyrisk.sources.catalog import Catalog
from earlyrisk.sources.store import Commit, TableStore, course_partition_exprs
from earlyrisk.streaming.base import StreamJob, merged_with_stored

MAX_SESSION_GAP_DAYS = 7
LOOKBACK_DAYS = 7

# Number of daily sums packed into one row, so that far fewer rows are shuffled.
_PAGE_DAYS = 16
_MERGE_CALENDARS_SQL = "map_zip_with(calendar, stored_calendar, (day, new, old) -> coalesce(new + old, new, old))"


def build_click_calendars(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks into one ``calendar`` per enrolment. A day with only null clicks counts as active, with 0 clicks."""
    offset_sql = f"pmod(date, {_PAGE_DAYS})"
    daily_sums_sql = ", ".join(
        f"sum(if({offset_sql} = {offset}, coalesce(sum_click, 0), null))"
        for offset in range(_PAGE_DAYS)
    )
    entries_sql = "transform(sums, (total, offset) -> struct(start + offset as day, total as clicks))"
    return (
        clicks.dropna(subset=[*ENROLMENT_KEY, "date"])
        .groupBy(*ENROLMENT_KEY, expr(f"date - {offset_sql}").alias("start"))
        .agg(expr(f"array({daily_sums_sql}) as sums"))
        .withColumn(
            "active_days",
            expr(f"filter({entries_sql}, entry -> entry.clicks is not null)"),
        )
        .groupBy(*ENROLMENT_KEY)
        .agg(expr("map_from_entries(flatten(collect_list(active_days))) as calendar"))
    )


class StudySpells(StreamJob):
    """Sessionize each enrolment's activity into study spells: runs of active days at most ``max_gap_days`` apart.

    A late row can extend a session or merge two, so all sessions of an affected enrolment are replaced.
    """

    table = "study_spells"

    def __init__(
        self,
        clicks: DataFrame,
        store: TableStore,
        max_gap_days: int = MAX_SESSION_GAP_DAYS,
    ):
        super().__init__(clicks.select(*ENROLMENT_KEY, "date", "sum_click"), store)
        self._max_gap = max_gap_days

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        calendars = merged_with_stored(
            build_click_calendars(batch),
            self.store,
            self.table,
            {"calendar": _MERGE_CALENDARS_SQL},
        )
        is_session_start_sql = (
            f"if(i = 0, true, bigint(days[i].key) - days[i - 1].key > {self._max_gap})"
        )
        next_starts_sql = "array_append(slice(starts, 2, size(starts)), size(days))"
        session_sql = """struct(
            days[first].key as first_day,
            days[next - 1].key as last_day,
            bigint(next - first) as days_clicked,
            aggregate(slice(days, first + 1, next - first), 0L, (total, day) -> total + day.value) as sum_click)"""
        sessions = (
            calendars.withColumn("days", expr("sort_array(map_entries(calendar))"))
            .withColumn(
                "starts",
                expr(
                    f"filter(sequence(0, size(days) - 1), i -> {is_session_start_sql})"
                ),
            )
            .withColumn(
                "spells",
                expr(
                    f"zip_with(starts, {next_starts_sql}, (first, next) -> {session_sql})"
                ),
            )
        )
        commit.upsert(
            self.table,
            sessions.drop("days", "starts"),
            ENROLMENT_KEY,
            course_partition_exprs(),
        )

    def result(self) -> DataFrame:
        return super().result().select(*ENROLMENT_KEY, inline("spells"))


class ActivityBeforeSubmission(StreamJob):
    """Maintain the student's clicks and active days in the lookback window ending on each submission day.

    Either stream may run ahead of the other, so an enrolment's distinct submissions
    are stored with its calendar, and the metrics are recomputed whenever either changes.
    """

    table = "activity_before_submission"

    def __init__(
        self,
        submissions: DataFrame,
        clicks: DataFrame,
        tables: Catalog,
        store: TableStore,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        valid_submissions = submissions.select(
            "id_student", "id_assessment", "date_submitted"
        ).dropna()
        assessments = tables["assessments"].select("id_assessment", *COURSE_KEY)
        enriched_submissions = join_lookup(
            valid_submissions,
            assessments,
            ["id_assessment"],
            spread_by=early.SUBMISSION_SALT_COLUMNS,
        )
        click_events = clicks.select(*ENROLMENT_KEY, "date", "sum_click")
        super().__init__(
            enriched_submissions.unionByName(click_events, allowMissingColumns=True),
            store,
        )
        self._days = lookback_days

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            # Populate the cache in one pass. Otherwise both sides of the join would scan the source files concurrently.
            batch.select().write.format("noop").mode("append").save()
            grouped_submissions = batch.filter("id_assessment is not null").groupBy(
                *ENROLMENT_KEY
            )
            submission_sets = grouped_submissions.agg(
                expr("collect_set(struct(id_assessment, date_submitted)) as work")
            )
            updates = build_click_calendars(batch).join(
                submission_sets, ENROLMENT_KEY, "full"
            )
            # A struct makes the join key null-safe, so a course with a null code still matches its stored row.
            keyed_updates = updates.select(
                "id_student", struct(*COURSE_KEY).alias("course"), "calendar", "work"
            )
            merge_exprs = {
                "calendar": _MERGE_CALENDARS_SQL,
                "work": "array_union(work, stored_work)",
            }
            merged_state = merged_with_stored(
                keyed_updates, self.store, self.table, merge_exprs
            )
            metrics = merged_state.withColumn("measured", self._measured_work())
            commit.upsert(
                self.table,
                metrics,
                ["id_student", "course"],
                course_partition_exprs("course."),
            )

    def result(self) -> DataFrame:
        return super().result().select("id_student", inline("measured"))

    def _measured_work(self) -> Column:
        in_lookback_sql = (
            f"bigint(piece.date_submitted) - day between 0 and {self._days - 1}"
        )
        daily_clicks_sql = f"coalesce(map_values(map_filter(calendar, (day, clicks) -> {in_lookback_sql})), array())"
        metrics_sql = """struct(
            piece.id_assessment,
            piece.date_submitted,
            aggregate(week, 0L, (total, clicks) -> total + clicks) as sum_click,
            bigint(size(week)) as days_clicked)"""
        return expr(
            f"zip_with(work, transform(work, piece -> {daily_clicks_sql}), (piece, week) -> {metrics_sql})"
        )
