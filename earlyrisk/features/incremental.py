"""Incremental updates to the stored feature table from new loads of clicks and submissions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from earlyrisk.columns import (
    CLICK_PREDICTORS,
    ENROLMENT_KEY,
    FEATURE_COLUMNS,
    ID_COL,
    SCORE_PREDICTORS,
)
from earlyrisk.errors import InputError
from earlyrisk.functions.days import count_days_sql, merge_masks_sql
from earlyrisk.plans import early, enrolments
from earlyrisk.session import parallel_map, materialize, releases_scratch
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.schemas import ARRIVAL_DAY_COLUMN
from earlyrisk.sources.store import Commit, TableStore, course_partition_exprs

# First arrival day of the second and third loads.
LOAD_STARTS = (30, 60)

INCREMENTAL_TABLE = "incremental_features"

_EVENT_TABLES = ["student_vle", "student_assessment"]
# Features sourced from the enrolment tables. They are null for events whose enrolment is not in the cohort.
_STATIC_COLUMNS = [
    name
    for name in FEATURE_COLUMNS
    if name not in [*ENROLMENT_KEY, *CLICK_PREDICTORS, *SCORE_PREDICTORS]
]
# State columns updated by each load, mapped to their initial values.
# Storing the day masks and the two sums allows merging a load without rereading earlier loads.
_INITIAL_TOTALS = {
    "sum_click": "0L",
    "day_masks": "cast(map() as map<int, bigint>)",
    "total_points": "0D",
    "total_weight": "0D",
    "early_failed_assessment": "0",
    "last_load": "int(null)",
}


class IncrementalFeatures:
    """A stored feature table that applies clicks and submissions incrementally, exactly once.

    Data and progress metadata are committed atomically, so an interrupted run is
    safe to retry. Events for unknown enrolments are also aggregated, and are
    included in the features once the enrolment appears.

    Raises:
        InputError: If the stored table was built with different settings.
    """

    def __init__(
        self, tables: Catalog, store: TableStore, settings: Settings = DEFAULTS
    ):
        self._tables = tables
        self._store = store
        self._settings = settings
        self._check_unchanged("load_settings", settings.to_json())

    @property
    def applied_loads(self) -> list[int]:
        """Ids of the loads that have been fully or partially applied."""
        return self._store.notes.get("applied_loads", [])

    def features(self) -> DataFrame:
        """Return the current feature table, with ``last_load`` as the latest load with events for each enrolment."""
        return (
            self._store.read(INCREMENTAL_TABLE)
            .filter(f"{ID_COL} is not null")
            .select(*FEATURE_COLUMNS, "last_load")
        )

    def apply(self, load_id: int, clicks: DataFrame, submissions: DataFrame) -> None:
        """Apply a complete load, skipping it if it has already been applied."""
        if load_id not in self.applied_loads:
            complete_loads = [*self._store.notes.get("whole_loads", []), load_id]
            with self._store.commit(
                **self._record_of([load_id]), whole_loads=complete_loads
            ) as commit:
                self._add(load_id, clicks, submissions, commit)

    def catch_up(self, load_starts: Sequence[int] = LOAD_STARTS) -> None:
        """Apply events that have arrived in the catalog's tables since the last run, one load at a time.

        Each table is read from its watermark, the latest arrival day already applied. That
        day's rows are stored to distinguish them from rows that arrive later on the same day.
        """
        self._check_unchanged("load_starts", list(load_starts))
        events = self._tables.open(*_EVENT_TABLES)
        if self._store.has(INCREMENTAL_TABLE):
            self._follow_enrolments()
        new_events = {name: self._unread(name) for name in events}
        load_filters = build_arrival_filters(load_starts)
        max_day_exprs = [
            f"max({ARRIVAL_DAY_COLUMN}) filter (where {load_filter})"
            for load_filter in load_filters
        ]
        max_day_rows = parallel_map(
            self._tables.spark,
            lambda df: df.selectExpr(*max_day_exprs).first(),
            new_events.values(),
        )

        for load_id, (load_filter, *max_days) in enumerate(
            zip(load_filters, *max_day_rows), start=1
        ):
            new_watermarks = {
                name: day for name, day in zip(events, max_days) if day is not None
            }
            if not new_watermarks or load_id in self._store.notes.get(
                "whole_loads", []
            ):
                continue
            watermarks = {**self._store.notes.get("read_up_to", {}), **new_watermarks}
            metadata = {
                **self._record_of([load_id]),
                "read_up_to": watermarks,
                "load_starts": list(load_starts),
            }
            with self._store.commit(**metadata) as commit:
                self._add(
                    load_id,
                    *[df.filter(load_filter) for df in new_events.values()],
                    commit,
                )
                for name, day in new_watermarks.items():
                    commit.replace(
                        f"{name}_last_day",
                        events[name].filter(col(ARRIVAL_DAY_COLUMN) == day),
                    )
        if not self._store.has(INCREMENTAL_TABLE):
            with self._store.commit(**self._record_of([])) as commit:
                self._add(0, *[df.limit(0) for df in events.values()], commit)

    def _check_unchanged(self, key: str, value: object) -> None:
        if self._store.notes.get(key, value) != value:
            raise InputError(
                f"{self._store.root} was built with other {key.replace('_', ' ')}; choose a new folder"
            )

    def _record_of(self, load_ids: list[int]) -> dict[str, object]:
        applied_ids = list(dict.fromkeys([*self.applied_loads, *load_ids]))
        return {"applied_loads": applied_ids, "load_settings": self._settings.to_json()}

    def _unread(self, name: str) -> DataFrame:
        df = self._tables[name]
        watermark = self._store.notes.get("read_up_to", {}).get(name)
        if watermark is None:
            return df
        applied_at_watermark = self._store.read(f"{name}_last_day").select(*df.columns)
        new_at_watermark = df.filter(col(ARRIVAL_DAY_COLUMN) == watermark).exceptAll(
            applied_at_watermark
        )
        return df.filter(col(ARRIVAL_DAY_COLUMN) > watermark).union(
            materialize(new_at_watermark)
        )

    def _add(
        self, load_id: int, clicks: DataFrame, submissions: DataFrame, commit: Commit
    ) -> None:
        """Merge a load into the table. The first load writes all enrolments; later loads upsert only affected ones."""
        load_totals = self._totals_of(clicks, submissions)
        if self._store.has(INCREMENTAL_TABLE):
            load_totals = materialize(load_totals)
            stored = self._store.read(
                INCREMENTAL_TABLE, matching=load_totals.select(*ENROLMENT_KEY)
            )
            joined = load_totals.join(stored, ENROLMENT_KEY, "left")
        else:
            joined = load_totals.join(self._cohort(), ENROLMENT_KEY, "full")
        _upsert_features(
            _merge_load_totals(_fill_missing_totals(joined), load_id), commit
        )

    def _follow_enrolments(self) -> None:
        """Upsert enrolments that were added to the cohort, removed from it or updated since the last run."""
        static_features = when(col(ID_COL).isNotNull(), struct(*_STATIC_COLUMNS))
        current = self._cohort().select(*ENROLMENT_KEY, static_features.alias("now"))
        stored = self._store.read(INCREMENTAL_TABLE).select(
            *ENROLMENT_KEY, static_features.alias("before"), *_INITIAL_TOTALS
        )
        changed = materialize(
            current.join(stored, ENROLMENT_KEY, "full").filter("not now <=> before")
        )
        if not changed.isEmpty():
            with self._store.commit() as commit:
                _upsert_features(
                    _fill_missing_totals(
                        changed.select(*ENROLMENT_KEY, "now.*", *_INITIAL_TOTALS)
                    ),
                    commit,
                )

    def _cohort(self) -> DataFrame:
        return enrolments.build_feature_table(
            self._tables, self._settings, [*ENROLMENT_KEY, *_STATIC_COLUMNS]
        )

    def _totals_of(self, clicks: DataFrame, submissions: DataFrame) -> DataFrame:
        assessments, courses = self._tables.open("assessments", "courses").values()
        click_state = early.aggregate_click_state(
            early.filter_early_clicks(clicks, courses, self._settings)
        )
        new_clicks = click_state.withColumnsRenamed(
            {"sum_click": "new_clicks", "day_masks": "new_day_masks"}
        )
        coursework = early.filter_early_coursework(
            submissions, assessments, courses, self._settings
        )
        new_scores = early.aggregate_score_totals(coursework).selectExpr(
            *ENROLMENT_KEY,
            "total_points as new_points",
            "total_weight as new_weight",
            "early_failed_assessment as new_failure",
        )
        return new_clicks.join(new_scores, ENROLMENT_KEY, "full")


def _fill_missing_totals(df: DataFrame) -> DataFrame:
    """Fill missing or null state columns with their initial values."""
    stored_exprs = {
        name: name if name in df.columns else "null" for name in _INITIAL_TOTALS
    }
    return df.withColumns(
        {
            name: F.expr(f"coalesce({stored_exprs[name]}, {_INITIAL_TOTALS[name]})")
            for name in stored_exprs
        }
    )


def _merge_load_totals(df: DataFrame, load_id: int) -> DataFrame:
    merge_exprs = {
        "sum_click": "sum_click + coalesce(new_clicks, 0)",
        "day_masks": f"coalesce({merge_masks_sql('day_masks', 'new_day_masks')}, day_masks)",
        "total_points": "total_points + coalesce(new_points, 0)",
        "total_weight": "total_weight + coalesce(new_weight, 0)",
        "early_failed_assessment": "greatest(early_failed_assessment, new_failure)",
        "last_load": f"if(new_clicks is null and new_failure is null, last_load, greatest(last_load, {load_id}))",
    }
    return df.withColumns({name: F.expr(expr) for name, expr in merge_exprs.items()})


def _upsert_features(df: DataFrame, commit: Commit) -> None:
    derived_cols = {
        "days_clicked": F.expr(count_days_sql("day_masks")),
        "early_weighted_avg_score": F.expr(
            early.weighted_mean_sql("total_points", "total_weight")
        ),
    }
    columns = dict.fromkeys([*FEATURE_COLUMNS, *ENROLMENT_KEY, *_INITIAL_TOTALS])
    features = enrolments.with_score_flag(df.withColumns(derived_cols)).select(*columns)
    commit.upsert(INCREMENTAL_TABLE, features, ENROLMENT_KEY, course_partition_exprs())


def build_arrival_filters(load_starts: Sequence[int]) -> list[str]:
    """Return one SQL predicate per load, splitting arrival days into half-open ranges at ``load_starts``."""
    bounds = [-(2**31), *load_starts, 2**31]
    return [
        f"{ARRIVAL_DAY_COLUMN} between {start} and {end - 1}"
        for start, end in pairwise(bounds)
    ]


@releases_scratch
def incremental_feature_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    load_starts: Sequence[int] = LOAD_STARTS,
) -> DataFrame:
    """Upsert new loads into the stored feature table incrementally, avoiding a full rebuild.

    Clicks and submissions are assigned to loads by arrival day, regardless of
    event time. The job resumes from the state in ``output``, so it can be rerun
    whenever new rows arrive, even partway through a load.
    """
    tables = Catalog(spark, source)
    tables.open(*enrolments.FEATURE_TABLES)
    feature_table = IncrementalFeatures(tables, TableStore(spark, output), settings)
    feature_table.catch_up(load_starts)
    return feature_table.features()
