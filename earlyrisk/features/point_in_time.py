"""Point-in-time features: at multiple cutoffs, and with late-arriving rows excluded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from earlyrisk.columns import FEATURE_COLUMNS, ID_COL
from earlyrisk.operators.reshape import explode_records
from earlyrisk.plans import early, enrolments
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

CUTOFF_PCTS = (10, 25, 50, 75)


def features_at_cutoffs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    cutoff_pcts: Sequence[int] = CUTOFF_PCTS,
) -> DataFrame:
    """Build the feature table for several cutoffs at once, to measure the benefit of predicting later.

    Returns one row per ``cutoff_pct`` and enrolment still active at that cutoff. Each cutoff
    applies to clicks, submissions and withdrawals.
    """
    return build_point_in_time_features(Catalog(spark, source), settings, cutoff_pcts)


def build_point_in_time_features(
    catalog: Catalog, settings: Settings, cutoff_pcts: Sequence[int]
) -> DataFrame:
    """Return the union of the feature tables for each ``cutoff_pct``.

    Events are scanned, shuffled and joined once, with a set of aggregates for
    each cutoff. Enrolments are exploded to one row per cutoff only after the last join.
    """
    catalog.open(*enrolments.FEATURE_TABLES)
    max_cutoff_settings = replace(settings, cutoff_pct=max(cutoff_pcts))

    def build_cutoff_filters(day_col: str) -> early.SubsetFilters:
        return {
            f"at{pct}_": f"{day_col} <= {early.cutoff_day_sql(pct)}"
            for pct in cutoff_pcts
        }

    clicks = early.aggregate_click_totals(
        enrolments.load_early_clicks(catalog, max_cutoff_settings),
        build_cutoff_filters("date"),
    )
    scores = early.aggregate_score_totals(
        enrolments.load_early_coursework(catalog, max_cutoff_settings),
        build_cutoff_filters("date_submitted"),
    )
    per_cutoff = explode_records(
        {
            "cutoff_pct": str(pct),
            "early_cutoff": early.cutoff_day_sql(pct),
            **{name: f"at{pct}_{name}" for name in enrolments.EARLY_MEASURES},
        }
        for pct in cutoff_pcts
    )
    records = (
        enrolments.build_enrolment_records(catalog, max_cutoff_settings, clicks, scores)
        .drop("early_cutoff")
        .select("*", per_cutoff)
    )
    return enrolments.with_score_flag(
        enrolments.build_cohort(records, settings)
    ).select("cutoff_pct", *FEATURE_COLUMNS)


def late_arrival_leakage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the enrolments whose features depend on rows loaded after the cutoff.

    This leakage makes a model look better offline than it can be in production. Each
    ``known_*`` column recomputes the preceding column from the data available on the cutoff day.
    """
    catalog = Catalog(spark, source)
    catalog.open(*enrolments.FEATURE_TABLES)
    subset_filters = {**early.ALL_ROWS, "known_": "date_loaded <= early_cutoff"}
    clicks = early.aggregate_click_totals(
        enrolments.load_early_clicks(catalog, settings), subset_filters
    )
    scores = early.aggregate_score_totals(
        enrolments.load_early_coursework(catalog, settings), subset_filters
    )
    return (
        enrolments.build_cohort(
            enrolments.build_enrolment_records(catalog, settings, clicks, scores),
            settings,
        )
        .selectExpr(
            ID_COL,
            "coalesce(click_rows - known_click_rows, 0) as late_click_rows",
            "coalesce(n_submissions - known_n_submissions, 0) as late_submissions",
            "sum_click",
            "coalesce(known_sum_click, 0) as known_sum_click",
            "days_clicked",
            "coalesce(known_days_clicked, 0) as known_days_clicked",
            "early_weighted_avg_score",
            "known_early_weighted_avg_score as known_avg_score",
            "early_failed_assessment",
            "coalesce(known_early_failed_assessment, 0) as known_failed",
        )
        .filter("late_click_rows + late_submissions > 0")
    )
