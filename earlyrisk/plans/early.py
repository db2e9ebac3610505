"""Filter clicks and submissions to each course's early cutoff and aggregate them.

The cutoff is a percentage of the course length and is never rounded. Events on
the cutoff day or before the course starts count as early. An unknown course, or
one with a null length, has no cutoff and therefore no early events.

The filters support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, when

from earlyrisk.columns import COURSE_KEY, ENROLMENT_KEY
from earlyrisk.functions.days import day_block, bit_mask
from earlyrisk.functions.encoding import to_indicator
from earlyrisk.functions.numbers import nan_as_null
from earlyrisk.operators.joins import join_lookup
from earlyrisk.settings import Settings

# Maps an output column prefix to a SQL filter condition, so that several
# subsets of the rows can be aggregated in a single pass.
SubsetFilters = Mapping[str, str]
ALL_ROWS: SubsetFilters = {"": "true"}

# Salt columns for skewed joins: they vary within a course, site or assessment.
CLICK_SALT_COLUMNS = ["id_student", "date"]
SUBMISSION_SALT_COLUMNS = ["id_student", "date_submitted"]


def cutoff_day_sql(cutoff_pct: int) -> str:
    """Return a SQL expression for the day at ``cutoff_pct`` percent of the course length."""
    return f"(double(module_presentation_length) * {cutoff_pct} / 100)"


def compute_course_cutoffs(courses: DataFrame, settings: Settings) -> DataFrame:
    """Return each course's key, length and ``early_cutoff``."""
    cutoff_expr = f"{cutoff_day_sql(settings.cutoff_pct)} as early_cutoff"
    return courses.selectExpr(*COURSE_KEY, "module_presentation_length", cutoff_expr)


def is_coursework(settings: Settings) -> Column:
    """Return a condition matching non-exam assessments, including those with a null type."""
    return ~col("assessment_type").eqNullSafe(settings.exam_type)


def with_cutoff(
    df: DataFrame, courses: DataFrame, settings: Settings, spread_by: Sequence[str]
) -> DataFrame:
    """Left join the course length and cutoff onto each row."""
    cutoffs = compute_course_cutoffs(courses, settings)
    return join_lookup(
        df,
        cutoffs,
        COURSE_KEY,
        "left",
        spread_by=spread_by,
        nulls_match=settings.null_keys_match,
    )


def _prefilter_by_max_cutoff(
    events: DataFrame, day_col: str, courses: DataFrame, settings: Settings
) -> DataFrame:
    """Drop events dated after the maximum cutoff across all courses.

    A predicate on the joined cutoff cannot be pushed down to the scan. This looser
    one can, so files and row groups that hold only later events are skipped.
    """
    if events.isStreaming:
        return events
    max_cutoff = compute_course_cutoffs(courses, settings).selectExpr(
        "int(floor(max(early_cutoff)))"
    )
    return events.filter(col(day_col) <= max_cutoff.scalar())


def filter_early_clicks(
    clicks: DataFrame, courses: DataFrame, settings: Settings
) -> DataFrame:
    """Return the click records dated on or before their course's cutoff."""
    prefiltered = _prefilter_by_max_cutoff(clicks, "date", courses, settings)
    return with_cutoff(prefiltered, courses, settings, CLICK_SALT_COLUMNS).filter(
        "date <= early_cutoff"
    )


def join_submissions_to_cutoffs(
    submissions: DataFrame,
    assessments: DataFrame,
    courses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Left join the assessment's course, type and weight, and the course cutoff, onto each submission."""
    cleaned_submissions = submissions.withColumn("score", nan_as_null("score"))
    assessment_lookup = assessments.select(
        "id_assessment",
        *COURSE_KEY,
        "assessment_type",
        nan_as_null("weight").alias("weight"),
    )
    enriched = join_lookup(
        cleaned_submissions,
        assessment_lookup,
        ["id_assessment"],
        "left",
        spread_by=SUBMISSION_SALT_COLUMNS,
        nulls_match=settings.null_keys_match,
    )
    return with_cutoff(enriched, courses, settings, SUBMISSION_SALT_COLUMNS)


def filter_early_coursework(
    submissions: DataFrame,
    assessments: DataFrame,
    courses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return scored coursework submitted by the cutoff, adding ``failed_assessment`` and ``weighted_score``."""
    prefiltered = _prefilter_by_max_cutoff(
        submissions, "date_submitted", courses, settings
    )
    return (
        join_submissions_to_cutoffs(prefiltered, assessments, courses, settings)
        .filter(is_coursework(settings))
        .filter("date_submitted <= early_cutoff and score is not null")
        .withColumns(
            {
                "failed_assessment": to_indicator(col("score") < settings.pass_mark),
                "weighted_score": expr("score * weight"),
            }
        )
    )


def drop_null_enrolment_keys(events: DataFrame) -> DataFrame:
    """Drop events with a null in any enrolment key column, as they cannot be attributed to an enrolment."""
    return events.filter(" and ".join(f"{name} is not null" for name in ENROLMENT_KEY))


def aggregate_click_blocks(
    clicks: DataFrame,
    keys: Sequence[str] = ENROLMENT_KEY,
    subsets: SubsetFilters = ALL_ROWS,
) -> DataFrame:
    """Aggregate ``click_rows``, ``sum_click`` and the active-day bitmask ``day_mask`` per key and 64-day ``block``."""
    agg_exprs = []
    for prefix, condition in subsets.items():
        agg_exprs += [
            expr(f"count_if({condition}) as {prefix}click_rows"),
            expr(
                f"sum(if({condition}, coalesce(sum_click, 0), 0)) as {prefix}sum_click"
            ),
            bit_or(when(expr(condition), bit_mask("date")).otherwise(0)).alias(
                f"{prefix}day_mask"
            ),
        ]
    return clicks.groupBy(*keys, day_block("date").alias("block")).agg(*agg_exprs)


def aggregate_click_state(clicks: DataFrame) -> DataFrame:
    """Aggregate ``sum_click`` and ``day_masks`` (keyed by block) per enrolment. Both can be updated incrementally."""
    day_masks = expr(
        "map_from_entries(collect_list(struct(block, day_mask))) as day_masks"
    )
    return (
        aggregate_click_blocks(drop_null_enrolment_keys(clicks))
        .groupBy(*ENROLMENT_KEY)
        .agg(F.sum("sum_click").alias("sum_click"), day_masks)
    )


def aggregate_click_totals(
    clicks: DataFrame, subsets: SubsetFilters = ALL_ROWS
) -> DataFrame:
    """Aggregate ``click_rows``, ``sum_click`` and the exact distinct count ``days_clicked`` per enrolment.

    Each task shuffles at most one row per enrolment and 64-day block, regardless
    of how many records the enrolment has.
    """
    agg_exprs = []
    for prefix in subsets:
        agg_exprs += [
            expr(f"sum({prefix}click_rows) as {prefix}click_rows"),
            expr(f"sum({prefix}sum_click) as {prefix}sum_click"),
            expr(f"sum(bit_count({prefix}day_mask)) as {prefix}days_clicked"),
        ]
    return (
        aggregate_click_blocks(drop_null_enrolment_keys(clicks), ENROLMENT_KEY, subsets)
        .groupBy(*ENROLMENT_KEY)
        .agg(*agg_exprs)
    )


def aggregate_score_totals(
    coursework: DataFrame, subsets: SubsetFilters = ALL_ROWS
) -> DataFrame:
    """Aggregate the weighted mean score, its numerator and denominator, the fail flag and ``n_submissions`` per enrolment.

    Coursework with zero or null weight does not contribute to the mean, but can still set the fail flag.
    """
    agg_exprs = []
    for prefix, condition in subsets.items():
        points_sql = f"sum(if({condition}, weighted_score, null))"
        weight_sql = f"sum(if({condition}, weight, null))"
        agg_exprs += [
            f"count_if({condition}) as {prefix}n_submissions",
            f"coalesce({points_sql}, 0D) as {prefix}total_points",
            f"coalesce({weight_sql}, 0D) as {prefix}total_weight",
            f"{weighted_mean_sql(points_sql, weight_sql)} as {prefix}early_weighted_avg_score",
            f"max(if({condition}, failed_assessment, 0)) as {prefix}early_failed_assessment",
        ]
    return (
        drop_null_enrolment_keys(coursework)
        .groupBy(*ENROLMENT_KEY)
        .agg(*map(expr, agg_exprs))
    )


def weighted_mean_sql(points_sql: str, weight_sql: str) -> str:
    """Return a SQL expression for total points divided by total weight, or null where that is undefined."""
    return f"nanvl(try_divide({points_sql}, {weight_sql}), null)"
