"""Behavioural features describing each enrolment's study patterns up to the cutoff.

All window functions are partitioned by enrolment and run on pre-aggregated days,
weeks or activity types, so high-volume accounts do not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    lag,
    lit,
    row_number,
    try_divide,
)

from earlyrisk.columns import COURSE_KEY, ENROLMENT_KEY
from earlyrisk.functions.days import day_block, decode_day_mask, bit_mask, course_week
from earlyrisk.operators.joins import join_lookup
from earlyrisk.plans import early, enrolments
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

UNKNOWN_ACTIVITY = "unknown"


def weekly_engagement_snapshots(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly engagement per enrolment up to the cutoff, to detect declining activity early.

    Each enrolment has one row for every week in which its course had any click activity.
    """
    tables = Catalog(spark, source)
    student_info = tables.open("student_info", *enrolments.CLICK_TABLES)["student_info"]
    active_weeks = materialize(
        enrolments.load_early_clicks(tables, settings)
        .groupBy(*ENROLMENT_KEY, course_week("date").alias("week"))
        .agg(
            F.sum("sum_click").alias("clicks"),
            bit_count(bit_or(bit_mask("date"))).alias("days"),
        )
    )
    course_weeks = materialize(
        active_weeks.groupBy(*COURSE_KEY).agg(collect_set("week").alias("weeks"))
    )
    enrolment_activity = (
        early.drop_null_enrolment_keys(active_weeks)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(week, struct(clicks, days)))) as activity"
            )
        )
    )
    # Explode the weeks after the join to avoid shuffling the much larger result.
    weekly_activity = (
        join_lookup(
            student_info.select(*ENROLMENT_KEY),
            course_weeks,
            COURSE_KEY,
            spread_by=["id_student"],
        )
        .join(enrolment_activity, ENROLMENT_KEY, "left")
        .select(*ENROLMENT_KEY, "activity", explode("weeks").alias("week"))
        .selectExpr(
            *ENROLMENT_KEY,
            "week",
            "coalesce(activity[week].clicks, 0) as week_clicks",
            "coalesce(activity[week].days, 0L) as week_days",
            "coalesce(activity[week - 1].clicks, 0) as clicks_before",
        )
    )
    cumulative_window = (
        Window.partitionBy(*ENROLMENT_KEY)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly_activity.withColumns(
        {
            "clicks_to_date": F.sum("week_clicks").over(cumulative_window),
            "days_to_date": F.sum("week_days").over(cumulative_window),
            "click_change": expr("week_clicks - clicks_before"),
        }
    ).drop("clicks_before")


def activity_type_engagement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each enrolment's early clicks, active days and distinct sites by activity type.

    Returns one row per enrolment and ``activity_type``. Sites that are missing from ``vle`` or have
    a null type are grouped under ``unknown``.
    """
    tables = Catalog(spark, source)
    sites = tables.open("vle", *enrolments.CLICK_TABLES)["vle"].select(
        "id_site", "activity_type"
    )
    clicks = early.drop_null_enrolment_keys(
        enrolments.load_early_clicks(tables, settings)
    )
    enriched_clicks = join_lookup(
        clicks, sites, ["id_site"], "left", spread_by=early.CLICK_SALT_COLUMNS
    ).withColumns(
        {
            "activity_type": coalesce("activity_type", lit(UNKNOWN_ACTIVITY)),
            "block": day_block("date"),
        }
    )

    # The day-block grouping set provides clicks and distinct days; the site grouping set provides distinct sites.
    key = [*ENROLMENT_KEY, "activity_type"]
    partial_totals = enriched_clicks.groupingSets(
        [[*key, "block"], [*key, "id_site"]], *key, "block", "id_site"
    ).agg(
        F.sum("sum_click").alias("clicks"), bit_or(bit_mask("date")).alias("day_mask")
    )
    totals = partial_totals.groupBy(*key).agg(
        expr("coalesce(sum(clicks) filter (where block is not null), 0) as sum_click"),
        expr(
            "sum(bit_count(day_mask)) filter (where block is not null) as days_clicked"
        ),
        expr("count(id_site) as n_sites"),
    )
    total_clicks = F.sum("sum_click").over(Window.partitionBy(*ENROLMENT_KEY))
    return totals.withColumn("click_share", try_divide("sum_click", total_clicks))


def inactivity_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each enrolment's longest activity streak, longest inactivity gap and days since last activity.

    Returns one row per enrolment with at least one active day. For example, activity on days 3, 4
    and 9 gives a streak of 2 and a gap of 4.
    """
    clicks = early.drop_null_enrolment_keys(
        enrolments.load_early_clicks(Catalog(spark, source), settings)
    )
    key = [*ENROLMENT_KEY, "cutoff_day"]
    blocks = early.aggregate_click_blocks(
        clicks.withColumn("cutoff_day", floor("early_cutoff")), key
    )
    # Shuffle the days as compact bitmasks and only explode them after repartitioning for the window.
    days = blocks.repartition(*ENROLMENT_KEY).select(
        *key, explode(decode_day_mask("block", "day_mask")).alias("day")
    )

    day_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("day")
    day = col("day").cast("bigint")
    # Gaps and islands: day minus row number is constant across consecutive days, so it identifies the streak.
    days_with_streaks = days.withColumns(
        {
            "gap": day - lag("day").over(day_window) - 1,
            "streak": day - row_number().over(day_window),
        }
    )
    streaks = days_with_streaks.groupBy(*key, "streak").agg(
        expr("min(day) as first_day"),
        expr("max(day) as last_day"),
        expr("count(*) as length"),
        expr("max(gap) as gap_before"),
    )
    return (
        streaks.groupBy(*key)
        .agg(
            expr("min(first_day) as first_day"),
            expr("max(last_day) as last_day"),
            expr("max(length) as longest_streak"),
            expr("coalesce(max(gap_before), 0) as longest_gap"),
        )
        .withColumn("days_silent", expr("cutoff_day - last_day"))
        .drop("cutoff_day")
    )


def submission_timeliness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each enrolment's missed and late submissions for coursework due by the cutoff.

    Lateness is based on the first submission of each assessment. Scores are ignored.
    """
    tables = Catalog(spark, source).open("student_info", *enrolments.SCORE_TABLES)
    cutoffs = early.compute_course_cutoffs(tables["courses"], settings)
    due_assessments = materialize(
        join_lookup(
            tables["assessments"], cutoffs, COURSE_KEY, spread_by=["id_assessment"]
        )
        .filter(early.is_coursework(settings))
        .filter("date <= early_cutoff")
        .selectExpr("id_assessment", *COURSE_KEY, "date as due_day", "early_cutoff")
    )
    submission_stats = (
        join_lookup(
            tables["student_assessment"],
            due_assessments,
            ["id_assessment"],
            spread_by=early.SUBMISSION_SALT_COLUMNS,
        )
        .filter("date_submitted <= early_cutoff")
        .groupBy(*ENROLMENT_KEY, "id_assessment")
        .agg(expr("greatest(min(bigint(date_submitted) - due_day), 0) as delay"))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            expr("count(*) as n_submitted"),
            expr("count_if(delay > 0) as n_late"),
            expr("sum(delay) as days_late"),
        )
    )
    due_per_course = due_assessments.groupBy(*COURSE_KEY).agg(expr("count(*) as n_due"))
    return (
        join_lookup(
            tables["student_info"].select(*ENROLMENT_KEY),
            due_per_course,
            COURSE_KEY,
            "left",
            spread_by=["id_student"],
        )
        .join(submission_stats, ENROLMENT_KEY, "left")
        .fillna(0, ["n_due", "n_submitted", "n_late", "days_late"])
        .selectExpr(
            *ENROLMENT_KEY,
            "n_due",
            "n_submitted",
            "n_due - n_submitted as n_missed",
            "n_late",
            "days_late",
        )
    )
