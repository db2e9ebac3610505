"""Reports for course teams: activity over time, withdrawals, assessments and resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, product, rank

from earlyrisk.columns import COURSE_KEY, ENROLMENT_KEY, LABEL_COL
from earlyrisk.functions.days import course_week
from earlyrisk.functions.numbers import nan_as_null
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.partitioning import compute_num_partitions
from earlyrisk.operators.quantiles import quantile, compute_cumulative_counts
from earlyrisk.plans import early, enrolments
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

SCORES_PER_TASK = 250_000


def weekly_engagement_by_outcome(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the weekly activity of passing and failing enrolments over the full course, to show when they diverge.

    Returns one row per course, outcome and week with activity. Shares and means are computed over
    all enrolments with that course and outcome, including inactive ones.
    """
    tables = Catalog(spark, source)
    clicks = tables.open("student_vle", *enrolments.ENROLMENT_TABLES)["student_vle"]
    labelled_enrolments = enrolments.build_labelled_features(
        tables, settings, ENROLMENT_KEY
    )
    group_cols = [*COURSE_KEY, LABEL_COL]
    weekly_activity = (
        clicks.filter("date is not null")
        .groupBy(*ENROLMENT_KEY, course_week("date").alias("week"))
        .agg(F.sum("sum_click").alias("clicks"))
        .join(labelled_enrolments, ENROLMENT_KEY)
        .groupBy(*group_cols, "week")
        .agg(
            count("*").alias("n_active"), expr("coalesce(sum(clicks), 0) as sum_click")
        )
    )
    return weekly_activity.join(
        labelled_enrolments.groupBy(*group_cols).agg(count("*").alias("n_enrolments")),
        group_cols,
    ).selectExpr(
        *group_cols,
        "week",
        "n_enrolments",
        "n_active",
        "sum_click",
        "n_active / n_enrolments as active_share",
        "sum_click / n_enrolments as mean_clicks",
    )


def withdrawal_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each module's Kaplan-Meier survival curve: the share still enrolled on each day with a withdrawal.

    Students who do not withdraw are censored at the end of the course. Withdrawals before the start count as day 0.
    """
    registrations, courses = (
        Catalog(spark, source).open("student_registration", "courses").values()
    )
    course_lengths = courses.selectExpr(
        *COURSE_KEY, "module_presentation_length as length"
    ).filter("length is not null")
    daily_counts = (
        join_lookup(registrations, course_lengths, COURSE_KEY, spread_by=["id_student"])
        .groupBy(
            "code_module",
            expr("greatest(least(date_unregistration, length), 0)").alias("day"),
        )
        .agg(
            count("*").alias("ending"),
            expr("count_if(date_unregistration <= length) as withdrawals"),
        )
    )
    module_window = Window.partitionBy("code_module")
    return (
        daily_counts.withColumn(
            "at_risk", F.sum("ending").over(module_window.orderBy(desc("day")))
        )
        .filter("withdrawals > 0")
        .withColumn(
            "survival",
            product(expr("1 - withdrawals / at_risk")).over(
                module_window.orderBy("day")
            ),
        )
        .select("code_module", "day", "at_risk", "withdrawals", "survival")
    )


def assessment_difficulty(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each assessment's participation, mean and median score, fail rate and correlation of score with passing.

    Includes all scored submissions, even exams and late work. An assessment with no scored
    submissions has zero counts and null statistics.
    """
    tables = Catalog(spark, source).open(
        "assessments", "student_assessment", "student_info"
    )
    scores = (
        tables["student_assessment"]
        .select("id_assessment", "id_student", nan_as_null("score").alias("value"))
        .filter("id_assessment is not null and value is not null")
    )
    score_stats = materialize(
        compute_cumulative_counts(scores, ["id_assessment"])
        .groupBy("id_assessment")
        .agg(
            F.sum("n").alias("n_scores"),
            expr("sum(value * n) / sum(n) as mean_score"),
            quantile(0.5).alias("median_score"),
            expr(f"sum(if(value < {settings.pass_mark}, n, 0)) / sum(n) as fail_share"),
        )
    )
    assessments = tables["assessments"].select("id_assessment", *COURSE_KEY)
    for lookup_df in (assessments, score_stats):
        scores = join_lookup(
            scores, lookup_df, ["id_assessment"], spread_by=["id_student", "value"]
        )
    outcomes = enrolments.encode(tables["student_info"], settings).select(
        *ENROLMENT_KEY, LABEL_COL
    )
    num_partitions = compute_num_partitions(
        tables["student_assessment"], SCORES_PER_TASK
    )
    return (
        assessments.join(score_stats, "id_assessment", "left")
        .join(
            _correlate_scores_with_outcome(scores, outcomes, num_partitions),
            "id_assessment",
            "left",
        )
        .fillna(0, ["n_scores", "n_students"])
        .select(
            "id_assessment",
            "n_scores",
            "n_students",
            "mean_score",
            "median_score",
            "fail_share",
            "pass_corr",
        )
    )


def _correlate_scores_with_outcome(
    scores: DataFrame, outcomes: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute ``n_students`` and the Pearson correlation ``pass_corr`` of score (x) and outcome (y) per assessment.

    Scores are pre-aggregated per student before the join to outcomes, so a student with many
    submissions is not a hot key. They are mean-centred for numerical stability. Most students have
    only one score per assessment, so both the aggregation and the join are spread over ``num_partitions``.
    """
    repartitioned = scores.repartition(num_partitions, "id_student", "id_assessment")
    student_stats = repartitioned.groupBy(*ENROLMENT_KEY, "id_assessment").agg(
        expr("count(*) as n"),
        expr("sum(value - mean_score) as x"),
        expr("sum(pow(value - mean_score, 2)) as xx"),
        expr("min(value) as lowest"),
        expr("max(value) as highest"),
    )
    labelled_filter = f"filter (where {LABEL_COL} is not null)"
    pearson_sql = "try_divide(xy - x * y / n, sqrt((xx - x * x / n) * y * (n - y) / n))"
    return (
        student_stats.repartition(num_partitions, *ENROLMENT_KEY)
        .join(
            outcomes.repartition(num_partitions, *ENROLMENT_KEY), ENROLMENT_KEY, "left"
        )
        .groupBy("id_assessment")
        .agg(
            expr("count(id_student) as n_students"),
            *[
                expr(f"double(sum({name}) {labelled_filter}) as {name}")
                for name in ("n", "x", "xx")
            ],
            expr(f"double(sum(n * {LABEL_COL})) as y"),
            expr(f"sum(x * {LABEL_COL}) as xy"),
            expr(
                f"min(lowest) {labelled_filter} < max(highest) {labelled_filter} as scores_differ"
            ),
        )
        .selectExpr(
            "id_assessment",
            "n_students",
            f"if(scores_differ, {pearson_sql}, null) as pass_corr",
        )
    )


def resource_reach(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each resource's early visitors and compare their pass rate with the course's other enrolments.

    Only labelled enrolments are counted. ``reach_rank`` ranks the resources within a course by
    visitor count, and ties share a rank.
    """
    tables = Catalog(spark, source)
    sites = tables.open("vle", "student_vle", *enrolments.ENROLMENT_TABLES)[
        "vle"
    ].select("id_site", *COURSE_KEY)
    labelled_enrolments = enrolments.build_labelled_features(
        tables, settings, ENROLMENT_KEY
    )
    clicks = enrolments.load_early_clicks(tables, settings)
    visitor_counts = (
        join_lookup(clicks, sites, sites.columns, spread_by=early.CLICK_SALT_COLUMNS)
        .select(*ENROLMENT_KEY, "id_site")
        .distinct()
        .join(labelled_enrolments, ENROLMENT_KEY)
        .groupBy("id_site")
        .agg(count("*").alias("n_visitors"), F.sum(LABEL_COL).alias("visitor_passes"))
    )
    course_totals = labelled_enrolments.groupBy(*COURSE_KEY).agg(
        count("*").alias("audience"), F.sum(LABEL_COL).alias("passes")
    )
    rank_window = Window.partitionBy(*COURSE_KEY).orderBy(desc("n_visitors"))
    return (
        sites.join(visitor_counts, "id_site", "left")
        .join(course_totals, COURSE_KEY, "left")
        .fillna(0, ["n_visitors", "visitor_passes", "audience", "passes"])
        .withColumn("reach_rank", rank().over(rank_window))
        .selectExpr(
            "id_site",
            "n_visitors",
            "audience - n_visitors as n_others",
            "try_divide(visitor_passes, n_visitors) as visitor_pass_rate",
            "try_divide(passes - visitor_passes, audience - n_visitors) as other_pass_rate",
            "bigint(reach_rank) as reach_rank",
        )
    )
