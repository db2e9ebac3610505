"""Audit the feature table's assumptions about filters, key integrity and category levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from earlyrisk.columns import COURSE_KEY, ENROLMENT_KEY
from earlyrisk.functions.days import course_week
from earlyrisk.operators.integrity import IntegrityAudit
from earlyrisk.operators.profiling import count_by_first_match
from earlyrisk.operators.reshape import melt, stack
from earlyrisk.plans import early, enrolments
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.schemas import STUDY_TABLES

# Reasons for excluding a row from the features, in evaluation order.
CLICK_DROP_REASONS = {
    "no_cutoff": "early_cutoff is null",
    "no_day": "date is null",
    "after_cutoff": "date > early_cutoff",
    "no_student": "id_student is null",
}
SUBMISSION_DROP_REASONS = {
    "no_cutoff": "early_cutoff is null",
    "exam": "not is_coursework",
    "no_day": "date_submitted is null",
    "after_cutoff": "date_submitted > early_cutoff",
    "no_score": "score is null",
    "no_student": "id_student is null",
}
ENROLMENT_DROP_REASONS = {
    "withdrew_early": "date_unregistration is not null and (date_unregistration >= early_cutoff) is not true",
    "no_registration_day": "date_registration is null",
}


def filter_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the clicks, submissions and enrolments kept for the features, and those dropped for each reason.

    A dropped row is counted under the first matching reason, so each table's counts sum to its row count.
    """
    tables = Catalog(spark, source)
    courses = tables.open(*enrolments.FEATURE_TABLES)["courses"]
    clicks = early.with_cutoff(
        tables["student_vle"], courses, settings, early.CLICK_SALT_COLUMNS
    )
    submissions = early.join_submissions_to_cutoffs(
        tables["student_assessment"], tables["assessments"], courses, settings
    )
    submissions = submissions.withColumn("is_coursework", early.is_coursework(settings))
    funnels = {
        "student_vle": (clicks, CLICK_DROP_REASONS),
        "student_assessment": (submissions, SUBMISSION_DROP_REASONS),
        "student_info": (
            enrolments.build_enrolment_records(tables, settings),
            ENROLMENT_DROP_REASONS,
        ),
    }
    counts = {
        name: count_by_first_match(df, drop_reasons, "kept")
        for name, (df, drop_reasons) in funnels.items()
    }
    return stack(counts, "table_name")


def key_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null keys, duplicates and orphaned foreign keys, none of which would make a join fail.

    Returns one row per table and check. An input row can violate several checks. A foreign key
    containing a null is not counted as orphaned.
    """
    tables = Catalog(spark, source).open(*STUDY_TABLES)
    courses = tables["courses"]
    student_info = tables["student_info"]
    registrations = tables["student_registration"]
    audits = {
        "student_vle": (
            IntegrityAudit.of(
                tables["student_vle"], together=[*ENROLMENT_KEY, course_week("date")]
            )
            .repeats("repeated_row")
            .unlisted("unknown_site", tables["vle"], ["id_site"])
            .by(ENROLMENT_KEY)
            .nulls("null_key", ENROLMENT_KEY)
            .unmatched("unknown_enrolment", student_info)
            .unlisted("unknown_course", courses, COURSE_KEY)
        ),
        "student_assessment": (
            IntegrityAudit.of(tables["student_assessment"])
            .repeats("repeated_row")
            .nulls("null_key", ["id_assessment", "id_student"])
            .unlisted("unknown_assessment", tables["assessments"], ["id_assessment"])
        ),
        "student_info": (
            IntegrityAudit.of(student_info, ENROLMENT_KEY)
            .repeats("repeated_key")
            .unmatched("no_registration", registrations)
            .unlisted("unknown_course", courses, COURSE_KEY)
        ),
        "student_registration": (
            IntegrityAudit.of(registrations, ENROLMENT_KEY)
            .repeats("repeated_key")
            .unmatched("unknown_enrolment", student_info)
        ),
        "assessments": IntegrityAudit.of(tables["assessments"], COURSE_KEY).unlisted(
            "unknown_course", courses, COURSE_KEY
        ),
        "courses": IntegrityAudit.of(courses, COURSE_KEY).repeats("repeated_key"),
    }
    return stack(
        {name: audit.violations() for name, audit in audits.items()}, "table_name"
    )


def unlisted_levels_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List unknown category values that encoding silently maps to -1, null or a failed outcome.

    Returns one row per column and value, with its count and share of all enrolments. Nulls are
    excluded.
    """
    known_levels = {
        "gender": settings.gender_levels,
        "disability": settings.disability_levels,
        "age_band": settings.age_levels,
        "highest_education": settings.education_levels,
        "imd_band": settings.imd_levels,
        "final_result": [*settings.passing_results, *settings.failing_results],
    }
    student_info = enrolments.replace_aliases(
        Catalog(spark, source)["student_info"], settings
    )
    unknown_value_exprs = {
        name: when(~col(name).isin(*levels), col(name))
        for name, levels in known_levels.items()
    }
    return (
        melt(
            student_info.withColumns(unknown_value_exprs),
            [],
            list(known_levels),
            "column_name",
            "string",
        )
        .filter("value is not null")
        .groupBy("column_name", col("value").alias("raw_value"))
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "row_share", col("n_rows") / student_info.selectExpr("count(*)").scalar()
        )
    )
