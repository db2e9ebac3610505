"""Jobs that build the feature table and each of its intermediate datasets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earlyrisk.columns import (
    CLICK_PREDICTORS,
    ENROLMENT_KEY,
    FEATURE_COLUMNS,
    ID_COL,
    LABEL_COL,
)
from earlyrisk.errors import DuplicateEnrolmentError
from earlyrisk.plans import early, enrolments
from earlyrisk.session import new_output_path
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.csv_files import read_exported_csv, write_csv
from earlyrisk.sources.folders import HadoopFolder
from earlyrisk.sources.schemas import ARRIVAL_DAY_COLUMN
from earlyrisk.sources.store import TableStore

FEATURES_TABLE = "enrolment_features"
EXPORT_FOLDER = "combined_csv"


def early_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store click records up to each course's cutoff, so downstream jobs can avoid scanning the full log.

    Records are kept unchanged, including duplicates and nulls, with an added ``early_cutoff`` column.
    """
    tables = Catalog(spark, source)
    early_clicks = enrolments.load_early_clicks(tables, settings).select(
        *tables["student_vle"].columns, "early_cutoff"
    )
    return TableStore(spark, output).save("early_activity", early_clicks)


def early_submissions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return scored coursework submitted by the cutoff, with a fail flag and weighted score per submission.

    Filters on the submission date, not the due date. Resubmissions and duplicate rows are kept.
    """
    coursework = enrolments.load_early_coursework(Catalog(spark, source), settings)
    day_cols = [
        name
        for name in ("date_submitted", ARRIVAL_DAY_COLUMN)
        if name in coursework.columns
    ]
    return coursework.select(
        "id_assessment",
        *ENROLMENT_KEY,
        "assessment_type",
        *day_cols,
        "score",
        "weight",
        "failed_assessment",
        "weighted_score",
    )


def engagement_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each enrolment's total clicks and active days up to the cutoff.

    Returns one row per enrolment with an early click record. Duplicate records add to clicks but not to active days.
    """
    clicks = enrolments.load_early_clicks(Catalog(spark, source), settings)
    return early.aggregate_click_totals(clicks).select(
        *ENROLMENT_KEY, *CLICK_PREDICTORS
    )


def assessment_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each enrolment's weighted mean score and failed-assessment flag up to the cutoff.

    Returns one row per enrolment with early coursework. The mean is null if the weights sum to 0.
    """
    coursework = enrolments.load_early_coursework(Catalog(spark, source), settings)
    return early.aggregate_score_totals(coursework).select(
        *ENROLMENT_KEY, "early_weighted_avg_score", "early_failed_assessment"
    )


def combined_enrolments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join all data for enrolments still active at the cutoff, without encoding or cleaning."""
    return enrolments.build_combined_table(Catalog(spark, source), settings)


def encoded_enrolments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode each enrolment's demographics as integers and its final result as a binary label.

    Each value is encoded as its index in the configured list of levels. Unknown values map to -1,
    or to null for gender and disability.
    """
    encoded = enrolments.encode(Catalog(spark, source)["student_info"], settings)
    return encoded.select(
        *ENROLMENT_KEY,
        "gender",
        "disability",
        "age_band",
        "highest_education",
        "imd_band",
        LABEL_COL,
    )


def enrolment_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    confirm_input: Callable[[], None] | None = None,
) -> DataFrame:
    """Build, validate and store the feature table used by all reports and models.

    ``confirm_input`` is called after the input has been read. If it raises, nothing is committed.

    Raises:
        SchemaError: If an input table is missing a declared column.
        DuplicateEnrolmentError: If an enrolment appears more than once.
    """
    features = enrolments.build_feature_table(Catalog(spark, source), settings)
    return store_features(features, TableStore(spark, output), confirm_input)


def store_features(
    features: DataFrame,
    store: TableStore,
    confirm_input: Callable[[], None] | None = None,
) -> DataFrame:
    """Write the feature columns, committing only if ``confirm_input`` succeeds and enrolment ids are unique."""
    with store.commit() as commit:
        staged_features = commit.replace(
            FEATURES_TABLE, features.select(*FEATURE_COLUMNS)
        )
        if confirm_input:
            confirm_input()
        check_one_row_per_enrolment(staged_features)
    return store.read(FEATURES_TABLE)


def check_one_row_per_enrolment(features: DataFrame) -> None:
    """Raise ``DuplicateEnrolmentError``, with a count and an example id, if any enrolment id is duplicated."""
    duplicates = features.groupBy(ID_COL).count().filter("count > 1")
    duplicate_count, example_id = duplicates.selectExpr(
        "count(*)", f"min({ID_COL})"
    ).first()
    if duplicate_count:
        raise DuplicateEnrolmentError(
            f"{duplicate_count} enrolment(s) have more than one row, among them {example_id}"
        )


def combined_csv_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the encoded and cleaned combined table to CSV for external tools, then read it back.

    ``<output>/combined_csv`` only ever contains the files of a single export. The
    previous export is replaced only after the new one is fully written.
    """
    combined = enrolments.build_combined_table(Catalog(spark, source), settings)
    cleaned = enrolments.clean_enrolments(enrolments.encode(combined, settings))
    output_dir = HadoopFolder(spark, output or new_output_path(spark, "export"))
    with output_dir.replacing(EXPORT_FOLDER) as staging_path:
        write_csv(cleaned, staging_path)
    return read_exported_csv(
        spark, f"{output_dir.path}/{EXPORT_FOLDER}", cleaned.schema
    )
