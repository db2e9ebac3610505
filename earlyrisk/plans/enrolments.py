"""Build the feature table, with one row per enrolment still active at the cutoff.

Clicks and submissions are aggregated to one row per enrolment before being joined
to the enrolments. All large joins use the enrolment key, which is unique on every
side, so they need one shuffle per side and have no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from earlyrisk.columns import (
    CLICK_PREDICTORS,
    ENROLMENT_KEY,
    FEATURE_COLUMNS,
    ID_COL,
    LABEL_COL,
    SCORE_PREDICTORS,
)
from earlyrisk.functions.encoding import (
    encode_binary,
    composite_id,
    encode_ordinal,
    encode_outcome,
)
from earlyrisk.operators.joins import join_on_keys
from earlyrisk.plans import early
from earlyrisk.settings import Settings
from earlyrisk.sources.catalog import Catalog
from earlyrisk.sources.schemas import SCHEMAS

ENROLMENT_TABLES = ["student_info", "student_registration", "courses"]
CLICK_TABLES = ["student_vle", "courses"]
SCORE_TABLES = ["student_assessment", "assessments", "courses"]
FEATURE_TABLES = list(dict.fromkeys([*ENROLMENT_TABLES, *CLICK_TABLES, *SCORE_TABLES]))

EARLY_MEASURES = [
    "sum_click",
    "days_clicked",
    "early_weighted_avg_score",
    "early_failed_assessment",
]
COMBINED_COLUMNS = [
    *SCHEMAS["student_info"],
    "date_registration",
    "date_unregistration",
    "module_presentation_length",
    "early_cutoff",
    *EARLY_MEASURES,
    ID_COL,
    "has_early_assessment",
]

# These are 0 for an enrolment with no events. The mean score is undefined in that case, so it stays null.
_ZERO_FILL_COLUMNS = ["sum_click", "days_clicked", "early_failed_assessment"]


def load_early_clicks(tables: Catalog, settings: Settings) -> DataFrame:
    """Load the click records dated on or before the cutoff."""
    return early.filter_early_clicks(*tables.open(*CLICK_TABLES).values(), settings)


def load_early_coursework(tables: Catalog, settings: Settings) -> DataFrame:
    """Load the scored coursework submitted on or before the cutoff."""
    return early.filter_early_coursework(*tables.open(*SCORE_TABLES).values(), settings)


def build_enrolment_records(
    tables: Catalog, settings: Settings, *aggregates: DataFrame
) -> DataFrame:
    """Return all enrolments with their ID, registration dates and cutoff, left joined to each of ``aggregates``."""
    student_info, registrations, courses = tables.open(*ENROLMENT_TABLES).values()
    records = early.with_cutoff(
        student_info.select(*SCHEMAS["student_info"]),
        courses,
        settings,
        spread_by=["id_student"],
    )
    for right_df in (
        registrations.select(*SCHEMAS["student_registration"]),
        *aggregates,
    ):
        records = join_on_keys(
            records, right_df, ENROLMENT_KEY, "left", settings.null_keys_match
        )
    return records.withColumn(ID_COL, composite_id(ENROLMENT_KEY))


def filter_enrolled_at_cutoff(records: DataFrame) -> DataFrame:
    """Keep enrolments not withdrawn before the cutoff, including those withdrawn on the cutoff day itself."""
    return records.filter(
        "date_unregistration is null or date_unregistration >= early_cutoff"
    )


def with_score_flag(records: DataFrame) -> DataFrame:
    """Add ``has_early_assessment``, which flags a non-null early mean score."""
    return records.withColumn(
        "has_early_assessment", expr("int(early_weighted_avg_score is not null)")
    )


def replace_aliases(records: DataFrame, settings: Settings) -> DataFrame:
    """Replace the category aliases in ``settings.level_aliases`` with their canonical values."""
    for column, aliases in settings.level_aliases.items():
        records = records.replace(dict(aliases), subset=[column])
    return records


def encode(records: DataFrame, settings: Settings) -> DataFrame:
    """Encode the demographic categories as numbers and add the pass label."""
    return replace_aliases(records, settings).withColumns(
        {
            "gender": encode_binary(col("gender"), settings.gender_levels),
            "disability": encode_binary(col("disability"), settings.disability_levels),
            "age_band": encode_ordinal(col("age_band"), settings.age_levels),
            "highest_education": encode_ordinal(
                col("highest_education"), settings.education_levels
            ),
            "imd_band": encode_ordinal(
                coalesce("imd_band", lit(settings.unknown_imd)), settings.imd_levels
            ),
            LABEL_COL: encode_outcome(col("final_result"), settings.passing_results),
        }
    )


def clean_enrolments(records: DataFrame) -> DataFrame:
    """Drop enrolments with no registration date, and fill null click totals and fail flags with 0."""
    existing_columns = records.columns
    fill_exprs = {
        name: expr(f"coalesce({name}, 0)")
        for name in _ZERO_FILL_COLUMNS
        if name in existing_columns
    }
    return records.filter("date_registration is not null").withColumns(fill_exprs)


def build_cohort(records: DataFrame, settings: Settings) -> DataFrame:
    """Return the study cohort: enrolments active at the cutoff, encoded and cleaned."""
    return clean_enrolments(encode(filter_enrolled_at_cutoff(records), settings))


def build_combined_table(tables: Catalog, settings: Settings) -> DataFrame:
    """Join the enrolments active at the cutoff to their click and score aggregates, without encoding or cleaning."""
    tables.open(*FEATURE_TABLES)
    click_totals = early.aggregate_click_totals(load_early_clicks(tables, settings))
    score_totals = early.aggregate_score_totals(load_early_coursework(tables, settings))
    return with_score_flag(
        filter_enrolled_at_cutoff(
            build_enrolment_records(tables, settings, click_totals, score_totals)
        )
    ).select(*COMBINED_COLUMNS)


def build_feature_table(
    tables: Catalog, settings: Settings, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Build the feature table and select ``columns``, which may include ``id_student``.

    Clicks and submissions are read only if a requested column depends on them.
    """
    needs_clicks = any(name in columns for name in CLICK_PREDICTORS)
    needs_scores = any(name in columns for name in SCORE_PREDICTORS)
    tables.open(
        *ENROLMENT_TABLES,
        *(CLICK_TABLES if needs_clicks else []),
        *(SCORE_TABLES if needs_scores else []),
    )
    aggregates = []
    if needs_clicks:
        aggregates.append(
            early.aggregate_click_totals(load_early_clicks(tables, settings))
        )
    if needs_scores:
        aggregates.append(
            early.aggregate_score_totals(load_early_coursework(tables, settings))
        )
    features = build_cohort(
        build_enrolment_records(tables, settings, *aggregates), settings
    )
    return (with_score_flag(features) if needs_scores else features).select(*columns)


def filter_labelled(features: DataFrame) -> DataFrame:
    """Keep enrolments with a non-null label."""
    return features.filter(f"{LABEL_COL} is not null")


def build_labelled_features(
    tables: Catalog, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Return the label and the given feature columns for labelled enrolments."""
    return filter_labelled(build_feature_table(tables, settings, [LABEL_COL, *columns]))
