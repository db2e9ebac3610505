"""Score open enrolments with the random forest to prioritise outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from earlyrisk.columns import COURSE_KEY, ID_COL, LABEL_COL
from earlyrisk.models.forest import RiskForest
from earlyrisk.operators.ranking import with_row_numbers
from earlyrisk.plans.enrolments import filter_labelled
from earlyrisk.plans.model_input import prepare_model_input
from earlyrisk.session import materialize, releases_scratch
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.store import TableStore

OUTREACH_PCT = 10
FOREST_FOLDER = "outreach_forest"


@releases_scratch
def score_open_enrolments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a forest on all labelled enrolments, save it, and write an outreach list scored by the reloaded model.

    Returns one row per unlabelled enrolment. ``outreach`` flags the top 10% by risk in each course.
    """
    features_df, space = prepare_model_input(Catalog(spark, source), settings)
    store = TableStore(spark, output)
    with store.commit() as commit:
        RiskForest.fit(filter_labelled(features_df), space, settings).save(
            spark, commit.replace_folder(FOREST_FOLDER)
        )
    forest = RiskForest.load(spark, store.folder(FOREST_FOLDER))
    return store.save(
        "open_enrolment_scores",
        build_outreach_list(features_df.filter(f"{LABEL_COL} is null"), forest),
    )


def build_outreach_list(
    features_df: DataFrame, forest: RiskForest, outreach_pct: int = OUTREACH_PCT
) -> DataFrame:
    """Rank enrolments by ``risk`` per course and flag the top ``outreach_pct`` percent (rounded up) as ``outreach``."""
    risk_df = materialize(forest.risk(features_df).select(ID_COL, *COURSE_KEY, "risk"))
    return with_row_numbers(risk_df, COURSE_KEY, [desc("risk"), ID_COL]).selectExpr(
        *risk_df.columns,
        "row_number as risk_rank",
        f"(row_number - 1) * 100 < group_size * {outreach_pct} as outreach",
    )
