"""Entry point for the end-to-end study pipeline."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from earlyrisk.columns import KEY_PREDICTORS, LABEL_COL
from earlyrisk.errors import InputError
from earlyrisk.features.core import FEATURES_TABLE, store_features
from earlyrisk.models.evaluation import SCORE_COLUMNS, compute_holdout_metrics
from earlyrisk.models.forest import RiskForest
from earlyrisk.models.holdout import HoldOut
from earlyrisk.models.importance import importance_table, top_feature_correlations
from earlyrisk.operators.crosstab import outcome_counts, outcome_rates
from earlyrisk.operators.density import kernel_densities, pair_histograms
from earlyrisk.operators.reshape import stack
from earlyrisk.plans import enrolments
from earlyrisk.plans.model_input import build_feature_space
from earlyrisk.quality.profiles import missing_before_and_after, table_summary
from earlyrisk.reports.correlations import numeric_correlations
from earlyrisk.reports.distributions import DENSITY_POINTS, HISTOGRAM_BINS
from earlyrisk.reports.outcomes import click_bin_rates
from earlyrisk.session import (
    parallel_map,
    materialize,
    releases_scratch,
    run_concurrently,
)
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.schemas import STUDY_TABLES
from earlyrisk.sources.store import TableStore

FOREST_FOLDER = "forest"
SCORES_TABLE = "risk_model"

RATE_REPORTS = {
    "rate_by_early_failure": "early_failed_assessment",
    "rate_by_prev_attempts": "num_of_prev_attempts",
    "rate_by_imd_band": "imd_band",
    "rate_by_module": "code_module",
    "rate_by_presentation": "code_presentation",
}

ResultBuilders = Mapping[str, Callable[[], DataFrame]]


@releases_scratch
def full_study_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the data profiles, feature table, outcome reports, plot data and model, and return each table's shape.

    To resume an interrupted run, rerun it with the same ``output``.
    """
    study = Study(Catalog(spark, source), TableStore(spark, output), settings)
    feature_tables = study.write_features()
    report_tables, model_tables = run_concurrently(
        spark, study.write_reports, study.write_model
    )
    return stack(
        {
            name: _compute_shape(study.store.read(name))
            for name in [*feature_tables, *report_tables, *model_tables]
        },
        "result_name",
    )


def _compute_shape(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("count(*) as n_rows", f"{len(rows.columns)} as n_columns")


class Study:
    """The study's pipeline steps. Each writes only its missing tables and returns the names of all its tables.

    Raises:
        SchemaError: If an input table doesn't match its declared schema.
        InputError: If the store contains a study with a different input folder or different settings.
    """

    def __init__(self, tables: Catalog, store: TableStore, settings: Settings):
        self.store = store
        self._tables = tables
        self._settings = settings
        self._input = tables.open(*STUDY_TABLES)
        run_config = {"input": tables.folder, "settings": settings.to_json()}
        if "study" not in store.notes:
            store.note(study=run_config)
        if store.notes["study"] != run_config:
            raise InputError(
                f"{store.root} holds a study of other input or with other settings; choose a new folder"
            )

    def write_features(self) -> list[str]:
        """Write the feature table and the missing-value counts, which share a single scan of the events."""
        if not self.store.has(FEATURES_TABLE):
            store_features(enrolments.clean_enrolments(self._coded), self.store)
        return [
            FEATURES_TABLE,
            *self._write(
                {"missing_summary": lambda: missing_before_and_after(self._coded)}
            ),
        ]

    def write_reports(self) -> list[str]:
        """Write the input data profile and all reports that depend only on the stored feature table."""
        features = self.store.read(FEATURES_TABLE)
        labelled = enrolments.filter_labelled(features)
        return self._write(
            {
                "table_summary": partial(
                    table_summary, self._tables.spark, self._input
                ),
                **{
                    name: partial(outcome_rates, features, [group_col], LABEL_COL)
                    for name, group_col in RATE_REPORTS.items()
                },
                "rate_by_click_quartile": partial(
                    click_bin_rates, features, self._settings
                ),
                "outcome_counts_by_module": partial(
                    outcome_counts, features, ["code_module"], LABEL_COL
                ),
                "corr_numeric": partial(numeric_correlations, features),
                "pair_density": partial(
                    pair_histograms, labelled, KEY_PREDICTORS, LABEL_COL, HISTOGRAM_BINS
                ),
                "class_density": partial(
                    kernel_densities,
                    labelled,
                    KEY_PREDICTORS,
                    LABEL_COL,
                    DENSITY_POINTS,
                ),
            }
        )

    def write_model(self) -> list[str]:
        """Write the random forest and its scores in a single commit, then write the model reports."""
        spark = self._tables.spark
        features = enrolments.filter_labelled(self.store.read(FEATURES_TABLE))
        if not self.store.has(SCORES_TABLE):
            holdout = HoldOut(
                features,
                build_feature_space(self._tables, self._settings),
                self._settings,
            )
            with self.store.commit() as commit:
                holdout.forest.save(spark, commit.replace_folder(FOREST_FOLDER))
                commit.replace(SCORES_TABLE, holdout.scored.select(*SCORE_COLUMNS))
            self._forest = holdout.forest
        report_builders = {
            "risk_model_metrics": lambda: compute_holdout_metrics(
                self.store.read(SCORES_TABLE)
            ),
            "forest_importances": lambda: importance_table(
                spark, self._forest, self._settings
            ),
            "corr_top_features": lambda: top_feature_correlations(
                features, self._forest, self._settings
            ),
        }
        return [SCORES_TABLE, *self._write(report_builders)]

    @cached_property
    def _coded(self) -> DataFrame:
        return materialize(
            enrolments.encode(
                enrolments.build_combined_table(self._tables, self._settings),
                self._settings,
            )
        )

    @cached_property
    def _forest(self) -> RiskForest:
        return RiskForest.load(self._tables.spark, self.store.folder(FOREST_FOLDER))

    def _write(self, builders: ResultBuilders) -> list[str]:
        missing_tables = [name for name in builders if not self.store.has(name)]
        parallel_map(
            self._tables.spark,
            lambda name: self.store.save(name, builders[name]()),
            missing_tables,
        )
        return list(builders)
