"""Score raw CSV exports from other campuses into a single risk table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct

from earlyrisk.columns import COURSE_KEY, ENROLMENT_KEY, FEATURE_COLUMNS
from earlyrisk.ingest.loading import CLICK_FILES
from earlyrisk.models.forest import RiskForest
from earlyrisk.models.holdout import HoldOut
from earlyrisk.operators.reshape import stack
from earlyrisk.plans.enrolments import FEATURE_TABLES, build_feature_table
from earlyrisk.session import (
    parallel_map,
    materialize,
    releases_scratch,
    run_concurrently,
)
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.csv_files import FILE_NAMES
from earlyrisk.sources.csv_lines import LINE_KEY, CsvLines
from earlyrisk.sources.schemas import get_export_columns
from earlyrisk.sources.store import TableStore
from earlyrisk.study import FOREST_FOLDER

NULL_KEY = "null_key"

_TABLE_FILES = {table: [FILE_NAMES[table]] for table in FEATURE_TABLES} | {
    "student_vle": list(CLICK_FILES)
}
# Deduplication keys: a later line supersedes an earlier one with the same key. Other tables keep every line.
_TABLE_KEYS = {
    "courses": COURSE_KEY,
    "assessments": ["id_assessment"],
    "student_info": ENROLMENT_KEY,
    "student_registration": ENROLMENT_KEY,
}


@releases_scratch
def score_csv_exports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Combine the delivered exports, build their features, and store each enrolment's predicted risk.

    Uses the school's random forest saved in ``output`` by a study or an earlier run. If there is none, one is
    first trained on the school's tables, never on the exports. ``export_risks`` is replaced in the same commit as
    ``absent_export_files`` and ``quarantined_export_lines``, which record missing files and rejected lines.
    """
    catalog = Catalog(spark, source)
    store = TableStore(spark, output)
    lines = catalog["csv_lines"]
    parsed_dfs, forest = run_concurrently(
        spark,
        lambda: dict(
            zip(
                _TABLE_FILES,
                parallel_map(
                    spark,
                    lambda table: _parse_and_validate_lines(lines, table),
                    _TABLE_FILES,
                ),
            )
        ),
        lambda: _load_saved_forest(catalog, store, settings),
    )
    valid_dfs = {
        table: df.filter("reason is null").drop("reason", "line_text")
        for table, df in parsed_dfs.items()
    }
    valid_dfs.update(
        zip(
            _TABLE_KEYS,
            parallel_map(
                spark,
                lambda table: _get_latest_records(valid_dfs[table], _TABLE_KEYS[table]),
                _TABLE_KEYS,
            ),
        )
    )

    export_catalog = Catalog(
        spark, {table: df.drop(*LINE_KEY) for table, df in valid_dfs.items()}
    )
    features = build_feature_table(
        export_catalog, settings, [*FEATURE_COLUMNS, "id_student"]
    )
    features_with_export_id = features.join(
        valid_dfs["student_info"].select(*ENROLMENT_KEY, "export_id"), ENROLMENT_KEY
    )
    invalid_dfs = {
        table: parsed_dfs[table]
        .filter("reason is not null")
        .select(*LINE_KEY, "line_text", "reason")
        for table in parsed_dfs
    }
    with store.commit() as commit:
        commit.replace("absent_export_files", _find_missing_files(lines))
        commit.replace("quarantined_export_lines", stack(invalid_dfs, "table_name"))
        return commit.replace(
            "export_risks",
            forest.risk(features_with_export_id).select(
                *FEATURE_COLUMNS, "export_id", "risk"
            ),
        )


def _load_saved_forest(
    catalog: Catalog, store: TableStore, settings: Settings
) -> RiskForest:
    if not store.has(FOREST_FOLDER):
        with store.commit() as commit:
            HoldOut.of(catalog, settings).forest.save(
                catalog.spark, commit.replace_folder(FOREST_FOLDER)
            )
    return RiskForest.load(catalog.spark, store.folder(FOREST_FOLDER))


def _parse_and_validate_lines(lines: DataFrame, table: str) -> DataFrame:
    parsed_df = CsvLines(
        lines.filter(col("file_name").isin(_TABLE_FILES[table]))
    ).typed_lines(get_export_columns(table))
    null_key_sql = " or ".join(
        ["false", *[f"{name} is null" for name in _TABLE_KEYS.get(table, [])]]
    )
    validated_df = parsed_df.withColumn(
        "reason", expr(f"coalesce(reason, if({null_key_sql}, '{NULL_KEY}', null))")
    )
    return materialize(
        validated_df.withColumn(
            "line_text", expr("if(reason is null, null, line_text)")
        )
    )


def _get_latest_records(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last line of the latest export."""
    value_cols = [name for name in df.columns if name not in [*LINE_KEY, *key_cols]]
    latest = F.max(struct("export_id", "line_no", *value_cols)).alias("latest")
    return materialize(df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*"))


def _find_missing_files(lines: DataFrame) -> DataFrame:
    presence_flags = [
        bool_or(col("file_name").isin(names)).alias(table)
        for table, names in _TABLE_FILES.items()
    ]
    per_table = (
        lines.groupBy("export_id")
        .agg(*presence_flags)
        .unpivot("export_id", list(_TABLE_FILES), "table_name", "came")
    )
    return per_table.filter("not came").drop("came")
