"""Load delivered enrolments and clicks. Every data line is either loaded into a table or quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct

from earlyrisk.columns import ENROLMENT_KEY
from earlyrisk.functions.encoding import safe_folder_name
from earlyrisk.operators.joins import join_lookup
from earlyrisk.session import releases_scratch
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.csv_files import FILE_NAMES
from earlyrisk.sources.csv_lines import FILE_KEY, CsvLines
from earlyrisk.sources.schemas import get_export_columns
from earlyrisk.sources.store import TableStore

ENROLMENT_FILES = (FILE_NAMES["student_info"],)
# Upstream sources use two spellings of the click file name.
CLICK_FILES = (FILE_NAMES["student_vle"], "studentVle.csv")

# Adaptive query execution adds more writers for a course that needs them.
MIN_WRITERS_PER_COURSE = 16

_COURSE_PARTITION_COLUMNS = {
    "module": "code_module",
    "presentation": "code_presentation",
}
_ENROLMENT_COLUMNS = get_export_columns("student_info")


@releases_scratch
def csv_read_enrolments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse all delivered enrolment files into typed rows, and quarantine invalid lines with a rejection reason."""
    files = CsvLines(
        _filter_by_file_names(Catalog(spark, source)["csv_lines"], ENROLMENT_FILES)
    )
    with files.good_and_bad(_ENROLMENT_COLUMNS) as (valid_df, invalid_df), TableStore(
        spark, output
    ).commit() as commit:
        commit.replace("quarantined_enrolment_lines", invalid_df)
        return commit.replace("delivered_enrolments", valid_df.drop("file_name"))


@releases_scratch
def csv_ingest_activity(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally load new click files into ``output`` and return line counts for reconciliation.

    The ``clicks`` table is partitioned by ``module`` and ``presentation``. It is
    committed atomically with the quarantine table and the list of loaded files, so an
    interrupted or repeated run neither loses nor duplicates an export. The counts are
    computed from the written data.
    """
    store = TableStore(spark, output)
    new_files = _get_unloaded_files(
        _filter_by_file_names(Catalog(spark, source)["csv_lines"], CLICK_FILES),
        store,
        "loaded_click_files",
    )
    if new_files:
        with new_files.good_and_bad(get_export_columns("student_vle")) as (
            valid_df,
            invalid_df,
        ), store.commit() as commit:
            loaded_df = commit.append(
                "clicks",
                _repartition_by_course(valid_df),
                partition_by=list(_COURSE_PARTITION_COLUMNS),
            )
            quarantined_df = commit.append("quarantined_click_lines", invalid_df)
            commit.append(
                "click_line_counts", _count_lines_by_status(loaded_df, quarantined_df)
            )
            commit.append("loaded_click_files", new_files.headers.select(*FILE_KEY))
    grouped_counts = store.read("click_line_counts").groupBy("export_id", "status")
    return grouped_counts.agg(
        F.sum("n_lines").alias("n_lines"), F.sum("sum_click").alias("sum_click")
    )


def _repartition_by_course(clicks: DataFrame) -> DataFrame:
    """Add the partition columns and salt each course across a few tasks, to write a few evenly sized files.

    Course codes are unvalidated strings, and one that isn't a valid folder name must not fail the load.
    """
    partition_cols = {
        name: safe_folder_name(col(source_col))
        for name, source_col in _COURSE_PARTITION_COLUMNS.items()
    }
    salted = clicks.withColumns(
        {**partition_cols, "writer": pmod("line_no", lit(MIN_WRITERS_PER_COURSE))}
    )
    return salted.hint("rebalance", *partition_cols, "writer").drop("writer")


def _count_lines_by_status(
    loaded_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    return (
        loaded_df.selectExpr("export_id", "'loaded' as status", "sum_click")
        .unionByName(
            quarantined_df.selectExpr("export_id", "reason as status", "0 as sum_click")
        )
        .groupBy("export_id", "status")
        .agg(
            expr("count(*) as n_lines"),
            expr("coalesce(sum(sum_click), 0) as sum_click"),
        )
    )


@releases_scratch
def csv_enrolment_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected enrolments from the exports, keeping one current row per enrolment.

    The backlog is applied in two batches, the older half of the export ids first,
    so that an interruption loses at most half of the work.
    """
    lines = Catalog(spark, source)["csv_lines"]
    store = TableStore(spark, output)
    min_export_id, max_export_id = lines.selectExpr(
        "coalesce(min(export_id), 0)", "coalesce(max(export_id), 0)"
    ).first()
    in_older_half = col("export_id") <= (min_export_id + max_export_id) // 2
    upsert_enrolments(lines.filter(in_older_half), store)
    return upsert_enrolments(lines.filter(~in_older_half), store)


def upsert_enrolments(lines: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the enrolment files in ``lines`` that haven't been loaded yet, and return the current table.

    The last line of the latest export replaces the whole row, regardless of the order in which
    exports are applied. ``n_versions`` counts all lines received for the enrolment.
    """
    table = "current_enrolments"
    new_files = _get_unloaded_files(
        _filter_by_file_names(lines, ENROLMENT_FILES), store, "loaded_enrolment_files"
    )
    if new_files:
        with new_files.good_and_bad(_ENROLMENT_COLUMNS) as (
            valid_df,
            invalid_df,
        ), store.commit() as commit:
            versions = (
                valid_df.dropna(subset=ENROLMENT_KEY)
                .drop("file_name")
                .withColumn("n_versions", lit(1))
            )
            if store.has(table):
                versions = versions.unionByName(
                    store.read(
                        table, matching=versions.select(*ENROLMENT_KEY).distinct()
                    )
                )
            commit.upsert(table, _merge_enrolment_versions(versions), ENROLMENT_KEY)
            commit.append("rejected_enrolment_lines", invalid_df)
            commit.append("loaded_enrolment_files", new_files.headers.select(*FILE_KEY))
    return store.read(table).select(*_ENROLMENT_COLUMNS, "export_id", "n_versions")


def _merge_enrolment_versions(versions: DataFrame) -> DataFrame:
    value_cols = [name for name in _ENROLMENT_COLUMNS if name not in ENROLMENT_KEY]
    latest = F.max(struct("export_id", "line_no", *value_cols))
    merged = versions.groupBy(*ENROLMENT_KEY).agg(
        latest.alias("latest"), F.sum("n_versions").alias("n_versions")
    )
    return merged.select(*ENROLMENT_KEY, "latest.*", "n_versions")


def _filter_by_file_names(lines: DataFrame, file_names: Sequence[str]) -> DataFrame:
    return lines.filter(col("file_name").isin(*file_names))


def _get_unloaded_files(
    lines: DataFrame, store: TableStore, tracking_table: str
) -> CsvLines | None:
    """Return the files not listed in ``tracking_table``, or None if all have already been loaded."""
    if not store.has(tracking_table):
        return CsvLines(lines)
    loaded_files = store.read(tracking_table).withColumn("loaded", lit(True))
    new_files = CsvLines(
        join_lookup(lines, loaded_files, FILE_KEY, "left", spread_by=["line_no"])
        .filter("loaded is null")
        .drop("loaded")
    )
    return None if new_files.headers.isEmpty() else new_files
