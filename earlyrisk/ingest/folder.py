"""Validate a delivered folder of CSV files and build the feature table directly from it."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from earlyrisk.errors import CorruptFileError, MissingTableError
from earlyrisk.features.core import enrolment_features
from earlyrisk.operators.profiling import profile_table
from earlyrisk.plans.enrolments import FEATURE_TABLES
from earlyrisk.session import parallel_map, releases_scratch, create_small_df
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.csv_checks import DeferredChecks
from earlyrisk.sources.csv_files import FILE_NAMES, load_csv_folder
from earlyrisk.sources.schemas import to_ddl

log = logging.getLogger(__name__)

_PROFILE_SCHEMA = {
    "n_rows": "bigint",
    "n_columns": "int",
    "missing_pct": "double",
    "payload_bytes": "bigint",
}


@releases_scratch
def csv_delivery_check(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] = FILE_NAMES
) -> DataFrame:
    """Report whether each table's CSV file is missing, corrupt or valid, and profile the valid ones.

    The ``status`` is ``absent``, ``loaded``, or the reason the whole file was
    rejected, such as ``unclosed_quote`` or ``too_many_fields``; the file name is logged.
    """

    def load_and_profile(table: str, checks: DeferredChecks) -> Row | None:
        df = load_csv_folder(
            spark, folder, {table: file_names[table]}, checks
        ).tables.get(table)
        profile = (
            None if df is None else profile_table(df).select(*_PROFILE_SCHEMA).first()
        )
        checks.confirm()
        return profile

    def validate_table(table: str) -> list:
        try:
            profile = DeferredChecks.run(lambda checks: load_and_profile(table, checks))
            status = "absent" if profile is None else "loaded"
        except CorruptFileError as error:
            log.warning("Rejecting table %s: %s", table, error)
            profile, status = None, error.fault
        return [table, status, *(profile or [None] * len(_PROFILE_SCHEMA))]

    report_rows = parallel_map(spark, validate_table, sorted(file_names))
    return create_small_df(
        spark,
        report_rows,
        f"table_name string, status string, {to_ddl(_PROFILE_SCHEMA)}",
    )


@releases_scratch
def csv_folder_to_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    file_names: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Build and store the feature table from a folder with one CSV file per table.

    A missing file is reported and skipped if the features don't require it.

    Raises:
        MissingTableError: If a required file is missing. The message lists the tables and their files.
    """

    def build_features(checks: DeferredChecks) -> DataFrame:
        loaded = load_csv_folder(spark, folder, file_names, checks)
        missing_tables = [
            f"{table} ({name})"
            for table, name in loaded.absent.items()
            if table in FEATURE_TABLES
        ]
        if missing_tables:
            raise MissingTableError(
                f"The feature table needs {', '.join(missing_tables)}, which {folder} does not hold"
            )
        return enrolment_features(
            spark, loaded.tables, output, settings, confirm_input=checks.confirm
        )

    return DeferredChecks.run(build_features)
