"""Profile the input tables and the combined table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from earlyrisk.errors import MissingTableError
from earlyrisk.operators.profiling import (
    profile_columns,
    count_missing_values,
    profile_table,
)
from earlyrisk.operators.ranking import with_position
from earlyrisk.operators.reshape import stack
from earlyrisk.plans import enrolments
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.schemas import STUDY_TABLES

log = logging.getLogger(__name__)


def table_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each input table's row count, column count, share of missing values and size, ordered by name.

    Null and NaN both count as missing. Size is the byte length of each string plus 8 bytes per number.
    Missing tables are logged and omitted from the result.

    Raises:
        MissingTableError: If all input tables are missing.
    """
    catalog = Catalog(spark, source)
    tables = catalog.open(*[name for name in sorted(STUDY_TABLES) if name in catalog])
    missing_tables = ", ".join(name for name in STUDY_TABLES if name not in tables)
    if not tables:
        raise MissingTableError(f"The source holds none of the tables {missing_tables}")
    if missing_tables:
        log.warning("Absent, and so not profiled: %s", missing_tables)
    profiles = {
        name: profile_table(df).selectExpr(f"{position} as position", "*")
        for position, (name, df) in enumerate(tables.items(), start=1)
    }
    return stack(profiles, "table_name")


def combined_schema_info(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the data type and non-missing count of each combined table column, as a sanity check on the joins."""
    return profile_columns(
        enrolments.build_combined_table(Catalog(spark, source), settings)
    )


def missing_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each column's missing values before and after cleaning, ranked by descending count."""
    encoded_df = enrolments.encode(
        enrolments.build_combined_table(Catalog(spark, source), settings), settings
    )
    return missing_before_and_after(materialize(encoded_df))


def missing_before_and_after(encoded_df: DataFrame) -> DataFrame:
    """Return ``missing_count`` and its rank ``position`` per cleaning ``stage`` and column of the encoded combined table."""
    counts = stack(
        {
            "before": count_missing_values(encoded_df),
            "after": count_missing_values(enrolments.clean_enrolments(encoded_df)),
        },
        "stage",
    )
    return with_position(
        counts, [desc("missing_count"), "column_name"], within=["stage"]
    )
