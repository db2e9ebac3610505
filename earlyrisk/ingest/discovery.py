"""Profiling and schema inference for delivered exports, run before loading them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    when,
)

from earlyrisk.functions.csv_text import infer_type, is_present
from earlyrisk.functions.numbers import rounded_ratio
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.csv_files import FILE_NAMES
from earlyrisk.sources.csv_lines import FILE_KEY, CsvLines
from earlyrisk.sources.schemas import SCHEMAS, STUDY_TABLES

# The files expected in each export, keyed by upstream table name.
MANIFEST = {name.removesuffix(".csv"): name for name in FILE_NAMES.values()}

# Categorical columns, which stay strings even if every value looks numeric.
CATEGORY_COLUMNS = sorted(
    {
        name
        for table in STUDY_TABLES
        for name, data_type in SCHEMAS[table].items()
        if data_type == "string"
    }
)


def csv_catalog_load(
    spark: SparkSession, source: Source, manifest: Mapping[str, str] = MANIFEST
) -> DataFrame:
    """Check every export against the manifest of table files, and profile the files that are present.

    A missing file gets a row with ``found`` set to false and doesn't block the others.
    """
    files = CsvLines(Catalog(spark, source)["csv_lines"])
    manifest_map = map_from_arrays(lit(list(manifest)), lit(list(manifest.values())))
    exports = files.headers.select("export_id").distinct()
    expected_files = exports.select(
        "export_id", explode(manifest_map).alias("table_name", "file_name")
    )
    counts = (
        files.data_lines()
        .filter(col("file_name").isin(*manifest.values()))
        .select(
            *FILE_KEY,
            array_size(F.filter("fields", lambda field: is_present(field))).alias(
                "filled"
            ),
        )
        .groupBy(*FILE_KEY)
        .agg(
            expr("count(*) as n_lines"),
            expr("count(filled) as n_rows"),
            expr("sum(filled) as filled"),
        )
    )
    profiles = files.headers.join(counts, FILE_KEY, "left").fillna(
        0, ["n_lines", "n_rows", "filled"]
    )
    n_cells = expr("n_rows * array_size(header)")
    return expected_files.join(profiles, FILE_KEY, "left").select(
        "export_id",
        "table_name",
        expr("header is not null as found"),
        "n_rows",
        expr("array_size(header) as n_columns"),
        expr("n_lines - n_rows as bad_lines"),
        rounded_ratio((n_cells - col("filled")) * 100, n_cells, 2).alias("missing_pct"),
    )


def csv_infer_types(
    spark: SparkSession,
    source: Source,
    string_columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Infer each delivered file's schema from all of its values, so that even one non-numeric value is detected.

    Returns one row per file and header field. A column is ``bigint``, ``double`` or ``string``, or
    ``unknown`` if it has no values; the ``string_columns`` are always ``string``.
    """
    files = CsvLines(Catalog(spark, source)["csv_lines"])
    column_stats = (
        files.data_lines()
        .select(*FILE_KEY, posexplode_outer("fields").alias("index", "field"))
        .filter(is_present(col("field")))
        .groupBy(*FILE_KEY, "index")
        .agg(count("*").alias("n_values"), infer_type(col("field")).alias("inferred"))
    )
    return (
        files.headers.select(
            *FILE_KEY, posexplode("header").alias("index", "column_name")
        )
        .join(column_stats, [*FILE_KEY, "index"], "left")
        .fillna({"inferred": "unknown", "n_values": 0})
        .select(
            *FILE_KEY,
            expr("index + 1 as position"),
            "column_name",
            when(col("column_name").isin(*string_columns), "string")
            .otherwise(col("inferred"))
            .alias("data_type"),
            "n_values",
        )
    )
