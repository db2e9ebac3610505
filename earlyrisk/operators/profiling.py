"""Data profiling: sizes, data types and missing values, each computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from earlyrisk.functions.numbers import rounded_ratio
from earlyrisk.operators.reshape import explode_records

BYTES_PER_NUMBER = 8
BYTES_PER_MIB = 2**20


def _is_missing_sql(col_name: str, data_type: str) -> str:
    return (
        f"(`{col_name}` is null or isnan(`{col_name}`))"
        if data_type in ("float", "double")
        else f"`{col_name}` is null"
    )


def _payload_bytes_sql(col_name: str, data_type: str) -> str:
    if data_type == "string":
        return f"coalesce(sum(octet_length(`{col_name}`)), 0)"
    return f"{BYTES_PER_NUMBER} * count_if(not {_is_missing_sql(col_name, data_type)})"


def profile_table(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_columns``, ``missing_pct``, ``payload_bytes`` and ``size_mib``.

    Size is computed from the values themselves, so it is independent of the storage format.
    """
    columns = df.dtypes
    totals_df = df.selectExpr(
        "count(*) as n_rows",
        f"{len(columns)} as n_columns",
        " + ".join(f"count_if({_is_missing_sql(*column)})" for column in columns)
        + " as missing_cells",
        " + ".join(_payload_bytes_sql(*column) for column in columns)
        + " as payload_bytes",
    )
    return totals_df.select(
        "n_rows",
        "n_columns",
        rounded_ratio(expr("missing_cells * 100"), expr("n_rows * n_columns"), 2).alias(
            "missing_pct"
        ),
        "payload_bytes",
        rounded_ratio(col("payload_bytes"), lit(BYTES_PER_MIB), 2).alias("size_mib"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, 0-based ``position``, ``data_type``, ``non_null`` and ``n_rows``."""
    columns = df.dtypes
    non_null_counts_sql = ", ".join(
        f"count_if(not {_is_missing_sql(*column)})" for column in columns
    )
    column_profiles = explode_records(
        {
            "column_name": f"'{col_name}'",
            "position": str(position),
            "data_type": f"'{data_type}'",
            "non_null": f"filled[{position}]",
        }
        for position, (col_name, data_type) in enumerate(columns)
    )
    return df.selectExpr(
        f"array({non_null_counts_sql}) as filled", "count(*) as n_rows"
    ).select(column_profiles, "n_rows")


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column, returning ``column_name`` and ``missing_count``."""
    return profile_columns(df).selectExpr(
        "column_name", "n_rows - non_null as missing_count"
    )


def count_by_first_match(
    df: DataFrame, conditions: Mapping[str, str], default_reason: str
) -> DataFrame:
    """Count each row under the first ``reason`` whose SQL condition it matches. Unmatched reasons have a count of 0."""
    when_clauses = " ".join(
        f"when {condition} then {index}"
        for index, condition in enumerate(conditions.values())
    )
    matched_df = df.selectExpr(
        f"case {when_clauses} else {len(conditions)} end as matched"
    )
    reasons = [*conditions, default_reason]
    counts_df = matched_df.selectExpr(
        *[
            f"count_if(matched = {index}) as `{reason}`"
            for index, reason in enumerate(reasons)
        ]
    )
    return counts_df.unpivot([], reasons, "reason", "n_rows")
