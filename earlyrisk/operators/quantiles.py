"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` collects all distinct values of a group in a single task.
These operators instead count each value, compute cumulative counts in parallel
and select the values at the target ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, expr, get, lit

from earlyrisk.errors import DuplicateBinEdgesError
from earlyrisk.functions.numbers import right_closed_bin
from earlyrisk.operators.ranking import with_running_totals


def compute_cumulative_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its count ``n``, ``running_n`` and ``total_n``."""
    counts_df = (
        df.filter("value is not null")
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("n"))
    )
    return with_running_totals(counts_df, group_cols, ["value"], ["n"])


def quantile(fraction: float) -> Column:
    """Return an aggregate over cumulative counts for the linearly interpolated quantile at ``fraction``."""
    rank_sql = f"{fraction!r}D * (total_n - 1)"
    lower_sql = f"min(value) filter (where running_n > floor({rank_sql}))"
    upper_sql = f"min(value) filter (where running_n > ceil({rank_sql}))"
    return expr(
        f"if({upper_sql} = {lower_sql}, {lower_sql}, {lower_sql} + ({upper_sql} - {lower_sql}) * max({rank_sql} % 1))"
    )


def lower_quantile(numerator: int, denominator: int) -> Column:
    """Return an aggregate over cumulative counts for the smallest value whose CDF is at least ``numerator / denominator``."""
    return expr(
        f"min(value) filter (where running_n * {denominator} >= total_n * {numerator})"
    )


def compute_quantile_edges(df: DataFrame, column: str, num_bins: int) -> list[float]:
    """Return the ``num_bins + 1`` equal-frequency bin edges, or an empty list if the column has no non-null values."""
    values_df = df.select(
        lit(column).alias("column"), col(column).cast("double").alias("value")
    )
    edges = (
        compute_cumulative_counts(values_df, ["column"])
        .agg(*[quantile(i / num_bins) for i in range(num_bins + 1)])
        .first()
    )
    return [edge for edge in edges if edge is not None]


def with_quantile_bins(
    df: DataFrame, column: str, num_bins: int, output_col: str
) -> DataFrame:
    """Add the column's quantile bin (``Q1``, ``Q2``, ...) as ``output_col``, with its ``lower_edge`` and ``upper_edge``.

    Bins are right-closed and the first includes the minimum, so equal values
    always fall in the same bin. ``df`` is scanned twice.

    Raises:
        DuplicateBinEdgesError: If the bin edges are not unique.
    """
    edges = compute_quantile_edges(df, column, num_bins)
    if len(set(edges)) < len(edges):
        raise DuplicateBinEdgesError(
            f"Cannot cut {column} into {num_bins} quantile bins: two edges are equal in {edges}"
        )
    bin_index = right_closed_bin(col(column), edges)
    edge_array = lit(edges).cast("array<double>")
    return df.withColumns(
        {
            output_col: concat(lit("Q"), (bin_index + 1).cast("string")),
            "lower_edge": get(edge_array, bin_index),
            "upper_edge": get(edge_array, bin_index + 1),
        }
    )
