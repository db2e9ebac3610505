"""Pearson correlations with pairwise deletion of missing values.

Spark's ``corr`` fails on a constant column, and ``ml.stat.Correlation`` does
not support pairwise deletion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit

from earlyrisk.operators.reshape import melt
from earlyrisk.session import create_small_df

# Per-batch statistics for each pair, in addition to its indices and row count.
_MOMENTS = ["xy", "mean_x", "mean_y", "xx", "yy", "min_x", "min_y", "max_x", "max_y"]


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into a single array of doubles."""
    return array(*columns).cast("array<double>")


def compute_correlations(
    df: DataFrame, values: Column, pairs: Iterable[tuple[int, int]]
) -> DataFrame:
    """Compute ``n`` and ``corr`` for each pair (``a``, ``b``) of indices into the array column ``values``.

    ``corr`` is null if either variable is constant or has an infinite value in the pair's
    complete rows. Each Arrow batch is aggregated to one row per pair using matrix products.
    """
    pairs = list(pairs)
    # Ensure that pairs with no complete rows still appear in the output.
    all_pairs_df = create_small_df(df.sparkSession, pairs, "a int, b int")
    moments_df = _compute_batch_moments(df.select(values), pairs).unionByName(
        all_pairs_df, allowMissingColumns=True
    )

    def subtract_global_mean(mean_col: str) -> Column:
        pair_window = Window.partitionBy("a", "b")
        return col(mean_col) - F.sum(col("n") * col(mean_col)).over(
            pair_window
        ) / F.sum("n").over(pair_window)

    pearson = "try_divide(sum(xy + n * dx * dy), sqrt(sum(xx + n * dx * dx) * sum(yy + n * dy * dy)))"
    both_non_constant = "min(min_x) < max(max_x) and min(min_y) < max(max_y)"
    clamped_corr = (
        "case when isnan(r) then null when a = b or abs(r) > 1 then sign(r) else r end"
    )
    return (
        moments_df.withColumns(
            {"dx": subtract_global_mean("mean_x"), "dy": subtract_global_mean("mean_y")}
        )
        .groupBy("a", "b")
        .agg(
            expr(f"if({both_non_constant}, {pearson}, null) as r"),
            expr("coalesce(sum(n), 0) as n"),
        )
        .selectExpr("a", "b", "n", f"{clamped_corr} as corr")
    )


def _compute_batch_moments(
    arrays_df: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute ``n``, means, min/max and centred sums of products per batch for each pair with complete rows."""
    a, b = np.array(pairs, np.int32).T
    output_columns = ["a", "b", "n", *_MOMENTS]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                batch[0]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
                .T.copy()
            )
            is_present, is_finite = ~np.isnan(columns), np.isfinite(columns)
            # Centre on the median to avoid catastrophic cancellation when values have a large offset.
            medians = np.array(
                [
                    [np.median(column[mask]) if mask.any() else 0]
                    for column, mask in zip(columns, is_finite)
                ]
            )
            centred = np.where(is_finite, columns - medians, 0)
            indicators = is_present.T.astype(float)

            # Entry (i, j) of each matrix is a statistic of column i over the rows where column j is present.
            counts = indicators.T @ indicators
            sums = centred @ indicators
            means = sums / np.maximum(counts, 1)
            mins, maxs = (
                np.column_stack(
                    [
                        ufunc.reduce(columns, axis=1, where=mask, initial=np.nan)
                        for mask in is_present
                    ]
                )
                for ufunc in (np.fmin, np.fmax)
            )
            sum_squares = np.where(
                np.isinf(mins) | np.isinf(maxs),
                np.nan,
                centred**2 @ indicators - sums * means,
            )
            cross_products = centred @ centred.T - sums * means.T

            pair_stats = [
                stat
                for matrix in (means + medians, sum_squares, mins, maxs)
                for stat in (matrix[a, b], matrix[b, a])
            ]
            n = counts[a, b].astype(np.int64)
            yield pa.record_batch(
                [a, b, n, cross_products[a, b], *pair_stats], names=output_columns
            ).filter(pa.array(n > 0))

    return arrays_df.mapInArrow(
        aggregate_batches,
        "a int, b int, n long, " + ", ".join(f"{name} double" for name in _MOMENTS),
    )


def compute_correlation_matrix(
    df: DataFrame, values: Column, names: Sequence[str]
) -> DataFrame:
    """Return indices ``a`` and ``b``, ``name_a``, ``name_b``, ``n`` and ``corr`` for all ordered pairs of ``values``.

    The upper triangle is computed and mirrored, so the matrix is exactly symmetric.
    """
    triangle_df = compute_correlations(
        df, values, combinations_with_replacement(range(len(names)), 2)
    )
    matrix_df = triangle_df.selectExpr(
        "inline(array_distinct(array(struct(a, b), struct(b as a, a as b))))",
        "n",
        "corr",
    )
    name_array = lit(list(names))
    return matrix_df.select(
        "a",
        "b",
        get(name_array, "a").alias("name_a"),
        get(name_array, "b").alias("name_b"),
        "n",
        "corr",
    )


def compute_indicator_correlations(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute ``n`` and the ``corr`` of each level's 0/1 indicator with a binary label, per ``column`` and ``value``.

    This is the phi coefficient, which needs only four counts, so no indicators are built. ``df`` is scanned twice.
    """
    n, positives = df.selectExpr("count(*)", f"count_if(`{label}` = 1)").first()
    covariance = f"hits * {n}D - size * {positives}D"
    variance_product = f"size * ({n}D - size) * {positives}D * {n - positives}D"
    return (
        melt(df, [label], columns, "column", "string")
        .groupBy("column", "value")
        .agg(count("*").alias("size"), F.sum(label).alias("hits"))
        .selectExpr(
            "column",
            "value",
            f"{n}L as n",
            f"try_divide({covariance}, sqrt({variance_product})) as corr",
        )
    )
