"""Feature scaling with z-scores and percentile ranks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
)

from earlyrisk.functions.days import MASK_BITS, bit_mask, set_bit_positions
from earlyrisk.functions.numbers import finite_or_null_sql
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.ranking import with_running_totals
from earlyrisk.operators.reshape import melt
from earlyrisk.session import materialize

_ROW_SALT_COLUMN = "_row_salt"


def spread(column: str) -> Column:
    """Return an aggregate for the sample standard deviation, or null with fewer than two distinct values.

    Floating-point error can give a constant column a tiny non-zero deviation, so min and max are compared to detect it.
    """
    return expr(f"if(min(`{column}`) < max(`{column}`), stddev_samp(`{column}`), null)")


@dataclass(frozen=True)
class Standardiser:
    """Z-score scaler with fitted means and standard deviations. Nulls, infinities and constant columns scale to 0."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardiser:
        finite_df = df.selectExpr(
            *[f"{finite_or_null_sql(col_name)} as {col_name}" for col_name in columns]
        )
        means, stddevs = finite_df.agg(
            array(*map(avg, columns)), array(*map(spread, columns))
        ).first()
        return cls(dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def scores(self) -> Column:
        """Return an array column of z-scores in the order of the fitted columns."""
        return array(*map(self._score, self.means))

    def _score(self, column: str) -> Column:
        if not self.deviations[column]:
            return lit(0.0)
        return coalesce(
            (expr(finite_or_null_sql(column)) - self.means[column])
            / self.deviations[column],
            lit(0.0),
        )


def with_group_zscore_and_percentile(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], row_id: str
) -> DataFrame:
    """Add ``<column>_z`` and the mid-rank ``<column>_percentile``, computed over each group's non-null values.

    Ranks are computed per distinct value and joined back. Frequent values would
    skew that join, so the rows are salted and each value is replicated only for
    the salts it occurs with. ``df`` is scanned three times.
    """
    salted_df = df.withColumn(_ROW_SALT_COLUMN, pmod(F.hash(row_id), lit(MASK_BITS)))
    counts_df = (
        melt(salted_df, [*group_cols, _ROW_SALT_COLUMN], columns, "_column")
        .filter("value is not null")
        .groupBy("_column", *group_cols, "value")
        .agg(count("*").alias("n"), bit_or(bit_mask(_ROW_SALT_COLUMN)).alias("salts"))
    )
    ranks_df = with_running_totals(
        counts_df, ["_column", *group_cols], ["value"], ["n"]
    )
    group_stats_df = df.groupBy(*group_cols).agg(
        *[avg(col_name).alias(f"{col_name}_mean") for col_name in columns],
        *[spread(col_name).alias(f"{col_name}_sd") for col_name in columns],
    )

    result_df = join_lookup(
        salted_df, materialize(group_stats_df), group_cols, spread_by=[row_id]
    )
    for col_name in columns:
        percentiles_df = ranks_df.filter(col("_column") == col_name).select(
            *group_cols,
            col("value").alias(col_name),
            explode(set_bit_positions("salts")).alias(_ROW_SALT_COLUMN),
            expr(f"(running_n - n / 2) / total_n as {col_name}_percentile"),
        )
        result_df = (
            result_df.join(
                percentiles_df, [*group_cols, col_name, _ROW_SALT_COLUMN], "left"
            )
            .withColumn(
                f"{col_name}_z",
                expr(f"try_divide({col_name} - {col_name}_mean, {col_name}_sd)"),
            )
            .drop(f"{col_name}_mean", f"{col_name}_sd")
        )
    return result_df.drop(_ROW_SALT_COLUMN)
