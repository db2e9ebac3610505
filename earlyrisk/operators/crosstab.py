"""Contingency tables of a binary outcome against other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from earlyrisk.functions.numbers import round_half_even
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.reshape import melt
from earlyrisk.session import materialize


def outcome_counts(rows: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Return ``fail_count`` and ``pass_count`` grouped by ``by``, excluding rows with a null key or label."""
    non_null_df = rows.filter(
        " and ".join(f"`{name}` is not null" for name in [*by, label])
    )
    return non_null_df.groupBy(*by).agg(
        expr(f"count_if(`{label}` = 0) as fail_count"),
        expr(f"count_if(`{label}` = 1) as pass_count"),
    )


def outcome_rates(
    rows: DataFrame, by: Sequence[str], label: str, digits: int = 2
) -> DataFrame:
    """Return the outcome counts plus each group's ``fail_rate`` and ``pass_rate``, rounded to ``digits`` places."""
    fail_count = col("fail_count")
    pass_count = col("pass_count")
    return outcome_counts(rows, by, label).withColumns(
        {
            "fail_rate": round_half_even(
                fail_count / (fail_count + pass_count), digits
            ),
            "pass_rate": round_half_even(
                pass_count / (fail_count + pass_count), digits
            ),
        }
    )


def compute_association(
    rows: DataFrame, factors: Sequence[str], label: str
) -> DataFrame:
    """Compute Pearson's ``chi_square`` and ``cramers_v`` between each ``factor`` and the label, ignoring null levels.

    Both are null for a factor with only one level or one outcome.
    """
    grouped = melt(rows, [label], factors, "factor", "string").groupBy(
        "factor", "value"
    )
    counts_df = materialize(
        grouped.agg(
            expr("count(value) as size"), expr(f"count_if(`{label}` = 1) as passes")
        )
    )
    marginals_df = counts_df.groupBy("factor").agg(
        expr("sum(size) as n"),
        expr(
            "try_divide(sum(passes) filter (where size > 0), sum(size)) as pass_share"
        ),
    )
    # With a binary outcome, both cells of a level deviate from their expected counts by the same amount.
    chi_square_term = "try_divide(pow(passes - size * pass_share, 2), size * pass_share * (1 - pass_share))"
    return (
        join_lookup(counts_df, marginals_df, ["factor"], spread_by=["value"])
        .groupBy("factor", "n")
        .agg(
            expr("count(value) as n_levels"),
            expr(f"if(count(value) > 1, sum({chi_square_term}), null) as chi_square"),
        )
        .withColumn(
            "cramers_v", expr("if(chi_square > n, 1D, sqrt(try_divide(chi_square, n)))")
        )
    )
