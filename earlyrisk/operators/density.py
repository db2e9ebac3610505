"""Histograms and kernel density estimates as small, plot-ready tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from earlyrisk.functions.numbers import equal_width_bin
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.reshape import explode_records, melt
from earlyrisk.operators.scaling import spread
from earlyrisk.session import materialize

# The grid extends this many bandwidths beyond the data range.
GRID_MARGIN = 3
# Beyond this many bandwidths, a Gaussian kernel underflows to exactly 0 in double precision.
KERNEL_SUPPORT_RADIUS = 39
NEGLIGIBLE_DENSITY = 1e-12


def pair_histograms(
    rows: DataFrame, variables: Sequence[str], label: str, bins: int
) -> DataFrame:
    """Compute a 2D histogram with equal-width bins for each variable pair and label. ``rows`` is scanned twice."""
    bounds = rows.selectExpr(
        *[f"array(double(min({name})), double(max({name})))" for name in variables]
    ).first()
    binned_df = rows.withColumns(
        {
            name: equal_width_bin(col(name), low, high, bins)
            for name, (low, high) in zip(variables, bounds)
        }
    )
    pairs = combinations(variables, 2)
    bin_pairs = explode_records(
        {"var_a": f"'{a}'", "var_b": f"'{b}'", "bin_a": a, "bin_b": b} for a, b in pairs
    )
    return (
        binned_df.select(label, bin_pairs)
        .filter("bin_a is not null and bin_b is not null")
        .groupBy("var_a", "var_b", label, "bin_a", "bin_b")
        .agg(count("*").alias("n"))
    )


def kernel_densities(
    rows: DataFrame, variables: Sequence[str], label: str, points: int
) -> DataFrame:
    """Compute a Gaussian KDE per ``variable`` and label on an evenly spaced grid, scaled by the label's proportion.

    The bandwidth follows Scott's rule. Labels with fewer than two distinct values
    are omitted. Each distinct value is weighted by its count and evaluated only at
    grid points within the kernel's support, which narrows as the data grows.
    ``rows`` is scanned twice.
    """
    group_keys = ["variable", label]
    values_df = melt(rows, [label], variables, "variable").filter("value is not null")
    kde_params_df = materialize(
        values_df.groupBy(*group_keys)
        .agg(
            count("*").alias("n"),
            spread("value").alias("sd"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .withColumns(
            {
                "h": expr("sd * pow(n, -0.2D)"),
                "n_all": F.sum("n").over(Window.partitionBy("variable")),
            }
        )
        .filter("h > 0 and not isnan(h)")
        .selectExpr(
            *group_keys,
            "h",
            f"lo - {GRID_MARGIN} * h as start",
            f"(hi - lo + {2 * GRID_MARGIN} * h) / {points - 1} as step",
            "n_all * h * sqrt(2 * pi()) as scale",
        )
    )

    first_index = (
        f"int(greatest(floor((value - {KERNEL_SUPPORT_RADIUS} * h - start) / step), 0))"
    )
    last_index = f"int(least(ceil((value + {KERNEL_SUPPORT_RADIUS} * h - start) / step), {points - 1}))"
    weights_df = (
        join_lookup(
            values_df.groupBy(*group_keys, "value").count(),
            kde_params_df,
            group_keys,
            spread_by=["value"],
        )
        .withColumn(
            "grid_index", expr(f"explode(sequence({first_index}, {last_index}))")
        )
        .groupBy(*group_keys, "grid_index")
        .agg(
            expr(
                "sum(count * exp(-0.5D * pow((start + grid_index * step - value) / h, 2))) as weight"
            )
        )
    )
    return (
        kde_params_df.withColumn(
            "grid_index", expr(f"explode(sequence(0, {points - 1}))")
        )
        .join(weights_df, [*group_keys, "grid_index"], "left")
        .selectExpr(
            *group_keys,
            "grid_index",
            "start + grid_index * step as x",
            f"if(weight / scale >= {NEGLIGIBLE_DENSITY}, weight / scale, 0D) as density",
        )
    )
