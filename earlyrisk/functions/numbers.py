"""Column expressions for NaN handling, rounding and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    try_mod,
    when,
)


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark otherwise treats NaN as the largest number."""
    return nanvl(value, lit(None))


def finite_or_null_sql(column: str) -> str:
    """Return SQL that casts the column to double and nulls out NaN and infinity, which make Spark ML fail."""
    return f"if(abs(double(`{column}`)) < double('infinity'), double(`{column}`), null)"


def round_half_even(value: Column, digits: int) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This matches NumPy: 0.575 gives 0.57, whereas ``round`` and ``bround`` give 0.58.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the exact ratio of two counts, rounded half to even, or null if the denominator is 0."""
    scale = 10**digits
    scaled = numerator.cast("decimal(24,0)") * scale
    remainder = try_mod(scaled, denominator)
    quotient = try_divide(scaled - remainder, denominator).cast("bigint")
    rounds_up = remainder * 2 + quotient % 2 > denominator
    return (quotient + rounds_up.cast("bigint")) / scale


def equal_width_bin(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the value's bin index among ``n_bins`` equal-width bins from ``low`` to ``high``, preserving nulls."""
    if high == low:
        return when(value.isNotNull(), 0)
    index = floor((value - low) * n_bins / (high - low))
    return when(value.isNotNull(), least(index, lit(n_bins - 1)).cast("int"))


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the value's bin index for ascending ``edges``; a value on an inner edge goes to the lower bin."""
    above_edge_flags = [(value > edge).cast("int") for edge in edges[1:-1]]
    return sum(above_edge_flags, when(value.isNotNull(), 0))
