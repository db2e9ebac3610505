"""Column expressions for encoding categorical values and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    lit,
    md5,
    when,
)

# Display names of the two outcomes, keyed by label.
OUTCOME_DISPLAY_NAMES = {0: "Fail (%)", 1: "Pass (%)"}


def encode_ordinal(value: Column, levels: Sequence[str]) -> Column:
    """Return the zero-based index of the value in ``levels``, or -1 if it is unknown or null."""
    position = coalesce(array_position(lit(list(levels)), value), lit(0))
    return (position - 1).cast("int")


def encode_binary(value: Column, levels: Sequence[str]) -> Column:
    """Encode the first of two levels as 0, the second as 1, and anything else as null."""
    negative_level, positive_level = levels
    return when(value == positive_level, 1).when(value == negative_level, 0)


def to_indicator(condition: Column) -> Column:
    """Convert a boolean to 1 or 0, preserving nulls."""
    return condition.cast("int")


def encode_outcome(result: Column, passing_results: Sequence[str]) -> Column:
    """Encode a passing result as 1 and any other as 0, preserving nulls."""
    return to_indicator(result.isin(*passing_results))


def outcome_caption(label: Column) -> Column:
    """Map an outcome label to its display name in reports."""
    return when(label == 0, OUTCOME_DISPLAY_NAMES[0]).when(
        label == 1, OUTCOME_DISPLAY_NAMES[1]
    )


def safe_folder_name(text: Column) -> Column:
    """Return the text if it is a valid folder name on every file system, otherwise its MD5 hash."""
    return when(text.rlike(r"\A[\w.-]{1,64}\z"), text).otherwise(md5(text))


def composite_id(
    columns: Sequence[str], separator: str = "_", null_replacement: str = "nan"
) -> Column:
    """Concatenate the columns into one string. Nulls get a placeholder so that the other parts keep their positions."""
    parts = array(*[col(column).cast("string") for column in columns])
    return array_join(parts, separator, null_replacement)
