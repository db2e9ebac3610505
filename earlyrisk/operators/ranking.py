"""Running totals, row numbering and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from earlyrisk.session import materialize

_SLICE_COLUMN = "_slice"


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<measure>`` (including the current row) and ``total_<measure>`` per group.

    A window partitioned by group alone would process each group in a single task.
    Instead, the rows are range-partitioned evenly and the window runs within each
    partition, offset by the group's sum over the preceding partitions.

    Group columns and measures must be non-null, and ``order_by`` must have no ties.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*groups, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    partition_key = [*groups, _SLICE_COLUMN]

    group_window = Window.partitionBy(*groups)
    offset_window = group_window.orderBy(_SLICE_COLUMN)
    partition_sums_df = partitioned_df.groupBy(*partition_key).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )
    offsets_df = partition_sums_df.select(
        *partition_key,
        *[
            (F.sum(measure).over(offset_window) - col(measure)).alias(
                f"running_{measure}"
            )
            for measure in measures
        ],
        *[
            F.sum(measure).over(group_window).alias(f"total_{measure}")
            for measure in measures
        ],
    )

    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{measure}": col(f"running_{measure}")
        + F.sum(measure).over(running_window)
        for measure in measures
    }
    return (
        partitioned_df.join(offsets_df, partition_key)
        .withColumns(running_totals)
        .drop(_SLICE_COLUMN)
    )


def with_row_numbers(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_number`` and the ``group_size`` per group. Scales to arbitrarily large groups."""
    numbered_df = with_running_totals(
        rows.withColumn("_row", lit(1)), groups, order_by, ["_row"]
    )
    return numbered_df.withColumnsRenamed(
        {"running__row": "row_number", "total__row": "group_size"}
    ).drop("_row")


def with_position(
    report_df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` to a small report, such as one with a row per column or feature."""
    return report_df.withColumn(
        "position", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def top(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with their ``position``."""
    return with_position(rows.orderBy(*order_by).limit(n), order_by)
