"""Partition sizing for aggregations on high-cardinality keys.

Spark runs a partial aggregation before the shuffle and a final one after it. With
mostly unique keys, the partial aggregation barely reduces the data, yet holds a whole
file split in memory or spills it. Repartitioning by the key first avoids that map-side pass.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame


def compute_num_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Return a partition count that uses every core and limits each task to about ``rows_per_task`` rows."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(df.count() / rows_per_task),
    )
