"""Deterministic sampling that depends only on the seed and the row ids.

Hashing the id instead of calling ``rand`` gives the same result regardless of
row order, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

SPLIT_COLUMN = "side"
TRAIN = "train"
TEST = "test"

_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 200_000


def draw(seed: int, *columns: str) -> Column:
    """Return a seeded 64-bit hash of the columns for use as a pseudorandom number."""
    return xxhash64(lit(seed), *columns)


def assign_fold(column: str, num_folds: int, seed: int) -> Column:
    """Return a pseudorandom 0-based fold index, shared by all rows with the same value in ``column``."""
    return pmod(draw(seed, column), lit(num_folds)).cast("int")


def compute_train_class_sizes(
    class_sizes: Mapping[int, int], test_pct: int
) -> dict[int, int]:
    """Allocate training rows to classes by the largest remainder method, rounding the test set size up."""
    total_rows = sum(class_sizes.values())
    train_size = total_rows * (100 - test_pct) // 100
    quotas = {
        label: divmod(size * train_size, total_rows)
        for label, size in class_sizes.items()
    }
    num_unallocated = train_size - sum(base_size for base_size, _ in quotas.values())
    rounded_up_labels = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :num_unallocated
    ]
    return {
        label: base_size + (label in rounded_up_labels)
        for label, (base_size, _) in quotas.items()
    }


def with_stratified_split(
    df: DataFrame, label_col: str, id_col: str, test_pct: int, seed: int
) -> DataFrame:
    """Add ``side``, a stratified random split into ``train`` and ``test`` with exact sizes.

    The rows with the lowest hashes in each class form the training set. Only each
    class's threshold has to be found, after which the split is a simple comparison
    that needs no sort or shuffle. Finding the thresholds scans ``df`` three times.
    Ids must be unique and labels non-null.
    """
    class_sizes = dict(df.groupBy(label_col).count().collect())
    train_sizes = compute_train_class_sizes(class_sizes, test_pct)
    row_hash = draw(seed, id_col)
    row_id = col(id_col)
    hashed_df = df.select(
        col(label_col).alias("label"), row_hash.alias("draw"), row_id.alias("id")
    )
    is_train = lit(False)
    for threshold in (
        _find_split_thresholds(hashed_df, train_sizes, sum(class_sizes.values()))
        if train_sizes
        else []
    ):
        within_threshold = (row_hash < threshold.draw) | (
            (row_hash == threshold.draw) & (row_id <= threshold.id)
        )
        is_train |= (col(label_col) == threshold.label) & within_threshold
    return df.withColumn(SPLIT_COLUMN, when(is_train, TRAIN).otherwise(TEST))


def _find_split_thresholds(
    hashed_df: DataFrame, target_ranks: Mapping[int, int], total_rows: int
) -> list[Row]:
    """Return the ``draw`` and ``id`` at each label's target rank in ascending order.

    The leading bits of the hash divide n rows into about sqrt(n) buckets. Bucket
    counts identify the bucket containing the target rank, so only that one is sorted.
    """
    target_rank = map_from_arrays(
        lit(list(target_ranks)), lit(list(target_ranks.values()))
    )[col("label")]
    bucketed_df = hashed_df.withColumn(
        "bucket", shiftright("draw", 64 - max(total_rows.bit_length() // 2, 1))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("label").orderBy("bucket")
    ) - col("count")
    target_buckets_df = (
        bucketed_df.groupBy("label", "bucket")
        .count()
        .withColumn("wanted", target_rank - bucket_offset)
        .filter("wanted between 1 and count")
    )
    return (
        bucketed_df.join(broadcast(target_buckets_df), ["label", "bucket"])
        .withColumn(
            "number",
            row_number().over(
                Window.partitionBy("label", "bucket").orderBy("draw", "id")
            ),
        )
        .filter("number = wanted")
        .select("label", "draw", "id")
        .collect()
    )


def repartition_deterministically(
    df: DataFrame, id_col: str, num_rows: int
) -> DataFrame:
    """Repartition and sort by id so the layout depends only on the ids and ``num_rows``.

    Spark ML samples by partition and row position, so a fit is reproducible across
    clusters and input files only if the layout is. Every training task sends a full
    set of statistics, so partition size grows along with partition count until it
    reaches ``_MAX_ROWS_PER_TASK``.
    """
    return df.repartition(
        compute_partition_layout(num_rows)[0], id_col
    ).sortWithinPartitions(id_col)


def compute_partition_layout(num_rows: int) -> tuple[int, int]:
    """Return the deterministic layout's partition count and its maximum mean partition size for up to ``num_rows`` rows."""
    num_partitions = max(
        ceil(sqrt(num_rows / _MIN_ROWS_PER_TASK)),
        ceil(num_rows / _MAX_ROWS_PER_TASK),
        1,
    )
    return num_partitions, min(
        num_rows, ceil(sqrt(num_rows * _MIN_ROWS_PER_TASK)), _MAX_ROWS_PER_TASK
    )
