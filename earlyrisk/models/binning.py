"""Bin training rows into the compact format used to grow trees: one small integer code per predictor."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from earlyrisk.columns import ID_COL, LABEL_COL
from earlyrisk.errors import InputError
from earlyrisk.models.draws import BootstrapCache, sample_by_position
from earlyrisk.operators.one_hot import FeatureSpace
from earlyrisk.operators.sampling import repartition_deterministically
from earlyrisk.session import cached, materialize, run_concurrently
from earlyrisk.settings import Settings

# Bin edges are quantiles of a sample of about this many rows, as in Spark ML. The trees are trained on all rows.
_BIN_EDGE_SAMPLE_SIZE = 10_000

_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BinnedRows:
    """Binned, labelled training rows, with the bootstrap sample of every tree.

    Attributes:
        blocks: One row per partition (``part``), with arrays of ``codes``, ``weights`` and bootstrap ``counts``.
            A training row's codes are its label, the bin index of each numeric predictor and the one-hot
            feature index of each categorical predictor.
        thresholds: The bin edges of each feature.
    """

    blocks: DataFrame
    space: FeatureSpace
    thresholds: list[np.ndarray]
    code_type: np.dtype
    weighted: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        space: FeatureSpace,
        fill_value: float,
        settings: Settings,
        weight_col: str | None,
        bootstrap_cache: BootstrapCache,
    ) -> BinnedRows:
        """Bin and materialize the rows, imputing missing numeric values with ``fill_value``."""
        spark = df.sparkSession
        n_rows = df.count()
        max_bins = settings.forest.max_bins
        if not n_rows:
            raise InputError("There are no labelled enrolments to train on")
        partitioned_df = repartition_deterministically(df, ID_COL, n_rows).select(
            col(LABEL_COL).cast("double").alias("label"),
            (col(weight_col) if weight_col else lit(1)).cast("double").alias("weight"),
            *[
                value.alias(f"predictor{i}")
                for i, value in enumerate(space.filled_predictors(fill_value))
            ],
        )
        with cached(partitioned_df):
            valid_count = expr(
                "count_if(label in (0, 1) and weight >= 0 and weight < double('infinity'))"
            )
            partition_stats_df = partitioned_df.groupBy(spark_partition_id()).agg(
                valid_count, F.sum("weight")
            )
            partition_ids, valid_counts, weight_sums = zip(
                *sorted(partition_stats_df.collect())
            )
            if sum(valid_counts) < n_rows:
                raise InputError(
                    "Labels must be 0 or 1, and weights finite and not negative"
                )
            fraction = min(max(max_bins**2, _BIN_EDGE_SAMPLE_SIZE) / n_rows, 1.0)
            sample = sample_by_position(
                partitioned_df, fraction, settings.seed
            ).toArrow()
            thresholds = _compute_thresholds(
                sample, space, fraction * sum(weight_sums), min(max_bins, n_rows)
            )
            code_type = np.min_scalar_type(
                max(len(thresholds), 2 * max(map(len, thresholds)) + 1)
            )
            codes_df, counts_df = run_concurrently(
                spark,
                lambda: materialize(
                    _coded(
                        partitioned_df, space, thresholds, code_type, bool(weight_col)
                    )
                ),
                lambda: bootstrap_cache.covering(
                    partition_ids[-1] + 1,
                    max(valid_counts),
                    settings.forest.trees,
                    settings.seed,
                ),
            )
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = min(
            len(partition_ids), n_cores * ceil(n_rows / (n_cores * _ROWS_PER_TASK))
        )
        codes_df, counts_df = (
            side_df.repartitionById(n_tasks, "part")
            for side_df in (codes_df, counts_df)
        )
        return cls(
            codes_df.join(counts_df.hint("merge"), "part"),
            space,
            thresholds,
            code_type,
            bool(weight_col),
        )


def _compute_thresholds(
    sample: pa.Table, space: FeatureSpace, total_weight: float, max_bins: int
) -> list[np.ndarray]:
    weights = sample["weight"].to_numpy()
    predictors = iter(sample.columns[2:])
    thresholds = [
        _compute_bin_edges(next(predictors).to_numpy(), weights, total_weight, max_bins)
        for _ in space.numeric
    ]
    for categorical, levels in zip(predictors, space.levels.values()):
        level_indices = (
            pc.index_in(categorical, pa.array(levels, categorical.type))
            .fill_null(-1)
            .to_numpy()
        )
        edges_by_level = {
            i: _compute_bin_edges(
                (level_indices == i) * 1.0, weights, total_weight, max_bins
            )
            for i in np.unique(level_indices)
        }
        thresholds += [edges_by_level.get(i, np.empty(0)) for i in range(len(levels))]
    return thresholds


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, total_weight: float, max_bins: int
) -> np.ndarray:
    """Return the midpoints between adjacent values that split ``total_weight`` most evenly.

    Any weight not accounted for by the non-zero values is assigned to zero.
    """
    is_nonzero = values != 0
    distinct_values, inverse = np.unique(values[is_nonzero], return_inverse=True)
    value_weights = np.bincount(inverse, weights[is_nonzero])
    if (zero_weight := total_weight - value_weights.sum()) > 100 * np.finfo(
        float
    ).eps * len(inverse):
        zero_index = distinct_values.searchsorted(0)
        distinct_values = np.insert(distinct_values, zero_index, 0)
        value_weights = np.insert(value_weights, zero_index, zero_weight)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    edges = []
    cumulative_weights = value_weights.cumsum().tolist()
    target = total_weight / max_bins
    for midpoint, weight_before, weight_after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(weight_before - target) < abs(weight_after - target):
            edges.append(midpoint)
            target += total_weight / max_bins
    return np.array(edges)


def _coded(
    df: DataFrame,
    space: FeatureSpace,
    thresholds: list[np.ndarray],
    code_type: np.dtype,
    weighted: bool,
) -> DataFrame:
    """Encode each partition as one block.

    A categorical value with no splittable one-hot feature gets a sentinel index, one past the last feature.
    """
    numeric_edges = thresholds[: len(space.numeric)]
    category_levels = list(space.levels.values())
    feature_offsets = np.cumsum([len(numeric_edges), *map(len, category_levels)])
    feature_codes = np.array(
        [
            i if len(edges) else len(thresholds)
            for i, edges in enumerate([*thresholds, ()])
        ]
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, weights = [], []
        for batch in batches:
            label, weight, *predictors = batch.columns
            columns = [
                label.to_numpy(),
                *[
                    edges.searchsorted(value.to_numpy())
                    for edges, value in zip(numeric_edges, predictors)
                ],
            ]
            for categorical, levels, offset in zip(
                predictors[len(numeric_edges) :], category_levels, feature_offsets
            ):
                feature_indices = pc.add(
                    pc.index_in(categorical, pa.array(levels, categorical.type)), offset
                )
                columns.append(feature_codes[feature_indices.fill_null(-1).to_numpy()])
            codes.append(
                np.column_stack(
                    [column.astype(code_type) for column in columns]
                ).tobytes()
            )
            weights.append(weight.to_numpy().tobytes() if weighted else b"")
        if codes:
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {
                    "part": partition_id,
                    "codes": [b"".join(codes)],
                    "weights": [b"".join(weights)],
                }
            )

    return df.mapInArrow(encode_partition, "part int, codes binary, weights binary")
