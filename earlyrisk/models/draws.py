"""Bootstrap, row and feature sampling for random forest training.

For a given seed and partition layout, the samples match those of Spark ML's classifier,
so a forest fitted by either implementation can be reproduced by the other.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from earlyrisk.operators.sampling import compute_partition_layout
from earlyrisk.session import materialize, new_scratch_path


class BootstrapCache:
    """Cache of materialized bootstrap counts that can be shared across fits.

    The number of times a tree samples a row depends only on the seed and the row's position,
    not on its values, so each fit gets exactly the counts it would have generated on its own.
    If ``most_rows`` is the row count of the largest fit, the counts are usually generated only once.
    """

    def __init__(self, spark: SparkSession, most_rows: int = 0):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._lock = threading.Lock()
        self._parts, mean_rows = compute_partition_layout(most_rows)
        self._rows = ceil(mean_rows + 4 * sqrt(mean_rows))
        self._stored: dict[tuple[int, int, int, int], DataFrame] = {}

    def covering(self, parts: int, rows: int, trees: int, seed: int) -> DataFrame:
        """Return the ``bootstrap_counts`` for ``parts`` partitions, covering at least ``rows`` rows in each."""
        with self._lock:
            self._parts, self._rows = max(self._parts, parts), max(self._rows, rows)
            cache_key = (self._parts, self._rows, trees, seed)
            if cache_key not in self._stored:
                path = f"{self._folder}/{uuid.uuid4().hex}"
                self._stored[cache_key] = materialize(
                    bootstrap_counts(self._spark, *cache_key), path
                )
            return self._stored[cache_key].filter(f"part < {parts}")


def sample_by_position(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample about ``fraction`` of the rows on the JVM. The Python and SQL samplers pick other rows for the same seed."""
    if fraction >= 1:
        return rows
    spark = rows.sparkSession
    sample_seed = int(next(_iter_xorshift_states(np.array([seed]))).astype(np.int32)[0])
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def bootstrap_counts(
    spark: SparkSession, parts: int, rows: int, trees: int, seed: int
) -> DataFrame:
    """Generate Poisson ``counts`` for the first ``rows`` rows of each ``part``: one byte per row and tree, tree-major."""
    partition_size = rows * trees
    index_rdd = spark._jsc.sc().range(0, parts * partition_size, 1, parts).toJavaRDD()
    # sampleByKey is the only Spark sampler that uses consecutive seeds for its partitions.
    sampled_rdd = (
        spark._jsc.parallelize([0], 1)
        .cartesian(index_rdd)
        .sampleByKey(True, {0: 1.0}, seed + 1)
        .values()
    )
    sampled_ds = spark._jsparkSession.createDataset(
        sampled_rdd.rdd(), spark._jvm.org.apache.spark.sql.Encoders.LONG()
    )

    def count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        counts = np.zeros(partition_size, np.uint8)
        for batch in batches:
            sorted_idx = batch[0].to_numpy() - partition_id * partition_size
            counts[sorted_idx[0] : sorted_idx[-1] + 1] += np.bincount(
                sorted_idx - sorted_idx[0]
            ).astype(np.uint8)
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "counts": [counts.reshape(rows, -1).T.tobytes()],
            }
        )

    return DataFrame(sampled_ds.toDF(), spark).mapInArrow(
        count_samples, "part int, counts binary"
    )


def sample_candidate_features(
    seed: int, offset: int, n_nodes: int, features: int
) -> np.ndarray:
    """Reservoir-sample ``ceil(sqrt(features))`` features for each of ``n_nodes`` nodes, skipping ``offset`` node seeds."""
    sample_size = ceil(sqrt(features))
    reservoir = np.tile(np.arange(sample_size, dtype=np.int32), (n_nodes, 1))
    rng = _iter_xorshift_states(_java_random_longs(seed, offset + n_nodes)[offset:])
    for feature in range(sample_size, features):
        uniform = ((next(rng) & 2**26 - 1) << 27 | next(rng) & 2**27 - 1) / 2**53
        slot = (uniform * (feature + 1)).astype(np.intp)
        nodes_to_update = np.flatnonzero(slot < sample_size)
        reservoir[nodes_to_update, slot[nodes_to_update]] = feature
    return reservoir


def get_node_queue_order(trees: Sequence[int]) -> list[int]:
    """Return the tree ids in hash map key order, the order in which their new nodes are queued for feature sampling."""
    return (
        sorted(trees, key=lambda tree: (tree % 16, tree))
        if len(trees) <= 4
        else _order_by_hash(trees, 0)
    )


def _order_by_hash(keys: Sequence[int], shift: int) -> list[int]:
    def bucket_index(key: int) -> int:
        hash_code = (key + ~(key << 9)) % 2**32
        hash_code = (hash_code ^ hash_code >> 14) * 17 % 2**32
        return (hash_code ^ hash_code >> 10) >> shift & 31

    buckets = [
        list(bucket)
        for _, bucket in groupby(sorted(keys, key=bucket_index), bucket_index)
    ]
    singletons = [bucket[0] for bucket in buckets if len(bucket) == 1]
    return singletons + [
        key
        for bucket in buckets
        if len(bucket) > 1
        for key in _order_by_hash(bucket, shift + 5)
    ]


def _java_random_longs(seed: int, count: int) -> np.ndarray:
    """Return the first ``count`` values of ``java.util.Random(seed).nextLong()``."""
    multiplier = 0x5DEECE66D
    powers = np.cumprod(np.full(2 * count, multiplier, np.uint64))
    states = (
        powers * np.uint64((seed ^ multiplier) % 2**48)
        + (np.cumsum(powers) - powers + 1) * 11
    )
    words = (states >> 16).astype(np.int32).astype(np.int64)
    return (words[::2] << 32) + words[1::2]


def _iter_xorshift_states(seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield successive states of one xorshift generator per seed, each initialised with the hash of its seed."""
    low_bits = _murmur3(seeds, np.uint32(0x3C074A61))
    state = _murmur3(seeds, low_bits).astype(np.uint64) << 32 | low_bits
    while True:
        state = state ^ state << 21
        state ^= state >> 35
        state ^= state << 4
        yield state


def _murmur3(values: np.ndarray, code: np.ndarray | np.uint32) -> np.ndarray:
    """Compute the 32-bit MurmurHash3 of each value's eight big-endian bytes, with ``code`` as the seed."""
    for word in values.astype(">i8").view("<u4").reshape(-1, 2).T:
        word = word * 0xCC9E2D51
        code = code ^ (word << 15 | word >> 17) * 0x1B873593
        code = (code << 13 | code >> 19) * 5 + 0xE6546B64
    code = code ^ 8
    code = (code ^ code >> 16) * 0x85EBCA6B
    code = (code ^ code >> 13) * 0xC2B2AE35
    return code ^ code >> 16
