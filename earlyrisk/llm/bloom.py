"""A Bloom filter cascade: exact membership for every key of a known universe (Larisch et al., 2017).

The first level contains the member keys. The second contains the first level's
false positives from the universe, the third the member keys that are false positives
of the second, and so on until a level has no false positives.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or, col, crc32

from earlyrisk.errors import InputError
from earlyrisk.llm.batches import Columns, map_batches, with_computed_columns
from earlyrisk.session import materialize

MIN_CASCADE_BYTES = 256
MAX_CASCADE_BYTES = 256 * 2**20
# Each level costs a few Spark jobs, so later levels use a lower false positive rate than the size-optimal one.
LATER_LEVEL_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A single Bloom filter. Its ``seed`` makes its false positives independent of the other levels'."""

    seed: int
    probes: int
    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, seed: int, n_probes: int, n_words: int) -> BloomFilter:
        """Build a filter. Each task sets the bits for its keys, and only the merged 64-bit words are collected."""

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            words = np.zeros(n_words, np.int64)
            for batch in batches:
                for positions in _probe_positions(
                    batch["key"].to_numpy(False), seed, n_probes, n_words
                ):
                    np.bitwise_or.at(words, positions >> 6, 1 << (positions & 63))
            yield {"place": np.flatnonzero(words), "word": words[words != 0]}

        merged = (
            map_batches(keys, set_bits, "place long, word long")
            .groupBy("place")
            .agg(bit_or("word"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[merged[0].to_numpy()] = merged[1].to_numpy()
        return cls(seed, n_probes, words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        might_contain = np.ones(len(keys), bool)
        for positions in _probe_positions(
            keys, self.seed, self.probes, len(self.words)
        ):
            might_contain &= self.words[positions >> 6] >> (positions & 63) & 1 == 1
        return might_contain


def _probe_positions(
    keys: np.ndarray, seed: int, n_probes: int, n_words: int
) -> Iterator[np.ndarray]:
    """Yield the keys' bit positions for each probe, using double hashing."""
    digests = b"".join([xxhash.xxh3_128_digest(key.encode(), seed) for key in keys])
    start, step = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    for probe in range(n_probes):
        yield ((start + step * np.uint64(probe)) >> 16).astype(np.int64) % (
            64 * n_words
        )


@dataclass(frozen=True)
class BloomCascade:
    """A cascade for one hash partition: the keys where ``crc32(key) % n_parts == part``."""

    levels: tuple[BloomFilter, ...]
    part: int
    n_parts: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key is a member in this partition, i.e. passes an odd number of levels."""
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.flatnonzero(
            [zlib.crc32(key.encode()) % self.n_parts == self.part for key in keys]
        )
        for level in self.levels:
            candidate_indices = candidate_indices[
                level.may_hold(keys[candidate_indices])
            ]
            is_member[candidate_indices] ^= True
        return is_member


def build_cascades(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> Iterator[BloomCascade]:
    """Yield cascades that together separate ``members`` from the rest of ``universe``; both need a ``key`` column.

    The first level is sized to produce fewer false positives than there are members. A
    cascade therefore takes about ``1.44 * log2(universe / members) + 6`` bits per member,
    and only the few universe keys that pass it are ever shuffled. Null keys are ignored.

    Usually there is one cascade. If it would exceed ``max_bytes``, the broadcast size limit, the
    keys are repeatedly split in half by hash until each partition's cascade fits. Cascades are built lazily.

    Raises:
        InputError: If ``max_bytes`` is too small even for a few keys.
    """
    if max_bytes < MIN_CASCADE_BYTES:
        raise InputError(
            f"A cascade needs at least {MIN_CASCADE_BYTES} bytes, not max_bytes={max_bytes}"
        )
    members = materialize(members.select("key").dropna().distinct())
    universe = universe.select("key").dropna()
    universe_size = universe.agg(approx_count_distinct("key")).first()[0]
    error_rate = min(0.5, members.count() / max(universe_size, 1) / 2)

    pending_parts = [(0, 1)]
    while pending_parts:
        part, n_parts = pending_parts.pop()
        in_partition = crc32("key") % n_parts == part
        levels = _levels(
            members.filter(in_partition),
            universe.filter(in_partition),
            error_rate,
            max_bytes,
        )
        if levels is None:
            pending_parts += [(part, 2 * n_parts), (part + n_parts, 2 * n_parts)]
        else:
            yield BloomCascade(levels, part, n_parts)


def _levels(
    included: DataFrame, excluded: DataFrame, error_rate: float, max_bytes: int
) -> tuple[BloomFilter, ...] | None:
    """Build the levels that separate ``included`` from ``excluded``; return None once they would exceed ``max_bytes``."""
    levels: list[BloomFilter] = []
    while n_keys := included.count():
        n_probes = math.ceil(
            -math.log2(LATER_LEVEL_ERROR_RATE if levels else error_rate)
        )
        n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)
        if 8 * n_words + sum(level.words.nbytes for level in levels) > max_bytes:
            return None
        levels.append(BloomFilter.of(included, len(levels), n_probes, n_words))
        included, excluded = (
            materialize(_filter_matching_keys(excluded, levels[-1]).subtract(included)),
            included,
        )
    return tuple(levels)


def _filter_matching_keys(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    broadcast_filter = keys.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe(values: pa.Array) -> Columns:
        return {"passes": broadcast_filter.value.may_hold(values.to_numpy(False))}

    return (
        with_computed_columns(keys, col("key"), probe, "passes boolean")
        .filter("passes")
        .select("key")
        .distinct()
    )
