"""Find all near-duplicate pairs of 64-bit fingerprints using Hamming distances to fixed pivot fingerprints.

By the triangle inequality, two fingerprints within ``radius`` bits of each other
differ by at most ``radius`` in their distance to any pivot. Pairs with a greater
difference in any coordinate of the pivot table are pruned, whole subtrees at
a time, and the remaining candidates are verified.

Pivot distances also provide the blocking keys. Each grid pivot differs from the
origin in its own pair of bits, so flipping one bit changes only one pivot distance
relative to the distance from the origin. With these coordinates split into ``radius + 2``
bands, near-duplicates match in at least two bands and share the corresponding cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from earlyrisk.errors import InputError
from earlyrisk.llm.batches import Columns, map_batches
from earlyrisk.llm.components import union_components
from earlyrisk.llm.ragged import chunk_bounds, ragged_ranges
from earlyrisk.llm.salting import SaltedGroups

GRID_PIVOTS = (np.uint64(0b11) << np.arange(0, 64, 2, dtype=np.uint64)).view(np.int64)
RANDOM_PIVOTS = np.array(
    [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64
).view(np.int64)
MATCHING_BANDS = 2
SLICE_ROWS = 4096

_PAIRS_AT_ONCE = 2**17


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same connected components as all pairs within ``radius``.

    Nodes are the distinct ``fingerprint`` values. A cell with more than ``slice_rows`` fingerprints is split into
    slices, and each pair of slices forms a separate tile. Tasks emit a spanning forest rather than every matching pair.
    """
    cells = SaltedGroups(_assign_cells(fingerprints, radius), ["cell"], "fingerprint")
    candidates = cells.join(cells.summary(count("*").alias("size")).filter("size > 1"))
    n_slices = ceil(col("size") / slice_rows)
    slice_id = pmod(xxhash64("fingerprint", "cell"), n_slices)
    replicated = candidates.withColumn("other", explode(sequence(lit(0), n_slices - 1)))
    tile_key = xxhash64("cell", least(slice_id, "other"), greatest(slice_id, "other"))

    def build_spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles, values in _iter_complete_tiles(batches):
            unique_values, nodes = np.unique(values, return_inverse=True)
            roots = np.arange(len(unique_values))
            for a, b in iter_candidate_pairs(
                tiles, hamming_distance(values[:, None], RANDOM_PIVOTS), radius
            ):
                is_match = hamming_distance(values[a], values[b]) <= radius
                union_components(roots, nodes[a[is_match]], nodes[b[is_match]])
            has_parent = roots != np.arange(len(unique_values))
            yield {
                "a": unique_values[has_parent],
                "b": unique_values[roots[has_parent]],
            }

    partitioned = replicated.select(tile_key.alias("tile"), "fingerprint").repartition(
        "tile"
    )
    return map_batches(
        partitioned.sortWithinPartitions("tile"),
        build_spanning_forest,
        "a long, b long",
    )


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int8)


def _assign_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return one row per fingerprint and band combination, with the blocking key in ``cell``."""
    n_bands = radius + MATCHING_BANDS
    if not MATCHING_BANDS <= n_bands <= len(GRID_PIVOTS):
        raise InputError(
            f"The bit distance must be from 0 to {len(GRID_PIVOTS) - MATCHING_BANDS}"
        )
    relative_distances = [
        f"bit_count(fingerprint ^ {pivot}L) - bit_count(fingerprint)"
        for pivot in GRID_PIVOTS
    ]
    bands = [
        f"xxhash64({band}, {', '.join(relative_distances[band::n_bands])}) as band_{band}"
        for band in range(n_bands)
    ]
    table = fingerprints.selectExpr("fingerprint", *bands)
    cell_keys = [
        xxhash64(*band_cols)
        for band_cols in combinations(table.columns[1:], MATCHING_BANDS)
    ]
    return table.select("fingerprint", explode(array(*cell_keys)).alias("cell"))


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield tile keys and fingerprints, rebatched so that no tile spans two batches. Input must be sorted by tile."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield buffered


def iter_candidate_pairs(
    groups: np.ndarray, table: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of same-group row pairs whose Chebyshev distance is at most ``radius``.

    The sorted table is traversed as a tree with one level per pivot. A pair of
    subtrees is pruned as soon as their coordinates differ by more than ``radius``.
    """
    if not len(groups):
        return
    order = np.lexsort([*table.T[::-1], groups])
    coordinates = np.ascontiguousarray(table[order].T)
    differs = np.vstack(
        [
            np.diff(groups[order]) != 0,
            np.diff(coordinates) != 0,
            np.ones(len(order) - 1, bool),
        ]
    )
    bounds = [
        np.flatnonzero(np.concatenate([[True], level, [True]]))
        for level in np.logical_or.accumulate(differs)
    ]
    child_offsets = [
        np.searchsorted(child_bounds, parent_bounds)
        for parent_bounds, child_bounds in zip(bounds, bounds[1:])
    ]

    roots = np.arange(len(bounds[0]) - 1)
    stack = [(0, roots, roots)]
    while stack:
        level, a, b = stack.pop()
        if level == len(child_offsets):
            yield order[a], order[b]
            continue
        first_child = child_offsets[level]
        pair_counts = (first_child[a + 1] - first_child[a]) * (
            first_child[b + 1] - first_child[b]
        )
        chunk_end = chunk_bounds(pair_counts, _PAIRS_AT_ONCE)[0][1]
        if chunk_end < len(a):
            stack.append((level, a[chunk_end:], b[chunk_end:]))
        a, b = _expand_child_pairs(first_child, a[:chunk_end], b[:chunk_end])
        row_offsets = bounds[level + 1]
        is_candidate = (a < b) | (a == b) & (row_offsets[a + 1] - row_offsets[a] > 1)
        if level < len(coordinates):
            is_candidate &= (
                np.abs(
                    coordinates[level][row_offsets[a]]
                    - coordinates[level][row_offsets[b]]
                )
                <= radius
            )
        if is_candidate.any():
            stack.append((level + 1, a[is_candidate], b[is_candidate]))


def _expand_child_pairs(
    first_child: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    left = ragged_ranges(first_child[a], first_child[a + 1] - first_child[a])
    b = np.repeat(b, left.sizes)
    right = ragged_ranges(first_child[b], first_child[b + 1] - first_child[b])
    return np.repeat(left.values, right.sizes), right.values
