"""Approximate nearest neighbour search for low-dimensional points.

Points are sorted along a Z-order curve, which largely preserves locality, and
compared by brute force within blocks of that order. Neighbours separated by one
curve usually share a block on another, shifted curve. Block sizes do not depend on
the data distribution, so even heavily duplicated points are spread across tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number

from earlyrisk.operators.ranking import with_row_numbers

NUM_CURVES = 6
BLOCK_ROWS = 2048

# Each coordinate is quantized into 2 ** _BITS cells spanning _RANGE standard deviations.
_BITS, _RANGE = 8, 16


def find_approx_neighbours(
    points_df: DataFrame,
    k: int,
    seed: int,
    num_curves: int = NUM_CURVES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ids of each point's ``k`` approximate nearest ``neighbours``, excluding the point itself.

    ``points_df`` must have a unique ``id`` and a standardised ``point``. Neighbours
    are ordered by Euclidean distance and are exact for up to ``block_rows`` points.
    A point with no neighbours is omitted from the result.
    """

    def find_block_neighbours(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("id")
        ids = block_pdf["id"].to_numpy()
        coordinates = np.stack(block_pdf["point"])
        distance_scores = (coordinates**2).sum(axis=1) - 2 * coordinates @ coordinates.T
        np.fill_diagonal(distance_scores, np.inf)
        num_neighbours = min(k, len(ids) - 1)
        query_idx = np.arange(len(ids)).repeat(num_neighbours)
        neighbour_idx = np.argpartition(distance_scores, num_neighbours)[
            :, :num_neighbours
        ].ravel()
        distances = np.linalg.norm(
            coordinates[query_idx] - coordinates[neighbour_idx], axis=1
        )
        return pd.DataFrame(
            {"id": ids[query_idx], "other": ids[neighbour_idx], "distance": distances}
        )

    shift_sql = f"{_RANGE} * (0.25D + pmod(xxhash64({seed}, curve, axis), 1000) / 2000)"
    cell_sql = f"int(least(greatest((z + {shift_sql}) * {2**_BITS / _RANGE}D, 0), {2**_BITS - 1}))"
    interleave_bits_sql = (
        "aggregate(cells, 0L, (bits, cell) -> shiftleft(bits, 1) | getbit(cell, level))"
    )
    z_order_df = (
        points_df.withColumn("curve", explode(lit(list(range(num_curves)))))
        .withColumn("cells", expr(f"transform(point, (z, axis) -> {cell_sql})"))
        .withColumn(
            "place",
            expr(
                f"transform(sequence({_BITS - 1}, 0), level -> {interleave_bits_sql})"
            ),
        )
    )
    block_id = expr(
        f"(row_number - 1) div ceil(group_size / ceil(group_size / {block_rows}))"
    )
    blocks_df = with_row_numbers(z_order_df, ["curve"], ["place", "id"]).select(
        "curve", block_id.alias("block"), "id", "point"
    )

    schema = "id {0}, other {0}, distance double".format(dict(points_df.dtypes)["id"])
    candidates_df = blocks_df.groupBy("curve", "block").applyInPandas(
        find_block_neighbours, schema
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    nearest_df = (
        candidates_df.repartition("id")
        .distinct()
        .withColumn("rank", rank)
        .where(col("rank") <= k)
    )
    return nearest_df.groupBy("id").agg(
        expr("sort_array(collect_list(struct(rank, other))).other as neighbours")
    )
