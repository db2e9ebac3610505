"""Tests for SMOTE class balancing and its approximate nearest-neighbour search, checked against brute force."""

import numpy as np
import pandas as pd
import pytest

from earlyrisk import models
from earlyrisk.operators.neighbours import find_approx_neighbours
from earlyrisk.session import create_small_df
from tests.support import to_dataframes
from tests.tiny_school import TABLES


def pairwise_distances(points):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def test_neighbour_search_has_high_recall_with_small_blocks(spark):
    rng = np.random.default_rng(0)
    points = np.column_stack(
        [rng.normal(size=(3000, 4)), rng.integers(-1, 2, (3000, 4))]
    )
    points[::3] = points[0]
    points_df = create_small_df(
        spark, list(enumerate(points.tolist())), "id int, point array<double>"
    )
    neighbour_ids = np.array(
        [
            row.neighbours
            for row in find_approx_neighbours(points_df, 5, 1, block_rows=300)
            .orderBy("id")
            .collect()
        ]
    )
    distances = pairwise_distances(points)
    assert (np.diff(np.sort(neighbour_ids)) > 0).all()
    assert (
        np.take_along_axis(distances, neighbour_ids, 1) <= np.sort(distances)[:, [4]]
    ).mean() > 0.95


def test_single_minority_class_row_produces_no_synthetic_rows(spark):
    tables = to_dataframes(
        spark,
        {
            **TABLES,
            "student_info": [row for row in TABLES["student_info"] if row[0] != 2],
        },
    )
    assert sorted(
        row.side for row in models.smote_training_set(spark, tables).collect()
    ) == ["test", *["train"] * 3]
