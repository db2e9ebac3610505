"""Gini impurity for statistics arrays whose first two columns are the weighted class counts."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle by value so these functions also run on executors that don't have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def gini(stats: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of each row, or 0 if its total weight is zero."""
    p_fail, p_pass = _proportions(stats[:, 0], stats[:, 1])
    return np.where(p_fail + p_pass == 0, 0, 1 - p_fail * p_fail - p_pass * p_pass)


def impurity_gain(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the decrease in impurity for each split."""
    left_fraction, right_fraction = _proportions(
        left[:, 0] + left[:, 1], right[:, 0] + right[:, 1]
    )
    return gini(parent) - left_fraction * gini(left) - right_fraction * gini(right)


def _proportions(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = a + b
    total[total == 0] = 1
    return a / total, b / total
