"""Salted joins between rows and their per-group aggregates, for skewed keys.

Each row is assigned one of 64 salts, and each summary row stores a bitmask of the salts its
group uses. The summary row is replicated only for those salts, so single-row groups add no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

_SALT, _SALTS_USED = "_salt", "_salts_used"


class SaltedGroups:
    """Group ``rows`` by ``keys``, salted with a hash of the ``spread_by`` column.

    Keys must not be null, and ``spread_by`` should vary within each group.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: str):
        self._salt = pmod(xxhash64(spread_by), lit(64)).cast("int")
        self._rows, self._keys = rows, list(keys)

    def summary(self, *aggregates: Column) -> DataFrame:
        """Return one row per group, using map-side partial aggregation.

        The result can be filtered or given extra columns before it is passed to ``join``.
        """
        salt_bitmask = expr(f"bit_or(shiftleft(1L, {_SALT}))").alias(_SALTS_USED)
        return (
            self._rows.withColumn(_SALT, self._salt)
            .groupBy(self._keys)
            .agg(*aggregates, salt_bitmask)
        )

    def join(self, summary: DataFrame, rows: DataFrame | None = None) -> DataFrame:
        """Inner join the rows to ``summary`` on the group keys and salt.

        Pass ``rows`` to join a different DataFrame. It must have the same combinations of keys and ``spread_by``.
        """
        salted = (self._rows if rows is None else rows).withColumn(_SALT, self._salt)
        salts = expr(
            f"explode(filter(sequence(0, 63), salt -> getbit({_SALTS_USED}, salt) = 1))"
        )
        return salted.join(
            summary.withColumn(_SALT, salts).drop(_SALTS_USED), [*self._keys, _SALT]
        ).drop(_SALT)

    def with_summary(self, *aggregates: Column) -> DataFrame:
        return self.join(self.summary(*aggregates))
