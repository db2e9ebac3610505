"""Join helpers for skewed or nullable join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence

BROADCAST_LIMIT_BYTES = 16 * 2**20
NUM_SALT_BUCKETS = 64

_SALT_COLUMN = "_salt"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file-based for stored tables, and very large without statistics."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join on ``keys``, using null-safe equality if ``nulls_match`` is set."""
    if not nulls_match:
        return left_df.join(right_df, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " and ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


def join_lookup(
    fact_df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a skew-resistant inner or left join of ``fact_df`` to a lookup ``table``.

    A lookup table known to be small is broadcast, which avoids shuffling the
    fact rows. Otherwise a salted join is used: the fact rows are salted with a
    hash of their ``spread_by`` columns to distribute hot keys across tasks, and
    the lookup rows are replicated for every salt value.
    """
    if estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES:
        return join_on_keys(fact_df, broadcast(table), keys, how, nulls_match)
    salted_df = fact_df.withColumn(
        _SALT_COLUMN, pmod(F.hash(*spread_by), lit(NUM_SALT_BUCKETS))
    )
    replicated_df = table.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return join_on_keys(
        salted_df, replicated_df, [*keys, _SALT_COLUMN], how, nulls_match
    ).drop(_SALT_COLUMN)
