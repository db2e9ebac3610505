"""Data integrity checks that count null keys, duplicates and orphaned rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.partitioning import compute_num_partitions

ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class IntegrityAudit:
    """Chainable integrity checks that run in a single pass over a table.

    Rows are pre-aggregated by ``key`` into a ``copies`` count, so heavily
    duplicated keys never reach a join. Each check adds a column with the
    number of violating rows per group.
    """

    groups: DataFrame
    key: Sequence[str]
    checks: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str] | None = None,
        together: Sequence[Column | str] = (),
    ) -> IntegrityAudit:
        """Create an audit grouped by ``key``, or by all columns if no key is given.

        Rows with equal ``together`` values are colocated in one partition, so a
        later ``by`` can partially aggregate them before its shuffle.
        ``together`` must be functionally dependent on the key.
        """
        key = key or rows.columns
        hashed_df = rows.select(*key, F.hash(*(together or key)).alias("_bundle"))
        groups = hashed_df.repartition(
            compute_num_partitions(rows, ROWS_PER_TASK), "_bundle"
        ).groupBy(*key, "_bundle")
        return cls(groups.agg(count("*").alias("copies")).drop("_bundle"), key)

    def by(self, key: Sequence[str]) -> IntegrityAudit:
        """Roll up the groups to a coarser key, which makes subsequent checks cheaper."""
        sum_exprs = [
            F.sum(col_name).alias(col_name) for col_name in ("copies", *self.checks)
        ]
        return IntegrityAudit(
            self.groups.groupBy(*key).agg(*sum_exprs), key, self.checks
        )

    def repeats(self, check_name: str) -> IntegrityAudit:
        """Count duplicate rows, excluding the first occurrence of each key."""
        return self._with(check_name, "copies - 1", self.groups)

    def nulls(self, check_name: str, columns: Sequence[str]) -> IntegrityAudit:
        """Count rows with a null in any of ``columns``."""
        return self._with(
            check_name, f"if({_any_null_sql(columns)}, copies, 0)", self.groups
        )

    def unlisted(
        self, check_name: str, table: DataFrame, columns: Sequence[str]
    ) -> IntegrityAudit:
        """Count rows whose ``columns`` are non-null but have no match in a lookup table."""
        joined_df = join_lookup(
            self.groups, _found(table, columns), columns, "left", spread_by=self.key
        )
        return self._with_dangling(check_name, joined_df, columns)

    def unmatched(self, check_name: str, table: DataFrame) -> IntegrityAudit:
        """Count rows whose key is non-null but has no match in another large table."""
        return self._with_dangling(
            check_name,
            self.groups.join(_found(table, self.key), list(self.key), "left"),
            self.key,
        )

    def violations(self) -> DataFrame:
        """Return one row per ``check_name`` with the table's ``n_rows`` and the number of ``violations``."""
        totals_df = self.groups.selectExpr(
            *[
                f"coalesce(sum({col_name}), 0) as {col_name}"
                for col_name in ("copies", *self.checks)
            ]
        )
        unpivoted_df = totals_df.unpivot(
            "copies", list(self.checks), "check_name", "violations"
        )
        return unpivoted_df.selectExpr("check_name", "copies as n_rows", "violations")

    def _with_dangling(
        self, check_name: str, joined_df: DataFrame, columns: Sequence[str]
    ) -> IntegrityAudit:
        return self._with(
            check_name, f"if(_found or {_any_null_sql(columns)}, 0, copies)", joined_df
        )

    def _with(
        self, check_name: str, violation_count_sql: str, groups: DataFrame
    ) -> IntegrityAudit:
        checked_df = groups.select(
            *self.groups.columns, expr(violation_count_sql).alias(check_name)
        )
        return IntegrityAudit(checked_df, self.key, (*self.checks, check_name))


def _any_null_sql(columns: Sequence[str]) -> str:
    return " or ".join(f"{col_name} is null" for col_name in columns)


def _found(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return table.select(*columns).distinct().withColumn("_found", lit(True))
