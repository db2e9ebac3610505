"""Helpers for selecting columns by type and reshaping DataFrames to long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str,
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``value_cols`` into ``variable_col`` and ``value``, keeping ``id_cols`` and retaining null values."""
    cast_df = df.selectExpr(
        *id_cols,
        *[
            f"cast(`{col_name}` as {value_type}) as `{col_name}`"
            for col_name in value_cols
        ],
    )
    return cast_df.unpivot(list(id_cols), list(value_cols), variable_col, "value")


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Return a generator column that emits one row per record. Each record maps column names to SQL expressions."""
    structs = [
        ", ".join(
            f"{expression} as `{col_name}`" for col_name, expression in record.items()
        )
        for record in records
    ]
    return expr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )


def stack(dfs_by_label: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames by name, prepending a ``label_col`` column that identifies each row's source."""
    labelled_dfs = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
