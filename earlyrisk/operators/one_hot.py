"""Feature encoding: numeric predictors followed by one-hot encoded categorical predictors.

Each column's levels are sorted by code point and the first is dropped as the
reference level. It encodes as all zeros, as do nulls and levels unseen during fitting.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from earlyrisk.functions.encoding import encode_ordinal
from earlyrisk.functions.numbers import finite_or_null_sql
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.ranking import with_row_numbers
from earlyrisk.operators.reshape import explode_records, melt
from earlyrisk.session import materialize
from earlyrisk.sources.folders import HadoopFolder

_FILE_NAME = "features.json"


def get_indicator_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-reference levels as ``column``, ``value`` and the ``feature`` name ``<column>_<value>``."""
    levels_df = materialize(
        melt(df, [], columns, "column", "string").filter("value is not null").distinct()
    )
    reference_levels_df = levels_df.groupBy("column").agg(F.min("value").alias("first"))
    return (
        join_lookup(levels_df, reference_levels_df, ["column"], spread_by=["value"])
        .filter("value > first")
        .selectExpr("column", "value", "concat(column, '_', value) as feature")
    )


def index_levels(
    levels_df: DataFrame, columns: Sequence[str], first_index: int
) -> DataFrame:
    """Add each indicator's ``feature_index``, ordered by position in ``columns`` and then by level."""
    keyed_df = levels_df.withColumns(
        {"all": lit(True), "place": encode_ordinal(col("column"), columns)}
    )
    numbered_df = with_row_numbers(keyed_df, ["all"], ["place", "value"])
    return numbered_df.selectExpr(
        *levels_df.columns, f"int(row_number - 1 + {first_index}) as feature_index"
    )


def encode_sparse_features(
    df: DataFrame,
    id_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    levels_df: DataFrame,
) -> DataFrame:
    """Return ``feature_index``, ``feature`` and ``value`` for each row's null or non-zero features.

    The cost per row is independent of the number of indexed levels in ``levels_df``.
    """
    entries = [
        {
            "feature_index": str(index),
            "feature": f"'{col_name}'",
            "value": f"double({col_name})",
        }
        for index, col_name in enumerate(numeric_cols)
    ]
    for col_name in categorical_cols:
        lookup_df = levels_df.filter(col("column") == col_name)
        lookup_df = lookup_df.selectExpr(
            f"value as {col_name}",
            f"feature_index as {col_name}_index",
            f"feature as {col_name}_feature",
        )
        df = join_lookup(df, lookup_df, [col_name], "left", spread_by=[id_col])
        indicator_sql = f"double({col_name}_index is not null)"
        entries.append(
            {
                "feature_index": f"{col_name}_index",
                "feature": f"{col_name}_feature",
                "value": indicator_sql,
            }
        )
    return df.select(id_col, explode_records(entries)).filter("not value <=> 0D")


@dataclass(frozen=True)
class FeatureSpace:
    """A model's fitted feature set, used to encode new data with the same vector layout.

    Attributes:
        numeric: Numeric predictors, used directly as features.
        levels: The levels that have an indicator, keyed by categorical predictor.
    """

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> FeatureSpace:
        """Learn the levels of ``categorical_cols``. They are stored in the model regardless of cardinality."""
        level_rows = (
            get_indicator_levels(df, categorical_cols).orderBy("value").collect()
        )
        return cls(
            list(numeric_cols),
            {
                col_name: [row.value for row in level_rows if row.column == col_name]
                for col_name in categorical_cols
            },
        )

    @property
    def names(self) -> list[str]:
        """The feature names in vector order."""
        return [
            *self.numeric,
            *[
                f"{col_name}_{level}"
                for col_name, levels in self.levels.items()
                for level in levels
            ],
        ]

    @property
    def origins(self) -> list[str]:
        """The source predictor of each feature."""
        return [
            *self.numeric,
            *[col_name for col_name, levels in self.levels.items() for _ in levels],
        ]

    @property
    def predictors(self) -> list[str]:
        return [*self.numeric, *self.levels]

    def without(self, predictors: Collection[str]) -> FeatureSpace:
        """Return a feature space that excludes the given predictors and their indicators."""
        return FeatureSpace(
            [col_name for col_name in self.numeric if col_name not in predictors],
            {
                col_name: levels
                for col_name, levels in self.levels.items()
                if col_name not in predictors
            },
        )

    def value(self, feature: str) -> Column:
        """Return a single feature as a double column, leaving missing numeric values null."""
        source_col = self.origins[self.names.index(feature)]
        value = (
            col(source_col)
            if source_col == feature
            else col(source_col).eqNullSafe(feature.removeprefix(f"{source_col}_"))
        )
        return value.cast("double")

    def filled_predictors(self, fill: float) -> list[Column]:
        """Return the predictor columns in order, imputing null or infinite numeric values with ``fill``."""
        imputed_exprs = [
            F.expr(f"coalesce({finite_or_null_sql(col_name)}, {fill}D)")
            for col_name in self.numeric
        ]
        return [
            *imputed_exprs,
            *[col(col_name).cast("string") for col_name in self.levels],
        ]

    def with_vectors(self, df: DataFrame, fill: float) -> DataFrame:
        """Add the ``features`` vector, imputing null or infinite numeric values with ``fill``.

        Each categorical value costs one hash lookup and one sparse vector entry, regardless of cardinality.
        """
        numeric_exprs = {
            f"_{col_name}_number": expr
            for col_name, expr in zip(self.numeric, self.filled_predictors(fill))
        }
        encoded_df = df.withColumns(numeric_exprs)
        input_cols = list(numeric_exprs)
        for indexer in self._indexers:
            encoded_df = indexer.transform(encoded_df)
        if index_cols := [indexer.getOutputCol() for indexer in self._indexers]:
            encoder = OneHotEncoder(
                inputCols=index_cols,
                outputCols=[f"{index_col}_vector" for index_col in index_cols],
                dropLast=True,
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
            input_cols = [*input_cols, *encoder.getOutputCols()]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="_features"
        ).transform(encoded_df)
        # Drop the per-level metadata so query plans stay small and tree models treat every feature as continuous.
        size_metadata = {"ml_attr": {"num_attrs": len(self.names)}}
        return assembled_df.select(
            *df.columns, col("_features").alias("features", metadata=size_metadata)
        )

    @cached_property
    def _indexers(self) -> list[StringIndexerModel]:
        """One indexer per column with levels. All other values map to the last index, which has no indicator."""
        return [
            StringIndexerModel.from_labels(
                list(levels), col_name, f"_{col_name}_place", handleInvalid="keep"
            )
            for col_name, levels in self.levels.items()
            if levels
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            "numeric": self.numeric,
            "levels": self.levels,
            "feature_names": self.names,
        }
        HadoopFolder(spark, path).write_text(_FILE_NAME, json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureSpace:
        metadata = json.loads(HadoopFolder(spark, path).read_text(_FILE_NAME))
        return cls(metadata["numeric"], metadata["levels"])
