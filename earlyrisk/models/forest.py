"""Random forest classifier for pass probability, bundled with the feature space it was fitted on."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from earlyrisk.models.binning import BinnedRows
from earlyrisk.models.draws import BootstrapCache
from earlyrisk.models.growing import grow_trees
from earlyrisk.models.ml_model import TrainedForestModel
from earlyrisk.models.trees import TreeArrays
from earlyrisk.operators.one_hot import FeatureSpace
from earlyrisk.session import short_lived_scratch
from earlyrisk.settings import Settings

PROBABILITY_COL = "pass_probability"
PREDICTION_COL = "prediction"

# Spark's tree models don't support missing values. This sentinel replaces them inside the models only.
MISSING_VALUE = -1.0

_SCORES_PER_TASK = 5_000_000


def repartition_for_scoring(df: DataFrame, key: str, n_scores: int) -> DataFrame:
    """Repartition by ``key``, sized by the number of scores to compute; sizing by bytes would leave most cores idle."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_scores // _SCORES_PER_TASK
    )
    return df.repartition(n_partitions, key)


@dataclass(frozen=True)
class RiskForest:
    """A fitted random forest that can score any DataFrame containing the predictors of its feature space."""

    space: FeatureSpace
    _model: RandomForestClassificationModel | TrainedForestModel
    trees: TreeArrays
    _scorers: dict[int | None, Callable[..., Column]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_space: FeatureSpace,
        settings: Settings,
        weight_col: str | None = None,
        bootstraps: BootstrapCache | None = None,
    ) -> RiskForest:
        """Fit bootstrapped Gini trees on labelled rows. Training is deterministic for a given set of rows.

        Share ``bootstraps`` across fits to avoid regenerating the bootstrap counts.
        """
        spark = train_df.sparkSession
        params = settings.forest
        if (
            min(params.trees, params.min_leaf_rows, len(feature_space.names)) < 1
            or params.max_depth < 0
            or params.max_bins < 2
        ):
            raise ValueError(
                f"No forest can be grown from {len(feature_space.names)} features with {params}"
            )
        with short_lived_scratch(spark):
            binned = BinnedRows.of(
                train_df,
                feature_space,
                MISSING_VALUE,
                settings,
                weight_col,
                bootstraps or BootstrapCache(spark),
            )
            nodes = grow_trees(binned, settings)
        trees = TreeArrays.from_grown(nodes, binned.thresholds).cut_at(params.max_depth)
        return cls(
            feature_space,
            TrainedForestModel(
                spark, trees, nodes["totals"][:, 2], len(feature_space.names), settings
            ),
            trees,
        )

    @cached_property
    def model(self) -> RandomForestClassificationModel:
        """The equivalent Spark ML model, built lazily because scoring doesn't need it."""
        return (
            self._model.build()
            if isinstance(self._model, TrainedForestModel)
            else self._model
        )

    def probability(self, spark: SparkSession, depth: int | None = None) -> Column:
        """Return the pass probability as a column, with the trees truncated at ``depth`` if given."""
        if depth not in self._scorers:
            trees = self.trees if depth is None else self.trees.cut_at(depth)
            self._scorers[depth] = trees.scorer(spark, self.space)
        return self._scorers[depth](*self.space.filled_predictors(MISSING_VALUE))

    def score(
        self, df: DataFrame, output_col: str = PROBABILITY_COL, leaves: str = ""
    ) -> DataFrame:
        """Add the pass probability as ``output_col`` and, if ``leaves`` names a column, each tree's leaf index."""
        if leaves:
            disabled_outputs = (
                self.model.rawPredictionCol,
                self.model.predictionCol,
                self.model.probabilityCol,
            )
            param_map = {
                **dict.fromkeys(disabled_outputs, ""),
                self.model.leafCol: leaves,
            }
            leaves_df = self.model.transform(
                self.space.with_vectors(df, MISSING_VALUE), param_map
            )
            df = leaves_df.withColumn(
                leaves, vector_to_array(col(leaves)).cast("array<int>")
            ).drop("features")
        return df.withColumn(output_col, self.probability(df.sparkSession))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pass_probability`` and ``prediction``, which is 1 where the probability exceeds 0.5."""
        return self.score(df).withColumn(
            PREDICTION_COL, expr(f"int({PROBABILITY_COL} > 0.5)")
        )

    def risk(self, df: DataFrame, output_col: str = "risk") -> DataFrame:
        """Add the probability of not passing as ``output_col``."""
        return self.score(df, output_col).withColumn(output_col, 1 - col(output_col))

    def importances(self) -> list[tuple[str, float]]:
        """Return the impurity-based feature importances in descending order, breaking ties by name."""
        named_importances = zip(
            self.space.names, self.model.featureImportances.toArray().tolist()
        )
        return sorted(named_importances, key=lambda item: (-item[1], item[0]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, with their feature names and category levels, to a new directory."""
        self._model.save(f"{path}/trees")
        self.space.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskForest:
        model = RandomForestClassificationModel.load(f"{path}/trees")
        trees = TreeArrays.from_saved(spark.read.parquet(f"{path}/trees/data"))
        return cls(FeatureSpace.load(spark, path), model, trees)
