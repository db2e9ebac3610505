"""Feature importance, top-feature correlations and partial dependence for the random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from earlyrisk.columns import ID_COL, KEY_PREDICTORS, LABEL_COL, PREDICTORS
from earlyrisk.functions.numbers import round_half_even
from earlyrisk.models.forest import PROBABILITY_COL, RiskForest, repartition_for_scoring
from earlyrisk.models.holdout import HoldOut
from earlyrisk.operators.correlation import compute_correlation_matrix
from earlyrisk.operators.metrics import roc_auc
from earlyrisk.operators.quantiles import lower_quantile, compute_cumulative_counts
from earlyrisk.operators.ranking import with_row_numbers, with_position
from earlyrisk.operators.reshape import melt
from earlyrisk.operators.sampling import draw
from earlyrisk.session import materialize, create_small_df
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

N_PERMUTATIONS = 3
DECILES = range(1, 10)

_BASELINE_VARIANT = "none"


def forest_importances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the forest's features by mean decrease in impurity.

    The importances sum to 1. Each one-hot indicator counts as a separate feature.
    """
    return importance_table(
        spark, HoldOut.of(Catalog(spark, source), settings).forest, settings
    )


def importance_table(
    spark: SparkSession, forest: RiskForest, settings: Settings
) -> DataFrame:
    """Return each ``feature`` with its ``importance`` and ``position``, plus a rounded ``reported`` value for the top ones."""
    ranked = [
        (name, importance, position)
        for position, (name, importance) in enumerate(forest.importances(), start=1)
    ]
    reported = when(
        col("position") <= settings.reported_features,
        round_half_even(col("importance"), 3),
    )
    importance_df = create_small_df(
        spark, ranked, "feature string, importance double, position int"
    )
    return importance_df.withColumn("reported", reported)


def corr_top_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations between the forest's most important features to identify redundant ones.

    Returns one row per ordered feature pair, computed over all labelled enrolments.
    """
    holdout = HoldOut.of(Catalog(spark, source), settings)
    return top_feature_correlations(holdout.rows, holdout.forest, settings)


def top_feature_correlations(
    df: DataFrame, forest: RiskForest, settings: Settings
) -> DataFrame:
    """Compute the correlation matrix of the top features over ``df``, without imputing missing values."""
    top_features = [
        name for name, _ in forest.importances()[: settings.correlated_features]
    ]
    corr_matrix = compute_correlation_matrix(
        df, array(*map(forest.space.value, top_features)), top_features
    )
    return corr_matrix.selectExpr(
        "a + 1 as position_a",
        "b + 1 as position_b",
        "name_a as feature_a",
        "name_b as feature_b",
        "n",
        "corr",
    )


def permutation_importance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the drop in ROC AUC when each predictor's values are permuted across the test set.

    Unlike impurity-based importance, this isn't biased towards high-cardinality predictors.
    """
    holdout = HoldOut.of(Catalog(spark, source), settings)
    scored_df = holdout.forest.score(
        build_permuted_variants(holdout.test, settings.seed)
    )
    baseline_auc = F.max(
        when(col("predictor") == _BASELINE_VARIANT, col("roc_auc"))
    ).over(Window.partitionBy("shuffle"))
    auc_drops = (
        roc_auc(scored_df, ["predictor", "shuffle"], PROBABILITY_COL, LABEL_COL)
        .withColumn("baseline_auc", baseline_auc)
        .filter(col("predictor") != _BASELINE_VARIANT)
        .groupBy("predictor", expr("n_pass + n_fail").alias("n_test"), "baseline_auc")
        .agg(expr("avg(baseline_auc - roc_auc) as auc_drop"))
        .selectExpr(
            "predictor",
            "n_test",
            "baseline_auc",
            "baseline_auc - auc_drop as shuffled_auc",
            "auc_drop",
        )
    )
    return with_position(auc_drops, [desc("auc_drop"), "predictor"])


def build_permuted_variants(df: DataFrame, seed: int) -> DataFrame:
    """Return a copy of ``df`` for each ``shuffle`` and ``predictor``, with only that predictor permuted.

    Rows are numbered in several independent random orders and self-joined on the
    row number, which permutes the values across the whole table. The copy for
    the predictor ``none`` is the unpermuted baseline.
    The copies of a row are kept adjacent so that the forest scores duplicates only once.
    """
    replicated_df = df.select(
        ID_COL,
        LABEL_COL,
        *PREDICTORS,
        expr(f"explode(sequence(0, {N_PERMUTATIONS})) as shuffle"),
    )
    numbered_df = with_row_numbers(
        replicated_df.withColumn("draw", draw(seed, "shuffle", ID_COL)),
        ["shuffle"],
        ["draw", ID_COL],
    )
    base_df = numbered_df.filter("shuffle = 0").select(
        "row_number", LABEL_COL, *PREDICTORS
    )
    permuted_df = numbered_df.filter("shuffle > 0").select(
        "row_number", "shuffle", struct(*PREDICTORS).alias("given")
    )
    return (
        repartition_for_scoring(
            base_df.join(permuted_df, "row_number"),
            "row_number",
            df.count() * N_PERMUTATIONS * len(PREDICTORS),
        )
        .sortWithinPartitions("row_number")
        .withColumn("predictor", explode(lit([_BASELINE_VARIANT, *PREDICTORS])))
        .selectExpr(
            "predictor",
            "shuffle",
            LABEL_COL,
            *[
                f"if(predictor = '{name}', given.{name}, {name}) as {name}"
                for name in PREDICTORS
            ],
        )
    )


def partial_dependence(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean pass probability with each key predictor set to each of its deciles, holding the others fixed.

    Returns one row per predictor and ``decile``. Every labelled enrolment is scored with the predictor set to
    ``grid_value``.
    """
    holdout = HoldOut.of(Catalog(spark, source), settings)
    deciles = array(*[lower_quantile(decile, 10) for decile in DECILES])
    grid = materialize(
        compute_cumulative_counts(
            melt(holdout.rows, [], KEY_PREDICTORS, "feature"), ["feature"]
        )
        .groupBy("feature")
        .agg(deciles.alias("deciles"))
        .selectExpr("feature", "posexplode(deciles) as (index, grid_value)")
    )
    grid_points = grid.selectExpr("collect_set(struct(feature, grid_value))").scalar()
    variants = (
        repartition_for_scoring(
            holdout.rows,
            ID_COL,
            holdout.rows.count() * len(KEY_PREDICTORS) * len(DECILES),
        )
        .withColumn("grid", grid_points)
        .selectExpr(*PREDICTORS, "inline(grid)")
        .withColumns(
            {
                name: expr(f"if(feature = '{name}', grid_value, {name})")
                for name in KEY_PREDICTORS
            }
        )
    )
    mean_scores = (
        holdout.forest.score(variants)
        .groupBy("feature", "grid_value")
        .agg(avg(PROBABILITY_COL).alias("mean"))
    )
    return grid.join(mean_scores, ["feature", "grid_value"]).selectExpr(
        "feature", "index + 1 as decile", "grid_value", "mean as mean_probability"
    )
