"""Experiments that train several forests: other splits, other settings, other features, other cutoffs.

The feature table is computed once per experiment, and the forests are trained side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, get, lit, when

from earlyrisk.columns import ID_COL, LABEL_COL, PREDICTOR_GROUPS
from earlyrisk.features.point_in_time import CUTOFF_PCTS, build_point_in_time_features
from earlyrisk.models.draws import BootstrapCache
from earlyrisk.models.forest import PREDICTION_COL, PROBABILITY_COL, RiskForest
from earlyrisk.models.holdout import HoldOut
from earlyrisk.operators.crosstab import outcome_counts
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.metrics import roc_auc
from earlyrisk.operators.sampling import SPLIT_COLUMN, assign_fold
from earlyrisk.plans.enrolments import filter_labelled
from earlyrisk.plans.model_input import build_feature_space, prepare_model_input
from earlyrisk.session import (
    parallel_map,
    materialize,
    new_scratch_path,
    create_small_df,
)
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

Variant = TypeVar("Variant")

FOLDS = 5
MAX_DEPTH_GRID = (5, 10, 15)
MIN_LEAF_ROWS_GRID = (1, 20)


def _run_experiments(
    spark: SparkSession,
    settings: Settings,
    experiment: Callable[[Variant], DataFrame],
    variants: Iterable[Variant],
) -> DataFrame:
    """Return the combined scores of all variants. Each result is written immediately so its forest can be freed."""
    scratch_dir = new_scratch_path(spark)

    def write_scores(indexed_variant: tuple[int, Variant]) -> None:
        index, variant = indexed_variant
        experiment(variant).write.parquet(f"{scratch_dir}/{index}")

    parallel_map(
        spark, write_scores, enumerate(variants), settings.forest.parallel_fits
    )
    return spark.read.parquet(scratch_dir, recursiveFileLookup=True)


def forest_cross_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    folds: int = FOLDS,
) -> DataFrame:
    """Compute out-of-fold scores for all labelled enrolments using k-fold cross-validation grouped by student.

    Students are randomly assigned to folds, so no forest scores a student it was trained on.
    ``fold_auc`` shows how performance varies across folds.
    """
    features_df, space = prepare_model_input(
        Catalog(spark, source), settings, "id_student"
    )
    labelled_df = filter_labelled(features_df).withColumn(
        "fold", assign_fold("id_student", folds, settings.seed)
    )
    fold_sizes = [size for _, size in labelled_df.groupBy("fold").count().collect()]
    bootstraps = BootstrapCache(spark, sum(fold_sizes) - min(fold_sizes, default=0))

    def score_fold(fold: int) -> DataFrame:
        forest = RiskForest.fit(
            labelled_df.filter(f"fold != {fold}"),
            space,
            settings,
            bootstraps=bootstraps,
        )
        return forest.score(labelled_df.filter(f"fold = {fold}")).select(
            ID_COL, "id_student", LABEL_COL, "fold", PROBABILITY_COL
        )

    scores_df = _run_experiments(spark, settings, score_fold, range(folds))
    auc_df = materialize(
        roc_auc(scores_df, ["fold"], PROBABILITY_COL, LABEL_COL).selectExpr(
            "fold", "roc_auc as fold_auc"
        )
    )
    return join_lookup(scores_df, auc_df, ["fold"], spread_by=[ID_COL]).select(
        *scores_df.columns, "fold_auc"
    )


def forest_tuning(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    depths: Sequence[int] = MAX_DEPTH_GRID,
    leaf_rows: Sequence[int] = MIN_LEAF_ROWS_GRID,
) -> DataFrame:
    """Grid search depth and leaf size on a validation split of the training set, then test the best model once.

    Ties go to the simpler forest. A shallower forest is a truncation of a deeper
    one, so only one forest is trained per leaf size and reused for all depths.
    """
    outer_split = HoldOut.of(Catalog(spark, source), settings)
    inner_split = HoldOut(outer_split.train, outer_split.space, settings)

    def fit_forest(train_df: DataFrame, depth: int, leaf_size: int) -> RiskForest:
        forest_config = replace(
            settings.forest, max_depth=depth, min_leaf_rows=leaf_size
        )
        return RiskForest.fit(
            train_df, outer_split.space, replace(settings, forest=forest_config)
        )

    def score_leaf_size(leaf_size: int) -> DataFrame:
        deepest_forest = fit_forest(inner_split.train, max(depths), leaf_size)

        def score_at_depth(depth: int) -> DataFrame:
            scored_df = inner_split.test.withColumn(
                PROBABILITY_COL, deepest_forest.probability(spark, depth)
            )
            return scored_df.selectExpr(
                f"{depth} as max_depth",
                f"{leaf_size} as min_leaf_rows",
                LABEL_COL,
                PROBABILITY_COL,
            )

        return reduce(DataFrame.union, map(score_at_depth, depths))

    scores_df = _run_experiments(spark, settings, score_leaf_size, sorted(leaf_rows))
    auc_df = materialize(
        roc_auc(scores_df, ["max_depth", "min_leaf_rows"], PROBABILITY_COL, LABEL_COL)
    )
    best = auc_df.orderBy(desc("roc_auc"), "max_depth", desc("min_leaf_rows")).first()

    test_scores_df = fit_forest(
        outer_split.train, best.max_depth, best.min_leaf_rows
    ).score(outer_split.test)
    test_auc = (
        roc_auc(test_scores_df, [SPLIT_COLUMN], PROBABILITY_COL, LABEL_COL)
        .agg(F.max("roc_auc"))
        .scalar()
    )
    is_best = expr(
        f"max_depth = {best.max_depth} and min_leaf_rows = {best.min_leaf_rows}"
    )
    return auc_df.select(
        "max_depth",
        "min_leaf_rows",
        inner_split.train.selectExpr("count(*)").scalar().alias("n_fit"),
        expr("n_pass + n_fail as n_validation"),
        col("roc_auc").alias("validation_auc"),
        is_best.alias("chosen"),
        when(is_best, test_auc).alias("test_auc"),
    )


def forward_validation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run walk-forward validation: score each presentation with a forest trained only on earlier ones, as in production.

    A presentation is scored only if the earlier ones contain both classes. ``code_presentation``
    is excluded from the features because its level would always be unseen in training.
    """
    features_df, space = prepare_model_input(Catalog(spark, source), settings)
    labelled_df = filter_labelled(features_df)
    presentation_col = col("code_presentation")
    training_sizes = _get_training_sizes(labelled_df)
    space, bootstraps = space.without(["code_presentation"]), BootstrapCache(
        spark, max(training_sizes.values(), default=0)
    )

    def score_presentation(presentation: str) -> DataFrame:
        forest = RiskForest.fit(
            labelled_df.filter(presentation_col < presentation),
            space,
            settings,
            bootstraps=bootstraps,
        )
        scored_df = forest.score(labelled_df.filter(presentation_col == presentation))
        return scored_df.selectExpr(
            ID_COL,
            "code_presentation",
            LABEL_COL,
            f"{training_sizes[presentation]}L as n_train",
            PROBABILITY_COL,
        )

    if not training_sizes:
        schema = f"{ID_COL} string, code_presentation string, {LABEL_COL} int, n_train bigint, {PROBABILITY_COL} double"
        return create_small_df(spark, [], schema)
    return _run_experiments(
        spark, settings, score_presentation, reversed(training_sizes)
    )


def _get_training_sizes(df: DataFrame) -> dict[str, int]:
    """Map each presentation to the row count of all earlier ones, omitting it unless they contain both classes."""
    sizes, running_counts = {}, Counter()
    for presentation, fail_count, pass_count in sorted(
        outcome_counts(df, ["code_presentation"], LABEL_COL).collect()
    ):
        if running_counts["fails"] and running_counts["passes"]:
            sizes[presentation] = running_counts.total()
        running_counts.update(fails=fail_count, passes=pass_count)
    return sizes


def accuracy_by_cutoff(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    cutoff_pcts: Sequence[int] = CUTOFF_PCTS,
) -> DataFrame:
    """Train and evaluate a forest at each course cutoff to show the trade-off between accuracy and time to intervene.

    Each cutoff has its own train/test split because fewer enrolments are still active at later cutoffs.
    """
    catalog = Catalog(spark, source)
    features_df = materialize(
        filter_labelled(build_point_in_time_features(catalog, settings, cutoff_pcts))
    )
    space = build_feature_space(catalog, settings)
    counts_df = features_df.groupBy("cutoff_pct").agg(count("*").alias("n"))
    max_rows = max((row.n for row in counts_df.collect()), default=0)
    bootstraps = BootstrapCache(spark, max_rows * (100 - settings.test_pct) // 100)

    def score_cutoff(cutoff_pct: int) -> DataFrame:
        holdout = HoldOut(
            features_df.filter(f"cutoff_pct = {cutoff_pct}"), space, settings
        )
        forest = RiskForest.fit(holdout.train, space, settings, bootstraps=bootstraps)
        return forest.predict(holdout.test).select(
            "cutoff_pct", LABEL_COL, PROBABILITY_COL, PREDICTION_COL
        )

    scores_df = _run_experiments(spark, settings, score_cutoff, cutoff_pcts)
    detected_fails_df = scores_df.groupBy("cutoff_pct").agg(
        expr(f"count_if({LABEL_COL} = 0 and {PREDICTION_COL} = 0) as caught")
    )
    return (
        roc_auc(scores_df, ["cutoff_pct"], PROBABILITY_COL, LABEL_COL)
        .join(counts_df, "cutoff_pct")
        .join(detected_fails_df, "cutoff_pct")
        .selectExpr(
            "cutoff_pct",
            "n - n_pass - n_fail as n_train",
            "n_pass + n_fail as n_test",
            "n_fail as test_fail",
            "roc_auc",
            "if(roc_auc is null, null, try_divide(caught, n_fail)) as fail_recall",
        )
    )


def feature_group_ablation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retrain without each predictor group in turn to measure the value of collecting that data.

    All forests use the same train/test split. ``auc_loss`` is the drop in ROC AUC relative to the
    baseline row ``none``, and can be negative.
    """
    holdout = HoldOut.of(Catalog(spark, source), settings)
    excluded_predictors = {"none": [], **PREDICTOR_GROUPS}
    bootstraps = BootstrapCache(spark)

    def score_without_group(group: str) -> DataFrame:
        space = holdout.space.without(excluded_predictors[group])
        scored_df = RiskForest.fit(
            holdout.train, space, settings, bootstraps=bootstraps
        ).score(holdout.test)
        return scored_df.selectExpr(
            f"'{group}' as left_out",
            f"{len(space.names)} as n_features",
            LABEL_COL,
            PROBABILITY_COL,
        )

    scores_df = _run_experiments(
        spark, settings, score_without_group, excluded_predictors
    )
    auc_df = materialize(
        roc_auc(scores_df, ["left_out", "n_features"], PROBABILITY_COL, LABEL_COL)
    )
    baseline_auc = auc_df.filter("left_out = 'none'").agg(F.max("roc_auc")).scalar()
    return auc_df.selectExpr(
        "left_out", "n_features", "n_pass + n_fail as n_test", "roc_auc"
    ).withColumn("auc_loss", baseline_auc - col("roc_auc"))


def class_weighted_forest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the test set with an unweighted forest and with one trained using balanced class weights.

    Weighting addresses class imbalance without undersampling or oversampling. Training rows are
    returned with null scores.
    """
    holdout = HoldOut.of(Catalog(spark, source), settings)
    class_counts = dict(holdout.train.groupBy(LABEL_COL).count().collect())
    class_weights = [
        (
            sum(class_counts.values()) / (2 * class_counts[label])
            if label in class_counts
            else None
        )
        for label in (0, 1)
    ]
    weight_expr = get(lit(class_weights).cast("array<double>"), LABEL_COL)
    train_df, test_df = (
        df.withColumn("class_weight", weight_expr)
        for df in (holdout.train, holdout.test)
    )
    bootstraps = BootstrapCache(spark)

    def fit_forest(weight_column: str | None) -> RiskForest:
        return RiskForest.fit(
            train_df, holdout.space, settings, weight_column, bootstraps
        )

    unweighted_forest, weighted_forest = parallel_map(
        spark, fit_forest, [None, "class_weight"], settings.forest.parallel_fits
    )
    columns = [ID_COL, LABEL_COL, SPLIT_COLUMN, "class_weight"]
    scored_df = weighted_forest.score(
        unweighted_forest.score(test_df, "plain_probability"), "weighted_probability"
    )
    test_scores_df = materialize(
        scored_df.select(*columns, "plain_probability", "weighted_probability")
    )
    return test_scores_df.unionByName(
        train_df.select(*columns), allowMissingColumns=True
    )
