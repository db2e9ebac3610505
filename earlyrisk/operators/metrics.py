"""Evaluation metrics for binary classification, where label 0 is "fail" and 1 is "pass"."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from earlyrisk.operators.ranking import with_running_totals
from earlyrisk.operators.reshape import explode_records

CLASS_NAMES = {0: "fail", 1: "pass"}


def compute_cumulative_class_counts(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Count ``fails`` and ``passes`` per group and distinct score, with running and group totals.

    Running totals follow ascending score order. Rows with a null score are not
    counted, but their group still appears in the result.
    """
    return with_running_totals(
        _count_classes_by_score(df, group_cols, score_col, label_col),
        group_cols,
        [score_col],
        ["fails", "passes"],
    )


def _count_classes_by_score(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    return df.groupBy(*group_cols, score_col).agg(
        expr(f"count(`{score_col}`) filter (where `{label_col}` = 0) as fails"),
        expr(f"count(`{score_col}`) filter (where `{label_col}` = 1) as passes"),
    )


def _aggregate_score_ranges(
    counts_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Aggregate class counts over contiguous score ranges, one pandas batch at a time.

    Each range has a sort key (``place``), its ``fails`` and ``passes``, and
    ``twice_the_wins``, which is twice the Mann-Whitney U statistic within the range.
    """
    sorted_df = (
        counts_df.repartitionByRange(*group_cols, score_col)
        .sortWithinPartitions(*group_cols, score_col)
        .select(
            *group_cols, monotonically_increasing_id().alias("place"), "fails", "passes"
        )
    )
    schema = sorted_df.withColumn("twice_the_wins", lit(0).cast("decimal(38,0)")).schema

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = []
            for group_key, group_pdf in (
                batch.groupby(list(group_cols), sort=False)
                if group_cols
                else [((), batch)]
            ):
                fails = group_pdf["fails"].to_numpy()
                passes = group_pdf["passes"].to_numpy()
                doubled_u_stat = Decimal(
                    passes.astype(object) @ (2 * fails.cumsum() - fails)
                )
                ranges.append(
                    (
                        *group_key,
                        group_pdf["place"].iloc[0],
                        fails.sum(),
                        passes.sum(),
                        doubled_u_stat,
                    )
                )
            yield pd.DataFrame(ranges, columns=schema.names)

    return sorted_df.mapInPandas(aggregate_batches, schema)


def roc_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ``n_pass``, ``n_fail`` and the exact ``roc_auc`` per group.

    The AUC is the fraction of (pass, fail) pairs in which the passing row scores
    higher, with ties counted as half. It is null unless both classes are present.
    Pair counts come from running totals, so the pairs are never materialized.
    They use decimals because they can overflow 64 bits.
    """
    preceding_fails = F.sum("fails").over(
        Window.partitionBy(*group_cols).orderBy("place")
    ) - col("fails")
    doubled_u_stat_sql = "sum(twice_the_wins + cast(passes as decimal(18,0)) * cast(2 * lower_fails as decimal(18,0)))"
    return (
        _aggregate_score_ranges(
            _count_classes_by_score(df, group_cols, score_col, label_col),
            group_cols,
            score_col,
        )
        .withColumn("lower_fails", preceding_fails)
        .groupBy(*group_cols)
        .agg(
            expr("sum(passes) as n_pass"),
            expr("sum(fails) as n_fail"),
            expr(
                f"try_divide(double({doubled_u_stat_sql}), 2D * sum(passes) * sum(fails)) as roc_auc"
            ),
        )
    )


def compute_classification_report(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute precision, recall and F1 per class, plus their macro and support-weighted averages.

    Returns four rows, one per ``scope``, with the underlying counts and the overall
    ``accuracy``. Division by zero yields 0.
    """
    counts_df = df.selectExpr(
        *[f"count_if(`{label_col}` = {k}) as support{k}" for k in CLASS_NAMES],
        *[f"count_if(`{prediction_col}` = {k}) as predicted{k}" for k in CLASS_NAMES],
        *[
            f"count_if(`{label_col}` = {k} and `{prediction_col}` = {k}) as hits{k}"
            for k in CLASS_NAMES
        ],
    )
    fail_record, pass_record = (
        {
            "scope": f"'{class_name}'",
            "support": f"support{k}",
            "predicted": f"predicted{k}",
            "hits": f"hits{k}",
            "precision": _safe_divide_sql(f"hits{k}", f"predicted{k}"),
            "recall": _safe_divide_sql(f"hits{k}", f"support{k}"),
            "f1": _safe_divide_sql(f"2 * hits{k}", f"predicted{k} + support{k}"),
        }
        for k, class_name in CLASS_NAMES.items()
    )

    def build_average_record(
        scope: str, fail_weight: str, pass_weight: str
    ) -> dict[str, str]:
        totals = {
            count_col: f"{fail_record[count_col]} + {pass_record[count_col]}"
            for count_col in ("support", "predicted", "hits")
        }
        total_weight = f"{fail_weight} + {pass_weight}"
        means = {
            metric: _safe_divide_sql(
                f"{fail_weight} * {fail_record[metric]} + {pass_weight} * {pass_record[metric]}",
                total_weight,
            )
            for metric in ("precision", "recall", "f1")
        }
        return {"scope": f"'{scope}'", **totals, **means}

    records = [
        fail_record,
        pass_record,
        build_average_record("macro_avg", "1", "1"),
        build_average_record("weighted_avg", "support0", "support1"),
    ]
    return counts_df.select(
        explode_records(records),
        expr(_safe_divide_sql("hits0 + hits1", "support0 + support1")).alias(
            "accuracy"
        ),
    )


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def compute_ks_distance(
    counts_df: DataFrame, group_cols: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance and both sample sizes per group.

    ``counts_df`` has one row per group and ``value``, with the two samples' row counts in ``first_col`` and ``second_col``.
    """
    cdf_diff_sql = f"abs(try_divide(running_{first_col}, total_{first_col}) - try_divide(running_{second_col}, total_{second_col}))"
    return (
        with_running_totals(counts_df, group_cols, ["value"], [first_col, second_col])
        .groupBy(*group_cols)
        .agg(
            F.sum(first_col).alias(first_col),
            F.sum(second_col).alias(second_col),
            expr(f"max({cdf_diff_sql}) as ks_distance"),
        )
    )
