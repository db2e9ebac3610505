"""Estimate student ability and assessment difficulty.

Each score is modelled as the global mean plus a student effect plus an
assessment effect, fitted by least squares with a ridge penalty.

Given the assessment effects, each student effect is a simple average.
Substituting it leaves a linear system with one unknown per assessment, which is
solved by the conjugate gradient method. The solver's vectors are columns of a DataFrame
with one row per assessment, and only three scalars per iteration are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from earlyrisk.functions.numbers import finite_or_null_sql
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.reshape import stack
from earlyrisk.plans import early, enrolments
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

# Shrinks each effect towards 0, equivalent to adding this many average scores.
L2_PENALTY = 3.0
# The solver converges when no preconditioned residual exceeds this in absolute value, in score points.
TOLERANCE = 1e-9
MAX_ITERATIONS = 500


def ability_difficulty_fit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each student's expected score on an average assessment, and each assessment's for an average student.

    The model is fitted on all early coursework, across courses. Estimates based on few scores are
    shrunk towards the global mean.
    """
    coursework_df = early.drop_null_enrolment_keys(
        enrolments.load_early_coursework(Catalog(spark, source), settings)
    )
    return compute_adjusted_scores(
        coursework_df.filter(f"{finite_or_null_sql('score')} is not null")
    )


def compute_adjusted_scores(
    scores: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return ``n_scores`` and ``adjusted_score`` (global mean plus effect) per ``kind`` (student or assessment) and ``id``."""
    pair_totals_df = materialize(
        scores.groupBy("id_student", "id_assessment").agg(
            count("*").alias("n"), F.sum("score").alias("total")
        )
    )
    global_mean = pair_totals_df.selectExpr(
        "coalesce(sum(total) / sum(n), 0D)"
    ).first()[0]
    score_aggs = [
        F.sum("n").alias("n_scores"),
        (F.sum("total") - F.sum("n") * global_mean).alias("surplus"),
    ]
    assessments_taken = expr(
        "sort_array(collect_list(struct(id_assessment, n))) as taken"
    )
    regularised_count = col("n_scores") + penalty

    # Students who took the same assessments contribute terms of the same form, so iterate over the few distinct patterns.
    patterns_df = (
        pair_totals_df.groupBy("id_student")
        .agg(assessments_taken, *score_aggs)
        .groupBy("taken")
    )
    patterns_df = patterns_df.agg(
        F.min("id_student").alias("pattern"),
        F.sum(1 / regularised_count).alias("weight"),
        F.sum(col("surplus") / regularised_count).alias("level"),
    )
    pattern_entries_df = materialize(
        patterns_df.selectExpr("pattern", "weight", "level", "inline(taken)")
    )
    student_terms_df = pattern_entries_df.groupBy("id_assessment").agg(
        expr("sum(n * level) as explained"), expr("sum(weight * n * n) as overlap")
    )
    system_df = (
        pair_totals_df.groupBy("id_assessment")
        .agg(*score_aggs)
        .join(student_terms_df, "id_assessment")
    )
    system_df = system_df.select(
        "id_assessment",
        "n_scores",
        expr("surplus - explained as residual"),
        (regularised_count - col("overlap")).alias("diagonal"),
    )

    def with_matvec(vectors_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            pattern_entries_df,
            vectors_df.select("id_assessment", "correction"),
            ["id_assessment"],
            spread_by=["pattern"],
        )
        joined_df = joined_df.withColumn(
            "level", F.sum(expr("n * correction")).over(Window.partitionBy("pattern"))
        )
        coupling_df = joined_df.groupBy("id_assessment").agg(
            expr("sum(weight * n * level) as shared")
        )
        product = regularised_count * col("correction") - col("shared")
        return (
            vectors_df.join(coupling_df, "id_assessment")
            .withColumn("product", product)
            .drop("shared")
        )

    assessment_effects_df = _solve_conjugate_gradient(system_df, with_matvec).select(
        "id_assessment", "n_scores", "effect"
    )
    student_effects_df = (
        join_lookup(
            pair_totals_df,
            assessment_effects_df.drop("n_scores"),
            ["id_assessment"],
            spread_by=["id_student"],
        )
        .groupBy("id_student")
        .agg(*score_aggs, expr("sum(n * effect) as explained"))
        .select(
            "id_student",
            "n_scores",
            (expr("surplus - explained") / regularised_count).alias("effect"),
        )
    )
    effects_by_kind = {
        "student": student_effects_df,
        "assessment": assessment_effects_df,
    }
    effects_df = stack(
        {
            kind: df.withColumnRenamed(f"id_{kind}", "id")
            for kind, df in effects_by_kind.items()
        },
        "kind",
    )
    return effects_df.select(
        "kind", "id", "n_scores", (global_mean + col("effect")).alias("adjusted_score")
    )


def _solve_conjugate_gradient(
    system_df: DataFrame, with_matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve a symmetric positive definite system for ``effect``, given its ``diagonal`` and right-hand side ``residual``.

    ``with_matvec`` adds a ``product`` column: the matrix multiplied by ``correction``, the Jacobi-preconditioned residual.
    This variant (Chronopoulos and Gear, 1989) needs only one materialization and one reduction per iteration.
    """
    vectors_df = system_df.withColumns(
        {name: lit(0.0) for name in ("effect", "direction", "change")}
    )
    prev_rho, alpha = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        vectors_df = materialize(
            with_matvec(
                vectors_df.withColumn("correction", expr("residual / diagonal"))
            )
        )
        stats_df = vectors_df.selectExpr(
            "max(abs(correction))",
            "sum(residual * correction)",
            "sum(product * correction)",
        )
        max_correction, rho, curvature = stats_df.first()
        if not (max_correction or 0) > TOLERANCE:
            return vectors_df
        beta = rho / prev_rho
        prev_rho = rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction = col("correction") + beta * col("direction")
        direction_product = col("product") + beta * col("change")
        updates = {
            "effect": col("effect") + alpha * direction,
            "residual": col("residual") - alpha * direction_product,
        }
        vectors_df = vectors_df.withColumns(
            {"direction": direction, "change": direction_product, **updates}
        )
    raise ArithmeticError(f"The effects did not settle in {MAX_ITERATIONS} iterations")
