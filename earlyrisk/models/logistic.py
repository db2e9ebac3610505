"""Interpretable pass/fail model: logistic regression on the standardised numeric predictors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, get, lit, zip_with

from earlyrisk.columns import ID_COL, LABEL_COL, NUMERIC_PREDICTORS
from earlyrisk.operators.scaling import Standardiser
from earlyrisk.plans.enrolments import build_feature_table, filter_labelled
from earlyrisk.session import materialize, create_small_df
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

# The objective is mean log loss + L2_PENALTY * sum of squared coefficients. The penalty makes the optimum unique.
L2_PENALTY = 0.005
TOLERANCE = 1e-12
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LogisticModel:
    """Model of the log odds of passing, with an intercept and one coefficient per standardised numeric predictor."""

    scaling: Standardiser
    coefficients: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, df: DataFrame) -> LogisticModel | None:
        """Fit on materialized, labelled rows. Return None unless both classes are present."""
        if not df.selectExpr(f"min({LABEL_COL}) < max({LABEL_COL})").first()[0]:
            return None
        scaler = Standardiser.fit(df, NUMERIC_PREDICTORS)
        estimator = LogisticRegression(
            labelCol=LABEL_COL,
            regParam=2 * L2_PENALTY,
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(
            df.select(LABEL_COL, array_to_vector(scaler.scores()).alias("features"))
        )
        return cls(scaler, model.coefficients.toArray().tolist(), model.intercept)

    def odds_ratios(self) -> list[tuple[str, float]]:
        terms = [
            *zip(NUMERIC_PREDICTORS, self.coefficients),
            ("intercept", self.intercept),
        ]
        return [(term, exp(coefficient)) for term, coefficient in terms]

    def reasons(self, df: DataFrame) -> DataFrame:
        """Return each enrolment's ``pass_odds``, the predictor that lowers them most, and its odds multiplier."""
        effects = zip_with(
            self.scaling.scores(),
            lit(list(self.coefficients)),
            lambda z, coef: z * coef,
        )
        log_odds = aggregate(
            "effects", lit(self.intercept), lambda acc, effect: acc + effect
        )
        min_effect_index = expr("int(array_position(effects, array_min(effects))) - 1")
        return df.select(ID_COL, effects.alias("effects")).select(
            ID_COL,
            F.exp(log_odds).alias("pass_odds"),
            get(lit(NUMERIC_PREDICTORS), min_effect_index).alias("main_reason"),
            expr("exp(array_min(effects)) as reason_factor"),
        )


def logistic_baseline(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the odds ratio of passing for a one standard deviation increase in each numeric predictor.

    Returns one row per predictor and one for the intercept, or no rows unless both classes are present.
    """
    features_df = build_feature_table(
        Catalog(spark, source), settings, [LABEL_COL, *NUMERIC_PREDICTORS]
    )
    model = LogisticModel.fit(materialize(filter_labelled(features_df)))
    return create_small_df(
        spark, model.odds_ratios() if model else [], "term string, odds_ratio double"
    )


def logistic_risk_reasons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each enrolment's odds of passing and the predictor with the most negative contribution.

    ``reason_factor`` is that predictor's odds multiplier, relative to an enrolment with the mean
    value of the predictor.
    """
    features_df = materialize(
        build_feature_table(
            Catalog(spark, source), settings, [ID_COL, LABEL_COL, *NUMERIC_PREDICTORS]
        )
    )
    model = LogisticModel.fit(filter_labelled(features_df))
    if model is None:
        return create_small_df(
            spark,
            [],
            f"{ID_COL} string, pass_odds double, main_reason string, reason_factor double",
        )
    return model.reasons(features_df)
