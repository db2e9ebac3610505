"""Reporting jobs for outcomes, predictors and courses."""

from earlyrisk.reports.correlations import corr_numeric, top_features_by_correlation
from earlyrisk.reports.courses import (
    assessment_difficulty,
    resource_reach,
    weekly_engagement_by_outcome,
    withdrawal_survival,
)
from earlyrisk.reports.distributions import (
    class_density,
    pair_density,
    predictor_summary_by_outcome,
    presentation_drift,
)
from earlyrisk.reports.estimates import (
    approx_active_learners,
    approx_heavy_hitters,
    approx_predictor_quartiles,
    approx_roc_auc,
    bootstrap_failure_gap,
)
from earlyrisk.reports.outcomes import (
    click_quartile_bins,
    factor_association,
    outcome_counts_by_module,
    outcome_rates_by_factor,
    rate_by_click_quartile,
    rate_by_early_failure,
    rate_by_imd_band,
    rate_by_module,
    rate_by_presentation,
    rate_by_prev_attempts,
    risk_factor_pairs,
)
from earlyrisk.reports.simple_rules import (
    classification_report,
    engagement_threshold_sweep,
    predictor_roc_auc,
)

__all__ = [
    "approx_active_learners",
    "approx_heavy_hitters",
    "approx_predictor_quartiles",
    "approx_roc_auc",
    "assessment_difficulty",
    "bootstrap_failure_gap",
    "class_density",
    "classification_report",
    "click_quartile_bins",
    "corr_numeric",
    "engagement_threshold_sweep",
    "factor_association",
    "outcome_counts_by_module",
    "outcome_rates_by_factor",
    "pair_density",
    "predictor_roc_auc",
    "predictor_summary_by_outcome",
    "presentation_drift",
    "rate_by_click_quartile",
    "rate_by_early_failure",
    "rate_by_imd_band",
    "rate_by_module",
    "rate_by_presentation",
    "rate_by_prev_attempts",
    "resource_reach",
    "risk_factor_pairs",
    "top_features_by_correlation",
    "weekly_engagement_by_outcome",
    "withdrawal_survival",
]
