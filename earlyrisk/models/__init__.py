"""Jobs that train, evaluate, explain and apply outcome prediction models."""

from earlyrisk.models.ability import ability_difficulty_fit
from earlyrisk.models.balancing import smote_training_set
from earlyrisk.models.clusters import enrolment_clusters
from earlyrisk.models.evaluation import (
    outreach_gains,
    risk_calibration,
    risk_model,
    risk_model_metrics,
    subgroup_error_audit,
)
from earlyrisk.models.explanations import forest_explanations, risk_rules_tree
from earlyrisk.models.importance import (
    corr_top_features,
    forest_importances,
    partial_dependence,
    permutation_importance,
)
from earlyrisk.models.logistic import logistic_baseline, logistic_risk_reasons
from earlyrisk.models.outreach import score_open_enrolments
from earlyrisk.models.preparation import one_hot_features, stratified_split
from earlyrisk.models.validation import (
    accuracy_by_cutoff,
    class_weighted_forest,
    feature_group_ablation,
    forest_cross_validation,
    forest_tuning,
    forward_validation,
)

__all__ = [
    "ability_difficulty_fit",
    "accuracy_by_cutoff",
    "class_weighted_forest",
    "corr_top_features",
    "enrolment_clusters",
    "feature_group_ablation",
    "forest_cross_validation",
    "forest_explanations",
    "forest_importances",
    "forest_tuning",
    "forward_validation",
    "logistic_baseline",
    "logistic_risk_reasons",
    "one_hot_features",
    "outreach_gains",
    "partial_dependence",
    "permutation_importance",
    "risk_calibration",
    "risk_model",
    "risk_model_metrics",
    "risk_rules_tree",
    "score_open_enrolments",
    "smote_training_set",
    "stratified_split",
    "subgroup_error_audit",
]
