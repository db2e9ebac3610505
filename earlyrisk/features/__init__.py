"""Jobs that build features from enrolment, click and submission records."""

from earlyrisk.features.behaviour import (
    activity_type_engagement,
    inactivity_gaps,
    submission_timeliness,
    weekly_engagement_snapshots,
)
from earlyrisk.features.context import course_relative_features, prior_history_features
from earlyrisk.features.core import (
    assessment_features,
    combined_csv_export,
    combined_enrolments,
    early_activity,
    early_submissions,
    encoded_enrolments,
    engagement_features,
    enrolment_features,
)
from earlyrisk.features.incremental import incremental_feature_upsert
from earlyrisk.features.point_in_time import features_at_cutoffs, late_arrival_leakage

__all__ = [
    "activity_type_engagement",
    "assessment_features",
    "combined_csv_export",
    "combined_enrolments",
    "course_relative_features",
    "early_activity",
    "early_submissions",
    "encoded_enrolments",
    "engagement_features",
    "enrolment_features",
    "features_at_cutoffs",
    "inactivity_gaps",
    "incremental_feature_upsert",
    "late_arrival_leakage",
    "prior_history_features",
    "submission_timeliness",
    "weekly_engagement_snapshots",
]
