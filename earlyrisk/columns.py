"""Column names for the join keys and the feature table."""

COURSE_KEY = ["code_module", "code_presentation"]
ENROLMENT_KEY = ["id_student", *COURSE_KEY]

ID_COL = "enrolment_instance_id"
LABEL_COL = "passed_course"

# Allowlist of model inputs. Listing them explicitly prevents target leakage from
# the final result, the withdrawal date or a copy of the label.
PREDICTORS = [
    "date_registration",
    "gender",
    "age_band",
    "region",
    "imd_band",
    "highest_education",
    "disability",
    "studied_credits",
    "num_of_prev_attempts",
    "sum_click",
    "days_clicked",
    "has_early_assessment",
    "early_weighted_avg_score",
    "early_failed_assessment",
    "code_module",
    "code_presentation",
]
FEATURE_COLUMNS = [LABEL_COL, ID_COL, *PREDICTORS]

CATEGORICAL_PREDICTORS = ["region", *COURSE_KEY]
NUMERIC_PREDICTORS = [name for name in PREDICTORS if name not in CATEGORICAL_PREDICTORS]
CLICK_PREDICTORS = ["sum_click", "days_clicked"]
SCORE_PREDICTORS = [
    "has_early_assessment",
    "early_weighted_avg_score",
    "early_failed_assessment",
]

# Continuous predictors used in the distribution reports.
KEY_PREDICTORS = [
    "early_weighted_avg_score",
    "sum_click",
    "days_clicked",
    "date_registration",
]

PREDICTOR_GROUPS = {
    "engagement": CLICK_PREDICTORS,
    "assessment": SCORE_PREDICTORS,
    "demographic": [
        "gender",
        "age_band",
        "region",
        "imd_band",
        "highest_education",
        "disability",
    ],
    "administrative": ["date_registration", "studied_credits", "num_of_prev_attempts"],
    "course": COURSE_KEY,
}
