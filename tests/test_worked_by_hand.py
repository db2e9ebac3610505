"""Tests for profiles, audits, additional features and reports against hand-calculated results.

The ``tiny_school`` dataset is extended with rows covering the nulls, duplicates and
unmatched keys that these jobs handle. The resulting feature table is:

    enrolment    passed  registered  clicks  days  score
    1_AAA_2013J       1         -30      12     4     70
    1_BBB_2014B       0         -10       5     1   null
    2_AAA_2013J       0          -5       0     1   null
    5_BBB_2014B       1           3      14     1     90
    6_ZZZ_2013J       1          -1       0     0   null
    1_AAA_2014J    null          -2       8     1   null
"""

from functools import partial
from math import sqrt

import pytest

from earlyrisk import quality, reports
from earlyrisk.cli import BATCH_JOBS
from earlyrisk.errors import MissingTableError
from tests.support import to_dataframes, assert_same_rows, run_jobs_concurrently
from tests.tiny_school import TABLES

A = ("AAA", "2013J")
B = ("BBB", "2014B")
LATER_A = ("AAA", "2014J")
Z = ("ZZZ", "2013J")
SCORE = "early_weighted_avg_score"
CLICKS = "sum_click"
DAYS = "days_clicked"
REGISTERED = "date_registration"

EXTRA_ROWS = {
    "courses": [(*LATER_A, 200), ("CCC", "2013J", None)],
    "assessments": [(6, "YYY", "2013J", "TMA", 1, 1.0)],
    "vle": [
        (2, *A, None, None, None),
        (3, *A, "forum", None, None),
        (4, None, "2013J", "forum", None, None),
    ],
    "student_info": [
        (
            1,
            *LATER_A,
            "M",
            "North",
            "HE Qualification",
            "90-100%",
            "0-35",
            0,
            60,
            "N",
            None,
        ),
        (
            3,
            "BBB",
            "2013J",
            "F",
            "East",
            "A Level or Equivalent",
            "0-10%",
            "35-55",
            0,
            60,
            "N",
            "pass",
        ),
        (
            3,
            *B,
            "F",
            "East",
            "A Level or Equivalent",
            "0-10%",
            "35-55",
            0,
            60,
            "N",
            "Fail",
        ),
    ],
    "student_registration": [
        (1, *LATER_A, -2, None),
        (3, *B, -9, -2),
        (8, *A, -1, 241),
    ],
    "student_assessment": [
        (1, None, 5, 0, 20.0, 5),
        (1, 4, None, 0, 30.0, 5),
        *[(1, 7, 5, 0, 10.0, 5)] * 2,
    ],
    "student_vle": [
        (1, *A, 2, -1, None, 0),
        (2, *A, None, 14, None, 14),
        (None, *A, 1, 21, 5, 21),
        (1, *A, 1, None, 6, 0),
        (5, *B, 1, 0, 7, 0),
        (1, *LATER_A, 9, 50, 8, 50),
    ],
}


@pytest.fixture(scope="module")
def worked_school(spark):
    return to_dataframes(
        spark, {name: [*rows, *EXTRA_ROWS[name]] for name, rows in TABLES.items()}
    )


@pytest.fixture(scope="module")
def results(request, spark, worked_school):
    selected_names = [
        item.name.removeprefix("test_")
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = {
        name: partial(BATCH_JOBS[name], spark, worked_school)
        for name in selected_names
        if name in BATCH_JOBS
    }
    return run_jobs_concurrently(jobs)


@pytest.fixture
def rows(request, results):
    """Return the output rows of the job under test. The test must be named ``test_<job name>``."""
    return list(
        zip(
            *results[request.node.name.removeprefix("test_")]
            .result()
            .to_pydict()
            .values()
        )
    )


def test_table_summary(rows):
    assert sorted(rows) == [
        ("assessments", 1, 6, 6, 2.78, 208, 0),
        ("courses", 2, 4, 3, 8.33, 56, 0),
        ("student_assessment", 3, 12, 6, 4.17, 552, 0),
        ("student_info", 4, 11, 12, 1.52, 799, 0),
        ("student_registration", 5, 10, 5, 14, 264, 0),
        ("student_vle", 6, 15, 7, 4.76, 680, 0),
        ("vle", 7, 4, 6, 41.67, 79, 0),
    ]


def test_table_summary_profiles_available_tables_and_logs_missing_ones(
    spark, worked_school, caplog
):
    available_tables = {name: worked_school[name] for name in ("vle", "courses")}
    summary = quality.table_summary(spark, available_tables).collect()
    assert sorted(summary) == [
        ("courses", 1, 4, 3, 8.33, 56, 0),
        ("vle", 2, 4, 6, 41.67, 79, 0),
    ]
    assert "not profiled: assessments, student_info" in caplog.text
    with pytest.raises(MissingTableError):
        quality.table_summary(spark, {})


def test_combined_schema_info(rows):
    assert sorted(row[1] for row in rows) == list(range(22)) and {
        row[4] for row in rows
    } == {9}
    assert sorted((row[:4] for row in rows if row[3] < 9), key=lambda row: row[1]) == [
        ("imd_band", 6, "string", 8),
        ("final_result", 11, "string", 8),
        (REGISTERED, 12, "int", 6),
        ("date_unregistration", 13, "int", 1),
        ("module_presentation_length", 14, "int", 7),
        ("early_cutoff", 15, "double", 7),
        (CLICKS, 16, "bigint", 5),
        (DAYS, 17, "bigint", 5),
        (SCORE, 18, "double", 3),
        ("early_failed_assessment", 19, "int", 4),
    ]


def test_missing_summary(rows):
    assert len(rows) == 46 and {
        ("before", "age_band", 0, 12),
        ("after", CLICKS, 0, 23),
    } < set(rows)
    assert_same_rows(
        [row for row in rows if row[2]],
        [
            ("before", "date_unregistration", 8, 1),
            ("before", SCORE, 6, 2),
            ("before", "early_failed_assessment", 5, 3),
            ("before", DAYS, 4, 4),
            ("before", CLICKS, 4, 5),
            ("before", REGISTERED, 3, 6),
            ("before", "early_cutoff", 2, 7),
            ("before", "module_presentation_length", 2, 8),
            ("before", "final_result", 1, 9),
            ("before", "gender", 1, 10),
            ("before", "passed_course", 1, 11),
            ("after", "date_unregistration", 5, 1),
            ("after", SCORE, 4, 2),
            ("after", "early_cutoff", 1, 3),
            ("after", "final_result", 1, 4),
            ("after", "gender", 1, 5),
            ("after", "module_presentation_length", 1, 6),
            ("after", "passed_course", 1, 7),
        ],
    )


def test_filter_funnel(rows):
    dropped_events = {"no_cutoff": 1, "no_day": 1, "no_student": 1}
    expected = {
        "student_vle": {**dropped_events, "after_cutoff": 2, "kept": 10},
        "student_assessment": {
            **dropped_events,
            "exam": 1,
            "after_cutoff": 1,
            "no_score": 1,
            "kept": 6,
        },
        "student_info": {"withdrew_early": 2, "no_registration_day": 3, "kept": 6},
    }
    assert_same_rows(
        rows,
        [
            (table, *reason_count)
            for table in expected
            for reason_count in expected[table].items()
        ],
    )


def test_key_integrity_audit(rows):
    event_violations = {"null_key": 1, "repeated_row": 1}
    expected = {
        ("student_vle", 15): {
            **event_violations,
            "unknown_course": 1,
            "unknown_site": 1,
            "unknown_enrolment": 0,
        },
        ("student_assessment", 12): {**event_violations, "unknown_assessment": 1},
        ("student_info", 11): {
            "repeated_key": 0,
            "unknown_course": 2,
            "no_registration": 2,
        },
        ("student_registration", 10): {"repeated_key": 0, "unknown_enrolment": 1},
        ("assessments", 6): {"unknown_course": 1},
        ("courses", 4): {"repeated_key": 0},
    }
    expected_rows = [
        (table, check, n_rows, n)
        for (table, n_rows), violations in expected.items()
        for check, n in violations.items()
    ]
    assert_same_rows(rows, expected_rows)


def test_unlisted_levels_audit(rows):
    unlisted_levels = {
        "gender": "X",
        "age_band": "55<=",
        "imd_band": "10-20",
        "final_result": "pass",
    }
    assert_same_rows(
        rows, [(*column_level, 1, 1 / 11) for column_level in unlisted_levels.items()]
    )


def test_weekly_engagement_snapshots(rows):
    # Enrolments x weeks: 5 x 5 in A (week 3 has only a record with a null student ID), 3 x 2 in B, 1 x 1 in LATER_A.
    assert len(rows) == 25 + 6 + 1
    assert_same_rows(
        [row for row in rows if any(row[4:])],
        [
            (1, *A, -1, 2, 2, 2, 2, 2),
            (1, *A, 1, 6, 1, 8, 3, 6),
            (1, *A, 2, 0, 0, 8, 3, -6),
            (1, *A, 3, 0, 0, 8, 3, 0),
            (1, *A, 8, 4, 1, 12, 4, 4),
            (2, *A, 2, 0, 1, 0, 1, 0),
            (2, *A, 3, 0, 0, 0, 1, 0),
            (2, *A, 8, 0, 0, 0, 1, 0),
            (1, *B, 8, 5, 1, 5, 1, 5),
            (5, *B, 0, 14, 1, 14, 1, 14),
            (5, *B, 8, 0, 0, 14, 1, 0),
            (1, *LATER_A, 7, 8, 1, 8, 1, 8),
        ],
    )


def test_activity_type_engagement(rows):
    assert_same_rows(
        rows,
        [
            (1, *A, "resource", 12, 3, 1, 1.0),
            (1, *A, "unknown", 0, 1, 1, 0.0),
            (2, *A, "unknown", 0, 1, 0, None),
            (1, *B, "resource", 5, 1, 1, 1.0),
            (5, *B, "resource", 14, 1, 1, 1.0),
            (1, *LATER_A, "unknown", 8, 1, 1, 1.0),
        ],
    )


def test_prior_history_features(rows):
    first_enrolments = [(1, *A), (2, *A), (4, *A), (5, *B), (6, *Z), (7, *A)]
    assert_same_rows(
        rows,
        [
            *[(*enrolment, 0, 0, 0, None, 0, 0) for enrolment in first_enrolments],
            (1, *B, 1, 1, 0, "2013J", 118, 0),
            (1, *LATER_A, 2, 1, 0, "2014B", 223, 0),
            (3, *A, 0, 0, 0, None, 0, 1),
            (3, "BBB", "2013J", 0, 0, 0, None, 0, 1),
            (3, *B, 2, 0, 1, "2013J", 0, 0),
        ],
    )


def test_course_relative_features(rows):
    assert_same_rows(
        rows,
        [
            ("1_AAA_2013J", *A, sqrt(0.5), 0.75, None, 0.5),
            ("2_AAA_2013J", *A, -sqrt(0.5), 0.25, None, None),
            ("1_BBB_2014B", *B, -sqrt(0.5), 0.25, None, None),
            ("5_BBB_2014B", *B, sqrt(0.5), 0.75, None, 0.5),
            ("6_ZZZ_2013J", *Z, None, 0.5, None, None),
            ("1_AAA_2014J", *LATER_A, None, 0.5, None, None),
        ],
    )


def test_withdrawal_survival(rows):
    assert_same_rows(
        rows,
        [("AAA", 59, 6, 1, 5 / 6), ("AAA", 60, 5, 1, 4 / 6), ("BBB", 0, 3, 1, 2 / 3)],
    )


def test_assessment_difficulty(rows):
    assert_same_rows(
        rows,
        [
            (1, 5, 3, 22.0, 20.0, 0.8, 25 / sqrt(675)),
            (2, 2, 2, 45.0, 45.0, 0.5, 1.0),
            (3, 1, 1, 10.0, 10.0, 1.0, None),
            (4, 1, 1, 39.0, 39.0, 1.0, None),
            (5, 1, 1, 90.0, 90.0, 0.0, None),
            (6, 0, 0, None, None, None, None),
        ],
    )


def test_resource_reach(rows):
    visited_resources = [(1, 1, 1, 1.0, 0.0, 1), (2, 1, 1, 1.0, 0.0, 1)]
    assert_same_rows(
        rows, [*visited_resources, (3, 0, 2, None, 0.5, 3), (4, 0, 0, None, None, 1)]
    )


def test_weekly_engagement_includes_inactive_enrolments_and_weeks_after_cutoff(
    spark, worked_school
):
    # Filling in the registration date adds student 4, who has no clicks, to the passing cohort of A.
    registrations_df = worked_school["student_registration"].fillna(
        {"date_registration": 0}
    )
    assert_same_rows(
        reports.weekly_engagement_by_outcome(
            spark, {**worked_school, "student_registration": registrations_df}
        ).collect(),
        [
            (*A, 1, -1, 2, 1, 2, 0.5, 1.0),
            (*A, 1, 1, 2, 1, 6, 0.5, 3.0),
            (*A, 1, 8, 2, 1, 104, 0.5, 52.0),
            (*A, 0, 2, 1, 1, 0, 1.0, 0.0),
            (*B, 0, 8, 1, 1, 105, 1.0, 105.0),
            (*B, 1, 0, 1, 1, 14, 1.0, 14.0),
            (*Z, 1, 0, 1, 1, 9, 1.0, 9.0),
        ],
    )


def test_presentation_drift(rows):
    expected = [
        (SCORE, 0, 1, None),
        (CLICKS, 1, 2, 0.5),
        (DAYS, 1, 2, 0.5),
        (REGISTERED, 1, 2, 1.0),
    ]
    assert_same_rows(
        rows, [(*LATER_A, feature, "2013J", *metrics) for feature, *metrics in expected]
    )


def test_predictor_summary_by_outcome(rows):
    assert len(rows) == 26
    assert_same_rows(
        [row for row in rows if row[0] in (CLICKS, SCORE, "gender")],
        [
            (CLICKS, 1, 3, 0, 26 / 3, sqrt(172 / 3), 0.0, 6.0, 12.0, 13.0, 14.0),
            (CLICKS, 0, 2, 0, 2.5, sqrt(12.5), 0.0, 1.25, 2.5, 3.75, 5.0),
            (SCORE, 1, 2, 1, 80.0, sqrt(200), 70.0, 75.0, 80.0, 85.0, 90.0),
            (SCORE, 0, 0, 2, *[None] * 7),
            ("gender", 1, 2, 1, 0.5, sqrt(0.5), 0.0, 0.25, 0.5, 0.75, 1.0),
            ("gender", 0, 2, 0, 0.5, sqrt(0.5), 0.0, 0.25, 0.5, 0.75, 1.0),
        ],
    )


def test_engagement_threshold_sweep(rows):
    assert_same_rows(
        rows,
        [
            (CLICKS, 0, 2, 1, 0.5, 0.5, 1 / 3),
            (CLICKS, 5, 3, 2, 2 / 3, 1.0, 1 / 3),
            (CLICKS, 12, 4, 2, 0.5, 1.0, 2 / 3),
            (CLICKS, 14, 5, 2, 0.4, 1.0, 1.0),
            (DAYS, 0, 1, 0, 0.0, 0.0, 1 / 3),
            (DAYS, 1, 4, 2, 0.5, 1.0, 2 / 3),
            (DAYS, 4, 5, 2, 0.4, 1.0, 1.0),
        ],
    )


def test_risk_factor_pairs(rows):
    def get_crosstab(factor_a, factor_b):
        return [
            (row[1], *row[3:])
            for row in rows
            if (row[0], row[2]) == (factor_a, factor_b)
        ]

    passed = (1, 0, 0.0, 0.0)
    failed = (1, 1, 1.0, 2.5)
    assert sum(row[4] for row in rows) == 15 * 5
    assert_same_rows(
        get_crosstab("early_failed_assessment", "click_bin"),
        [
            ("0", "Q1", 2, 1, 0.5, 1.25),
            ("0", "Q4", 2, 0, 0.0, 0.0),
            ("1", "Q2", *failed),
        ],
    )
    by_imd_band = [
        ("9", "AAA", *passed),
        ("9", "BBB", *failed),
        ("10", "AAA", *failed),
        ("-1", "BBB", *passed),
    ]
    assert_same_rows(
        get_crosstab("imd_band", "code_module"), [*by_imd_band, ("0", "ZZZ", *passed)]
    )


def test_pair_density(rows):
    outcome_and_bins = {
        (SCORE, CLICKS): [(1, 0, 17), (1, 19, 19)],
        (SCORE, DAYS): [(1, 0, 19), (1, 19, 5)],
        (SCORE, REGISTERED): [(1, 0, 0), (1, 19, 19)],
        (CLICKS, DAYS): [(1, 17, 19), (0, 7, 5), (0, 0, 5), (1, 19, 5), (1, 0, 0)],
        (CLICKS, REGISTERED): [
            (1, 17, 0),
            (0, 7, 12),
            (0, 0, 15),
            (1, 19, 19),
            (1, 0, 17),
        ],
        (DAYS, REGISTERED): [
            (1, 19, 0),
            (0, 5, 12),
            (0, 5, 15),
            (1, 5, 19),
            (1, 0, 17),
        ],
    }
    assert_same_rows(
        rows,
        [
            (*pair, *cell, 1)
            for pair, cells in outcome_and_bins.items()
            for cell in cells
        ],
    )


def test_top_features_by_correlation(rows):
    # (feature, centred sum of products with the label, centred sum of squares). The label's sum of squares is 1.2.
    centred_sums = [
        ("imd_band", -8.2, 117.2),
        ("has_early_assessment", 0.8, 1.2),
        ("age_band", 1, 2),
        ("disability", -0.6, 0.8),
        ("early_failed_assessment", -0.6, 0.8),
        ("studied_credits", 42, 4320),
        ("highest_education", 1.8, 9.2),
        (CLICKS, 7.4, 172.8),
        ("code_module_ZZZ", 0.4, 0.8),
        (DAYS, 0.8, 9.2),
    ]
    assert_same_rows(
        rows,
        [
            (rank, name, 5, xy / sqrt(1.2 * xx))
            for rank, (name, xy, xx) in enumerate(centred_sums, 1)
        ],
    )


def test_outcome_rates_by_factor(rows):
    passed = (0, 1, 0.0, 1.0)
    failed = (1, 0, 1.0, 0.0)
    half_passed = (1, 1, 0.5, 0.5)
    mostly_passed = (1, 2, 0.33, 0.67)
    expected = {
        "early_failed_assessment": {"0": (1, 3, 0.25, 0.75), "1": failed},
        "num_of_prev_attempts": {"0": mostly_passed, "1": failed, "2": passed},
        "click_bin": {"Q1": half_passed, "Q2": failed, "Q4": (0, 2, 0.0, 1.0)},
        "imd_band": {"-1": passed, "0": passed, "9": half_passed, "10": failed},
        "code_module": {"AAA": half_passed, "BBB": half_passed, "ZZZ": passed},
        "code_presentation": {"2013J": mostly_passed, "2014B": half_passed},
    }
    assert_same_rows(
        rows,
        [
            (name, level, *rates)
            for name in expected
            for level, rates in expected[name].items()
        ],
    )
