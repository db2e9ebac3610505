"""A test dataset small enough to verify by hand, with boundary cases on both sides of every rule."""

from __future__ import annotations

TABLES = {
    # The cutoff days are 60 (AAA) and 58.5 (BBB).
    "courses": [("AAA", "2013J", 240), ("BBB", "2014B", 234)],
    "assessments": [
        (1, "AAA", "2013J", "TMA", 18, 10.0),
        (2, "AAA", "2013J", "TMA", 60, 30.0),
        (3, "AAA", "2013J", "Exam", 30, 100.0),
        (4, "BBB", "2014B", "CMA", 10, 0.0),
        (5, "BBB", "2014B", None, 59, 20.0),
    ],
    "vle": [(1, "AAA", "2013J", "resource", None, None)],
    "student_info": [
        (
            1,
            "AAA",
            "2013J",
            "M",
            "North",
            "HE Qualification",
            "90-100%",
            "0-35",
            0,
            60,
            "N",
            "Pass",
        ),
        (
            1,
            "BBB",
            "2014B",
            "M",
            "North",
            "HE Qualification",
            "90-100%",
            "0-35",
            1,
            60,
            "N",
            "Fail",
        ),
        (
            2,
            "AAA",
            "2013J",
            "F",
            "South",
            "No Formal quals",
            None,
            "55<=",
            0,
            30,
            "Y",
            "Withdrawn",
        ),
        (
            3,
            "AAA",
            "2013J",
            "F",
            "East",
            "A Level or Equivalent",
            "0-10%",
            "35-55",
            0,
            60,
            "N",
            "Withdrawn",
        ),
        (
            4,
            "AAA",
            "2013J",
            "M",
            "South",
            "Lower Than A Level",
            "20-30%",
            "0-35",
            0,
            60,
            "N",
            "Pass",
        ),
        (
            5,
            "BBB",
            "2014B",
            "F",
            "South",
            "Post Graduate Qualification",
            "10-20",
            "35-55",
            2,
            120,
            "N",
            "Distinction",
        ),
        (
            6,
            "ZZZ",
            "2013J",
            "X",
            "North",
            "A Level or Equivalent",
            "0-10%",
            "0-35",
            0,
            60,
            "N",
            "Pass",
        ),
        (
            7,
            "AAA",
            "2013J",
            "F",
            "North",
            "Lower Than A Level",
            "20-30%",
            "0-35",
            0,
            60,
            "N",
            "Fail",
        ),
    ],
    "student_registration": [
        (1, "AAA", "2013J", -30, None),
        (1, "BBB", "2014B", -10, None),
        (2, "AAA", "2013J", -5, 60),  # withdrew on the cutoff day
        (3, "AAA", "2013J", -20, 59),  # withdrew before the cutoff
        (4, "AAA", "2013J", None, None),
        (5, "BBB", "2014B", 3, None),
        (6, "ZZZ", "2013J", -1, None),
    ],
    "student_assessment": [
        (1, 1, 20, 0, 40.0, 25),  # score equals the pass mark
        (2, 1, 60, 0, 80.0, 67),  # submitted on the cutoff day, ingested after it
        (3, 1, 30, 0, 10.0, 31),  # exam submission
        (4, 1, 10, 0, 39.0, 35),  # failing score on a zero-weight assessment
        (1, 2, 20, 0, None, 21),
        (2, 2, 61, 0, 10.0, 62),  # submitted one day after the cutoff
        (5, 5, 58, 0, 90.0, 58),  # null assessment type
        (99, 5, 1, 0, 0.0, 1),  # no matching row in assessments
    ],
    "student_vle": [
        (1, "AAA", "2013J", 1, -3, 2, -3),
        (1, "AAA", "2013J", 1, 10, 3, 10),
        (
            1,
            "AAA",
            "2013J",
            1,
            10,
            3,
            70,
        ),  # second record for the same day, ingested after the cutoff
        (1, "AAA", "2013J", 1, 60, 4, 60),
        (1, "AAA", "2013J", 1, 61, 100, 61),
        (1, "BBB", "2014B", 1, 58, 5, 58),
        (1, "BBB", "2014B", 1, 59, 100, 59),
        (5, "BBB", "2014B", 1, 0, 7, 0),
        (6, "ZZZ", "2013J", 1, 1, 9, 1),  # no matching row in courses, so no cutoff
    ],
}

EXPECTED_FEATURES = [
    (
        1,
        "1_AAA_2013J",
        -30,
        1,
        0,
        "North",
        9,
        3,
        0,
        60,
        0,
        12,
        3,
        1,
        70.0,
        0,
        "AAA",
        "2013J",
    ),
    (
        0,
        "1_BBB_2014B",
        -10,
        1,
        0,
        "North",
        9,
        3,
        0,
        60,
        1,
        5,
        1,
        0,
        None,
        1,
        "BBB",
        "2014B",
    ),
    (
        0,
        "2_AAA_2013J",
        -5,
        0,
        -1,
        "South",
        10,
        0,
        1,
        30,
        0,
        0,
        0,
        0,
        None,
        0,
        "AAA",
        "2013J",
    ),
    (
        1,
        "5_BBB_2014B",
        3,
        0,
        1,
        "South",
        -1,
        4,
        0,
        120,
        2,
        7,
        1,
        1,
        90.0,
        0,
        "BBB",
        "2014B",
    ),
    (
        1,
        "6_ZZZ_2013J",
        -1,
        None,
        0,
        "North",
        0,
        2,
        0,
        60,
        0,
        0,
        0,
        0,
        None,
        0,
        "ZZZ",
        "2013J",
    ),
]
