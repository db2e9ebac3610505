"""Synthetic school tables covering the edge cases that the column types allow."""

from __future__ import annotations

import random
from math import nan

from earlyrisk.settings import AGE_LEVELS, EDUCATION_LEVELS, IMD_LEVELS
from tests.support import Rows

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
SHARED_ACCOUNT_ID = 7

COURSES = [
    ("ART", "2021B", 240),
    ("ART", "2022D", 234),
    ("ART", "2023A", 230),
    ("art", "2022D", 269),
    ("BIO", "2021B", None),
    ("BIO", "2023A", 256),
    ('Ünï, "x"', "2021B", 250),
    ("EMPTY", "2021B", 0),
]
UNKNOWN_COURSE = ("ZZZ", "2022D")
# The last two values sort differently by code point than by UTF-16 code unit.
REGIONS = [
    None,
    "North",
    "north",
    "North ",
    "H\N{LATIN SMALL LETTER O WITH DIAERESIS}ll",
    "Ho\N{COMBINING DIAERESIS}ll",
    "East, Isles",
    'a "b" \\',
    "two\nlines",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]


def build_edge_case_tables() -> dict[str, Rows]:
    choice = random.Random(5).choice
    courses = [course[:2] for course in COURSES[:-1]] + [UNKNOWN_COURSE]
    student_ids = [SHARED_ACCOUNT_ID, -3, 0, 2**63 - 1, *range(100, 160)]
    days = [
        *range(-10, 70),
        58,
        59,
        60,
        61,
        63,
        64,
        -64,
        -65,
        120,
        180,
        250,
        None,
        INT_MIN,
        INT_MAX,
    ]
    courses_with_cutoff = [course[:2] for course in COURSES if course[2]]
    sampled_keys = {
        (choice(student_ids), *choice(courses + courses_with_cutoff * 3))
        for _ in range(220)
    }
    enrolment_keys = sorted(sampled_keys | {(SHARED_ACCOUNT_ID, *courses[0])})
    assessment_types = ["TMA", "TMA", "CMA", "Exam", "exam", None]
    weights = [0.0, 2.5, 10.0, 30.0, None, nan]

    assessments = [
        (
            assessment_id,
            *course,
            choice(assessment_types),
            choice(days),
            choice(weights),
        )
        for assessment_id, course in enumerate(
            [*courses * 5, (None, "2021B"), ("ART", None)]
        )
    ]
    sites = [
        (
            site_id,
            *course,
            choice(["page", "Page", "quiz", "unknown", None]),
            choice([1, None]),
            None,
        )
        for site_id, course in enumerate(
            [*courses * 4, (None, "2021B"), COURSES[-1][:2]]
        )
    ]
    student_info = [
        (
            *key,
            choice(["M", "F", "m", None]),
            choice(REGIONS),
            choice([*EDUCATION_LEVELS, "Other", None]),
            choice([*IMD_LEVELS, "10-20", "?", None]),
            choice([*AGE_LEVELS, "55<=", None]),
            choice([0, 0, 1, 2, -1, None]),
            choice([30, 60, INT_MAX, None]),
            choice(["N", "N", "n", None]),
            choice(["Pass", "Pass", "Distinction", "Fail", "Withdrawn", "pass", None]),
        )
        for key in enrolment_keys
    ]
    registrations = [
        (
            *key,
            choice([*range(-40, 3), None]),
            choice([None] * 12 + [-5, 0, 23, 58, 59, 60, 150, 240, 400]),
        )
        for key in [*enrolment_keys[3:], (999, *courses[0])]
    ]
    submissions = [
        (
            assessment[0],
            choice([key[0]] * 20 + [None, 999]),
            choice(days),
            choice([0, 1, None]),
            score,
            choice(range(-5, 100)),
        )
        for key in enrolment_keys
        for assessment in [*assessments, (999, *key[1:])]
        if assessment[1:3] == key[1:] and choice([True, True, False])
        for score in [
            choice([*map(float, range(20, 101, 5)), 39.5, -1.0, 110.0, None, nan])
        ]
        * choice([1, 1, 1, 2])
    ]
    click_keys = [
        *enrolment_keys[10:],
        (None, *courses[0]),
        (999, *courses[1]),
        (100, None, "2021B"),
        (100, "ART", None),
    ]
    click_keys += [(SHARED_ACCOUNT_ID, *courses[0])] * (len(click_keys) // 2)
    clicks = [
        (
            *key,
            choice([*range(len(sites)), 999, None]),
            choice(days),
            choice([*range(9), None]),
            choice(range(-5, 100)),
        )
        for key in click_keys
        for _ in range(choice(range(30)))
    ]
    clicks += clicks[::20] + [(*enrolment_keys[11], 0, 5, INT_MAX, 5)] * 3
    return {
        "courses": COURSES,
        "assessments": assessments,
        "vle": sites,
        "student_info": student_info,
        "student_registration": registrations,
        "student_assessment": submissions,
        "student_vle": clicks,
        "csv_lines": to_csv_line_rows(EXPORTS),
    }


def to_csv_line_rows(files: dict[tuple[int, str], list[str]]) -> Rows:
    """Convert files to ``csv_lines`` rows, in reverse order and with non-consecutive line numbers."""
    rows = [
        (*file_key, 3 + 2 * i, line)
        for file_key, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rows[::-1]


# Synthetic CSV exports with intentionally malformed lines.
EXPORTS = {
    (1, "studentInfo.csv"): [
        "id_student,code_module,code_presentation,region,studied_credits,region,tutor_note",
        "1,ART,2022D,North,60,ignored,",
        '2,ART,2022D,"East, ""Isles""",60.0,,"' + 'long "" note, ' * 2000 + '"',
        "+003,ART,2022D, padded ,-30",
        "",
        '4,ART,2022D,"NA",?',
        "5,ART,2022D,?,2147483648",
        "6,ART,2022D,back\\slash,60.5",
        '7,ART,2022D,"cut off',
        '8,ART,2022D,in"side,60',
        "9,ART,2022D,a,60,b,c,too many",
        "1,ART,2022D,South,90",
        "NULL,ART,2022D,North,60",
        "id_student,code_module,code_presentation,region,studied_credits,region,tutor_note",
    ],
    (4, "studentInfo.csv"): [
        '"code_presentation","id_student","code_module","final_result"',
        '"2022D","1","ART","Pass"',
        '"2022D","1","art",""',
        '"2022D"," 2","ART","Pass"',
        '"2022D","9223372036854775807","ART","None"',
        '"2022D","9223372036854775808","ART","Fail"',
    ],
    (1, "studentVLE.csv"): [
        "id_student,code_module,code_presentation,id_site,date,sum_click",
        "1,ART,2022D,5,-3,2147483647",
        "1,ART,2022D,5,-3,2147483647",
        "1,007,1e3,5,4.0,2",
        "1,a/b=c%,,5,4",
        "1," + "ü" * 300 + ",2022D",
        "1,ART,2022D,5,many,1",
        "1,ART,2022D,5,٣,1",
        '1,ART,2022D,5,4,"1',
    ],
    (1, "studentVle.csv"): ["sum_click,code_module", "nan,ART", "4,ART"],
    (2, "studentVle.csv"): ['id_student,"broken', "1,2"],
    (3, "studentVLE.csv"): ["id_student,sum_click"],
    (2, "courses.csv"): ["", "x", "x,y"],
    (2, "Courses.csv"): [
        "code_module,a,b,c,d,e,f",
        "1,1.,.5,1e5,.,,99999999999999999999",
        "2,-2,+1E-3,7,1,NA,1",
    ],
    (5, "notes.txt"): ["just one line"],
}
