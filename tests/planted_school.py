"""Synthetic school data with a known signal for model tests, appended to the edge-case tables. All data is fictitious.

Each student has a latent ability that drives the final result. It correlates strongly
with assessment scores and weakly with clicks, and is independent of demographics.
"""

from __future__ import annotations

import random

from tests.awkward_school import build_edge_case_tables
from tests.support import Rows

COURSES = [
    (module, presentation)
    for module in ("GEO", "LAW")
    for presentation in ("2021B", "2022D", "2023A")
]
DUE_DAYS = (15, 35, 55, 90, 115, 150, 175)


def build_synthetic_tables(num_students: int = 1200) -> dict[str, Rows]:
    rng = random.Random(8)
    tables = {name: list(rows) for name, rows in build_edge_case_tables().items()}
    demographics = [row[3:-1] for row in tables["student_info"]]
    assessment_ids = {
        (course, day): 1000 + 200 * course_idx + day
        for course_idx, course in enumerate(COURSES)
        for day in DUE_DAYS
    }
    tables["courses"] += [(*course, 240) for course in COURSES]
    tables["assessments"] += [
        (assessment_id, *course, "TMA", day, 10.0)
        for (course, day), assessment_id in assessment_ids.items()
    ]

    for student_id in range(10_000, 10_000 + num_students):
        ability = rng.gauss()
        for course in rng.sample(COURSES, 2):
            result = "Pass" if ability + rng.gauss(0, 0.4) > -0.4 else "Fail"
            observed_result = result if rng.random() < 0.9 else None
            tables["student_info"].append(
                (student_id, *course, *rng.choice(demographics), observed_result)
            )
            tables["student_registration"].append(
                (student_id, *course, rng.randrange(-40, 3), None)
            )
            for day in rng.sample(DUE_DAYS, 6):
                score = float(round(62 + 12 * ability + rng.gauss(0, 12)))
                tables["student_assessment"].append(
                    (assessment_ids[course, day], student_id, day, 0, score, day)
                )
            for day in rng.choices(
                range(-10, 180), k=max(round(20 + 2 * ability + rng.gauss(0, 4)), 0)
            ):
                tables["student_vle"].append(
                    (student_id, *course, 0, day, rng.randrange(1, 9), day)
                )
    return tables
