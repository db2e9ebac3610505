"""Tests for the logistic, rule, clustering and ability models, using direct NumPy solutions as a reference."""

import numpy as np
import pandas as pd
import pytest

from earlyrisk import models
from earlyrisk.models.ability import compute_adjusted_scores
from earlyrisk.session import create_small_df
from earlyrisk.sql import load_standalone_sql
from tests.support import to_dataframes, run_sql
from tests.tiny_school import TABLES


def standardise(pdf, train_pdf):
    return (
        (pdf - train_pdf.mean()) / train_pdf.std().where(train_pdf.nunique() > 1)
    ).fillna(0)


@pytest.fixture
def all_pass(spark):
    tables = to_dataframes(spark, TABLES)
    return {
        **tables,
        "student_info": tables["student_info"].where("final_result = 'Pass'"),
    }


@pytest.mark.parametrize(
    "job",
    [models.logistic_baseline, models.logistic_risk_reasons, models.risk_rules_tree],
)
def test_single_class_input_returns_no_rows(spark, all_pass, job):
    assert job(spark, all_pass).collect() == []


@pytest.mark.parametrize("last_student, points", [(0, 0), (1, 1), (6, 2)])
def test_clustering_handles_fewer_points_than_clusters(
    spark, all_pass, last_student, points
):
    tables = {
        **all_pass,
        "student_info": all_pass["student_info"].where(f"id_student <= {last_student}"),
    }
    clusters_df = models.enrolment_clusters(spark, tables).orderBy("cluster")
    assert clusters_df.select("cluster", "distance").collect() == [
        (cluster, 0.0) for cluster in range(points)
    ]


def assert_is_ridge_solution(actual_df, scores_pdf):
    ids = scores_pdf[["id_student", "id_assessment"]].astype(str)
    design = pd.get_dummies(ids, prefix=["student", "assessment"], dtype=float)
    mean = scores_pdf["score"].mean()
    effects = np.linalg.solve(
        design.T @ design + 3 * np.eye(design.shape[1]),
        design.T @ (scores_pdf["score"] - mean),
    )
    rows_by_name = {f"{row.kind}_{row.id}": row for row in actual_df.collect()}
    assert {
        name: row.n_scores for name, row in rows_by_name.items()
    } == design.sum().to_dict()
    assert [rows_by_name[name].adjusted_score for name in design] == pytest.approx(
        mean + effects, abs=1e-5
    )


def test_ability_difficulty_fit_converges_to_ridge_solution(spark, awkward_school):
    sql = f"FROM ({load_standalone_sql('early_submissions')}) WHERE id_student IS NOT NULL"
    scores_pdf = run_sql(sql, awkward_school).to_pandas()
    assert_is_ridge_solution(
        models.ability_difficulty_fit(spark, awkward_school), scores_pdf
    )


def test_adjusted_scores_converge_with_skewed_student_key(spark):
    rows = [(0, i % 4, 90.0 - i % 7) for i in range(6000)]
    for student_id in range(1, 30):
        rows += [
            (student_id, assessment_id, 30.0 + student_id + 5 * assessment_id)
            for assessment_id in range(student_id % 3, 6, 2)
        ]
    scores_df = create_small_df(
        spark, rows, "id_student bigint, id_assessment bigint, score double"
    )
    assert_is_ridge_solution(compute_adjusted_scores(scores_df), scores_df.toPandas())
    assert compute_adjusted_scores(scores_df.limit(0)).collect() == []
