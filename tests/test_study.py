"""End-to-end tests of the study with the full-size forest, interrupted and resumed twice."""

from unittest.mock import patch

import numpy as np
import pytest

from earlyrisk import Catalog, Settings, TableStore, study
from earlyrisk.columns import ID_COL, NUMERIC_PREDICTORS
from earlyrisk.errors import InputError, SchemaError
from earlyrisk.models.forest import PROBABILITY_COL, RiskForest
from earlyrisk.sources.schemas import STUDY_TABLES
from tests.support import Stop, collect_sorted


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


@pytest.fixture(scope="module")
def sizes(spark, school, output):
    for step in ("missing_before_and_after", "importance_table"):
        with patch.object(study, step, side_effect=Stop), pytest.raises(Stop):
            study.full_study_run(spark, school, output)
    return study.full_study_run(spark, school, output).collect()


@pytest.fixture(scope="module")
def store(spark, output, sizes):
    return TableStore(spark, output)


def test_results_are_written_once_and_match_reported_sizes(sizes, store, output):
    assert len(sizes) == 17
    for name, n_rows, n_columns in sizes:
        assert (n_rows, n_columns) == store.read(name).toArrow().shape
    for name in [study.FOREST_FOLDER, *[row.result_name for row in sizes]]:
        assert len(list((output / name).iterdir())) == 1


def test_saved_forest_reproduces_stored_scores(spark, store):
    forest = RiskForest.load(spark, store.folder(study.FOREST_FOLDER))
    assert (
        forest.model.getNumTrees == 100
        and forest.space.names[:13] == NUMERIC_PREDICTORS
    )
    expected_df = (
        store.read("risk_model").where("side = 'test'").select(ID_COL, PROBABILITY_COL)
    )
    test_df = store.read("enrolment_features").join(expected_df, ID_COL, "left_semi")
    assert collect_sorted(
        forest.score(test_df).select(ID_COL, PROBABILITY_COL)
    ) == collect_sorted(expected_df)


def test_importances_sum_to_one_and_rank_early_predictors_in_top_five(store):
    ranking = store.read("forest_importances").orderBy("position").toPandas()
    assert (
        ranking["importance"].sum() == pytest.approx(1)
        and ranking["importance"].is_monotonic_decreasing
    )
    assert (
        ranking["reported"].dropna().tolist()
        == ranking["importance"][:10].round(3).tolist()
    )
    top_features = set(ranking["feature"][:5])
    assert "early_weighted_avg_score" in top_features and top_features & {
        "sum_click",
        "days_clicked",
    }


def test_rejects_resume_with_different_input_or_settings(
    spark, school, small_school, output, sizes
):
    with pytest.raises(InputError, match="other input"):
        study.full_study_run(spark, small_school, output)
    with pytest.raises(InputError, match="other settings"):
        study.full_study_run(spark, school, output, Settings(cutoff_pct=50))


def test_validates_input_schema_before_writing(spark, school, tmp_path):
    tables = Catalog(spark, school).open(*STUDY_TABLES)
    with pytest.raises(SchemaError, match="activity_type is missing"):
        study.full_study_run(
            spark, {**tables, "vle": tables["vle"].drop("activity_type")}, tmp_path
        )
    assert not list(tmp_path.iterdir())
