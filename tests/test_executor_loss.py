"""Tests that results are unchanged when shuffle output and cached blocks are lost mid-job."""

from functools import partial

import pytest

from earlyrisk import ForestSettings, Settings, features, ingest, models
from tests.support import assert_same_rows, losing_the_executor


@pytest.mark.parametrize(
    "job",
    [
        features.course_relative_features,
        ingest.csv_enrolment_upsert,
        partial(models.risk_model, settings=Settings(forest=ForestSettings(trees=10))),
    ],
)
def test_recomputation_after_executor_loss_gives_same_result(
    spark, awkward_school, many_partitions, job
):
    expected = job(spark, awkward_school).collect()
    with losing_the_executor(spark):
        assert_same_rows(job(spark, awkward_school).collect(), expected)
