"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from earlyrisk import TableStore, reports
from earlyrisk.columns import COURSE_KEY
from earlyrisk.reports.estimates import estimate_distinct_students
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def busy_log(spark):
    """A skewed click log with far more students than a sketch retains.

    One student has a third of the rows, and two are near the heavy-hitter threshold.
    """
    student_id_expr = """case when id % 3 = 0 then 1 when id % 300 = 1 then 2 when id % 1200 = 2 then 3
                      when id % 30 = 5 then null else 10 + id % 120001 end"""
    return spark.range(0, 300_000, numPartitions=6).selectExpr(
        f"{student_id_expr} as id_student",
        "if(id % 7 = 0, 'A', 'B') as code_module",
        "if(id % 11 = 0, null, '2020A') as code_presentation",
        "id % 400 as id_site",
        "int(id % 13) - 6 as date",
        "1 as sum_click",
    )


def test_distinct_student_estimates_are_within_tolerance_and_match_stored_sketches(
    spark, busy_log, tmp_path
):
    estimates_df = reports.approx_active_learners(
        spark, {"student_vle": busy_log}, tmp_path
    )
    clicks = busy_log.toPandas().dropna().assign(week=lambda pdf: pdf["date"] // 7)
    assert dict(estimates_df.groupBy("scope").count().collect()) == {
        "all": 1,
        "module": 2,
        "course": 2,
        "week": 4,
    }
    for row in estimates_df.collect():
        group = clicks
        for column in (*COURSE_KEY, "week"):
            group = (
                group if row[column] is None else group[group[column] == row[column]]
            )
        assert row.n_rows == len(group)
        assert row.students == pytest.approx(group["id_student"].nunique(), rel=0.05)
    sketches_df = TableStore(spark, tmp_path).read("weekly_learner_sketches")
    assert collect_sorted(estimate_distinct_students(sketches_df)) == collect_sorted(
        estimates_df
    )

    duplicated_estimates_df = reports.approx_active_learners(
        spark, {"student_vle": busy_log.union(busy_log).repartition(5)}
    )
    assert collect_sorted(duplicated_estimates_df.drop("n_rows")) == collect_sorted(
        estimates_df.drop("n_rows")
    )


def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(spark, busy_log):
    clicks = busy_log.toPandas()
    heavy_hitters = reports.approx_heavy_hitters(
        spark, {"student_vle": busy_log}
    ).toPandas()
    assert heavy_hitters.groupby("dimension")["id"].agg(set).to_dict() == {
        "id_student": {1, 2},
        "id_site": set(range(400)),
    }
    for row in heavy_hitters.itertuples():
        assert row.n_total == clicks[row.dimension].count()
        assert (
            abs(row.est_rows - (clicks[row.dimension] == row.id).sum())
            <= 0.001 * row.n_total
        )


def test_empty_log_returns_no_heavy_hitters_or_active_students(spark, busy_log):
    empty_tables = {"student_vle": busy_log.where("id_site < 0")}
    assert reports.approx_heavy_hitters(spark, empty_tables).collect() == []
    assert reports.approx_active_learners(spark, empty_tables).collect() == []
