"""Aggregations on high-cardinality keys scale shuffle partitions with input size and skip map-side aggregation."""

import re
from math import ceil

from earlyrisk import Catalog, quality, reports
from earlyrisk.operators import integrity
from earlyrisk.reports import courses
from tests.support import get_query_plan


def get_first_shuffle(df, column):
    """Return the partition count of the first shuffle after the scan of ``column``, and the plan between the two."""
    plan = get_query_plan(df)
    plan_above_scan = plan[
        : re.search(rf"FileScan parquet \[[^\]]*\b{column}#", plan).start()
    ]
    exchange_line, _, pre_shuffle_plan = plan_above_scan.rpartition(
        "Exchange hashpartitioning"
    )[2].partition("\n")
    return int(re.search(r", (\d+)\)", exchange_line)[1]), pre_shuffle_plan


def test_score_aggregation_partitions_scale_with_row_count(
    spark, small_school, monkeypatch
):
    monkeypatch.setattr(courses, "SCORES_PER_TASK", 10)
    num_partitions, pre_shuffle_plan = get_first_shuffle(
        reports.assessment_difficulty(spark, small_school), "score"
    )
    assert num_partitions == ceil(
        Catalog(spark, small_school)["student_assessment"].count() / 10
    )
    assert "Aggregate" not in pre_shuffle_plan


def test_click_audit_partitions_scale_with_row_count(spark, small_school, monkeypatch):
    monkeypatch.setattr(integrity, "ROWS_PER_TASK", 100)
    num_partitions, pre_shuffle_plan = get_first_shuffle(
        quality.key_integrity_audit(spark, small_school), "sum_click"
    )
    assert num_partitions == ceil(
        Catalog(spark, small_school)["student_vle"].count() / 100
    )
    assert "Aggregate" not in pre_shuffle_plan
