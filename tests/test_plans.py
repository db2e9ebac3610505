"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count

from earlyrisk import Catalog, features, quality, reports
from earlyrisk.columns import CLICK_PREDICTORS, ENROLMENT_KEY
from earlyrisk.plans import early
from earlyrisk.plans.enrolments import build_feature_table
from earlyrisk.session import materialize
from earlyrisk.settings import DEFAULTS
from earlyrisk.sources import csv_lines
from tests.support import get_query_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_table_scans(df, table_name):
    """Return the formatted plan sections that describe scans of the given table."""
    plan_nodes = get_query_plan(df, "formatted").split("\n\n")
    return [
        node
        for node in plan_nodes
        if re.search(rf"Location: .*/{table_name}\.parquet", node)
    ]


@pytest.mark.parametrize(
    "job",
    [
        features.combined_enrolments,
        features.features_at_cutoffs,
        features.late_arrival_leakage,
        features.activity_type_engagement,
        features.inactivity_gaps,
        features.prior_history_features,
        quality.filter_funnel,
        quality.key_integrity_audit,
        quality.table_summary,
        reports.approx_heavy_hitters,
        reports.resource_reach,
        reports.weekly_engagement_by_outcome,
    ],
)
def test_click_log_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, small_school, job
):
    result_df = job(spark, small_school)
    assert len(get_table_scans(result_df, "student_vle")) == 1
    assert not re.search("Python|Cartesian|NestedLoop", get_query_plan(result_df))


def test_correlations_scan_click_log_once_and_aggregate_arrow_batches(
    spark, small_school
):
    result_df = reports.corr_numeric(spark, small_school)
    per_pair_plan, per_row_plan = get_query_plan(result_df).split("MapInArrow")
    assert len(get_table_scans(result_df, "student_vle")) == 1
    assert "Generate" not in per_row_plan and not re.search(
        "Python|Cartesian|NestedLoop", per_pair_plan + per_row_plan
    )


@pytest.mark.parametrize(
    "table, day", [("student_vle", "date"), ("student_assessment", "date_submitted")]
)
def test_event_scans_prune_columns_and_push_down_latest_cutoff(
    spark, small_school, table, day
):
    (scan,) = get_table_scans(
        build_feature_table(Catalog(spark, small_school), DEFAULTS), table
    )
    assert f"LessThanOrEqual({day}," in scan
    assert not re.search("id_site|is_banked|date_loaded", scan)


def test_sort_merge_joins_shuffle_each_input_once(spark, small_school):
    plan = get_query_plan(build_feature_table(Catalog(spark, small_school), DEFAULTS))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert (
        plan.count("SortMergeJoin"),
        shuffle_keys.count(ENROLMENT_KEY),
        len(shuffle_keys),
    ) == (3, 4, 5)


def test_tables_bucketed_by_enrolment_are_aggregated_and_joined_without_shuffle(
    spark, small_school
):
    tables = Catalog(spark, small_school).open(
        "courses", "student_info", "student_registration", "student_vle"
    )
    for name in tables.keys() - {"courses"}:
        tables[name].write.bucketBy(4, *ENROLMENT_KEY).saveAsTable(name)
        tables[name] = spark.table(name)
    plan = get_query_plan(
        build_feature_table(Catalog(spark, tables), DEFAULTS, CLICK_PREDICTORS)
    )
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan


def test_report_does_not_scan_unused_event_tables(spark, small_school):
    rates_df = reports.rate_by_module(spark, small_school)
    assert not get_table_scans(rates_df, "student_vle") and not get_table_scans(
        rates_df, "student_assessment"
    )


def test_hot_key_is_pre_aggregated_to_one_row_per_day_block(spark):
    clicks_df = spark.range(100_000).selectExpr(
        "1L as id_student", "int(id % 90) - 20 as date", "2 as sum_click"
    )
    blocks_df = early.aggregate_click_blocks(clicks_df, ["id_student"])
    assert "partial_bit_or" in get_query_plan(blocks_df)
    assert blocks_df.agg(
        count("*"), F.sum(bit_count("day_mask")), F.sum("sum_click")
    ).first() == (3, 90, 200_000)


def test_csv_header_detection_does_not_sort_lines(spark, small_school, monkeypatch):
    plans = []
    monkeypatch.setattr(
        csv_lines,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    assert not csv_lines.CsvLines(
        Catalog(spark, small_school)["csv_lines"]
    ).headers.isEmpty()
    assert plans and not any("Sort" in plan for plan in plans)
