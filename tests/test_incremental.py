"""Tests for applying incremental loads to the stored feature table."""

import pytest

from earlyrisk import Catalog, Settings, TableStore, features
from earlyrisk.columns import ID_COL
from earlyrisk.errors import InputError
from earlyrisk.features.incremental import (
    INCREMENTAL_TABLE,
    LOAD_STARTS,
    IncrementalFeatures,
    build_arrival_filters,
)
from tests.support import (
    Stop,
    to_dataframes,
    sort_rows,
    collect_sorted,
    fail_before_commit,
)
from tests.tiny_school import EXPECTED_FEATURES, TABLES

EXPECTED_FINAL_ROWS = sort_rows(
    (*row, last_load)
    for row, last_load in zip(EXPECTED_FEATURES, [3, 2, None, 2, None])
)


@pytest.fixture
def run_load(spark, tmp_path):
    """Return a function that applies one load as a separate run, with a new store instance and only that load's rows."""
    tables = to_dataframes(spark, TABLES)
    clicks_df = tables.pop("student_vle")
    submissions_df = tables.pop("student_assessment")

    def run(load):
        arrival_filter = build_arrival_filters(LOAD_STARTS)[load - 1]
        incremental = IncrementalFeatures(
            Catalog(spark, tables), TableStore(spark, tmp_path)
        )
        incremental.apply(
            load,
            clicks_df.filter(arrival_filter),
            submissions_df.filter(arrival_filter),
        )
        return incremental

    return run


def test_loads_are_idempotent_and_order_independent(run_load):
    for load in (3, 1, 3, 2, 1):
        incremental = run_load(load)
    assert incremental.applied_loads == [3, 1, 2]
    assert collect_sorted(incremental.features()) == EXPECTED_FINAL_ROWS


def test_load_retried_after_failed_commit_is_counted_once(spark, run_load, tmp_path):
    rows_after_first_load = collect_sorted(run_load(1).features())
    with fail_before_commit(), pytest.raises(Stop):
        run_load(2)
    assert collect_sorted(run_load(1).features()) == rows_after_first_load
    assert (
        collect_sorted(
            features.incremental_feature_upsert(
                spark, to_dataframes(spark, TABLES), tmp_path
            )
        )
        == EXPECTED_FINAL_ROWS
    )


def test_later_load_writes_only_affected_enrolments(spark, run_load, tmp_path):
    run_load(1)
    run_load(3)
    written_df = spark.read.parquet(
        TableStore(spark, tmp_path).folder(INCREMENTAL_TABLE)
    )
    assert collect_sorted(written_df.select(ID_COL)) == [("1_AAA_2013J",)]


def test_upsert_matches_full_rebuild_as_source_tables_grow(spark, tmp_path):
    duplicate_click = (1, "AAA", "2013J", 1, 10, 3, 10)
    late_final_load_click = (5, "BBB", "2014B", 1, 2, 11, 200)
    clicks = sorted(
        [*TABLES["student_vle"], duplicate_click, late_final_load_click],
        key=lambda row: row[-1],
    )
    submissions = sorted(TABLES["student_assessment"], key=lambda row: row[-1])
    # Snapshots: empty; part of load 1, split between duplicate rows of one day; half of load 2; most of load 3; all rows.
    snapshots = [
        (0, 0, []),
        (4, 2, [1]),
        (6, 4, [1, 2]),
        (10, 8, [1, 2, 3]),
        (11, 8, [1, 2, 3]),
    ]
    for n_clicks, n_submissions, expected_loads in snapshots:
        snapshot = {
            **TABLES,
            "student_vle": clicks[:n_clicks],
            "student_assessment": submissions[:n_submissions],
        }
        tables = to_dataframes(spark, snapshot)
        rebuilt_df = features.enrolment_features(spark, tables, tmp_path)
        incremental_df = features.incremental_feature_upsert(spark, tables, tmp_path)
        assert collect_sorted(incremental_df.drop("last_load")) == collect_sorted(
            rebuilt_df
        )
        assert TableStore(spark, tmp_path).notes["applied_loads"] == expected_loads


def test_enrolments_added_updated_or_unregistered_later_keep_their_events(
    spark, tmp_path
):
    _, second_row, *other_rows = TABLES["student_info"]
    active_registrations = [(*row[:4], None) for row in TABLES["student_registration"]]
    initial_tables = {
        **TABLES,
        "student_info": [(*second_row[:-1], None), *other_rows],
        "student_registration": active_registrations,
    }
    features.incremental_feature_upsert(
        spark, to_dataframes(spark, initial_tables), tmp_path
    )
    assert (
        collect_sorted(
            features.incremental_feature_upsert(
                spark, to_dataframes(spark, TABLES), tmp_path
            )
        )
        == EXPECTED_FINAL_ROWS
    )
    for overrides in ({"settings": Settings(cutoff_pct=50)}, {"load_starts": [10]}):
        with pytest.raises(InputError, match="was built with other load"):
            features.incremental_feature_upsert(
                spark, to_dataframes(spark, TABLES), tmp_path, **overrides
            )
