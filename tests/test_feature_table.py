"""Tests for the feature table against hand-computed expected rows."""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from earlyrisk import Settings, TableStore, features, models, reports
from earlyrisk.columns import FEATURE_COLUMNS, ID_COL
from earlyrisk.errors import (
    DuplicateBinEdgesError,
    MissingTableError,
    DuplicateEnrolmentError,
    SchemaError,
)
from earlyrisk.features.core import FEATURES_TABLE
from earlyrisk.settings import COMMON_ALIASES, DEFAULTS
from earlyrisk.sources.folders import HadoopFolder
from tests.support import Stop, to_dataframes, sort_rows, collect_sorted
from tests.tiny_school import EXPECTED_FEATURES, TABLES


@pytest.fixture(scope="module")
def tiny(spark):
    return to_dataframes(spark, TABLES)


def test_feature_table_is_stored_with_expected_column_order(spark, tiny, tmp_path):
    features.enrolment_features(spark, tiny, tmp_path)
    stored_df = TableStore(spark, tmp_path).read(FEATURES_TABLE)
    assert stored_df.columns == FEATURE_COLUMNS
    assert collect_sorted(stored_df) == sort_rows(EXPECTED_FEATURES)


@given(
    st.lists(
        st.tuples(st.integers(1, 7), st.integers(61, 2**31 - 1), st.integers(0, 100)),
        min_size=1,
    )
)
def test_events_after_cutoff_are_ignored(spark, events):
    post_cutoff_rows = {
        "student_vle": [
            (student, "AAA", "2013J", 1, day, amount, 0)
            for student, day, amount in events
        ],
        "student_assessment": [
            (1, student, day, 0, float(amount), 0) for student, day, amount in events
        ],
    }
    tables = to_dataframes(
        spark,
        {name: rows + post_cutoff_rows.get(name, []) for name, rows in TABLES.items()},
    )
    assert collect_sorted(features.enrolment_features(spark, tables)) == sort_rows(
        EXPECTED_FEATURES
    )


def test_duplicate_enrolment_raises_and_preserves_stored_table(spark, tiny, tmp_path):
    features.enrolment_features(spark, tiny, tmp_path)
    duplicated_df = tiny["student_registration"].union(
        tiny["student_registration"].filter("id_student = 5")
    )
    with pytest.raises(DuplicateEnrolmentError, match="5_BBB_2014B"):
        features.enrolment_features(
            spark, {**tiny, "student_registration": duplicated_df}, tmp_path
        )
    assert collect_sorted(
        TableStore(spark, tmp_path).read(FEATURES_TABLE)
    ) == sort_rows(EXPECTED_FEATURES)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tiny):
    invalid_df = (
        tiny["student_vle"]
        .drop("sum_click")
        .withColumn("date", col("date").cast("string"))
    )
    with pytest.raises(
        SchemaError, match="student_vle.*date is string, not int; sum_click is missing"
    ):
        features.enrolment_features(spark, {**tiny, "student_vle": invalid_df})


def test_missing_table_raises_with_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="student_info"):
        features.encoded_enrolments(spark, tmp_path)


def test_extra_columns_and_column_order_are_ignored(spark, tiny):
    reordered_tables = {
        name: df.select(lit("x").alias("note"), *reversed(df.columns))
        for name, df in tiny.items()
    }
    assert collect_sorted(
        features.enrolment_features(spark, reordered_tables)
    ) == sort_rows(EXPECTED_FEATURES)


@pytest.mark.parametrize(
    "match, added", [(False, []), (True, [("nan_AAA_2013J", -7, 0)])]
)
def test_null_join_keys_match_only_when_enabled_and_never_match_events(
    spark, match, added
):
    null_key_rows = {
        "student_info": [(None, *TABLES["student_info"][0][1:])],
        "student_registration": [(None, "AAA", "2013J", -7, None)],
        "student_vle": [(None, "AAA", "2013J", 1, 1, 5, 1)],
    }
    tables = to_dataframes(
        spark,
        {name: rows + null_key_rows.get(name, []) for name, rows in TABLES.items()},
    )
    features_df = features.enrolment_features(
        spark, tables, settings=Settings(null_keys_match=match)
    )
    has_null_key = col(ID_COL).startswith("nan")
    assert collect_sorted(features_df.filter(~has_null_key)) == sort_rows(
        EXPECTED_FEATURES
    )
    assert (
        collect_sorted(
            features_df.filter(has_null_key).select(
                ID_COL, "date_registration", "sum_click"
            )
        )
        == added
    )


def test_aliases_normalise_misspelt_levels(spark, tiny):
    encoded_df = features.encoded_enrolments(
        spark, tiny, Settings(level_aliases=COMMON_ALIASES)
    )
    assert collect_sorted(
        encoded_df.filter("id_student in (2, 5)").select(
            "id_student", "age_band", "imd_band"
        )
    ) == [
        (2, 2, 10),
        (5, 1, 1),
    ]


@pytest.mark.parametrize("pct", [10, 50])
def test_multi_cutoff_features_match_single_cutoff_build(spark, tiny, pct):
    multi_cutoff_df = (
        features.features_at_cutoffs(spark, tiny)
        .filter(f"cutoff_pct = {pct}")
        .drop("cutoff_pct")
    )
    single_cutoff_df = features.enrolment_features(
        spark, tiny, settings=replace(DEFAULTS, cutoff_pct=pct)
    )
    assert collect_sorted(multi_cutoff_df) == collect_sorted(single_cutoff_df)


def test_late_arriving_rows_are_excluded_from_point_in_time_features(spark, tiny):
    assert collect_sorted(features.late_arrival_leakage(spark, tiny)) == [
        ("1_AAA_2013J", 1, 1, 12, 9, 3, 3, 70.0, 40.0, 0, 0)
    ]


def test_streaks_and_gaps_span_day_block_boundaries(spark, tiny):
    active_days = {1: [3, 4, 9, 9], 2: [-2, -1, 0, 1, 60], 3: [60]}
    clicks = [
        (student, "AAA", "2013J", 1, day, 0, 0)
        for student in active_days
        for day in active_days[student]
    ]
    gaps = features.inactivity_gaps(
        spark, {**tiny, **to_dataframes(spark, {"student_vle": clicks})}
    )
    assert collect_sorted(gaps.drop("code_module", "code_presentation")) == [
        (1, 3, 9, 2, 4, 51),
        (2, -2, 60, 4, 58, 0),
        (3, 60, 60, 1, 0, 0),
    ]


def test_counts_missed_and_late_submissions(spark, tiny):
    timeliness = features.submission_timeliness(spark, tiny).filter(
        "code_module = 'AAA' and id_student <= 3"
    )
    assert collect_sorted(timeliness.drop("code_module", "code_presentation")) == [
        (1, 2, 2, 0, 1, 2),
        (2, 2, 1, 1, 1, 2),
        (3, 2, 0, 2, 0, 0),
    ]


def test_outcome_rates_do_not_require_unused_tables(spark, tiny):
    without_clicks = {name: df for name, df in tiny.items() if name != "student_vle"}
    assert collect_sorted(reports.rate_by_early_failure(spark, without_clicks)) == [
        (0, 1, 3, 0.25, 0.75),
        (1, 1, 0, 1.0, 0.0),
    ]


def test_one_hot_encoding_reuses_stored_feature_space(spark, tiny, tmp_path):
    first_run_df = models.one_hot_features(spark, tiny, tmp_path)
    # East is the dropped reference category, even though its only enrolment is not in the feature table.
    indicators = (
        first_run_df.filter("feature_index >= 13")
        .select("feature_index", "feature")
        .distinct()
    )
    assert [name for _, name in collect_sorted(indicators)][:2] == [
        "region_North",
        "region_South",
    ]
    subset_tables = {
        **tiny,
        "student_info": tiny["student_info"].filter("id_student = 5"),
    }
    assert collect_sorted(
        models.one_hot_features(spark, subset_tables, tmp_path)
    ) == collect_sorted(first_run_df.filter(f"{ID_COL} = '5_BBB_2014B'"))


def test_duplicate_quartile_edges_raise(spark, tiny):
    with pytest.raises(
        DuplicateBinEdgesError,
        match=r"two edges are equal in \[0.0, 0.0, 5.0, 7.0, 12.0\]",
    ):
        reports.click_quartile_bins(spark, tiny)


def test_new_export_overwrites_previous_export(spark, tiny, tmp_path):
    features.combined_csv_export(spark, tiny, tmp_path)
    subset_tables = {
        **tiny,
        "student_info": tiny["student_info"].filter("id_student = 5"),
    }
    assert collect_sorted(
        features.combined_csv_export(spark, subset_tables, tmp_path).select(ID_COL)
    ) == [("5_BBB_2014B",)]
    published_df = spark.read.csv(str(tmp_path / "combined_csv"), header=True)
    assert (collect_sorted(published_df.select(ID_COL)), len(published_df.columns)) == (
        [("5_BBB_2014B",)],
        23,
    )


def test_interrupted_export_preserves_previous_export(
    spark, tiny, tmp_path, monkeypatch
):
    features.combined_csv_export(spark, tiny, tmp_path)
    files_before = {path: path.read_bytes() for path in tmp_path.glob("combined_csv/*")}
    original_rename = HadoopFolder.rename

    def fail_before_commit(folder, name, new_name):
        if name.startswith("_draft"):
            raise Stop
        original_rename(folder, name, new_name)

    monkeypatch.setattr(HadoopFolder, "rename", fail_before_commit)
    with pytest.raises(Stop):
        features.combined_csv_export(spark, tiny, tmp_path)
    assert {
        path: path.read_bytes() for path in tmp_path.glob("combined_csv/*")
    } == files_before
