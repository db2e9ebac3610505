"""Tests for the streaming jobs on hand-written batches, with late and duplicate rows and failures before and after commit."""

import json
import re

import pytest
from pyspark.errors import StreamingQueryException

from earlyrisk import Catalog, ForestSettings, Settings, TableStore, streaming
from earlyrisk.columns import CLICK_PREDICTORS, ID_COL
from earlyrisk.models.forest import RiskForest
from earlyrisk.plans.model_input import prepare_model_input
from earlyrisk.session import create_small_df
from earlyrisk.sources import store as store_module
from earlyrisk.streaming import base, calendars
from tests.support import (
    Stop,
    to_dataframes,
    measure_bytes_read,
    sort_rows,
    get_query_plan,
    collect_sorted,
    fail_before_commit,
    write_table,
)
from tests.tiny_school import TABLES

A, B = ("AAA", "2013J"), ("BBB", "2014B")


class FailAfterCommit(TableStore):
    """A store that fails the job after a batch is committed but before Spark's checkpoint records it."""

    def _publish(self, changed, notes):
        super()._publish(changed, notes)
        raise Stop


def make_click(student_id, course, day, clicks, loaded=0):
    return (student_id, *course, 1, day, clicks, loaded)


def make_submission(student_id, assessment_id, day, score):
    return (assessment_id, student_id, day, 0, score, 0)


@pytest.fixture
def tables(spark):
    null_module_assessment = (6, None, "2013J", "TMA", 10, 5.0)
    return Catalog(
        spark,
        to_dataframes(
            spark,
            {**TABLES, "assessments": [*TABLES["assessments"], null_module_assessment]},
        ),
    )


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that runs a job on three batches, failing before the second commit and after the third."""

    def run(job_factory, **batches_by_table):
        def create_job(store_cls=TableStore):
            streams = [
                streaming.read_stream(spark, tmp_path / table, table)
                for table in batches_by_table
            ]
            return job_factory(*streams, store_cls(spark, tmp_path / "out"))

        def write_batch(batch_index):
            for table, batches in batches_by_table.items():
                write_table(
                    tmp_path / table / f"{batch_index}.parquet",
                    table,
                    batches[batch_index],
                )

        write_batch(0)
        create_job().catch_up()
        write_batch(1)
        with fail_before_commit(), pytest.raises(StreamingQueryException, match="Stop"):
            create_job().catch_up()
        create_job().catch_up()
        write_batch(2)
        with pytest.raises(StreamingQueryException, match="Stop"):
            create_job(FailAfterCommit).catch_up()
        job = create_job()
        job.catch_up()
        return job

    return run


def test_engagement_counts_distinct_days_across_batches(replay, tables):
    job = replay(
        lambda clicks_df, store: streaming.EngagementFeatures(clicks_df, tables, store),
        student_vle=[
            [
                make_click(1, A, 10, 3),
                make_click(2, B, 58, None),
                make_click(None, A, 1, 1),
            ],
            [
                make_click(1, A, 10, 3),
                make_click(1, A, 60, 4),
                make_click(2, B, 59, 100),
            ],
            [
                make_click(1, A, -3, 2, loaded=90),
                make_click(3, ("ZZZ", "2013J"), 1, 1),
                make_click(1, A, None, 9),
            ],
        ],
    )
    assert collect_sorted(job.result()) == [(1, *A, 12, 3, 60), (2, *B, 0, 1, 58)]


def test_assessment_features_accumulate(replay, tables):
    job = replay(
        lambda submissions_df, store: streaming.AssessmentFeatures(
            submissions_df, tables, store
        ),
        student_assessment=[
            [make_submission(1, 1, 20, 40.0), make_submission(1, 4, 10, 39.0)],
            [make_submission(1, 2, 60, 80.0), make_submission(1, 3, 30, 10.0)],
            [make_submission(1, 1, 20, 40.0), make_submission(2, 2, 61, 10.0)],
        ],
    )
    assert collect_sorted(job.result()) == [(1, *A, 3, 64.0, 0), (1, *B, 1, None, 1)]


def test_failure_alert_is_emitted_once_and_never_updated(replay, tables):
    job = replay(
        lambda submissions_df, store: streaming.FailureAlerts(
            submissions_df, tables, store
        ),
        student_assessment=[
            [
                make_submission(1, 2, 50, 39.0),
                make_submission(1, 2, 50, 39.0),
                make_submission(2, 1, 5, 40.0),
            ],
            [
                make_submission(1, 1, 5, 0.0),
                make_submission(2, 2, 55, 12.0),
                make_submission(3, 3, 5, 0.0),
            ],
            [
                make_submission(2, 1, 6, 1.0),
                make_submission(1, 4, 9, 20.0),
                make_submission(None, 1, 5, 0.0),
            ],
        ],
    )
    assert collect_sorted(job.result()) == [
        (1, *A, 2, 50, 39.0),
        (1, *B, 4, 9, 20.0),
        (2, *A, 2, 55, 12.0),
    ]


def test_daily_activity_counts_distinct_students_and_quarantines_late_or_incomplete_rows(
    replay,
):
    late_click = make_click(3, A, 5, 7, loaded=20)
    late_only_click = make_click(1, B, -70, 1)
    incomplete_click = make_click(1, A, None, 1)
    job = replay(
        streaming.CourseDailyActivity,
        student_vle=[
            [make_click(1, A, 5, 2), late_click, make_click(None, A, 5, 1)],
            [make_click(1, A, 5, 2), make_click(1, A, 6, None), incomplete_click],
            [
                make_click(1, A, 5, 2),
                make_click(2, A, 5, 3, loaded=19),
                late_only_click,
            ],
        ],
    )
    assert collect_sorted(job.result()) == [
        (*A, 5, 5, 10, 2, 1),
        (*A, 6, 1, 0, 1, 0),
        (*B, -70, 0, 0, 0, 1),
    ]
    expected_quarantined = [
        (*late_click, "too_late"),
        (*late_only_click, "too_late"),
        (*incomplete_click, "incomplete"),
    ]
    assert collect_sorted(job.store.read("set_aside")) == sort_rows(
        expected_quarantined
    )


def test_micro_batches_are_read_once_and_version_count_stays_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 2)
    for day in range(7):
        write_table(
            tmp_path / "in" / f"{day}.parquet",
            "student_vle",
            [make_click(1, A, day, 1), make_click(2, A, day, 1, 99)],
        )
    clicks_df = streaming.read_stream(
        spark, tmp_path / "in", "student_vle", files_per_batch=1
    )
    job = streaming.CourseDailyActivity(clicks_df, TableStore(spark, tmp_path / "out"))
    query = job.start(availableNow=True)
    query.awaitTermination()

    assert [progress.numInputRows for progress in query.recentProgress] == [2] * 7
    assert collect_sorted(job.result()) == [(*A, day, 1, 1, 1, 1) for day in range(7)]
    assert job.store.read("set_aside").count() == 7
    for commit_file in tmp_path.glob("out/_commits/[0-9]*.json"):
        assert all(
            len(table["versions"]) <= 2
            for table in json.loads(commit_file.read_text())["tables"].values()
        )


def test_late_event_merges_two_study_spells(replay):
    job = replay(
        streaming.StudySpells,
        student_vle=[
            [
                make_click(student_id, A, day, 1)
                for student_id in (1, 2)
                for day in (1, 8, 16)
            ],
            [
                make_click(1, A, 8, 5),
                make_click(1, A, 4, None),
                make_click(1, A, 40, None),
                make_click(None, A, 1, 1),
            ],
            [make_click(1, A, 12, 1), make_click(1, A, -6, 1)],
        ],
    )
    expected = [
        (1, *A, -6, 16, 6, 10),
        (1, *A, 40, 40, 1, 0),
        (2, *A, 1, 8, 2, 2),
        (2, *A, 16, 16, 1, 1),
    ]
    assert collect_sorted(job.result()) == sort_rows(expected)


def test_clicks_join_to_submissions_regardless_of_arrival_order(replay, tables):
    job = replay(
        lambda submissions_df, clicks_df, store: streaming.ActivityBeforeSubmission(
            submissions_df, clicks_df, tables, store
        ),
        student_assessment=[
            [
                make_submission(1, 1, 20, 50.0),
                make_submission(2, 1, 20, None),
                make_submission(1, 6, 20, 1.0),
            ],
            [
                make_submission(1, 1, 20, 50.0),
                make_submission(1, 3, 22, 50.0),
                make_submission(1, 1, None, 1.0),
            ],
            [
                make_submission(1, 6, 20, 1.0),
                make_submission(1, 6, 21, 1.0),
                make_submission(1, 99, 20, 1.0),
            ],
        ],
        student_vle=[
            [
                make_click(1, A, 13, 100),
                make_click(1, A, 14, 1),
                make_click(1, A, 21, 8),
            ],
            [
                make_click(1, A, 20, 2),
                make_click(1, B, 20, 100),
                make_click(1, (None, "2013J"), 20, 100),
            ],
            [make_click(1, A, 20, 2), make_click(1, A, 17, None)],
        ],
    )
    unmatched_submissions = [(1, 6, 20, 0, 0), (1, 6, 21, 0, 0), (2, 1, 20, 0, 0)]
    assert collect_sorted(job.result()) == [
        (1, 1, 20, 5, 3),
        (1, 3, 22, 12, 3),
        *unmatched_submissions,
    ]


def run_week_before_submission(spark, base_dir, tables, submissions, clicks):
    """Write one batch to each input stream, run the job and return its cumulative result."""
    rows_by_table = {"student_assessment": submissions, "student_vle": clicks}
    for table, rows in rows_by_table.items():
        write_table(
            base_dir / table / f"{len(list(base_dir.glob(f'{table}/*')))}.parquet",
            table,
            rows,
        )
    streams = [
        streaming.read_stream(spark, base_dir / table, table) for table in rows_by_table
    ]
    job = streaming.ActivityBeforeSubmission(
        *streams, tables, TableStore(spark, base_dir / "out")
    )
    job.catch_up()
    return collect_sorted(job.result())


def test_click_submission_join_does_not_reread_source_files(
    spark, tables, tmp_path, monkeypatch
):
    def truncate_sources_and_merge(*args):
        for source_file in tmp_path.glob("student_*/*.parquet"):
            source_file.write_bytes(b"")
        return base.merged_with_stored(*args)

    monkeypatch.setattr(calendars, "merged_with_stored", truncate_sources_and_merge)
    actual = run_week_before_submission(
        spark,
        tmp_path,
        tables,
        [make_submission(1, 1, 20, 50.0)],
        [make_click(1, A, 19, 4)],
    )
    assert actual == [(1, 1, 20, 4, 1)]


def test_empty_batches_null_keys_and_duplicates_yield_one_row_per_submission(
    spark, tables, tmp_path
):
    submissions = [
        make_submission(1, 1, 20, 50.0),
        make_submission(None, 1, 20, 1.0),
        make_submission(1, None, 20, 1.0),
    ]
    clicks = [
        make_click(1, A, 19, 4),
        make_click(None, A, 19, 1),
        make_click(1, A, None, 1),
        make_click(1, (None, None), 19, 1),
    ]
    assert run_week_before_submission(spark, tmp_path, tables, [], []) == []
    assert run_week_before_submission(
        spark, tmp_path, tables, submissions * 2, clicks * 2
    ) == [(1, 1, 20, 8, 1)]
    assert run_week_before_submission(spark, tmp_path, tables, [], []) == [
        (1, 1, 20, 8, 1)
    ]


@pytest.fixture
def merge_totals(spark, tmp_path):
    """Return a function that merges rows with a stored total of 1 per course."""
    schema = "code_module string, code_presentation string, total int"
    store = TableStore(spark, tmp_path)
    stored_df = create_small_df(spark, [(*A, 1), (*B, 1), (None, "2013J", 1)], schema)
    with store.commit() as commit:
        commit.upsert(
            "t", stored_df, stored_df.columns[:2], store_module.course_partition_exprs()
        )
    merge_exprs = {"total": "total + stored_total"}
    return lambda rows: base.merged_with_stored(
        create_small_df(spark, rows, schema), store, "t", merge_exprs
    )


def test_merge_prunes_course_partitions_without_rereading_batch(spark, merge_totals):
    assert measure_bytes_read(spark, lambda: merge_totals([(*A, 2)])) == 0
    plan = get_query_plan(merge_totals([(*A, 2)]), "formatted")
    assert (
        re.search(r"PartitionFilters: .*presentation_group#\d+ = \d+", plan)
        and "EqualTo(module_group" in plan
    )


def test_merge_handles_empty_input_duplicate_keys_and_null_keys(merge_totals):
    assert collect_sorted(merge_totals([])) == []
    merged_df = merge_totals([(*A, 2), (*A, 2), (*B, None), (None, "2013J", 5)])
    assert collect_sorted(merged_df) == sort_rows(
        [(*A, 3), (*A, 3), (*B, 1), (None, "2013J", 5)]
    )


def test_batch_without_eligible_clicks_leaves_engagement_unchanged(replay, tables):
    job = replay(
        lambda clicks_df, store: streaming.EngagementFeatures(clicks_df, tables, store),
        student_vle=[
            [make_click(1, A, 10, 3)],
            [make_click(1, A, 200, 3), make_click(None, A, 10, 3)],
            [],
        ],
    )
    assert collect_sorted(job.result()) == [(1, *A, 3, 1, 10)]


def test_final_streaming_risk_scores_match_batch_scores(
    spark, replay, tables, tmp_path
):
    settings = Settings(forest=ForestSettings(trees=30))
    model_path = str(tmp_path / "model")
    features_df, feature_space = prepare_model_input(tables, settings)
    RiskForest.fit(features_df, feature_space, settings).save(spark, model_path)
    clicks = TABLES["student_vle"]
    job = replay(
        lambda clicks_df, store: streaming.RiskScores(
            clicks_df, tables, model_path, store
        ),
        student_vle=[clicks[:2], clicks[2:6], clicks[6:]],
    )
    scores_df = job.reconciled_with(features_df)
    assert collect_sorted(
        scores_df.select(ID_COL, *CLICK_PREDICTORS)
    ) == collect_sorted(features_df.select(ID_COL, *CLICK_PREDICTORS))
    assert all(row.risk == row.batch_risk for row in scores_df.collect())


def test_earlier_clicks_are_counted_for_late_arriving_enrolments(
    spark, tables, tmp_path
):
    settings = Settings(forest=ForestSettings(trees=3))
    model_path = str(tmp_path / "model")
    features_df, feature_space = prepare_model_input(tables, settings)
    RiskForest.fit(features_df, feature_space, settings).save(spark, model_path)
    write_table(tmp_path / "in" / "0.parquet", "student_vle", TABLES["student_vle"])
    partial_catalog = Catalog(
        spark,
        to_dataframes(spark, {**TABLES, "student_info": TABLES["student_info"][2:]}),
    )
    for catalog in (partial_catalog, tables):
        clicks_df = streaming.read_stream(spark, tmp_path / "in", "student_vle")
        job = streaming.RiskScores(
            clicks_df, catalog, model_path, TableStore(spark, tmp_path / "out")
        )
        job.catch_up()
    assert collect_sorted(job.result().drop("risk")) == collect_sorted(
        features_df.select(ID_COL, *CLICK_PREDICTORS)
    )
