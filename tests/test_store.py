"""Tests for TableStore: replace, append, upsert and interrupted commits."""

import re

import pytest

from earlyrisk import TableStore
from earlyrisk.errors import MissingTableError
from earlyrisk.session import parallel_map, create_small_df
from earlyrisk.sources import store as store_module
from earlyrisk.sources.store import course_partition_exprs
from tests.support import Stop, get_query_plan, collect_sorted


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, "key string, value int")


def test_save_replaces_rows_without_deleting_files(spark, frame, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    TableStore(spark, tmp_path).save("t", frame(("a", 1)))
    paths_before = set(tmp_path.rglob("*"))
    first_version = TableStore(spark, tmp_path).folder("t")
    TableStore(spark, tmp_path).save("t", frame(("b", 2)))
    assert collect_sorted(TableStore(spark, tmp_path).read("t")) == [("b", 2)]
    assert paths_before <= set(tmp_path.rglob("*"))
    assert TableStore(spark, tmp_path).superseded_folders() == [first_version]


def test_failed_commit_leaves_store_unchanged(spark, frame, tmp_path):
    store = TableStore(spark, tmp_path)
    store.save("t", frame(("a", 1)))
    with pytest.raises(Stop), store.commit(load=2) as commit:
        commit.append("t", frame(("b", 2)))
        commit.replace("other", frame(("c", 3)))
        raise Stop
    for reader in (store, TableStore(spark, tmp_path)):
        assert (
            collect_sorted(reader.read("t")),
            reader.has("other"),
            reader.notes,
        ) == ([("a", 1)], False, {})


def test_upsert_replaces_all_rows_for_matching_keys_before_and_after_compaction(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 2)
    store, expected = TableStore(spark, tmp_path), {}
    for updates in ({"a": [1, 2], "b": [3]}, {"a": [4]}, {"c": [5, 6]}, {"b": [7]}, {}):
        with store.commit() as commit:
            commit.upsert(
                "t",
                frame(*[(key, value) for key in updates for value in updates[key]]),
                ["key"],
            )
        expected.update(updates)
        assert collect_sorted(store.read("t")) == sorted(
            (key, value) for key in expected for value in expected[key]
        )
    assert {path.rsplit("/", 2)[1] for path in store.read("t").inputFiles()} == {
        store.folder("t").rsplit("/", 1)[1]
    }
    assert collect_sorted(store.read("t", matching=frame(("c", 0)).select("key"))) == [
        ("c", 5),
        ("c", 6),
    ]


def test_compaction_preserves_appended_duplicates(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 1)
    store = TableStore(spark, tmp_path)
    for _ in range(2):
        with store.commit() as commit:
            commit.append("t", frame(("a", 1)))
    assert (
        collect_sorted(store.read("t"))
        == collect_sorted(spark.read.parquet(store.folder("t")))
        == [("a", 1)] * 2
    )


def test_compacting_small_upserts_does_not_rewrite_large_base_version(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 3)
    store = TableStore(spark, tmp_path)
    with store.commit() as commit:
        base_df = commit.upsert(
            "t",
            spark.range(5000).selectExpr("md5(string(id)) as key", "0 as value"),
            ["key"],
        )
    updated_key = base_df.first().key
    for value in range(1, 7):
        with store.commit() as commit:
            commit.upsert("t", frame((updated_key, value)), ["key"])
    assert set(base_df.inputFiles()) < set(store.read("t").inputFiles())
    assert store.read("t").selectExpr("count(*)", "sum(value)").first() == (5000, 6)


def test_lookup_prunes_partitions_to_requested_courses(spark, tmp_path):
    courses = [
        (module, presentation)
        for module in "AB"
        for presentation in ("2013J", "2014B", "x/" * 200, None)
    ]
    courses_df = create_small_df(
        spark, courses, "code_module string, code_presentation string"
    )
    store = TableStore(spark, tmp_path)
    with store.commit() as commit:
        commit.upsert("t", courses_df, courses_df.columns, course_partition_exprs())
    assert collect_sorted(store.read("t")) == collect_sorted(courses_df)

    matched_df = store.read(
        "t",
        matching=courses_df.filter("code_module = 'A' and code_presentation = '2014B'"),
    )
    plan = get_query_plan(matched_df, "formatted")
    assert collect_sorted(matched_df) == [("A", "2014B")]
    assert (
        re.search(r"PartitionFilters: .*presentation_group#\d+ = \d+", plan)
        and "EqualTo(module_group" in plan
    )


def test_string_partition_values_round_trip(spark, frame, tmp_path):
    store = TableStore(spark, tmp_path)
    for rows in ([], [("2022D", 1), ("007", 2)], [("a/b=%", 3), (None, 4)]):
        with store.commit() as commit:
            commit.append("t", frame(*rows), partition_by=["key"])
    assert store.read("t").orderBy("value").collect() == [
        ("2022D", 1),
        ("007", 2),
        ("a/b=%", 3),
        (None, 4),
    ]


def test_commits_are_thread_safe(spark, frame, tmp_path):
    store = TableStore(spark, tmp_path)
    parallel_map(spark, lambda i: store.save(f"t{i}", frame(("a", i))), range(6))
    assert all(TableStore(spark, tmp_path).has(f"t{i}") for i in range(6))


def test_reader_loads_latest_commit(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    reader = TableStore(spark, tmp_path)
    for commit_number in range(1, 20):
        writer.note(number=commit_number)
        assert TableStore(spark, tmp_path).notes == {"number": commit_number}
    reader.refresh()
    assert reader.notes == {"number": 19}


def test_conflicting_commit_from_second_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.note(writer=1)
    with pytest.raises(FileExistsError):
        second_writer.note(writer=2)
    assert TableStore(spark, tmp_path).notes == {"writer": 1}


def test_reading_missing_table_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="no finished table scores"):
        TableStore(spark, tmp_path).read("scores")
