"""Tests for the shared scratch folder, concurrent jobs and settings."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from earlyrisk import ForestSettings, Settings, ingest
from earlyrisk.session import (
    SHARED_FOLDER_CONFIG_KEY,
    cached,
    parallel_map,
    materialize,
    get_shared_folder,
    short_lived_scratch,
)
from earlyrisk.settings import COMMON_ALIASES


def mock_session_without_shared_folder(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(5))
    with short_lived_scratch(spark):
        path = Path(urlparse(materialize(spark.range(5)).inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists() and outer_df.count() == 5


def test_job_deletes_intermediate_tables_after_writing_result(
    spark, small_school, tmp_path
):
    shared_folder = Path(get_shared_folder(spark))
    paths_before = set(shared_folder.glob("*/*"))
    result_df = ingest.csv_read_enrolments(spark, small_school, tmp_path)
    assert set(shared_folder.glob("*/*")) == paths_before and result_df.count() > 0


def test_parallel_map_inherits_scratch_context(spark):
    with short_lived_scratch(spark):
        dfs = parallel_map(spark, lambda size: materialize(spark.range(size)), [1, 2])
    assert not any(Path(urlparse(df.inputFiles()[0]).path).exists() for df in dfs)


def test_temp_folder_is_deleted_on_process_exit():
    script = "from earlyrisk.session import _local_folder as f; open(f() + '/table', 'w').close(); print(f())"
    folder = subprocess.check_output(
        [sys.executable, "-c", script], text=True, cwd=Path(__file__).parents[1]
    ).strip()
    assert "earlyrisk-" in folder and not Path(folder).exists()


def test_cluster_session_requires_shared_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(mock_session_without_shared_folder("yarn"))


def test_local_session_reuses_temp_folder():
    session = mock_session_without_shared_folder("local[2]")
    assert get_shared_folder(session) == get_shared_folder(session)


def test_cached_context_unpersists_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.is_cached
    assert not df.is_cached


def test_parallel_map_preserves_order_and_propagates_exceptions(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda x: 1 / x, [1, 0])


def test_settings_json_round_trip():
    settings = Settings(
        cutoff_pct=30, level_aliases=COMMON_ALIASES, forest=ForestSettings(trees=7)
    )
    assert Settings.from_json(settings.to_json()) == settings
    assert Settings.from_json("{}") == Settings()


@pytest.mark.parametrize(
    "values", [{"cutoff_pct": 0}, {"test_pct": 100}, {"click_bins": 1}]
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings(**values)
