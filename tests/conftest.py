from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from earlyrisk.columns import LABEL_COL
from earlyrisk.session import SHARED_FOLDER_CONFIG_KEY, build_session
from tests.awkward_school import build_edge_case_tables
from tests.planted_school import build_synthetic_tables
from tests.support import (
    MANY_PARTITIONS_CONF,
    pairwise_auc,
    session_options,
    compute_sql_features,
    write_tables,
)

hypothesis_settings.register_profile(
    "spark",
    deadline=None,
    max_examples=5,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # The suite's thousands of tiny queries run faster with the optimising JIT compiler (C2) disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_CONFIG_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_school() -> str:
    """Path to a sample dataset with a few hundred enrolments."""
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def school() -> str:
    """Path to a sample dataset with a few thousand enrolments, enough to train a model."""
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def school_clicks_auc(school: str) -> float:
    """Baseline ROC AUC using only early clicks, which every model must exceed."""
    labelled = compute_sql_features(school).dropna(subset=LABEL_COL)
    return pairwise_auc(labelled[LABEL_COL], labelled["sum_click"])


@pytest.fixture(scope="session")
def awkward_school(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to edge-case tables with nulls, NaNs, extreme values, duplicates and special characters."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def planted(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the edge-case tables plus synthetic enrolments whose scores predict their outcome."""
    return write_tables(tmp_path_factory.mktemp("planted"), build_synthetic_tables())


@pytest.fixture(scope="session")
def planted_features(planted: str) -> pd.DataFrame:
    return compute_sql_features(planted)


@pytest.fixture(scope="session")
def labelled(planted_features: pd.DataFrame) -> pd.DataFrame:
    return planted_features.dropna(subset=LABEL_COL)


@pytest.fixture(scope="session")
def clicks_auc(labelled: pd.DataFrame) -> float:
    return pairwise_auc(labelled[LABEL_COL], labelled["sum_click"])


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, MANY_PARTITIONS_CONF):
        yield
