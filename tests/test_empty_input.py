"""Tests that empty input tables produce either no rows or the usual report rows with zero counts."""

import pytest

from earlyrisk.cli import BATCH_JOBS
from earlyrisk.sources.schemas import SCHEMAS
from tests.support import write_tables


@pytest.fixture(scope="module")
def empty_school(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.mark.parametrize(
    "name, lines, figures",
    [
        (
            "table_summary",
            7,
            {"n_rows": 0, "missing_pct": None, "payload_bytes": 0, "size_mib": 0},
        ),
        ("missing_summary", 46, {"missing_count": 0}),
        ("filter_funnel", 15, {"n_rows": 0}),
        ("key_integrity_audit", 15, {"n_rows": 0, "violations": 0}),
        ("corr_numeric", 196, {"n": 0, "corr": None}),
        ("classification_report", 4, {"support": 0, "f1": 0, "accuracy": 0}),
        ("click_quartile_bins", 0, {}),
        ("stratified_split", 0, {}),
        ("csv_ingest_activity", 0, {}),
    ],
)
def test_job_handles_empty_tables(spark, empty_school, name, lines, figures):
    rows = BATCH_JOBS[name](spark, empty_school).collect()
    assert [{column: row[column] for column in figures} for row in rows] == [
        figures
    ] * lines
