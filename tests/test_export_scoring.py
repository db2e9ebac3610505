"""Tests for scoring CSV exports, using tiny_school as the campus dataset plus synthetic invalid lines."""

import pytest

from earlyrisk import ForestSettings, Settings, TableStore, ingest
from earlyrisk.columns import FEATURE_COLUMNS
from earlyrisk.models.forest import RiskForest
from earlyrisk.sources.csv_files import FILE_NAMES
from earlyrisk.sources.schemas import get_export_columns
from earlyrisk.study import FOREST_FOLDER
from tests.support import to_dataframes, sort_rows, collect_sorted
from tests.tiny_school import EXPECTED_FEATURES, TABLES


def make_csv_line_rows(export_id, table, rows, file_name=None):
    columns = list(get_export_columns(table))
    lines = [
        ",".join("" if value is None else str(value) for value in row[: len(columns)])
        for row in [columns, *rows]
    ]
    return [
        (export_id, file_name or FILE_NAMES[table], line_no, line)
        for line_no, line in enumerate(lines)
    ]


def test_exports_are_merged_deduplicated_and_scored_with_saved_forest(
    spark, tmp_path, monkeypatch
):
    student = TABLES["student_info"][0]
    clicks = TABLES["student_vle"]
    first_export = {
        **TABLES,
        "student_vle": clicks[:2],
        "courses": [("AAA", "2013J", 4), *TABLES["courses"]],
    }
    lines = [
        *[
            line
            for table, rows in first_export.items()
            for line in make_csv_line_rows(1, table, rows)
        ],
        *make_csv_line_rows(2, "student_vle", clicks[2:], "studentVle.csv"),
        *make_csv_line_rows(
            2, "student_info", [(*student[:-1], "Fail"), student, (None, *student[1:])]
        ),
        *make_csv_line_rows(
            2,
            "student_assessment",
            [(1, 1, 1, 0, score) for score in ("inf", "1e999", "5d")],
        ),
    ]
    tables = to_dataframes(spark, {**TABLES, "csv_lines": lines})
    settings = Settings(forest=ForestSettings(trees=5))
    risks = ingest.score_csv_exports(spark, tables, tmp_path, settings)

    store = TableStore(spark, tmp_path)
    assert collect_sorted(risks.drop("risk")) == sort_rows(
        (*row, export_id) for row, export_id in zip(EXPECTED_FEATURES, [2, 1, 1, 1, 1])
    )
    forest = RiskForest.load(spark, store.folder(FOREST_FOLDER))
    assert collect_sorted(risks.drop("export_id")) == collect_sorted(
        forest.risk(risks.select(*FEATURE_COLUMNS))
    )
    missing_files = [(2, "assessments"), (2, "courses"), (2, "student_registration")]
    assert collect_sorted(store.read("absent_export_files")) == missing_files
    assert collect_sorted(
        store.read("quarantined_export_lines").select(
            "export_id", "file_name", "line_no", "reason"
        )
    ) == [
        *[(2, "studentAssessment.csv", line_no, "bad_number") for line_no in (1, 2, 3)],
        (2, "studentInfo.csv", 3, "null_key"),
    ]

    monkeypatch.setattr(
        RiskForest, "fit", lambda *_: pytest.fail("The saved forest must be used")
    )
    second_export_only = {"csv_lines": tables["csv_lines"].filter("export_id = 2")}
    assert ingest.score_csv_exports(
        spark, second_export_only, tmp_path, settings
    ).isEmpty()
    assert TableStore(spark, tmp_path).read("export_risks").isEmpty()
