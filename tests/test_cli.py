"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from earlyrisk import TableStore
from earlyrisk.cli import BATCH_JOBS, STREAM_JOBS, main
from tests.support import collect_sorted, write_table, write_tables
from tests.tiny_school import TABLES


@pytest.fixture
def folders(spark, tmp_path):
    return [
        "--input",
        write_tables(tmp_path / "in", TABLES),
        "--output",
        str(tmp_path / "out"),
    ]


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(BATCH_JOBS) + len(STREAM_JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_applies_settings_and_show_prints_stored_result(
    spark, folders, tmp_path, capsys
):
    (tmp_path / "settings.json").write_text('{"pass_mark": 41}')
    main(
        [
            "run",
            "rate_by_early_failure",
            *folders,
            "--settings",
            str(tmp_path / "settings.json"),
        ]
    )
    run_output = capsys.readouterr().out
    stored_df = TableStore(spark, tmp_path / "out").read("rate_by_early_failure")
    assert collect_sorted(stored_df) == [(0, 1, 2, 0.33, 0.67), (1, 1, 1, 0.5, 0.5)]
    main(["show", "rate_by_early_failure", *folders[2:]])
    assert capsys.readouterr().out == run_output


def test_run_reads_csv_with_custom_file_names(spark, tmp_path):
    (tmp_path / "courses.csv").write_text(
        "code_module,code_presentation,module_presentation_length\nA,1,40\n"
    )
    (tmp_path / "log.csv").write_text(
        "id_student,code_module,code_presentation,id_site,date,sum_click\n7,A,1,1,10,3\n"
    )
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    main(
        [
            "run",
            "engagement_features",
            "--csv",
            "--file-names",
            '{"student_vle": "log.csv"}',
            *path_args,
        ]
    )
    assert collect_sorted(
        TableStore(spark, tmp_path / "out").read("engagement_features")
    ) == [(7, "A", "1", 3, 1)]


def test_invalid_input_exits_with_error_message(spark, folders):
    with pytest.raises(SystemExit, match="two edges are equal"):
        main(["run", "click_quartile_bins", *folders])


def test_stream_processes_available_input(spark, folders, tmp_path):
    with pytest.raises(SystemExit, match="needs --submissions"):
        main(["stream", "failure_alerts", *folders])
    write_table(
        tmp_path / "inbox" / "0.parquet",
        "student_assessment",
        TABLES["student_assessment"],
    )
    main(
        ["stream", "failure_alerts", *folders, "--submissions", str(tmp_path / "inbox")]
    )
    alerts_df = TableStore(spark, tmp_path / "out").read("failure_alerts")
    assert collect_sorted(alerts_df) == [(1, "BBB", "2014B", 4, 10, 39.0)]
