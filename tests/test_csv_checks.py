"""Tests for validating CSV files in the same scan that processes them. All file contents are synthetic."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from earlyrisk import TableStore, ingest
from earlyrisk.errors import CorruptFileError, DuplicateEnrolmentError
from earlyrisk.sources.csv_files import FILE_NAMES
from tests.support import measure_bytes_read, sort_rows, collect_sorted, session_options
from tests.test_csv_files import write_csv_export
from tests.tiny_school import EXPECTED_FEATURES

HEADER = b"id_student,code_module\n"
REJECTED_PROFILE = (None, None, None, None)


def check_clicks(spark, folder, part_files):
    """Write a click log as the given part files and return its validation status and profile."""
    (folder / "100% clicks").mkdir()
    for name, content in part_files.items():
        (folder / "100% clicks" / name).write_bytes(content)
    return ingest.csv_delivery_check(
        spark, str(folder), {"student_vle": "100% clicks"}
    ).first()[1:]


def test_delivery_check_scans_valid_click_log_once(spark, tmp_path):
    records = b'1,"AAA"\r\n  \n2,"B,B"\n' * 30_000
    part_files = {
        "a": HEADER + records,
        "b": b"\xef\xbb\xbfid_student,code_module\r\n" + records,
        "c": HEADER,
        "d": b"",
    }

    def job():
        assert check_clicks(spark, tmp_path, part_files) == (
            "loaded",
            120_000,
            2,
            0.0,
            120_000 * 11,
        )

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "500000"}):
        assert 2 * len(records) < measure_bytes_read(spark, job) < 3 * len(records)


@pytest.mark.parametrize(
    "pieces, expected",
    [
        ({"a": HEADER}, ("loaded", 0, 2, None, 0)),
        ({"a": HEADER + b"1,A\n1,A\n,NA\n2\n"}, ("loaded", 4, 2, 37.5, 26)),
        (
            {"a": HEADER + b"1,A\n", "b": b" \n" + HEADER + b"2,B"},
            ("loaded", 2, 2, 0.0, 18),
        ),
        (
            {"a": HEADER + b"1,A\n", "b": b'"id_student",code_module\n2,B\n'},
            ("loaded", 2, 2, 0.0, 18),
        ),
        ({"a.gz": gzip.compress(HEADER + b"1,A\n")}, ("loaded", 1, 2, 0.0, 9)),
        ({"a": HEADER + b'1,"A\n2,B"\n'}, ("loaded", 1, 2, 0.0, 13)),
        ({"a": HEADER + b'1,"A\nword"\n'}, ("loaded", 1, 2, 0.0, 14)),
        ({"a": b"code_module\nA\ncode_module\n"}, ("loaded", 2, 1, 0.0, 12)),
        ({"a": HEADER + b"1,A,extra\n"}, ("too_many_fields", *REJECTED_PROFILE)),
        (
            {"a": HEADER + b"word,A\n1,A,extra\n"},
            ("too_many_fields", *REJECTED_PROFILE),
        ),
        (
            {"a": HEADER + b"1,A,extra\n", "b": HEADER + b'2,"B\n'},
            ("unclosed_quote", *REJECTED_PROFILE),
        ),
        (
            {"a": HEADER + b"1,A\n2,B\n", "b": b"3,C\n" + HEADER},
            ("differing_header", *REJECTED_PROFILE),
        ),
        ({"a": b" \n"}, ("no_header", *REJECTED_PROFILE)),
    ],
)
def test_edge_case_click_log_is_profiled_or_fully_rejected(
    spark, tmp_path, pieces, expected
):
    assert check_clicks(spark, tmp_path, pieces) == expected


def test_delivery_check_raises_on_non_numeric_value_in_well_formed_log(spark, tmp_path):
    with pytest.raises(
        SparkRuntimeException,
        match="Column id_student must hold bigint values, but has: word",
    ):
        check_clicks(spark, tmp_path, {"a": HEADER + b"word,A\n"})


@pytest.fixture
def delivery(tmp_path):
    """The tiny_school dataset as CSV. Click field order: sum_click, date, id_site, presentation, module, student."""
    (tmp_path / "in").mkdir()
    write_csv_export(tmp_path / "in", FILE_NAMES)
    return tmp_path / "in"


def append_lines(file, lines):
    file.write_bytes(file.read_bytes() + lines)


def test_feature_build_scans_click_log_once(spark, delivery):
    unmatched_clicks = b"1,5,7,2013J,AAA,\n1,5,7,2013J,NA,1\n \n1,5\n" * 30_000
    append_lines(delivery / "studentVLE.csv", unmatched_clicks)

    def job():
        assert collect_sorted(
            ingest.csv_folder_to_features(spark, str(delivery))
        ) == sort_rows(EXPECTED_FEATURES)

    assert (
        len(unmatched_clicks)
        < measure_bytes_read(spark, job)
        < 1.5 * len(unmatched_clicks)
    )


@pytest.mark.parametrize(
    "inner_line", [b"100,5,7,2013J,AAA,1", b"word,5,7,2013J,AAA,1"]
)
def test_line_inside_quoted_field_is_not_counted_as_click(spark, delivery, inner_line):
    append_lines(
        delivery / "studentVLE.csv",
        b'1,5,7,2013J,"A\n' + inner_line + b'\n1,5,7,2013J,A",1\n',
    )
    assert collect_sorted(
        ingest.csv_folder_to_features(spark, str(delivery))
    ) == sort_rows(EXPECTED_FEATURES)


@pytest.mark.parametrize(
    "name, lines, fault",
    [
        ("studentVLE.csv", b"1,200,7,2013J,AAA,1,extra\n", "too many fields"),
        ("studentAssessment.csv", b'50,0,200,1,"1\n', "unclosed quote"),
    ],
)
def test_corrupt_log_publishes_no_features(
    spark, delivery, tmp_path, name, lines, fault
):
    append_lines(delivery / name, lines)
    with pytest.raises(CorruptFileError, match=f"{name}: {fault}"):
        ingest.csv_folder_to_features(spark, str(delivery), str(tmp_path / "out"))
    assert not TableStore(spark, tmp_path / "out").has("enrolment_features")


@pytest.mark.parametrize("emptied", ["studentInfo.csv", "courses.csv"])
def test_corrupt_log_is_rejected_even_when_joined_table_is_empty(
    spark, delivery, emptied
):
    (delivery / emptied).write_bytes((delivery / emptied).read_bytes().splitlines()[0])
    append_lines(delivery / "studentVLE.csv", b"1,5,7,2013J,AAA,1,extra\n")
    with pytest.raises(CorruptFileError, match="studentVLE.csv: too many fields"):
        ingest.csv_folder_to_features(spark, str(delivery))


def test_duplicate_registrations_in_well_formed_file_raise(spark, delivery):
    file = delivery / "studentRegistration.csv"
    append_lines(file, file.read_bytes().partition(b"\n")[2])
    with pytest.raises(DuplicateEnrolmentError):
        ingest.csv_folder_to_features(spark, str(delivery))
