"""Tests for lossless CSV round trips and for loading a folder of CSV files. All file contents are synthetic."""

import csv
import io
import random
import re
from itertools import product

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from earlyrisk import ingest
from earlyrisk.errors import CorruptFileError, MissingTableError
from earlyrisk.functions.csv_text import (
    count_fields,
    extract_fields,
    needs_quote_parsing,
)
from earlyrisk.session import create_small_df
from earlyrisk.sources.csv_files import (
    FILE_NAMES,
    load_csv_folder,
    read_csv,
    read_exported_csv,
    write_csv,
)
from earlyrisk.sources.schemas import get_export_columns
from tests.support import sort_rows, get_query_plan, collect_sorted, session_options
from tests.tiny_school import EXPECTED_FEATURES, TABLES

SPECIAL_CHARS = ["a", " ", ",", '"', "\\", "\0", "\t", "#", "é", "\N{BYTE ORDER MARK}"]
ANY_ROW = st.tuples(
    st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(allow_nan=False),
    st.none() | st.text(),
)


def round_trip(spark, rows, schema, folder):
    write_csv(create_small_df(spark, rows, schema).repartition(3), str(folder))
    return collect_sorted(read_exported_csv(spark, str(folder), schema))


@pytest.mark.parametrize("line_breaks", [[], ["\n", "\r"]])
def test_special_characters_round_trip(spark, tmp_path, line_breaks):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product(SPECIAL_CHARS + line_breaks, repeat=size)
    ]
    rows = [
        (text, number, text)
        for number, text in enumerate([*texts, None, "NA", "null", "55<= "])
    ]
    assert round_trip(
        spark, rows, "first string, number int, last string", tmp_path / "out"
    ) == sort_rows(rows)

    stdlib_rows = []
    for part_file in tmp_path.glob("out/*.csv"):
        with open(part_file, newline="", encoding="utf-8") as file:
            stdlib_rows += [
                (row["first"], int(row["number"])) for row in csv.DictReader(file)
            ]
    assert sort_rows(stdlib_rows) == sort_rows(
        (text or "", number) for text, number, _ in rows
    )

    rows_with_nulls = [
        (None, row[1], None) if row[0] in ("", "NA", "null") else row for row in rows
    ]
    assert collect_sorted(read_csv(spark, str(tmp_path / "out"))) == sort_rows(
        rows_with_nulls
    )


@given(st.lists(ANY_ROW, min_size=40))
def test_arbitrary_rows_round_trip(spark, tmp_path_factory, rows):
    folder = tmp_path_factory.mktemp("csv") / "out"
    assert round_trip(
        spark, rows, "id bigint, number double, text string", folder
    ) == sort_rows(rows)


def test_declared_types_match_by_name_and_others_are_inferred(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(
        'note,credits,code,size.cm,count,blank\r\n? ,60.0,007,1.5,1,\r\nNone,NA,"N/A",2,2,\r\n'
    )
    df = read_csv(spark, str(path), {"code": "string", "credits": "int"})
    assert [data_type for _, data_type in df.dtypes] == [
        "string",
        "int",
        "string",
        "double",
        "bigint",
        "string",
    ]
    assert df.collect() == [
        ("? ", 60, "007", 1.5, 1, None),
        (None, None, None, 2.0, 2, None),
    ]


def test_non_numeric_value_in_declared_numeric_column_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text("credits\nsixty\n")
    with pytest.raises(
        SparkRuntimeException,
        match="Column credits must hold int values, but has: sixty",
    ):
        read_csv(spark, str(tmp_path / "t.csv"), {"credits": "int"}).collect()


@pytest.mark.parametrize(
    "content, rows",
    [
        (b"a,b\n1,x\r\n2,y\r\n", [(1, "x"), (2, "y")]),
        (b"a,b\r\n1,x\n2,y\n3,z", [(1, "x"), (2, "y"), (3, "z")]),
        (b"\n \r\na,b\n1,x\n   \n\r\n2, \n", [(1, "x"), (2, " ")]),
        (
            b'\xef\xbb\xbfa,b\n1\n2,5" nail\n3,"x"y"z\n',
            [(1, None), (2, '5" nail'), (3, 'xy"z')],
        ),
        (b'a,b\r\n1,"x\r\n \n\na,b\n"\r\n2,y\n', [(1, "x\r\n \n\na,b\n"), (2, "y")]),
        (b"a,b\n1,x\na,b\n", [("1", "x"), ("a", "b")]),
    ],
)
def test_irregular_file_parsing_matches_pandas(spark, tmp_path, content, rows):
    (tmp_path / "t.csv").write_bytes(content)
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert (df.columns, collect_sorted(df)) == (["a", "b"], rows)
    assert (
        sort_rows(
            pd.read_csv(tmp_path / "t.csv")
            .replace(float("nan"), None)
            .to_numpy()
            .tolist()
        )
        == rows
    )


@pytest.mark.parametrize(
    "content, fault",
    [
        (b'a,b\n0,w\n1,"x\n2,y\n3,z\n4,z\n', "unclosed quote"),
        (b'a,b\n0,w\n1,x"y"z,extra\n', "too many fields"),
        (b'a,b\n0,w\n7, Isles,"b"\n', "too many fields"),
        (b'a,b\n0,w\n1,"x\ny",extra\n', "too many fields"),
        (b" \n", "no header"),
    ],
)
def test_file_rejected_by_pandas_raises_with_file_name(spark, tmp_path, content, fault):
    (tmp_path / "t.csv").write_bytes(content)
    with pytest.raises(CorruptFileError, match=f"t.csv: {fault}"):
        read_csv(spark, str(tmp_path / "t.csv"))
    with pytest.raises(ValueError):
        pd.read_csv(tmp_path / "t.csv")


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(CorruptFileError, match="two.csv: differing header"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"})


def test_empty_and_duplicate_column_names_get_index_suffix(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,,A\n1,2,3\n")
    assert read_csv(spark, str(tmp_path / "t.csv")).first().asDict() == {
        "a": 1,
        "_1": 2,
        "A_2": 3,
    }


@pytest.mark.parametrize(
    "text, in_place", [('one "line", quoted', True), ("two\nlines", False)]
)
def test_large_file_is_split_into_multiple_partitions(
    spark, tmp_path, many_partitions, text, in_place
):
    rows = [(number, text) for number in range(500)]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "text"), *rows])
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(spark, str(tmp_path / "t.csv"))
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert ("Exchange" not in get_query_plan(df)) == in_place
        assert collect_sorted(df) == sort_rows(rows)


def test_mixed_quotes_and_line_endings_match_stdlib_csv_across_split_boundaries(
    spark, tmp_path
):
    body = "".join(
        random.Random(1).choices(['"', '""', ",", "\n", "\r\n", "x", "y"], k=3000)
    )
    content = ",".join("abcdefghijkl") + f'\n"{"long\n" * 400}"\n{body}x"x\n'
    expected = [
        [field or None for field in row]
        for row in csv.reader(io.StringIO(content, newline=""))
        if row
    ][1:]
    (tmp_path / "t.csv").write_bytes(content.encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_csv(spark, str(tmp_path / "t.csv"), infer_others=False)
    assert collect_sorted(df) == sort_rows((row + [None] * 12)[:12] for row in expected)


def write_csv_export(folder, file_names):
    """Write the tiny_school dataset as an upstream export, with columns reversed and no load date."""
    for table, file_name in file_names.items():
        columns = list(get_export_columns(table))
        with open(folder / file_name, "w", newline="") as file:
            csv.writer(file).writerows(
                row[: len(columns)][::-1] for row in [columns, *TABLES[table]]
            )
    return str(folder)


def test_features_are_built_when_optional_file_is_missing(spark, tmp_path, caplog):
    names = {**FILE_NAMES, "student_vle": "studentVle.csv"}
    folder = write_csv_export(
        tmp_path, {table: name for table, name in names.items() if table != "vle"}
    )
    assert collect_sorted(
        ingest.csv_folder_to_features(spark, folder, file_names=names)
    ) == sort_rows(EXPECTED_FEATURES)
    assert "holds no vle.csv" in caplog.text
    assert load_csv_folder(spark, folder, names).absent == {"vle": "vle.csv"}


def test_missing_required_file_raises_with_table_name(spark, tmp_path):
    folder = write_csv_export(
        tmp_path,
        {
            table: name
            for table, name in FILE_NAMES.items()
            if table != "student_registration"
        },
    )
    with pytest.raises(
        MissingTableError, match=r"student_registration \(studentRegistration.csv\)"
    ):
        ingest.csv_folder_to_features(spark, folder)


def test_delivery_check_profiles_valid_files_and_reports_failures(
    spark, tmp_path, caplog
):
    (tmp_path / "courses.csv").write_bytes(
        ",".join(get_export_columns("courses")).encode() + b'\r\n"A,",NA,4\n \n'
    )
    (tmp_path / "vle.csv").write_bytes(b'id_site\n1,2\n"3\n')
    (tmp_path / "work.csv").write_bytes(b"id_assessment\n1,2\n")
    names = {
        "courses": "courses.csv",
        "vle": "vle.csv",
        "assessments": "work.csv",
        "student_info": "none.csv",
    }
    assert collect_sorted(ingest.csv_delivery_check(spark, str(tmp_path), names)) == [
        ("assessments", "too_many_fields", None, None, None, None),
        ("courses", "loaded", 1, 3, 33.33, 10),
        ("student_info", "absent", None, None, None, None),
        ("vle", "unclosed_quote", None, None, None, None),
    ]
    assert (
        "work.csv: too many fields" in caplog.text
        and "holds no none.csv" in caplog.text
    )


@pytest.fixture(scope="module")
def short_records(spark):
    """All complete records of up to seven quotes, commas and letters, with their fields as parsed by csv.reader."""
    texts = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('",é', repeat=length)
    ]
    parsed = {text: list(csv.reader([text, "next"])) for text in texts}
    complete_records = [
        (text, records[0]) for text, records in parsed.items() if len(records) == 2
    ]
    return create_small_df(
        spark, complete_records, "record string, expected array<string>"
    )


def test_stripping_redundant_quotes_preserves_fields(short_records):
    assert (
        short_records.where(extract_fields(col("record")) != col("expected")).collect()
        == []
    )


def test_click_parsing_codegen_stays_under_jit_method_size_limit(spark, tmp_path):
    columns = {**get_export_columns("student_vle"), "date_loaded": "int"}
    (tmp_path / "t.csv").write_text(",".join(columns) + '\n1,"A",B,+2,-3,04,5.0\n')
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        clicks = read_csv(spark, str(tmp_path / "t.csv"), columns).where(
            "date < 60 and id_student > 0"
        )
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(clicks, "codegen")
                    ),
                )
            )
            < 8000
        )
    assert collect_sorted(clicks) == [(1, "A", "B", 2, -3, 4, 5)]


def test_redundantly_quoted_fields_are_counted_by_delimiter(short_records):
    record = col("record")
    assert (
        short_records.where(
            count_fields(record, needs_quote_parsing(record)) != F.size("expected")
        ).collect()
        == []
    )
    examples = short_records.where(record.isin('"é",""', '"é,é"', '"é"""', 'é"é"'))
    assert collect_sorted(
        examples.where(~needs_quote_parsing(record)).select(record)
    ) == [('"é",""',)]


def test_too_many_fields_error_names_the_part_file(spark, tmp_path):
    for name, record in {
        "a.csv": '"1","2,3"',
        "b.csv": '"1","2","3"',
        "c.csv": "1,2",
    }.items():
        (tmp_path / name).write_text(f"x,y\n{record}\n")
    with pytest.raises(CorruptFileError, match="b.csv: too many fields"):
        read_csv(spark, str(tmp_path))
