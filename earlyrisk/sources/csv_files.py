"""CSV readers and writers. Any input path may be a single file or a folder of part files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StructType

from earlyrisk.functions.csv_text import (
    NULL_MARKERS,
    extract_fields,
    infer_type,
    is_present,
    missing_as_null,
    parse_value,
    unquote,
    written_fields,
)
from earlyrisk.session import parallel_map
from earlyrisk.sources.csv_checks import DeferredChecks
from earlyrisk.sources.csv_records import read_records
from earlyrisk.sources.folders import HadoopFolder
from earlyrisk.sources.schemas import SCHEMAS, ColumnTypes

log = logging.getLogger(__name__)

# File name of each table in an input folder.
FILE_NAMES = {
    "courses": "courses.csv",
    "assessments": "assessments.csv",
    "vle": "vle.csv",
    "student_info": "studentInfo.csv",
    "student_registration": "studentRegistration.csv",
    "student_assessment": "studentAssessment.csv",
    "student_vle": "studentVLE.csv",
}

# Large tables whose only string columns are course codes, so multiline fields are not expected.
_TABLES_WITHOUT_FREE_TEXT = (
    "student_registration",
    "student_assessment",
    "student_vle",
)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files with headers. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, nullValue="", emptyValue='""', lineSep="\n"
    )


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, round-tripping every value exactly."""
    records = read_records(spark, path)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_cols = [col(f"field_{records.names.index(name)}") for name in struct.names]
    typed_cols = [
        when(raw_col != "", unquote(raw_col)).cast(field.dataType)
        for raw_col, field in zip(raw_cols, struct)
    ]
    return records.fields(written_fields).select(typed_cols).toDF(*struct.names)


def read_csv(
    spark: SparkSession,
    path: str,
    declared_types: ColumnTypes | None = None,
    *,
    infer_others: bool = True,
    null_markers: Sequence[str] = NULL_MARKERS,
    checks: DeferredChecks | None = None,
) -> DataFrame:
    """Read CSV with a header, applying ``declared_types`` by column name.

    Empty fields, null markers and missing trailing fields become null. Whitespace
    is not trimmed. Undeclared columns are kept, with types inferred from all their
    values, or as strings if ``infer_others`` is false. A value that cannot be cast
    to its declared type raises an error when it is evaluated.

    Raises:
        CorruptFileError: If record boundaries cannot be determined or a record has more fields than the header.
            Raised immediately unless validation is deferred to ``checks``.
    """
    records = read_records(spark, path, checks)
    fields_df = records.fields(
        lambda record: extract_fields(record, col("needs_quotes"))
    )
    names = _deduplicate_column_names(records.names)
    raw_cols = {name: col(f"field_{index}") for index, name in enumerate(names)}
    types = dict(declared_types or {})
    undeclared = [name for name in raw_cols if name not in types]
    if undeclared and infer_others:
        inferred = fields_df.agg(
            *[
                infer_type(missing_as_null(raw_cols[name], null_markers))
                for name in undeclared
            ]
        ).first()
        types.update(
            {
                name: data_type
                for name, data_type in zip(undeclared, inferred)
                if data_type != "unknown"
            }
        )
    typed_cols = [
        when(
            is_present(raw_col, null_markers),
            _cast_or_raise(raw_col, types.get(name, "string"), name),
        ).alias(name)
        for name, raw_col in raw_cols.items()
    ]
    return fields_df.select(typed_cols)


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, appending the column index to empty or duplicate (case-insensitive) names."""
    names: dict[str, str] = {}
    for index, name in enumerate(header):
        while not name or name.lower() in names:
            name = f"{name}_{index}"
        names[name.lower()] = name
    return list(names.values())


def _cast_or_raise(raw_col: Column, data_type: str, column_name: str) -> Column:
    if data_type == "string":
        return raw_col
    error_message = concat(
        lit(f"Column {column_name} must hold {data_type} values, but has: "), raw_col
    )
    value = parse_value(raw_col, data_type)
    if data_type in ("int", "bigint"):
        # Fast path: nearly all integers are already in canonical form, so they can skip the regex match.
        number = raw_col.try_cast(data_type)
        value = when(
            ~raw_col.contains(".") & (number.cast("string") == raw_col), number
        ).otherwise(value)
    return coalesce(value, raise_error(error_message))


@dataclass(frozen=True)
class LoadedFolder:
    """The tables loaded from a folder of CSV files, and the expected file names of any missing tables."""

    tables: dict[str, DataFrame]
    absent: dict[str, str]


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    file_names: Mapping[str, str] = FILE_NAMES,
    checks: DeferredChecks | None = None,
) -> LoadedFolder:
    """Load each table's CSV file with its declared schema. Missing files are logged and skipped.

    If ``checks`` is given, validation of registrations, submissions and clicks is deferred to the caller's
    scan, so the caller must read those tables.
    """
    input_folder = HadoopFolder(spark, folder)
    missing_files = {
        table: name for table, name in file_names.items() if not input_folder.has(name)
    }
    for table, name in missing_files.items():
        log.warning("Skipping table %s: %s holds no %s", table, input_folder.path, name)

    def read_table(table: str) -> DataFrame:
        deferred_checks = checks if table in _TABLES_WITHOUT_FREE_TEXT else None
        return read_csv(
            spark,
            f"{input_folder.path}/{file_names[table]}",
            SCHEMAS[table],
            infer_others=False,
            checks=deferred_checks,
        )

    available_tables = [table for table in file_names if table not in missing_files]
    return LoadedFolder(
        dict(zip(available_tables, parallel_map(spark, read_table, available_tables))),
        missing_files,
    )
