"""Schemas of the input tables.

Every ``date*`` column is a day offset from the start of the course and can
be negative. ``date_loaded`` is the day a row was loaded into the warehouse.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from earlyrisk.errors import SchemaError

ColumnTypes = Mapping[str, str]

ARRIVAL_DAY_COLUMN = "date_loaded"

_COURSE_KEY_TYPES = {"code_module": "string", "code_presentation": "string"}
_ENROLMENT_KEY_TYPES = {"id_student": "bigint", **_COURSE_KEY_TYPES}

SCHEMAS: Mapping[str, ColumnTypes] = {
    "courses": {**_COURSE_KEY_TYPES, "module_presentation_length": "int"},
    "assessments": {
        "id_assessment": "bigint",
        **_COURSE_KEY_TYPES,
        "assessment_type": "string",
        "date": "int",
        "weight": "double",
    },
    "vle": {
        "id_site": "bigint",
        **_COURSE_KEY_TYPES,
        "activity_type": "string",
        "week_from": "int",
        "week_to": "int",
    },
    "student_info": {
        **_ENROLMENT_KEY_TYPES,
        "gender": "string",
        "region": "string",
        "highest_education": "string",
        "imd_band": "string",
        "age_band": "string",
        "num_of_prev_attempts": "int",
        "studied_credits": "int",
        "disability": "string",
        "final_result": "string",
    },
    "student_registration": {
        **_ENROLMENT_KEY_TYPES,
        "date_registration": "int",
        "date_unregistration": "int",
    },
    "student_assessment": {
        "id_assessment": "bigint",
        "id_student": "bigint",
        "date_submitted": "int",
        "is_banked": "int",
        "score": "double",
        ARRIVAL_DAY_COLUMN: "int",
    },
    "student_vle": {
        **_ENROLMENT_KEY_TYPES,
        "id_site": "bigint",
        "date": "int",
        "sum_click": "int",
        ARRIVAL_DAY_COLUMN: "int",
    },
    "csv_lines": {
        "export_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

STUDY_TABLES = [name for name in SCHEMAS if name != "csv_lines"]


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_export_columns(table: str) -> ColumnTypes:
    """Return the columns of the table's CSV export, which excludes the arrival day."""
    return {
        name: data_type
        for name, data_type in SCHEMAS[table].items()
        if name != ARRIVAL_DAY_COLUMN
    }


def validate_schema(
    table: str, df: DataFrame, optional_columns: Collection[str] = (ARRIVAL_DAY_COLUMN,)
) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing or has the wrong type.

    Extra columns and column order are ignored.
    """
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in SCHEMAS[table].items()
        if actual_types.get(name, expected_type if name in optional_columns else None)
        != expected_type
    ]
    if errors:
        raise SchemaError(
            f"Table {table} does not match its declared schema: {'; '.join(errors)}"
        )
