"""Column expressions for splitting CSV lines into fields, parsing values and inferring types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

# Strings treated as null in a CSV field, in addition to the empty string.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Inferred types from narrowest to widest. A column gets the widest type that any of its values needs.
INFERRED_TYPES = ("unknown", "bigint", "double", "string")

# Possessive quantifiers avoid backtracking and stack overflows on very long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",]*+'
_LENIENT_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_VALID_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_SIMPLY_QUOTED_RECORD = r'\A(?:[^"]*+(?<![^,])"[^",]*+"(?![^,]))*+[^"]*+\z'
_INTEGER = r"\A[+-]?[0-9]++\z"
_WHOLE_NUMBER = r"\A[+-]?[0-9]++(?:\.0)?\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields; return null if its quoting is malformed.

    A valid field either contains no double quotes or is fully quoted with inner quotes
    doubled. ``from_csv`` would parse malformed lines on a best-effort basis instead of reporting them.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    return when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(_VALID_RECORD), transform(raw_fields, unquote)
    )


def written_fields(record: Column) -> Column:
    """Split a complete record into raw, still-quoted fields. A quote that doesn't start its field is a literal."""
    matches = regexp_extract_all(concat(lit(","), record), lit(f",({_LENIENT_FIELD})"))
    return when(record.contains('"'), matches).otherwise(split(record, ",", -1))


def needs_quote_parsing(record: Column) -> Column:
    """Check whether the record has quotes other than those enclosing a whole field with no comma or quote."""
    return record.contains('"') & ~record.rlike(_SIMPLY_QUOTED_RECORD)


def extract_fields(record: Column, needs_parsing: Column | None = None) -> Column:
    """Return the ``written_fields``, unquoted. Only records that need quote parsing are parsed field by field."""
    needs_parsing = (
        needs_quote_parsing(record) if needs_parsing is None else needs_parsing
    )
    simple_fields = split(replace(record, lit('"')), ",", -1)
    return when(needs_parsing, transform(written_fields(record), unquote)).otherwise(
        simple_fields
    )


def count_fields(record: Column, needs_parsing: Column) -> Column:
    """Count the ``written_fields``, by counting commas unless the record needs quote parsing."""
    n_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(needs_parsing, array_size(written_fields(record))).otherwise(
        n_commas + 1
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line's last field has an opening quote but no closing quote."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_LENIENT_FIELD},)*+"{_QUOTED_TEXT}\z'
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape inner ones. Text after the closing quote is unchanged."""
    inner, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(inner, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def is_present(field: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Check that the field is neither empty nor a null marker."""
    return ~field.isin("", *null_markers)


def missing_as_null(
    field: Column, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Replace empty fields and null markers with null."""
    return when(is_present(field, null_markers), field)


def parse_value(text: Column, data_type: str) -> Column:
    """Cast the text to ``data_type``, returning null if it is invalid. ``60.0`` is accepted as an integer."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return when(
            text.rlike(_WHOLE_NUMBER), substring_index(text, ".", 1).try_cast(data_type)
        )
    return text.try_cast(data_type)


def parse_value_strict(text: Column, data_type: str) -> Column:
    """Like ``parse_value``, but a double must be finite and in plain decimal or scientific notation."""
    value = parse_value(text, data_type)
    return (
        when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)
        if data_type == "double"
        else value
    )


def type_rank(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent the text."""
    return (
        when(text.isNull(), 0)
        .when(text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(_DECIMAL), 2)
        .otherwise(3)
    )


def infer_type(text: Column) -> Column:
    """Aggregate function: return the name of the narrowest type that fits all values; ``unknown`` if all are null."""
    return get(lit(list(INFERRED_TYPES)), coalesce(F.max(type_rank(text)), lit(0)))
