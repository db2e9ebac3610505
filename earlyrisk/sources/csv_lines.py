"""Parsing of CSV files stored as a table with one row per line.

A file is identified by ``export_id`` and ``file_name``. Its header is the
line with the lowest ``line_no``, and its other non-empty lines are data lines.
A data line is malformed if it has invalid quoting or more fields than the
header; a header with invalid quoting has no fields.

A file's lines are never collected into one partition. Each line is joined to its
file's header metadata, so one large export parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    size,
    transform,
)

from earlyrisk.functions.csv_text import (
    missing_as_null,
    parse_value_strict,
    split_fields,
)
from earlyrisk.operators.joins import join_lookup
from earlyrisk.session import cached, materialize
from earlyrisk.sources.schemas import ColumnTypes

FILE_KEY = ["export_id", "file_name"]
LINE_KEY = [*FILE_KEY, "line_no"]

MALFORMED = "malformed"
BAD_NUMBER = "bad_number"


class CsvLines:
    """Parser for CSV files stored in a table of ``export_id``, ``file_name``, ``line_no`` and ``line_text``."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file, with the header's line number in ``header_no`` and its column names in ``header``."""
        header_line_numbers = materialize(
            self._lines.groupBy(*FILE_KEY).agg(F.min("line_no").alias("header_no"))
        )
        header_lines = join_lookup(
            self._lines, header_line_numbers, FILE_KEY, spread_by=["line_no"]
        ).filter("line_no = header_no")
        column_names = coalesce(split_fields(col("line_text")), array())
        return materialize(
            header_lines.select(*FILE_KEY, "header_no", column_names.alias("header"))
        )

    def data_lines(self, header_exprs: Mapping[str, Column] | None = None) -> DataFrame:
        """Return the data lines with ``n_columns`` and the parsed ``fields``, which is null for malformed lines.

        ``header_exprs`` adds columns that are computed once per file from its ``header``.
        """
        file_metadata = self.headers.withColumns(
            {"n_columns": size("header"), **(header_exprs or {})}
        ).drop("header")
        return (
            join_lookup(self._lines, file_metadata, FILE_KEY, spread_by=["line_no"])
            .filter("line_no > header_no and line_text != ''")
            .withColumn("fields", split_fields(col("line_text")))
            .withColumn(
                "fields", expr("if(array_size(fields) <= n_columns, fields, null)")
            )
        )

    def typed_lines(self, columns: ColumnTypes) -> DataFrame:
        """Parse the data lines into the declared ``columns``, with a rejection ``reason`` for invalid lines.

        Columns are matched by exact header name, using the first occurrence of a duplicate name.
        Missing columns and missing fields become null.
        """
        header_indices = transform(
            lit(list(columns)),
            lambda name: array_position("header", name).cast("int") - 1,
        )
        raw_cols = {
            name: missing_as_null(expr(f"get(fields, slots[{index}])"))
            for index, name in enumerate(columns)
        }
        numeric_types = {
            name: data_type
            for name, data_type in columns.items()
            if data_type != "string"
        }
        parse_failed_sql = " or ".join(
            [
                "false",
                *[
                    f"({name} is not null and _{name} is null)"
                    for name in numeric_types
                ],
            ]
        )
        return (
            self.data_lines({"slots": header_indices})
            .withColumns(raw_cols)
            .withColumns(
                {
                    f"_{name}": parse_value_strict(col(name), data_type)
                    for name, data_type in numeric_types.items()
                }
            )
            .selectExpr(
                *LINE_KEY,
                *[
                    f"_{name} as {name}" if name in numeric_types else name
                    for name in columns
                ],
                f"case when fields is null then '{MALFORMED}' when {parse_failed_sql} then '{BAD_NUMBER}' end as reason",
                "line_text",
            )
        )

    @contextmanager
    def good_and_bad(
        self, columns: ColumnTypes
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the valid lines as typed rows, and the rejected lines with their raw text and reason.

        The parsed lines are cached inside the ``with`` block, so each line is parsed only once.
        """
        lines = self.typed_lines(columns).withColumn(
            "line_text", expr("if(reason is null, null, line_text)")
        )
        with cached(lines):
            yield (
                lines.filter("reason is null").select(*LINE_KEY, *columns),
                lines.filter("reason is not null").select(
                    *LINE_KEY, "line_text", "reason"
                ),
            )
