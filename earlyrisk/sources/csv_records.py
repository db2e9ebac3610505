"""Parse and validate CSV records, allowing any file to be split across tasks.

Outside quotes, LF or CRLF terminates a record, and lines that are empty or contain
only spaces are skipped. A quote opens a quoted field only at the start of the field.
The first record of each file is its header.

A single scan checks whether every record fits on one line, which is the common case;
such files are read directly. Otherwise, multiline records are reassembled first.
With ``DeferredChecks``, the check runs during the job's own scan of the records.
"""

from __future__ import annotations

import urllib.parse
from codecs import BOM_UTF8
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from earlyrisk.errors import CorruptFileError
from earlyrisk.functions.csv_text import (
    has_unclosed_quote,
    count_fields,
    needs_quote_parsing,
    unquote,
    written_fields,
)
from earlyrisk.operators.joins import join_lookup
from earlyrisk.session import parallel_map, materialize
from earlyrisk.sources.csv_checks import DeferredChecks
from earlyrisk.sources.folders import HadoopFolder

_SPLIT_KEY = ["file", "split"]


@dataclass(frozen=True)
class CsvRecords:
    """The column ``names`` and data ``rows`` of a CSV source. Each row has a raw ``value`` and a ``needs_quotes`` flag."""

    names: list[str]
    rows: DataFrame

    def fields(self, split_fn: Callable[[Column], Column]) -> DataFrame:
        """Split each record with ``split_fn`` into ``field_0``, ``field_1``, ..., padding short records with nulls."""
        fields = [
            get("fields", index).alias(f"field_{index}")
            for index in range(len(self.names))
        ]
        # The generator blocks predicate pushdown; otherwise each filter would split the record again.
        return self.rows.select(split_fn(col("value")).alias("fields")).select(
            inline(array(struct(*fields)))
        )


def read_records(
    spark: SparkSession, path: str, checks: DeferredChecks | None = None
) -> CsvRecords:
    """Read the records of a CSV file, or of a folder of part files that share a header.

    Raises:
        CorruptFileError: On an unclosed quote, a missing or mismatched header, or more fields than the header has.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        "value",
    )
    return _try_read_single_line_records(
        lines, path, checks
    ) or _assemble_multiline_records(lines, path)


def _try_read_single_line_records(
    lines: DataFrame, path: str, checks: DeferredChecks | None
) -> CsvRecords | None:
    """Read one record per line. Return None unless no field spans lines and each file has the same header once, at the top."""
    records = _drop_blank_records(lines)
    text = col("value")
    header = (
        records.filter("split = 0").select("value", _names(text).alias("names")).first()
    )
    if header is None:
        return None
    is_header = text == header.value
    first_split_line = when(col("split") == 0, col("line"))
    starts_with_header = F.min(first_split_line) == F.min(
        when(is_header, first_split_line)
    )
    records = records.withColumn("needs_quotes", needs_quote_parsing(text))
    needs_quotes = col("needs_quotes")
    all_single_line = ~bool_or(needs_quotes & has_unclosed_quote(text))
    field_count = count_fields(text, needs_quotes)
    is_plain = starts_with_header & (count_if(is_header) == 1) & all_single_line
    too_wide = (F.max(field_count) > len(header.names)).alias("too_wide")
    # File paths are often longer than the lines, so their hash is a much cheaper grouping key.
    by_file = records.withColumn("line", monotonically_increasing_id()).groupBy(
        xxhash64("file")
    )
    file_checks = by_file.agg(
        is_plain.eqNullSafe(True).alias("plain"), too_wide
    ).orderBy("plain", desc("too_wide"))

    rows = records.select("value", "needs_quotes")
    cached_result = checks and checks.findings.get(path)
    if (
        checks
        and not cached_result
        and (file_count := _count_files_with_header(lines, header.value))
    ):
        # Any other count means that a header is repeated, or that Spark did not read each line exactly once.
        findings = when(
            count(when(is_header, 1)) == file_count,
            struct(all_single_line.alias("plain"), too_wide),
        )
        return CsvRecords(
            header.names,
            checks.watch(path, rows, findings, file_checks).filter(~is_header),
        )
    worst_result = cached_result or file_checks.first()
    if not worst_result.plain:
        return None
    if worst_result.too_wide:
        raise CorruptFileError(
            records.orderBy(field_count.desc(), "file").first().file, "too_many_fields"
        )
    return CsvRecords(header.names, rows.filter(~is_header))


def _count_files_with_header(lines: DataFrame, header: str) -> int | None:
    """Return the number of non-empty files, or None if any of them does not start with the header line."""
    spark = lines.sparkSession
    header_lines = (f"{header}\n".encode(), f"{header}\r\n".encode())

    def read_prefix(uri: str) -> bytes:
        folder, _, name = urllib.parse.unquote(uri).rpartition("/")
        return HadoopFolder(spark, folder).read_start(
            name, len(BOM_UTF8 + header_lines[-1])
        )

    prefixes = [
        prefix.removeprefix(BOM_UTF8)
        for prefix in parallel_map(spark, read_prefix, lines.inputFiles())
        if prefix
    ]
    return (
        len(prefixes)
        if all(prefix.startswith(header_lines) for prefix in prefixes)
        else None
    )


def _assemble_multiline_records(lines: DataFrame, path: str) -> CsvRecords:
    numbered_lines = _with_record_numbers(lines)
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))["value"]
    multiline_records = (
        numbered_lines.filter("not whole")
        .groupBy("file", "record")
        .agg(array_join(sorted_lines, "\n").alias("value"))
    )
    records = _drop_blank_records(
        numbered_lines.filter("whole")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )

    header_positions = materialize(
        records.groupBy("file").agg(F.min("record").alias("first"))
    )
    records = join_lookup(records, header_positions, ["file"], spread_by=["record"])
    is_header = col("record") == col("first")
    text = col("value")
    header = (
        records.filter(is_header)
        .orderBy("file")
        .select(_names(text).alias("names"))
        .first()
    )
    if header is None:
        raise CorruptFileError(path, "no_header")
    error_code = when(
        is_header & (_names(text) != lit(header.names)), "differing_header"
    )
    error_code = error_code.when(
        count_fields(text, needs_quote_parsing(text)) > len(header.names),
        "too_many_fields",
    )
    if (
        error_row := records.select("file", error_code.alias("fault"))
        .dropna()
        .orderBy("fault", "file")
        .first()
    ):
        raise CorruptFileError(*error_row)
    return CsvRecords(
        header.names,
        records.filter(~is_header).select(
            "value", needs_quote_parsing(text).alias("needs_quotes")
        ),
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``record`` number within its file, and a ``whole`` flag for single-line records.

    A split's initial quote state is unknown, so each split is parsed as starting both outside
    and inside quotes. The last lines of a file's splits then determine which case applies.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    text = col("value")
    lines = lines.withColumn("line", monotonically_increasing_id())
    lines = _with_quote_state(
        lines,
        has_unclosed_quote(text),
        has_unclosed_quote(concat(lit('"'), text)),
        split_window,
    )
    state_columns = {
        name: struct(
            col(name).alias("open"),
            lag(name, default=name == "from_inside")
            .over(split_window)
            .alias("was_open"),
            count_if(~col(name)).over(split_window).alias("ended"),
        )
        for name in ("from_outside", "from_inside")
    }
    lines = materialize(
        lines.withColumns(
            {**state_columns, "is_last": lead("line").over(split_window).isNull()}
        )
    )

    file_window = Window.partitionBy("file").orderBy("split")
    splits = lines.filter("is_last").selectExpr(
        *_SPLIT_KEY, "from_outside as outside", "from_inside as inside"
    )
    splits = _with_quote_state(
        splits, col("outside.open"), col("inside.open"), file_window
    )
    splits = splits.withColumn(
        "starts_inside", lag("from_outside", default=False).over(file_window)
    )
    record_count = expr("if(starts_inside, inside.ended, outside.ended)")
    is_unclosed = col("from_outside") & lead("split").over(file_window).isNull()
    record_offset = (F.sum(record_count).over(file_window) - record_count).alias(
        "ended_before"
    )
    splits = materialize(
        splits.select(
            *_SPLIT_KEY, "starts_inside", record_offset, is_unclosed.alias("unclosed")
        )
    )
    if error_row := splits.filter("unclosed").orderBy("file").first():
        raise CorruptFileError(error_row.file, "unclosed_quote")

    return (
        join_lookup(lines, splits, _SPLIT_KEY, spread_by=["line"])
        .withColumn("its", expr("if(starts_inside, from_inside, from_outside)"))
        .withColumn("record", expr("ended_before + its.ended + int(its.open)"))
        .withColumn("whole", expr("not its.open and not its.was_open"))
    )


def _with_quote_state(
    df: DataFrame, opens_quote: Column, stays_open: Column, window: WindowSpec
) -> DataFrame:
    """Flag whether each row ends inside quotes, for both initial states: ``from_outside`` and ``from_inside``.

    A row whose end state is independent of its start state resets the state. Any other row preserves or toggles it.
    """
    df = df.withColumns(
        {"swaps": opens_quote.cast("int"), "settles": opens_quote == stays_open}
    )
    df = df.withColumn("all_swaps", F.sum("swaps").over(window))
    df = df.withColumn(
        "forgotten", F.max(expr("if(settles, all_swaps - swaps, null)")).over(window)
    )
    state_columns = {
        "from_outside": expr("(all_swaps - coalesce(forgotten, 0)) % 2 = 1"),
        "from_inside": expr("(all_swaps - coalesce(forgotten, -1)) % 2 = 1"),
    }
    return df.withColumns(state_columns).drop(
        "swaps", "settles", "all_swaps", "forgotten"
    )


def _drop_blank_records(records: DataFrame) -> DataFrame:
    drop_last_byte_sql = "string(substring(binary(value), 1, octet_length(value) - 1))"
    without_trailing_cr = expr(
        rf"if(endswith(value, '\r'), {drop_last_byte_sql}, value)"
    )
    return records.withColumn("value", without_trailing_cr).filter("trim(value) != ''")


def _names(header: Column) -> Column:
    return transform(written_fields(header), unquote)
