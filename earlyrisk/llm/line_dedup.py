"""Per-host boilerplate line removal. Runs entirely in the JVM, with no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from earlyrisk.llm.batches import document_key, unique_column_name
from earlyrisk.llm.salting import SaltedGroups
from earlyrisk.session import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3

_TRIM_CHARS = " \t\r\f\v"


def find_boilerplate_lines(
    docs: DataFrame,
    host: str | Column = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the ``host`` and ``line_hash`` of lines that appear on more than ``max_ratio`` of their host's pages.

    ``pages`` is the number of pages containing the line (at least ``min_pages``); ``host_pages`` is the host's total.
    """
    frequent_lines = _find_frequent_lines(_pages(docs, host), max_ratio, min_pages)
    return frequent_lines.select("site.host", "line_hash", "pages", "host_pages")


def remove_boilerplate_lines(
    docs: DataFrame,
    host: str | Column = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    spare_first_copy: bool = False,
) -> DataFrame:
    """Remove from each ``text`` the lines that appear on more than ``max_ratio`` of its host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites don't lose all
    their text. Lines are split on ``\\n``, trimmed, and compared by 64-bit hash.
    Blank lines and line order are preserved. Adds ``n_lines`` (the original
    line count) and ``n_lines_removed``.

    If a page is duplicated often enough, all its lines count as boilerplate and its content
    is lost from the corpus. With ``spare_first_copy``, a text that would lose all its
    lines is kept intact once per host, for the lowest ``doc_id`` (nulls first).

    Every row counts as a page and is returned, including duplicates, rows with a null id and rows
    that lose all their lines. Null hosts are grouped together. Null text stays null and has zero lines.
    A line exactly at ``max_ratio`` is kept. Texts are scanned in full regardless of length,
    other columns are preserved, and empty input returns an empty DataFrame.
    """
    pages = _pages(docs, host)
    page_lines = pages.select(
        "key", "site", posexplode(_line_hashes()).alias("position", "line_hash")
    )
    matched_lines = _group_by_host_and_line(pages).join(
        _find_frequent_lines(pages, max_ratio, min_pages), page_lines
    )

    # Group by the key's fields so the final join gets its own shuffle, which Spark can split if a key is skewed.
    removals = matched_lines.groupBy("key.doc_id", "key.variant").agg(
        collect_set("position").alias("dropped")
    )
    removals = removals.select(struct("doc_id", "variant").alias("key"), "dropped")
    removals = (
        _flag_first_occurrence(materialize(removals))
        if spare_first_copy
        else removals.withColumn("first_copy", lit(False))
    )

    key_col, dropped_col, first_col, lines_col = (
        unique_column_name(docs, name) for name in (*removals.columns, "lines")
    )
    joined = docs.withColumn(key_col, _page_key(host)).join(
        removals.toDF(key_col, dropped_col, first_col), key_col, "left"
    )
    joined = joined.withColumn(lines_col, split(_text_column(), "\n"))
    is_exempt = col(first_col) & (
        size(dropped_col)
        == size(F.filter(lines_col, lambda line: _trim_line(line) != ""))
    )
    joined = joined.withColumn(dropped_col, when(~is_exempt, col(dropped_col)))

    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), col(dropped_col)
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: get(lines_col, position)), "\n"
    )
    output_columns = {
        "text": when(col(dropped_col).isNull(), _text_column()).otherwise(cleaned_text),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "n_lines_removed": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(
        key_col, dropped_col, first_col, lines_col
    )


def _flag_first_occurrence(removals: DataFrame) -> DataFrame:
    """Add a ``first_copy`` flag marking the page with the lowest key for each host and text."""
    duplicate_groups = SaltedGroups(
        removals.withColumn("variant", col("key.variant")), ["variant"], "key"
    )
    with_min_key = duplicate_groups.with_summary(F.min("key").alias("first"))
    return with_min_key.select(
        *removals.columns, (col("key") == col("first")).alias("first_copy")
    )


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    line_counts = _group_by_host_and_line(pages).summary(count("*").alias("pages"))
    candidates = materialize(
        line_counts.filter(col("pages") >= min_pages).select(
            "site", struct("*").alias("line")
        )
    )
    by_site = SaltedGroups(candidates, ["site"], "line")
    totals = by_site.summary().join(
        pages.groupBy("site").agg(count("*").alias("host_pages")), "site"
    )
    return (
        by_site.join(totals)
        .select("line.*", "host_pages")
        .filter(col("pages") / col("host_pages") > max_ratio)
    )


def _group_by_host_and_line(pages: DataFrame) -> SaltedGroups:
    """Group pages by host and line hash, counting each non-blank line once per page."""
    distinct_lines = pages.select(
        "key", "site", explode(array_distinct(_line_hashes())).alias("line_hash")
    )
    return SaltedGroups(
        distinct_lines.filter("line_hash is not null"), ["site", "line_hash"], "key"
    )


def _pages(docs: DataFrame, host: str | Column) -> DataFrame:
    """Select ``key``, ``site`` and ``text``. ``site`` wraps the host in a struct to make it a null-safe join key."""
    site = struct(_host_column(host).alias("host"))
    return docs.select(
        _page_key(host).alias("key"), site.alias("site"), _text_column().alias("text")
    )


def _page_key(host: str | Column) -> Column:
    return document_key(length(_host_column(host)), _host_column(host), _text_column())


def _host_column(host: str | Column) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string")


def _text_column() -> Column:
    return col("text").cast("string")


def _line_hashes() -> Column:
    """Return an array with the hash of each trimmed line, or null for blank lines."""
    trimmed = transform(split(_text_column(), "\n"), _trim_line)
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))
