"""Tests for per-site boilerplate line removal, with hand-computed expected results."""

import re

import pytest
from pyspark.sql.functions import col, lit

from earlyrisk.llm.line_dedup import find_boilerplate_lines, remove_boilerplate_lines
from earlyrisk.llm.url_filter import extract_host
from earlyrisk.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    make_documents_df,
    with_colliding_columns,
)
from tests.support import (
    MANY_PARTITIONS_CONF,
    sort_rows,
    get_query_plan,
    collect_sorted,
    session_options,
)

# Input (doc_id, source, text), followed by expected (text, n_lines, n_lines_removed).
PAGES = [
    (1, "a", "menu\nfirst\n\nhalf\nmenu", "first\n\nhalf", 5, 2),
    (2, "a", " menu\r\n\nsecond\nhalf\n", "\nsecond\nhalf\n", 5, 1),
    (3, "a", "menu", "", 1, 1),
    (4, "a", None, None, 0, 0),
    (5, "b", "menu\necho\necho\necho", "menu\necho\necho\necho", 4, 0),
    (None, None, "footer\nno id", "no id", 2, 1),
    (None, None, "no id either\nfooter", "no id either", 2, 1),
    (6, "c", "twice\nbar", "", 2, 2),
    (6, "c", "twice\nbar", "", 2, 2),
    (6, "c", "bar\nBar", "Bar", 2, 1),
]


def make_pages_df(spark, pages):
    return create_small_df(
        spark, pages, "doc_id bigint, source string, text string"
    ).repartition(3)


@pytest.mark.parametrize("options", [{}, MANY_PARTITIONS_CONF])
def test_removes_lines_above_max_ratio_of_site_pages(spark, options):
    pages_df = with_colliding_columns(make_pages_df(spark, PAGES), "n_lines", "host")
    with session_options(spark, options):
        rows = remove_boilerplate_lines(pages_df, max_ratio=0.5, min_pages=2).collect()
    assert_colliding_columns_preserved(rows)
    actual = [
        (row.doc_id, row.source, row.text, row.n_lines, row.n_lines_removed)
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows((*page[:2], *page[3:]) for page in PAGES)


@pytest.mark.parametrize("options", [{}, MANY_PARTITIONS_CONF])
def test_spare_first_copy_keeps_one_duplicate_page_per_site(spark, options):
    story = "story\n \nits end\n"
    # Input (doc_id, source, text), followed by expected (text, n_lines_removed).
    pages = [
        *[(doc_id, "a", story, " \n", 2) for doc_id in (9, 8, 8)],
        (7, "a", story, story, 0),
        (1, "a", "story\nown line", "own line", 1),
        (2, "a", None, None, 0),
        (None, None, story, story, 0),
        *[(doc_id, None, story, " \n", 2) for doc_id in (3, 4)],
    ]
    with session_options(spark, options):
        pages_df = with_colliding_columns(make_pages_df(spark, pages), "first_copy")
        cleaned_df = remove_boilerplate_lines(pages_df, spare_first_copy=True)
        rows = cleaned_df.collect()
    assert_colliding_columns_preserved(rows)
    assert all(row.first_copy == "mine" for row in rows) and not re.search(
        "Python|Arrow|Pandas", get_query_plan(cleaned_df)
    )
    actual = [(row.doc_id, row.source, row.text, row.n_lines_removed) for row in rows]
    assert sort_rows(actual) == sort_rows((*page[:2], *page[3:]) for page in pages)


def test_accepts_host_from_url_and_uses_no_python_udfs(spark):
    pages_df = make_pages_df(
        spark,
        [
            (doc_id, f"http://Site.test/{doc_id}", f"top\n{doc_id}")
            for doc_id in range(3)
        ],
    )
    host = extract_host(col("source"))
    boilerplate_df = find_boilerplate_lines(pages_df, host)
    cleaned_df = remove_boilerplate_lines(pages_df, host)
    assert collect_sorted(boilerplate_df.select("host", "pages", "host_pages")) == [
        ("site.test", 3, 3)
    ]
    assert collect_sorted(cleaned_df.select("text")) == [("0",), ("1",), ("2",)]
    assert not re.search(
        "Python|Arrow|Pandas",
        get_query_plan(boilerplate_df) + get_query_plan(cleaned_df),
    )


def test_handles_pages_with_many_lines(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    pages_df = make_pages_df(
        spark, [(doc_id, "a", f"{boilerplate}\nown {doc_id}") for doc_id in range(3)]
    )
    assert collect_sorted(remove_boilerplate_lines(pages_df).select("text")) == [
        ("own 0",),
        ("own 1",),
        ("own 2",),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_texts_without_boilerplate_are_unchanged(spark, rows):
    cleaned_df = remove_boilerplate_lines(
        make_documents_df(spark, rows), lit("one site"), min_pages=4
    )
    assert collect_sorted(cleaned_df.select("doc_id", "text")) == sort_rows(rows)
