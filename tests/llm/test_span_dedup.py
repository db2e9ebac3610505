"""Tests for sentence span deduplication, using known duplicate passages and a brute-force reference."""

import random

import pytest

from earlyrisk.errors import InputError
from earlyrisk.llm.span_dedup import SpanSettings, remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    make_documents_df,
    make_prose,
    with_colliding_columns,
)
from tests.support import sort_rows

PASSAGE = make_prose(1, sentences=6)
ONE_LONG_SENTENCE = make_prose(2, sentences=1, words=55)
CHINESE = "今天的天气非常好。我们一起去公园散步吧！那里有很多漂亮的花。"

# Case name -> (input text, expected text or None if unchanged), in doc_id order.
DUPLICATE_SPAN_CASES = {
    "the first occurrence": (
        f"{make_prose(10)} {PASSAGE} {make_prose(11)}\n{ONE_LONG_SENTENCE}\n{CHINESE}",
        None,
    ),
    "a passage between sentences": (
        f" Before it.  {PASSAGE} After it.\n",
        " Before it.  After it.\n",
    ),
    "a passage on its own line": (f"Title\n{PASSAGE}\n\nEnd", "Title\n\nEnd"),
    "a passage with other spacing": (PASSAGE.replace(" ", " \t") + " Tail.", "Tail."),
    "a passage pasted into a sentence": (
        f"It was said {PASSAGE} and so on.",
        "It was said and so on.",
    ),
    "one long sentence": (f"Opening words. {ONE_LONG_SENTENCE}", "Opening words."),
    "a script without spaces": (f"你好。{CHINESE}再见。", "你好。再见。"),
    "a copy ending in short sentences": (
        f"{make_prose(12)} Yes. No. Maybe. So.\n" * 2,
        f"{make_prose(12)} Yes. No. Maybe. So.",
    ),
    "nothing but a copy": (PASSAGE, ""),
    "two shared sentences": (
        f"{make_prose(13)} {make_prose(1, sentences=2)} {make_prose(14)}",
        None,
    ),
    "short sentences shared by chance": (
        f"{make_prose(15)} Yes. No. Maybe. So. {make_prose(16)}",
        None,
    ),
}


@pytest.fixture(scope="module")
def deduplicated(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, text)
            for doc_id, (text, _) in enumerate(DUPLICATE_SPAN_CASES.values())
        ],
    )
    return dict(
        zip(
            DUPLICATE_SPAN_CASES,
            remove_repeated_spans(docs_df).orderBy("doc_id").collect(),
        )
    )


@pytest.mark.parametrize("case", DUPLICATE_SPAN_CASES)
def test_removes_only_duplicate_passages(deduplicated, case):
    text, expected = DUPLICATE_SPAN_CASES[case]
    assert deduplicated[case].text == (text if expected is None else expected)
    assert (deduplicated[case].n_words_removed == 0) == (expected is None)


def test_reports_removal_counts(deduplicated):
    assert deduplicated["a passage between sentences"][2:] == (6, 60)


def test_removes_duplicates_over_fifty_words_regardless_of_sentence_boundaries(spark):
    rng = random.Random(5)
    originals = [
        make_prose(seed, 1 + 200 // words, words)
        for seed, words in enumerate([5, 14, 19, 30, 48, 300] * 20)
    ]
    excerpts = []
    for i, words in enumerate(map(str.split, originals)):
        start = rng.randrange(len(words) - 51)
        excerpts.append(
            " ".join([f"before{i}", *words[start : start + 51], f"after{i}"])
        )
    docs_df = make_documents_df(spark, list(enumerate(originals + excerpts)))

    def deduplicate_texts(config):
        return [
            row.text
            for row in remove_repeated_spans(docs_df, config)
            .orderBy("doc_id")
            .collect()
        ]

    assert brute_force.find_texts_with_repeats(
        deduplicate_texts(SpanSettings(sure_words=None)), 51
    )
    deduplicated_texts = deduplicate_texts(SpanSettings())
    assert (
        not brute_force.find_texts_with_repeats(deduplicated_texts, 51)
        and deduplicated_texts[: len(originals)] == originals
    )
    for i, words in enumerate(map(str.split, deduplicated_texts[len(originals) :])):
        assert (words[0], words[-1]) == (f"before{i}", f"after{i}") and len(
            words
        ) <= 2 + 51 - 25


def test_rejects_sure_words_below_minimum():
    with pytest.raises(InputError, match="sure_words"):
        SpanSettings(sure_words=39)


@pytest.mark.parametrize("sure_words", [None, 14, 18])
def test_matches_brute_force_on_highly_repetitive_texts(
    spark, many_partitions, sure_words
):
    rng = random.Random(3)
    config = SpanSettings(
        min_words=8, passage_words=14, run_on_words=3, sure_words=sure_words
    )
    fragments = [
        *(
            make_prose(seed, 1, words)
            for seed, words in enumerate([1, 1, 2, 3, 5, 8, 15])
        ),
        "and then",
        'Yes!"',
        "\n",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(400)]
    result = (
        remove_repeated_spans(
            make_documents_df(spark, list(enumerate(texts)), 7), config
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in result] == brute_force.deduplicate_spans(
        texts, config
    )


def test_preserves_edge_case_rows_and_empties_only_duplicate_with_different_id(spark):
    rows = remove_repeated_spans(
        with_colliding_columns(
            make_documents_df(spark, EDGE_CASE_DOCS), "n_words_removed"
        )
    ).collect()
    assert_colliding_columns_preserved(rows)
    expected = [
        (doc_id, "", 80) if doc_id == 3 else (doc_id, text, 0)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sort_rows(
        (row.doc_id, row.text, row.n_words_removed) for row in rows
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_all_null_input(spark, rows):
    assert remove_repeated_spans(make_documents_df(spark, rows)).collect() == [
        (*row, 0, 0) for row in rows
    ]
