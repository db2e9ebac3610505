"""Span-level deduplication: remove sentence sequences that already occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from earlyrisk.errors import InputError
from earlyrisk.llm.batches import (
    Columns,
    document_key,
    map_batches,
    slice_by_bytes,
    to_valid_utf8,
    unique_column_name,
    with_computed_columns,
)
from earlyrisk.llm.ragged import RaggedArray, sizes_to_offsets
from earlyrisk.llm.words import WordBatch

# Matches the last word of a sentence: terminal punctuation, then any closing quotes or brackets.
_SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*$"""
_CAPITALISED = r"^\p{Lu}"

# Spans are compared on 96 bits of their hash, so a collision is unlikely even among trillions of spans.
_DIGEST_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SpanSettings:
    """Settings that control which spans are compared for deduplication.

    A sentence sequence qualifies once it has ``sentences`` sentences and
    ``min_words`` words; the word minimum is needed because a few very short
    sentences can repeat by chance. A sequence of ``passage_words`` words always
    qualifies. The spans of a text are the shortest qualifying sequences that
    start or end at each sentence.

    A sentence ends at terminal punctuation or a line break. Text pasted into the
    middle of a sentence has no punctuation before it, so a span may also start at a
    sentence's last capitalised word if at least ``run_on_words`` words remain from there.

    When sentences are long, a window of ``sure_words`` words may contain no such
    span. It is then given a span of ``passage_words`` words at a content-defined
    position. This guarantees that a duplicate of ``sure_words`` words is detected
    wherever it starts and ends, provided its line breaks match. Set ``sure_words``
    to None to compare sentence-based spans only.
    """

    sentences: int = 3
    min_words: int = 25
    passage_words: int = 40
    run_on_words: int = 8
    sure_words: int | None = 51

    def __post_init__(self) -> None:
        if self.sure_words is not None and self.sure_words < self.passage_words:
            raise InputError(f"sure_words must be at least passage_words: {self}")


class _Spans:
    """The sorted spans of a batch of texts, as half-open word index ranges ``[first, stop)``."""

    def __init__(self, texts: pa.Array, shape: SpanSettings):
        self.utf8 = RaggedArray.of_binary(texts)
        self.words = WordBatch.of(self.utf8, split_ideographs=True)
        self.hashes = self.words.hashes()
        self.bounds = self._sentence_bounds()
        starts, stops = self._sentence_runs(shape)
        if shape.sure_words:
            anchors = _select_anchors(
                self.hashes,
                self._bare_stretches(starts, stops, shape.sure_words),
                shape,
            )
            starts = np.append(starts, anchors)
            stops = np.append(stops, anchors + shape.passage_words)

        text_offsets = self.words.codes.offsets
        stride = text_offsets[-1] + 1
        self.first, self.stop = np.divmod(np.unique(starts * stride + stops), stride)
        self.by_text = RaggedArray(
            self.first, np.searchsorted(self.first, text_offsets)
        )

    def _sentence_runs(self, shape: SpanSettings) -> tuple[np.ndarray, np.ndarray]:
        candidate_starts = np.union1d(
            self.bounds[:-1], self._run_on_openings(shape.run_on_words)
        )
        sentence_ends = self.bounds[1:]
        # Search backwards by running the forward search on the negated, reversed boundaries.
        starts = np.concatenate(
            [
                candidate_starts,
                -_find_min_span_ends(-self.bounds[::-1], -sentence_ends, shape),
            ]
        )
        stops = np.concatenate(
            [_find_min_span_ends(self.bounds, candidate_starts, shape), sentence_ends]
        )

        text_offsets = self.words.codes.offsets
        in_same_text = np.searchsorted(
            text_offsets, starts, "right"
        ) == np.searchsorted(text_offsets, stops, "left")
        return starts[in_same_text], stops[in_same_text]

    def _bare_stretches(
        self, starts: np.ndarray, stops: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return the start of each ``window_size``-word window within one text that contains none of the given spans.

        Spans touching the window's edge are ignored, since a duplicate of the window may have no sentence boundary there.
        """
        word_codes = self.words.codes
        n_words = len(self.hashes)
        min_stop_by_start = np.full(n_words + 1, n_words)
        np.minimum.at(min_stop_by_start, starts, stops)
        next_stop = np.minimum.accumulate(min_stop_by_start[::-1])[::-1][1:]
        limit = np.minimum(
            next_stop, np.repeat(word_codes.offsets[1:], word_codes.sizes)
        )
        return np.flatnonzero(np.arange(n_words) + window_size <= limit)

    def _sentence_bounds(self) -> np.ndarray:
        after_punctuation = np.flatnonzero(self.words.matching(_SENTENCE_END)) + 1
        after_newline = np.searchsorted(
            self.words.starts, np.flatnonzero(self.utf8.values == ord("\n"))
        )
        return np.unique(
            np.concatenate([after_punctuation, after_newline, self.words.codes.offsets])
        )

    def _run_on_openings(self, min_words: int) -> np.ndarray:
        capitalised = np.concatenate(
            [[0], np.flatnonzero(self.words.matching(_CAPITALISED))]
        )
        last_capitalised = capitalised[
            np.searchsorted(capitalised, self.bounds[1:]) - 1
        ]
        return last_capitalised[
            (last_capitalised > self.bounds[:-1])
            & (self.bounds[1:] - last_capitalised >= min_words)
        ]

    def digests(self) -> np.ndarray:
        hashes = memoryview(self.hashes)
        spans = zip(self.first.tolist(), self.stop.tolist())
        return np.frombuffer(
            b"".join(
                [xxhash.xxh3_128_digest(hashes[start:stop]) for start, stop in spans]
            ),
            _DIGEST_DTYPE,
        )

    def words_covered_by(self, span_mask: np.ndarray) -> np.ndarray:
        size = len(self.words.starts) + 1
        deltas = np.bincount(self.first[span_mask], minlength=size) - np.bincount(
            self.stop[span_mask], minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def text_without(self, text_index: int, is_removed: np.ndarray) -> bytes:
        """Return a text without its removed words. Of the two separators around a removal, keep the one with more newlines."""
        word_slice = slice(*self.words.codes.offsets[text_index : text_index + 2])
        starts, ends = (
            offsets[word_slice] - self.utf8.offsets[text_index]
            for offsets in (self.words.starts, self.words.ends)
        )
        kept_ranges = np.flatnonzero(
            np.diff(~is_removed[word_slice], prepend=False, append=False)
        ).reshape(-1, 2)
        data = self.utf8[text_index].tobytes()
        parts = []
        prev_stop = 0
        for start, stop in kept_ranges.tolist():
            if parts:
                separators = (
                    data[ends[prev_stop - 1] : starts[prev_stop]],
                    data[ends[start - 1] : starts[start]],
                )
                parts.append(
                    max(separators, key=lambda sep: (sep.count(b"\n"), bool(sep)))
                )
            parts.append(
                data[
                    starts[start] if start else 0 : (
                        ends[stop - 1] if stop < len(ends) else len(data)
                    )
                ]
            )
            prev_stop = stop
        return b"".join(parts)


def _find_min_span_ends(
    bounds: np.ndarray, starts: np.ndarray, shape: SpanSettings
) -> np.ndarray:
    """For each start, return the first sentence boundary that gives a qualifying span, or one past the last boundary if none does."""
    min_sentences_index = np.searchsorted(bounds, starts, "right") + shape.sentences - 1
    min_words_index = np.searchsorted(bounds, starts + shape.min_words)
    passage_index = np.searchsorted(bounds, starts + shape.passage_words)
    return np.append(bounds, bounds[-1] + 1)[
        np.minimum(np.maximum(min_sentences_index, min_words_index), passage_index)
    ]


def _select_anchors(
    hashes: np.ndarray, window_starts: np.ndarray, shape: SpanSettings
) -> np.ndarray:
    """Select span start positions for the given windows using mod-minimizers (Groot Koerkamp and Pibiri, 2024).

    Each window uses the offset of its minimum-hash n-gram, modulo the number of candidate
    span positions. Overlapping windows then mostly share an anchor, which keeps the span count low.
    """
    if not len(window_starts):
        return window_starts
    n_candidates = shape.sure_words - shape.passage_words + 1
    ngram_size = (shape.passage_words - 1) % n_candidates + 1
    ngram_hashes = hashes
    for shift in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * np.uint64(3) + hashes[shift:]

    # Pack each n-gram's position into the low bits so that the sliding minimum also gives the argmin.
    window_min = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    n_ngrams = shape.sure_words - ngram_size + 1
    while step := min(width, n_ngrams - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    min_positions = (window_min[window_starts] & _POSITION_MASK).astype(np.int64)
    anchors = window_starts + (min_positions - window_starts) % n_candidates
    return anchors[np.diff(anchors, prepend=-1) != 0]


def extract_sentence_spans(
    docs: DataFrame, shape: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return one row per span: hash (``high``, ``low``), document key (``doc_id``, ``variant``) and index in the document (``number``)."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            spans = _Spans(chunk["text"], shape)
            digests = spans.digests()
            text_indices = spans.by_text.owners
            yield {
                "high": digests["high"],
                "low": digests["low"],
                "doc_id": chunk["doc_id"].take(text_indices),
                "variant": chunk["variant"].take(text_indices),
                "number": np.arange(len(text_indices))
                - spans.by_text.offsets[text_indices],
            }

    keyed_df = docs.select(
        document_key(col("text")).alias("key"), to_valid_utf8().alias("text")
    ).select("key.*", "text")
    return map_batches(
        keyed_df,
        hash_spans,
        "high long, low int, doc_id long, variant long, number int",
    )


def remove_repeated_spans(
    docs: DataFrame, shape: SpanSettings = SpanSettings()
) -> DataFrame:
    """Deduplicate spans by removing from ``text`` every word covered by a second or later occurrence of a span.

    Occurrences are ordered by ``doc_id`` (nulls first) and then by position, so duplicates
    within a text are removed too. Matching is case-sensitive and ignores whitespace. Adds
    ``n_words_removed`` and ``n_sentences_removed``; a sentence counts as removed if its last word is.

    Every row is returned, even if its text ends up empty. Null texts and texts too short
    for a span are unchanged. Rows with the same id and text are treated as one document
    and get the same result; different texts that share an id are ordered by a hash.
    Long texts are not truncated, other columns are preserved, and empty input gives empty output.

    Only first occurrences are joined back to their documents, so each span shuffles
    one row per task regardless of how many documents contain it.
    """

    def remove_duplicates(batch: pa.StructArray) -> Columns:
        texts = batch.field(0)
        first_span_numbers = batch.field(1)
        spans = _Spans(texts, shape)
        is_duplicate = np.ones(len(spans.first), bool)
        text_indices = pc.list_parent_indices(first_span_numbers).to_numpy()
        is_duplicate[
            spans.by_text.offsets[text_indices]
            + first_span_numbers.flatten().to_numpy()
        ] = False

        is_removed = spans.words_covered_by(is_duplicate)
        text_offsets = spans.words.codes.offsets
        n_words_removed = np.diff(sizes_to_offsets(is_removed)[text_offsets])
        last_words = spans.bounds[1:] - 1
        deduplicated = pa.array(
            [
                spans.text_without(i, is_removed)
                for i in np.flatnonzero(n_words_removed)
            ],
            texts.type,
        )
        return {
            "text": pc.replace_with_mask(texts, n_words_removed > 0, deduplicated),
            "n_sentences_removed": np.diff(
                np.searchsorted(last_words[is_removed[last_words]], text_offsets)
            ),
            "n_words_removed": n_words_removed,
        }

    key_col = unique_column_name(docs, "key")
    numbers_col = unique_column_name(docs, "first_numbers")
    first_occurrence = F.min(struct("doc_id", "variant", "number")).alias("first")
    first_spans_df = (
        extract_sentence_spans(docs, shape)
        .groupBy("high", "low")
        .agg(first_occurrence)
        .select("first.*")
    )
    doc_spans_df = first_spans_df.groupBy("doc_id", "variant").agg(
        collect_list("number").alias(numbers_col)
    )
    doc_spans_df = doc_spans_df.select(
        struct("doc_id", "variant").alias(key_col), numbers_col
    )

    joined_df = docs.withColumn(key_col, document_key(col("text"))).join(
        doc_spans_df, key_col, "left"
    )
    schema = "text string, n_sentences_removed long, n_words_removed long"
    return with_computed_columns(
        joined_df, struct(to_valid_utf8(), col(numbers_col)), remove_duplicates, schema
    ).drop(key_col, numbers_col)
