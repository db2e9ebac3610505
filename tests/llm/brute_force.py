"""Brute-force reference implementations of the corpus operators, written for simplicity rather than scale."""

from __future__ import annotations

import html
import re
import string
from collections import Counter

import numpy as np
import xxhash

from earlyrisk.llm.span_dedup import SpanSettings

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_url_verdict(
    url: str | None, rules: list[tuple[str, str, str]]
) -> tuple[str, str, str | None, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(_ASCII_LOWER), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    if not matching_rules:
        return host, path, None, "allow"
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
    )
    return host, path, best_rule[0] + best_rule[1], best_rule[2]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def simhash(text: str | None) -> int:
    words = words_of((text or "").translate(_ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def least_reachable(
    ids: list[int], fingerprints: list[int], max_distance: int
) -> list[int]:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = [
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        for value in values
    ]
    labels = np.array(ids)
    while not np.array_equal(
        new_labels := np.array([labels[neighbours].min() for neighbours in adjacency]),
        labels,
    ):
        labels = new_labels
    return labels.tolist()


def deduplicate_spans(
    ordered_texts: list[str | None], settings: SpanSettings = SpanSettings()
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for text in ordered_texts:
        words, sentence_ends = [], []
        for line in (text or "").split("\n"):
            for position, word in enumerate(line_words := words_of(line), 1):
                words.append(word)
                if position == len(line_words) or word.rstrip("\"'”’»)]").endswith(
                    tuple(".!?…")
                ):
                    sentence_ends.append(len(words))
        removed_positions = set()
        for start, stop in _find_spans(words, sentence_ends, settings):
            if tuple(words[start:stop]) in seen:
                removed_positions.update(range(start, stop))
            seen.add(tuple(words[start:stop]))
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def _find_spans(
    words: list[str], sentence_ends: list[int], settings: SpanSettings
) -> list[tuple[int, int]]:
    def is_long_enough(n_sentences: int, n_words: int) -> bool:
        return (
            n_sentences >= settings.sentences
            and n_words >= settings.min_words
            or n_words >= settings.passage_words
        )

    sentence_starts = [0, *sentence_ends[:-1]]
    spans = set()
    for i, (start, end) in enumerate(zip(sentence_starts, sentence_ends)):
        capital_positions = [
            position
            for position in range(start + 1, end)
            if words[position][0].isupper()
        ]
        for span_start in [
            start,
            *[
                position
                for position in capital_positions[-1:]
                if end - position >= settings.run_on_words
            ],
        ]:
            candidates = (
                (span_start, sentence_ends[j]) for j in range(i, len(sentence_ends))
            )
            spans.add(
                next(
                    (
                        span
                        for n_sentences, span in enumerate(candidates, 1)
                        if is_long_enough(n_sentences, span[1] - span[0])
                    ),
                    None,
                )
            )
        candidates = ((sentence_starts[j], end) for j in range(i, -1, -1))
        spans.add(
            next(
                (
                    span
                    for n_sentences, span in enumerate(candidates, 1)
                    if is_long_enough(n_sentences, span[1] - span[0])
                ),
                None,
            )
        )
    spans -= {None}
    return sorted(
        spans | _find_anchored_spans(words, spans, settings)
        if settings.sure_words
        else spans
    )


def _find_anchored_spans(
    words: list[str], spans: set[tuple[int, int]], settings: SpanSettings
) -> set[tuple[int, int]]:
    n_offsets = settings.sure_words - settings.passage_words + 1
    ngram_size = settings.passage_words % n_offsets or n_offsets
    word_hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    ngrams = (
        word_hashes[start : start + ngram_size]
        for start in range(len(words) - ngram_size + 1)
    )
    ranks = [
        sum(3**power * word_hash for power, word_hash in enumerate(ngram[::-1])) % 2**64
        >> 32
        for ngram in ngrams
    ]

    covered_starts = {
        start
        for span_start, span_stop in spans
        for start in range(span_stop - settings.sure_words + 1, span_start)
    }
    anchors = set()
    for start in set(range(len(words) - settings.sure_words + 1)) - covered_starts:
        window_ranks = ranks[start : start + settings.sure_words - ngram_size + 1]
        anchors.add(start + window_ranks.index(min(window_ranks)) % n_offsets)
    return {(anchor, anchor + settings.passage_words) for anchor in anchors}


def find_texts_with_repeats(
    ordered_texts: list[str | None], ngram_size: int
) -> list[int]:
    """Return the indices of the texts that contain a previously seen n-gram of ``ngram_size`` words."""
    seen, text_indices = set(), set()
    for text_index, words in enumerate(map(words_of, ordered_texts)):
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                text_indices.add(text_index)
            seen.add(ngram)
    return sorted(text_indices)


def extract_article_text(page: str) -> str:
    """Extract the text blocks of a page, assuming a single ``article`` with only a headline and paragraphs."""
    article = (
        page.partition("<article>")[2].partition("</article>")[0].replace("<b>", "")
    )
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("</?(?:h1|p|br)>", article)
    )
    return "\n".join(filter(None, blocks))


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_index: int, k: int
) -> list[tuple[int, float]]:
    """Return (id, cosine similarity) for the ``k`` nearest neighbours of row ``query_index``, excluding itself."""
    vectors = vectors.astype(np.float64)
    norms = np.sqrt((vectors**2).sum(axis=1))
    similarities = (vectors * vectors[query_index]).sum(axis=1) / (
        norms * norms[query_index]
    )
    ranked_indices = [
        i for i in np.lexsort([ids, -similarities])[: k + 1] if i != query_index
    ]
    return [(int(ids[i]), float(similarities[i])) for i in ranked_indices[:k]]
