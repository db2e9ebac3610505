"""Per-text statistics used by the quality operators."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earlyrisk.llm.ragged import RaggedArray, factorize_keys
from earlyrisk.llm.words import WordBatch

# Characters that are common in spam, markup and tables, and rare in prose.
SYMBOLS = "#*$%&|<>"

_CONTINUATION_BYTES = slice(0x80, 0xC0)
_LEAD_BYTES = slice(0xC0, 0x100)


class TextStatistics:
    """Exact counts for each text in a batch. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.fill_null("")
        utf8 = RaggedArray.of_binary(texts)
        self.words = WordBatch.of(utf8)
        self.n_words = self.words.codes.sizes
        self._byte_counts = np.array(
            [np.bincount(text, minlength=256) for text in utf8]
        )
        self.n_chars = utf8.sizes - self._byte_counts[:, _CONTINUATION_BYTES].sum(
            axis=1
        )
        self.word_chars = self.n_chars - self.count_of(string.whitespace)

    def count_of(self, ascii_characters: str) -> np.ndarray:
        return self._byte_counts[:, list(ascii_characters.encode())].sum(axis=1)

    def non_ascii_chars(self) -> np.ndarray:
        return self._byte_counts[:, _LEAD_BYTES].sum(axis=1)

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        lines = pc.split_pattern(self.texts, "\n")
        encoded = lines.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(lines).to_numpy()
        codes = encoded.indices.to_numpy()
        is_duplicate = pc.match_substring_regex(
            encoded.dictionary, r"[^\x20\x09-\x0D]"
        ).to_numpy(False)[codes]
        is_duplicate[
            np.unique(
                text_indices * len(encoded.dictionary) + codes, return_index=True
            )[1]
        ] = False
        return self._per_text(text_indices[is_duplicate])

    def repeated_words(self, ngram_size: int) -> np.ndarray:
        """Count the words covered by an n-gram that occurs more than once in its text. ``ngram_size`` is at most 3."""
        text_indices = self.words.codes.owners
        ngram_codes = self._runs[ngram_size - 1]
        starts = np.flatnonzero(
            text_indices[: len(ngram_codes)] == text_indices[ngram_size - 1 :]
        )
        starts = starts[np.bincount(ngram_codes[starts])[ngram_codes[starts]] > 1]
        is_covered = np.zeros(len(text_indices), bool)
        for shift in range(ngram_size):
            is_covered[starts + shift] = True
        return self._per_text(text_indices[is_covered])

    def stuttered_words(self) -> np.ndarray:
        """Count the words that are identical to the preceding word."""
        unigram_codes = self._runs[0]
        return self._per_text(
            self.words.codes.owners[1:][unigram_codes[1:] == unigram_codes[:-1]]
        )

    @cached_property
    def _runs(self) -> list[np.ndarray]:
        """Integer codes for unigrams, bigrams and trigrams. Identical n-grams that start in the same text share a code."""
        word_codes = self.words.codes
        ngram_codes = [self.words.codes.owners]
        for shift in range(3):
            next_words = word_codes.values[shift:]
            ngram_codes.append(
                factorize_keys(
                    ngram_codes[-1][: len(next_words)] * len(self.words.spellings)
                    + next_words
                )
            )
        return ngram_codes[1:]

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.texts))
