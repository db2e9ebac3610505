"""Word splitting and per-word token caching for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike

from earlyrisk.llm.ragged import RaggedArray

# UTF-8 lead byte range of U+3000 to U+9FFF: Chinese and Japanese, which are written without spaces between words.
_IDEOGRAPH_LEAD_BYTES = (0xE3, 0xE9)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    ``codes`` holds each text's words as indices into ``spellings``, the distinct
    words of the batch. ``starts`` and ``ends`` are the words' byte offsets in the batch.
    """

    codes: RaggedArray
    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, split_ideographs: bool = False) -> WordBatch:
        data = texts.values
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_start, is_end = in_word.copy(), in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        text_starts = texts.offsets[:-1][texts.sizes > 0]
        is_start[text_starts] = in_word[text_starts]
        if split_ideographs:
            is_start |= (data >= _IDEOGRAPH_LEAD_BYTES[0]) & (
                data <= _IDEOGRAPH_LEAD_BYTES[1]
            )
        is_end[:-1] &= is_start[1:] | ~in_word[1:]

        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(is_end) + 1
        encoded = RaggedArray.of_sizes(
            data[in_word], ends - starts
        ).binary.dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
        )
        return cls(codes, encoded.dictionary, starts, ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings.to_numpy(False)), np.uint64
        )[self.codes.values]

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words that contain a match for the regular expression."""
        matches = pc.match_substring_regex(
            self.spellings.view(pa.large_string()), pattern
        )
        return matches.to_numpy(zero_copy_only=False)[self.codes.values]


class WordTokenCache:
    """Caches token ids by word, so that a worker encodes a common word only once.

    Above ``max_bytes`` it evicts the newest half of its entries, since words seen earlier tend to be more frequent.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], RaggedArray],
        dtype: DTypeLike,
        max_bytes: int = 64 * 2**20,
    ):
        self._encode = encode
        self._dtype = dtype
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def ids_of(self, distinct_words: pa.Array) -> RaggedArray:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays([self._ids, self._encode(new_words).binary])

        self._words, self._ids = words, ids
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Otherwise Arrow's memory pool retains the earlier copies, which add up to several times the cache size.
        pa.default_memory_pool().release_unused()
        return RaggedArray.of_binary(ids.take(cache_indices), self._dtype)
