"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary."""

from __future__ import annotations

import unicodedata
from functools import cache, cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from earlyrisk.llm.ragged import RaggedArray
from earlyrisk.llm.words import WordTokenCache, WordBatch

_WORDS_PER_CALL = 256
# Latin, Greek and Cyrillic letters, which are normalised per character, and common trailing punctuation.
_LETTERS = "".join(
    c
    for c in map(chr, range(0x500))
    if unicodedata.category(c) in ("Lu", "Ll") and len(c.lower()) == 1
)
_PUNCTUATION = '.,;:!?")#$%&*'
_PROBE_TEXT = (
    f"It's  a Test,\tof 12\nwords. \r\n«É»\f<b>\v! {_LETTERS} Word{_PUNCTUATION}"
)


class TokenEncoder:
    """Produces the same ids as the tokenizer, without special tokens, truncation or padding.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes each word
    independently, so each worker can cache ids per word and tokenize only the cache misses.
    The cache is enabled only if it gives the correct ids for a probe text covering all special cases.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self.vocabulary_size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
        self.dtype = np.min_scalar_type(self.vocabulary_size - 1)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text has no tokens."""
        if self._memo is None:
            return RaggedArray.of_lists(
                [self._ids(text or "") for text in texts.to_pylist()], self.dtype
            )
        words = WordBatch.of(RaggedArray.of_binary(texts))
        return (
            self._memo.ids_of(words.spellings)
            .take(words.codes.values)
            .joined(words.codes.offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordTokenCache | None:
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return None
        per_word_ids = self._encode_words(
            pa.array(_PROBE_TEXT.encode().split(), pa.large_binary())
        )
        return (
            WordTokenCache(self._encode_words, self.dtype)
            if per_word_ids.values.tolist() == self._ids(_PROBE_TEXT)
            else None
        )

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each letter to its normalised, pre-tokenized form."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for letter in _LETTERS:
            normalised = normaliser.normalize_str(letter) if normaliser else letter
            parts = (
                pre_tokenizer.pre_tokenize_str(normalised)
                if pre_tokenizer
                else [(normalised, None)]
            )
            translation_table[ord(letter)] = "".join(part for part, _ in parts)
        return translation_table

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        words = words.view(pa.large_string())
        is_plain = pc.match_substring_regex(
            words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        ).to_numpy(False)
        word_strings = words.to_numpy(False)
        parts = [
            self._encode_plain(word_strings[is_plain]).binary,
            self._encode_any(word_strings[~is_plain]).binary,
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return RaggedArray.of_binary(pa.concat_arrays(parts).take(indices), self.dtype)

    def _encode_plain(self, words: np.ndarray) -> RaggedArray:
        """Encode words made of letters and optional trailing punctuation.

        This fast path splits them directly and normalises with a lookup table, which takes a quarter of the work.
        """
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        encode_punctuation = cache(self._ids)
        for word in words:
            letters = word.rstrip(_PUNCTUATION)
            ids += [token.id for token in tokenize(letters.translate(self._spellings))]
            ids += encode_punctuation(word[len(letters) :])
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, self.dtype), np.array(offsets))

    def _encode_any(self, words: np.ndarray) -> RaggedArray:
        ids, sizes = [], []
        for chunk in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(chunk)
            ).tolist()
        return RaggedArray.of_sizes(np.array(ids, self.dtype), sizes)
