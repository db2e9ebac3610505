"""A BM25 inverted index over one shard of tokenised documents (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from earlyrisk.llm.ragged import RaggedArray, ragged_ranges

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics that keep term weights consistent across shards. Size scales with the vocabulary."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, document_frequencies: np.ndarray, n_documents: int, n_tokens: int
    ) -> CorpusStatistics:
        idf = np.log1p(
            (n_documents - document_frequencies + 0.5) / (document_frequencies + 0.5)
        )
        return cls(idf.astype(np.float32), n_tokens / max(n_documents, 1))


class InvertedIndex:
    """Maps each token id to its posting list in the shard, with a BM25 weight per posting."""

    def __init__(self, documents: RaggedArray, statistics: CorpusStatistics):
        self._documents = documents
        self._idf = statistics.idf
        doc_bits = len(documents).bit_length()
        key_dtype = np.promote_types(
            np.min_scalar_type(len(self._idf) << doc_bits), np.uint32
        )
        keys = documents.values.astype(key_dtype) << doc_bits
        keys |= np.repeat(np.arange(len(documents), dtype=key_dtype), documents.sizes)
        keys, term_freqs = np.unique(keys, return_counts=True)

        self._offsets = np.searchsorted(
            keys, np.arange(len(self._idf) + 1, dtype=key_dtype) << doc_bits
        )
        self._postings = (keys & (2**doc_bits - 1)).astype(np.int32)
        length_norm = (
            K1 * (1 - B + B * documents.sizes / statistics.mean_length)
        ).astype(np.float32)
        term_freqs = term_freqs.astype(np.float32)
        saturated_tf = (
            term_freqs * (K1 + 1) / (term_freqs + length_norm[self._postings])
        )
        self._weights = np.repeat(self._idf, np.diff(self._offsets)) * saturated_tf

    def query_for(self, doc_index: int, n_terms: int | None) -> np.ndarray:
        """Return the top ``n_terms`` terms by tf-idf (all if None) that the document shares with others in the shard."""
        terms, term_freqs = np.unique(
            self._documents[doc_index].astype(np.int32), return_counts=True
        )
        is_shared = self._offsets[terms + 1] - self._offsets[terms] > 1
        terms = terms[is_shared]
        term_freqs = term_freqs[is_shared]
        return terms[
            np.argsort(-np.log1p(term_freqs) * self._idf[terms], kind="stable")[
                :n_terms
            ]
        ]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return each document's BM25 score for the query terms."""
        posting_indices = ragged_ranges(
            self._offsets[terms], self._offsets[terms + 1] - self._offsets[terms]
        ).values
        return np.bincount(
            self._postings[posting_indices],
            self._weights[posting_indices],
            len(self._documents),
        )
