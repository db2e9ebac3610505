"""Encode text to SentencePiece ids and decode it back. Neither operation requires a shuffle."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earlyrisk.llm.batches import Columns, to_valid_utf8, with_computed_columns
from earlyrisk.llm.piece_transducer import PieceTransducer
from earlyrisk.llm.ragged import RaggedArray, chunk_bounds
from earlyrisk.llm.words import WordTokenCache

# Larger slices benefit more from word deduplication, but a lattice needs about 100x its input size in memory.
_SLICE_BYTES = 6 * 2**20
_LATTICE_BYTES = 2**18
# Maps Python's surrogate escapes for invalid UTF-8 bytes to the replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class BatchCodec:
    """Encodes and decodes Arrow batches using a transducer."""

    def __init__(self, transducer: PieceTransducer):
        self._transducer = transducer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to ids. In most models no piece spans two words, so each distinct word is encoded once."""
        normalised = self._transducer.normalise(texts)
        is_boundary = np.zeros(len(normalised.values) + 1, bool)
        if self._transducer.splits_at_spaces:
            is_space = normalised.values == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[normalised.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = RaggedArray(normalised.values, bounds).binary.dictionary_encode()
        ids_by_word = self._memo.ids_of(words.dictionary).take(words.indices)
        return pc.if_else(
            texts.is_valid(),
            ids_by_word.joined(np.searchsorted(bounds, normalised.offsets)).lists,
            None,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        transducer = self._transducer
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(transducer.surfaces)), transducer.unknown_id, ids
        )
        sequences = RaggedArray.of_sizes(
            ids, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        surfaces = transducer.surfaces.take(ids).joined(sequences.offsets)
        texts = [
            _decode_utf8(surface[self._added_spaces(row_ids) :].tobytes())
            for row_ids, surface in zip(sequences, surfaces)
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(self._encode_words, np.int32, max_bytes=32 * 2**20)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        chunks = chunk_bounds(pc.binary_length(words).to_numpy(), _LATTICE_BYTES)
        paths = [
            self._transducer.shortest_paths(
                RaggedArray.of_binary(words[start:stop])
            ).binary
            for start, stop in chunks
        ]
        return RaggedArray.of_binary(
            pa.chunked_array(paths, pa.large_binary()), np.int32
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the normaliser rather than the original text."""
        transducer = self._transducer
        normaliser = self._transducer.normalise
        count = 0
        for piece in ids if normaliser.adds_space or normaliser.trims else ():
            size = transducer.surfaces.sizes[piece]
            starts_with_space = transducer.opens_with_space[piece]
            count += int(starts_with_space)
            if size and not (normaliser.trims and starts_with_space and size == 1):
                break
        return count


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class PieceCodec:
    """Encodes and decodes DataFrames with a SentencePiece model that is compiled once and broadcast.

    The broadcast size scales with the vocabulary. Each row is processed independently and in full,
    and other columns and duplicate rows are preserved. Nulls stay null, empty text produces no ids,
    and empty input produces no rows. Ties are broken as in SentencePiece.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        self._coder = spark.sparkContext.broadcast(
            BatchCodec(PieceTransducer(Path(model_file).read_bytes()))
        )

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Add an ``ids`` column with the encoded ``text``, without BOS or EOS ids.

        With ``verify``, the ids are decoded in the same pass and ``round_trips`` records whether the result
        matches the input. It is false when the normaliser changes the text, such as a literal ``▁``.
        """
        codec = self._coder

        def encode_batch(texts: pa.Array) -> Columns:
            ids = codec.value.encode(texts)
            return (
                {"ids": ids, "round_trips": pc.equal(codec.value.decode(ids), texts)}
                if verify
                else {"ids": ids}
            )

        schema = "ids array<int>, round_trips boolean" if verify else "ids array<int>"
        return with_computed_columns(
            docs, to_valid_utf8(), encode_batch, schema, _SLICE_BYTES
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a ``text`` column decoded from ``ids``.

        Control ids produce no text, null and out-of-vocabulary ids decode to the
        model's unknown-piece marker, and each invalid UTF-8 byte becomes U+FFFD.
        """
        codec = self._coder
        return with_computed_columns(
            df, col("ids"), lambda ids: {"text": codec.value.decode(ids)}, "text string"
        )
