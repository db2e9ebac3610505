"""Pack documents into training windows, filling each with the lexical neighbours of a seed document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from earlyrisk.errors import InputError
from earlyrisk.llm.batches import (
    Columns,
    repartition_round_robin,
    map_batches,
    map_groups,
    to_valid_utf8,
    with_computed_columns,
)
from earlyrisk.llm.bm25 import CorpusStatistics, InvertedIndex
from earlyrisk.llm.ragged import RaggedArray, sizes_to_offsets
from earlyrisk.llm.token_ids import TokenEncoder
from earlyrisk.operators.joins import join_lookup
from earlyrisk.session import materialize

# Larger slices contain more repeated words, so they benefit more from deduplication.
_TOKENISER_SLICE_BYTES = 6 * 2**20
_SEQUENCES_PER_SHARD = 2**32
_SHARDS_PER_TASK = 32
# Fixed overhead added to each document's token count. This bounds the number of tiny documents in a shard.
_PER_DOCUMENT_LOAD = 128
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. ``window`` is the sequence length in tokens, and ``end_id`` is the end-of-document token.

    A shard holds up to about ``shard_tokens`` tokens, which bounds task memory. A seed's
    BM25 query uses its ``query_terms`` most informative tokens, or all of them if None.
    """

    window: int = 4096
    end_id: int = 2
    shard_tokens: int = 2**21
    query_terms: int | None = 64


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its position.

    A piece covers ``length`` tokens from ``start`` in document ``doc_id``, which has
    ``doc_tokens`` tokens in total. It is placed at ``offset`` in ``sequence_id``, and ``ids``
    holds its token ids as little-endian 32-bit integers. Every token belongs to exactly
    one piece, and only the last sequence of a shard can be shorter than the window.

    Documents are sharded by a MinHash of their tokens, so related ones tend to be
    co-located. Within a shard, each window is filled with the unused documents that score
    highest against the seed under BM25, with ties broken by the smaller id. The remainder of
    the overflowing document becomes the next seed. Term statistics cover the whole corpus.

    Null or empty text produces only the end id. Every row is packed, including
    duplicates and rows with a null id. The result is independent of the input
    partitioning unless a single id has a very large number of rows.
    """
    sc = docs.sparkSession.sparkContext
    encoder = TokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    if settings.window < 1 or not 0 <= settings.end_id < encoder.vocabulary_size:
        raise InputError(
            f"Packing needs a positive window and an end id of the vocabulary: {settings}"
        )
    tokenised = materialize(_tokenise_documents(docs, encoder, settings.end_id))
    dtype = encoder.dtype

    doc_frequencies, route_loads = _compute_term_counts(tokenised, encoder)
    # Every document contains the end id, so its document frequency is the document count.
    n_documents = doc_frequencies[settings.end_id]
    n_tokens = route_loads.sum() - _PER_DOCUMENT_LOAD * n_documents
    broadcast_stats = sc.broadcast(
        CorpusStatistics.of(doc_frequencies, n_documents, n_tokens)
    )

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        documents = RaggedArray.of_binary(shard["ids"], dtype)
        order = compute_packing_order(
            documents.sizes, InvertedIndex(documents, broadcast_stats.value), settings
        )
        ordered_docs = documents.take(order)
        bounds = np.union1d(
            ordered_docs.offsets,
            np.arange(0, ordered_docs.offsets[-1], settings.window),
        )
        doc_indices = np.searchsorted(ordered_docs.offsets, bounds[:-1], "right") - 1
        return {
            "doc_id": shard["doc_id"].combine_chunks().take(order[doc_indices]),
            "start": bounds[:-1] - ordered_docs.offsets[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": ordered_docs.sizes[doc_indices],
            "sequence_id": shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
            + bounds[:-1] // settings.window,
            "offset": bounds[:-1] % settings.window,
            "ids": RaggedArray(ordered_docs.values.astype("<u4"), bounds).binary,
        }

    return map_groups(
        ["shard"],
        pack_shard,
        _PIECE_SCHEMA,
        _assign_shards(tokenised, route_loads, settings.shard_tokens),
    )


def compute_packing_order(
    lengths: np.ndarray, index: InvertedIndex, settings: PackingSettings
) -> np.ndarray:
    """Return the order in which a shard's documents are packed into windows."""
    unused = np.ones(len(lengths), bool)
    order = []
    remaining = 0
    scores = np.zeros(len(lengths))
    for _ in lengths:
        doc_index = int(scores.argmax() if remaining else unused.argmax())
        order.append(doc_index)
        unused[doc_index], scores[doc_index] = False, -1
        starts_new_window = lengths[doc_index] > remaining
        remaining = (remaining - lengths[doc_index]) % settings.window
        if starts_new_window and remaining:
            scores = np.where(
                unused,
                index.scores(index.query_for(doc_index, settings.query_terms)),
                -1,
            )
    return np.array(order, int)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` as little-endian 32-bit integers and piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _tokenise_documents(
    docs: DataFrame, encoder: TokenEncoder, end_id: int
) -> DataFrame:
    """Return ``row``, ``doc_id``, token ``ids``, ``load`` and ``route``, a MinHash bucket below the vocabulary size."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    vocab_size = encoder.vocabulary_size

    def tokenise(texts: pa.Array) -> Columns:
        encoded = broadcast_encoder.value.encode(texts)
        ids = RaggedArray.of_sizes(
            np.insert(encoded.values, encoded.offsets[1:], end_id), encoded.sizes + 1
        )
        ranks = (
            np.random.default_rng(0).permutation(vocab_size).astype(ids.values.dtype)
        )
        ranks[end_id] = vocab_size - 1
        min_hashes = np.minimum.reduceat(ranks.take(ids.values), ids.offsets[:-1])
        return {
            "ids": ids.binary,
            "load": ids.sizes + _PER_DOCUMENT_LOAD,
            "route": min_hashes,
        }

    rows = docs.select(
        monotonically_increasing_id().alias("row"), col("doc_id").cast("long"), "text"
    )
    schema = "ids binary, load long, route int"
    return with_computed_columns(
        rows, to_valid_utf8(), tokenise, schema, _TOKENISER_SLICE_BYTES
    ).drop("text")


def _compute_term_counts(tokenised: DataFrame, encoder: TokenEncoder) -> np.ndarray:
    """Return two vocabulary-sized arrays: the document frequency per token and the total load per ``route``."""
    vocab_size = encoder.vocabulary_size
    dtype = encoder.dtype

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_frequencies, loads = np.zeros((2, vocab_size), np.int64)
        for batch in batches:
            np.add.at(loads, batch["route"].to_numpy(), batch["load"].to_numpy())
            for ids in RaggedArray.of_binary(batch["ids"], dtype):
                # Fancy indexing increments each id only once, even if it is repeated in the document.
                doc_frequencies[ids.astype(np.intp)] += 1
        nonzero = np.flatnonzero(doc_frequencies | loads)
        yield {
            "term": nonzero,
            "documents": doc_frequencies[nonzero],
            "load": loads[nonzero],
        }

    partial_counts = map_batches(
        tokenised.select("ids", "route", "load"),
        count_partition,
        "term int, documents long, load long",
    )
    terms, *sums = (
        partial_counts.groupBy("term").sum("documents", "load").toArrow().columns
    )
    counts = np.zeros((2, vocab_size), np.int64)
    counts[:, terms.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def _assign_shards(
    tokenised: DataFrame, route_loads: np.ndarray, shard_load: int
) -> DataFrame:
    """Add a ``shard`` column by range-partitioning the cumulative load of the ``route`` buckets into equal parts.

    Each document is hashed to a position within its bucket's range, so a bucket of any size is split evenly.
    """
    total_load = int(route_loads.sum())
    routes = np.flatnonzero(route_loads)
    n_shards = max(1, -(-total_load // shard_load))
    bounds = sizes_to_offsets(route_loads[routes]) / max(total_load, 1) * n_shards
    route_ranges = tokenised.sparkSession.createDataFrame(
        pa.table({"route": routes, "from": bounds[:-1], "to": bounds[1:]})
    )

    # Duplicate rows hash to the same position, so salt with the row id when an id has enough rows to skew a shard.
    is_skewed = (count("*") > 2) & (F.sum("load") > shard_load / 4)
    skewed_ids = materialize(
        tokenised.groupBy("doc_id").agg(is_skewed.alias("crowded")).filter("crowded")
    )
    rows = join_lookup(
        tokenised, skewed_ids, ["doc_id"], "left", spread_by=["row"], nulls_match=True
    )

    fraction = (
        pmod(xxhash64("doc_id", "ids", when(col("crowded"), col("row"))), lit(2**40))
        / 2**40
    )
    shard = least(
        floor(col("from") + fraction * (col("to") - col("from"))), lit(n_shards - 1)
    )
    sharded = rows.join(broadcast(route_ranges), "route").select(
        shard.cast("int").alias("shard"), "doc_id", "ids"
    )
    return repartition_round_robin(sharded, "shard", n_shards, _SHARDS_PER_TASK)
