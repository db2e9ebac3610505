"""Tests for sequence packing, using the reference tokenizer and a direct BM25 computation as oracles."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earlyrisk.llm.bm25 import CorpusStatistics, InvertedIndex
from earlyrisk.llm.packing import PackingSettings, assemble_sequences, pack_documents
from earlyrisk.llm.queries import PACKING_VOCABULARY, get_vocabulary_path
from earlyrisk.llm.ragged import RaggedArray
from earlyrisk.llm.token_ids import TokenEncoder
from earlyrisk.llm.words import WordTokenCache
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_colliding_columns,
)
from tests.support import collect_sorted

LETTERS = st.characters(categories=["L"], max_codepoint=0x520)


@pytest.fixture(scope="module")
def vocabulary():
    return get_vocabulary_path(PACKING_VOCABULARY)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(get_vocabulary_path(request.param)).read_text(
        encoding="utf-8"
    )
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_encoder_matches_tokenizer_on_edge_cases(encoder_and_tokenizer):
    assert_same_ids(*encoder_and_tokenizer, EDGE_CASE_TEXTS)


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aAsSltéÉßñΣİ'.,!1|<> \n\u0301") | st.text(LETTERS),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder_and_tokenizer, texts):
    assert_same_ids(*encoder_and_tokenizer, texts)


def test_word_cache_returns_correct_ids_after_eviction():
    cache_misses = []
    cache = WordTokenCache(
        lambda words: cache_misses.extend(words.to_pylist())
        or RaggedArray.of_binary(words),
        np.uint8,
        max_bytes=60,
    )
    for words in ([b"a", b"bb"], [b"bb", b"c", b"dd", b"a"], [b"dd", b"a"]):
        assert (
            cache.ids_of(pa.array(words, pa.large_binary())).binary.to_pylist() == words
        )
    assert cache_misses == [b"a", b"bb", b"c", b"dd", b"dd"]


def test_inverted_index_scores_match_bm25():
    docs = [[1, 1, 2], [1, 3], [2, 2, 2, 4, 4], [5]]
    doc_freqs = np.bincount([term for doc in docs for term in set(doc)])
    index = InvertedIndex(
        RaggedArray.of_lists(docs, np.uint16), CorpusStatistics.of(doc_freqs, 4, 11)
    )

    def bm25_weight(term, doc):
        idf = np.log(1 + (4 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / 2.75))
        )

    assert index.scores(np.array([1, 2])) == pytest.approx(
        [bm25_weight(1, doc) + bm25_weight(2, doc) for doc in docs]
    )
    assert [
        index.query_for(seed, size).tolist()
        for seed, size in [(0, 1), (2, None), (3, 5)]
    ] == [[1], [2], []]


def test_packs_each_token_of_edge_case_docs_exactly_once(spark, vocabulary):
    config = PackingSettings(window=64, shard_tokens=2000)
    tokenizer = Tokenizer.from_file(vocabulary)
    packed_df = pack_documents(
        with_colliding_columns(make_documents_df(spark, EDGE_CASE_DOCS), "ids"),
        vocabulary,
        config,
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    unpacked = []
    sequences = defaultdict(bytes)
    for piece in pieces:
        if not piece.start:
            unpacked.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (unpacked[-1][0], len(unpacked[-1][2]))
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids),
        )
        unpacked[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        sequences[piece.sequence_id] += piece.ids

    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert Counter(
        (doc_id, num_tokens, *ids) for doc_id, num_tokens, ids in unpacked
    ) == Counter((doc_id, len(ids), *ids) for doc_id, ids in expected)
    assert all(
        len(ids) == 256 or len(ids) < 256 and sequence_id + 1 not in sequences
        for sequence_id, ids in sequences.items()
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences
    assert collect_sorted(
        pack_documents(
            make_documents_df(spark, EDGE_CASE_DOCS[::-1], 1), vocabulary, config
        )
    ) == collect_sorted(packed_df)


def test_packs_same_topic_documents_together(spark, vocabulary):
    topics = ["cat dog horse cow", "red blue green pink", "rain snow wind sun"]
    docs_df = make_documents_df(
        spark, [(doc_id, f"the {topics[doc_id % 3]} and the") for doc_id in range(24)]
    )
    pieces = pack_documents(docs_df, vocabulary, PackingSettings(window=32)).toPandas()
    assert (pieces["doc_id"] % 3).groupby(pieces["sequence_id"]).nunique().tolist() == [
        1
    ] * 6


def test_duplicates_and_null_texts_do_not_skew_shards(spark, vocabulary):
    duplicates = [
        (doc_id, make_prose(1, sentences=1) if doc_id % 2 else None)
        for doc_id in range(4000)
    ]
    docs_df = make_documents_df(
        spark, duplicates + [(None, make_prose(2, sentences=1))] * 2000
    )
    pieces = pack_documents(
        docs_df, vocabulary, PackingSettings(window=64, shard_tokens=5000)
    ).toPandas()
    lengths_by_shard = pieces.groupby(pieces["sequence_id"] // 2**32)["length"]
    assert (
        lengths_by_shard.sum().max() < 7000
        and lengths_by_shard.size().max() < 150
        and (pieces["start"] == 0).sum() == 6000
    )


def test_partition_count_scales_with_shard_count(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(doc_id, make_prose(doc_id, sentences=1)) for doc_id in range(2000)]
    )
    packed_df = pack_documents(
        docs_df, vocabulary, PackingSettings(window=64, shard_tokens=600)
    )
    pieces = packed_df.selectExpr(
        "sequence_id >> 32 as shard", "spark_partition_id() as task"
    ).toPandas()
    shards_per_task = pieces.groupby("task")["shard"].nunique()
    assert (
        len(shards_per_task) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        and shards_per_task.max() <= 32
    )


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []
