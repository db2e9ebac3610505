"""Parity tests between the transducer and SentencePiece, on a public model and variants of its settings."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from earlyrisk.errors import InputError
from earlyrisk.llm.piece_coding import BatchCodec, PieceCodec
from earlyrisk.llm.piece_transducer import PieceTransducer
from earlyrisk.llm.queries import PIECE_MODEL, get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    with_colliding_columns,
)
from tests.support import sort_rows

ANY_TEXT = st.text() | st.text("aeinrst  .=-\n▁ﬁＡ①e\u0301\u3000\u200b", max_size=80)


def load_public_model():
    return ModelProto.FromString(Path(get_vocabulary_path(PIECE_MODEL)).read_bytes())


def as_unigram(model):
    """Convert the model to unigram, with scores that sum exactly in float32 so rounding cannot affect the best path."""
    model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(0)
    for piece in model.pieces:
        piece.score = -rng.randrange(1, 16)


def with_rewrite_rules(model):
    nfkc_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        nfkc_model.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = True


def with_shuffled_merges_across_words(model):
    model.normalizer_spec.add_dummy_prefix, rng = False, random.Random(0)
    model.pieces.add(piece="e▁t")
    for piece in model.pieces:
        piece.score = -rng.randrange(50)


@pytest.fixture(
    scope="module",
    params=[None, as_unigram, with_rewrite_rules, with_shuffled_merges_across_words],
)
def coder_and_original(request):
    model = load_public_model()
    if request.param:
        request.param(model)
    serialised = model.SerializeToString()
    return BatchCodec(PieceTransducer(serialised)), SentencePieceProcessor(
        model_proto=serialised
    )


def test_encode_matches_sentencepiece_on_edge_cases(coder_and_original):
    batch_codec, reference = coder_and_original
    texts = [text[:20_000] for text in EDGE_CASE_TEXTS[1:]] + [
        " " * 70 + "x",
        "=" * 99,
        "éé" * 50,
        "ab" * 100_000,
    ]
    assert batch_codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(max_examples=100)
@given(st.lists(ANY_TEXT, min_size=1))
def test_encode_matches_sentencepiece_on_arbitrary_text(coder_and_original, texts):
    batch_codec, reference = coder_and_original
    assert batch_codec.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(coder_and_original, id_lists):
    batch_codec, reference = coder_and_original
    decoded = batch_codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in id_lists]


def test_rejects_model_without_byte_fallback():
    model = load_public_model()
    model.trainer_spec.byte_fallback = False
    with pytest.raises(InputError, match="must have byte fallback"):
        PieceTransducer(model.SerializeToString())


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, get_vocabulary_path(PIECE_MODEL))


def test_edge_case_docs_round_trip(spark, codec):
    encoded_df = codec.encode(
        with_colliding_columns(make_documents_df(spark, EDGE_CASE_DOCS), "ids"),
        verify=True,
    )
    rows = codec.decode(encoded_df.drop("text")).collect()
    assert_colliding_columns_preserved(rows)
    expected = [
        (doc_id, text, None if text is None else True)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sort_rows(
        (row.doc_id, row.text, row.round_trips) for row in rows
    ) == sort_rows(expected)


def test_literal_whitespace_marker_fails_round_trip_check(spark, codec):
    assert (
        not codec.encode(make_documents_df(spark, [(1, "a▁b")]), verify=True)
        .first()
        .round_trips
    )


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark, codec):
    assert (
        codec.decode(spark.sql("select array(null, -1, 32000, 2) as ids")).first().text
        == " ⁇ " * 3
    )


def test_handles_empty_input(spark, codec):
    assert codec.decode(codec.encode(make_documents_df(spark, []))).collect() == []
