"""Tests that run the operators on the sample tables with production settings."""

import zlib
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from earlyrisk.llm import queries
from tests.llm import brute_force
from tests.support import run_jobs_concurrently, sort_rows, pairwise_auc

JOBS = [
    queries.url_verdicts,
    queries.packed_pieces,
    queries.without_repeated_spans,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.without_boilerplate,
    queries.piece_ids,
    queries.nearest_embeddings,
    queries.near_duplicates,
]


@pytest.fixture(scope="module")
def result_of(spark, school):
    futures = run_jobs_concurrently(
        {job.__name__: partial(job, spark, school) for job in JOBS}
    )
    return lambda job: futures[job.__name__].result()


@pytest.fixture(scope="module")
def by_document(result_of):
    return lambda job: result_of(job).to_pandas().set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def texts(school):
    return (
        pd.read_parquet(f"{school}/documents.parquet")
        .set_index("doc_id")
        .sort_index()["text"]
    )


@pytest.fixture(scope="module")
def quality(school):
    return pd.read_parquet(f"{school}/labels.parquet").set_index("doc_id")["quality"]


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.without_boilerplate, queries.REMOVE_BOILERPLATE_SQL),
    ],
    ids=["urls", "boilerplate"],
)
def test_result_matches_reference_sql(result_of, school, job, sql):
    with duckdb.connect() as conn:
        for table in ("pages", "documents"):
            conn.read_parquet(f"{school}/{table}.parquet").create_view(table)
        expected = conn.sql(sql).to_arrow_table()
        actual = result_of(job)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sort_rows(zip(*actual.to_pydict().values())) == sort_rows(
        zip(*expected.to_pydict().values())
    )


def test_packed_piece_checksums_match_tokenizer_ids(by_document, texts):
    tokenizer = Tokenizer.from_file(
        queries.get_vocabulary_path(queries.PACKING_VOCABULARY)
    )
    pieces = by_document(queries.packed_pieces).sort_values("start")
    for doc_id, text in texts.items():
        ids, doc_pieces = (
            np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"),
            pieces.loc[[doc_id]],
        )
        assert doc_pieces["ids_crc32"].tolist() == [
            zlib.crc32(chunk)
            for chunk in np.split(ids, doc_pieces["start"].tolist()[1:])
        ]
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 4096 and sequence_lengths.mean() > 0.99 * 4096


def test_span_deduplication_matches_brute_force(by_document, texts):
    remaining_words = by_document(queries.without_repeated_spans)["text"].map(
        brute_force.words_of
    )
    assert remaining_words.tolist() == brute_force.deduplicate_spans(texts.tolist())


def test_quality_counts_match_brute_force_and_verdicts_match_labels(
    by_document, texts, quality
):
    verdicts = by_document(queries.quality_verdicts)
    assert (
        list(verdicts.iloc[:, :6].itertuples(index=False))
        == texts.map(brute_force.quality_counts).tolist()
    )
    labelled = verdicts[~verdicts["base_failed"]].join(quality, how="inner")
    assert (labelled["kept"] == labelled["quality"]).mean() > 0.99


def test_quality_scores_generalise_to_holdout_set(by_document, texts, quality):
    scores = by_document(queries.quality_scores)
    assert scores["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts.index
    ]
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all() and scores[
        "score"
    ].between(0, 1).all()
    holdout = scores[scores["held_out"]].join(quality, how="inner")
    assert pairwise_auc(holdout["quality"], holdout["score"]) > 0.98
    assert (holdout["predicted"] == holdout["quality"]).mean() > 0.95


def test_holdout_labels_do_not_leak_into_scores(
    spark, by_document, texts, quality, tmp_path
):
    scores = by_document(queries.quality_scores)
    texts.reset_index().to_parquet(tmp_path / "documents.parquet")
    quality.mask(scores["held_out"], 1 - quality).reset_index().to_parquet(
        tmp_path / "labels.parquet"
    )
    rescored = (
        queries.quality_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert rescored["score"].equals(scores["score"])


def test_piece_ids_match_sentencepiece(by_document, texts):
    reference = SentencePieceProcessor(
        model_file=queries.get_vocabulary_path(queries.PIECE_MODEL)
    )
    encoded = by_document(queries.piece_ids)
    assert (
        encoded["ids"].map(list).tolist() == reference.encode(texts.tolist())
        and encoded["round_trips"].all()
    )


def test_nearest_neighbour_search_has_high_recall(result_of, school):
    embeddings = pd.read_parquet(f"{school}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.stack(embeddings["embedding"])
    query_indices = np.flatnonzero(ids % 50 == 0)
    exact_pairs = {
        (ids[idx], neighbour_id)
        for idx in query_indices
        for neighbour_id, _ in brute_force.nearest(ids, vectors, idx, 5)
    }
    actual = result_of(queries.nearest_embeddings).to_pydict()
    assert len(actual["rank"]) == len(exact_pairs)
    assert (
        len(exact_pairs - set(zip(actual["query_id"], actual["vec_id"])))
        <= len(exact_pairs) / 50
    )


def test_near_duplicates_match_brute_force(by_document, texts):
    groups = by_document(queries.near_duplicates)
    fingerprints = list(map(brute_force.simhash, texts))
    assert groups["fingerprint"].tolist() == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert groups["component_id"].tolist() == brute_force.least_reachable(
        texts.index.tolist(), fingerprints, 2
    )
