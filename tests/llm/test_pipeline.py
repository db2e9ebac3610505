"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage, plus edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from earlyrisk.errors import InputError
from earlyrisk.llm.queries import PACKING_VOCABULARY, read_table, get_vocabulary_path
from earlyrisk.session import materialize, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    make_documents_df,
    make_junk_text,
    make_prose,
    with_colliding_columns,
)
from tests.support import Stop, losing_the_executor

PASSAGE = make_prose(50, sentences=6)
CLEAN_TEXTS = {doc_id: make_prose(doc_id) for doc_id in range(1, 31)}
TEXTS = {
    **CLEAN_TEXTS,
    **{doc_id: make_junk_text(doc_id) for doc_id in range(100, 112)},
    112: None,
    **{doc_id: f"Back to the top\n{make_prose(doc_id)}" for doc_id in (200, 201, 202)},
    300: CLEAN_TEXTS[1].replace(" ", "  "),
    **{doc_id: f"{make_prose(doc_id)} {PASSAGE}" for doc_id in (400, 401)},
}
EXPECTED_TEXTS = {
    **CLEAN_TEXTS,
    **{doc_id: make_prose(doc_id) for doc_id in (200, 201, 202, 401)},
    400: TEXTS[400],
}


def make_full_documents_df(spark, rows):
    columns = {
        "lang": lit(None).cast("string"),
        "source": lit("site"),
        "n_chars": length("text").cast("long"),
    }
    return make_documents_df(spark, rows).withColumns(columns)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_full_documents_df(spark, list(TEXTS.items())).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in TEXTS if doc_id < 112]
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_changes_only_expected_documents(spark, folder):
    docs_df, changed_ids = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        changed_ids[name] = sorted(
            row.doc_id for row in set(input_df.collect()) - set(docs_df.collect())
        )
    assert list(changed_ids.values()) == [
        list(range(100, 113)),
        [200, 201, 202],
        [300],
        [401],
    ]
    assert {row.doc_id: row.text for row in docs_df.collect()} == EXPECTED_TEXTS


def test_keeps_one_copy_of_heavily_duplicated_document(spark, folder):
    docs_df = make_full_documents_df(
        spark,
        [
            *CLEAN_TEXTS.items(),
            *[(doc_id, make_prose(500)) for doc_id in range(500, 540)],
        ],
    )
    docs_df = docs_df.withColumn("source", (col("doc_id") % 2).cast("string"))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert sorted((row.doc_id, row.text) for row in docs_df.collect()) == [
        *CLEAN_TEXTS.items(),
        (500, make_prose(500)),
    ]


def test_full_run_packs_expected_documents_despite_executor_loss(spark, folder):
    with losing_the_executor(spark, losses=25, seconds_between=0.8):
        pieces = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    ids_by_doc = {}
    for piece in pieces:
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert ids_by_doc == {
        doc_id: tokenizer.encode(EXPECTED_TEXTS[doc_id], add_special_tokens=False).ids
        + [2]
        for doc_id in EXPECTED_TEXTS
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def raise_stop(*_):
        raise Stop

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path)
    failing_stages = [(name, raise_stop) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Stop):
        corpus_pipeline.run(spark, folder, output_dir)
    with pytest.raises(InputError, match="holds a run over"):
        corpus_pipeline.run(spark, f"{folder}/another", output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert {
        piece.doc_id
        for piece in corpus_pipeline.run(spark, folder, output_dir).collect()
    } == set(EXPECTED_TEXTS)
    stage_counts = (
        corpus_pipeline.compute_stage_counts(spark, output_dir)
        .orderBy("step")
        .collect()
    )
    assert [row.stage for row in stage_counts] == ["input", *dict(stages)][:-1]
    assert [row.n_docs for row in stage_counts] == [49, 36, 36, 35, 35]
    assert stage_counts[-1].n_chars == sum(map(len, EXPECTED_TEXTS.values()))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_edge_case_rows_and_extra_columns(spark, folder, stage):
    colliding_cols = [
        "kept",
        "n_words",
        "n_lines_removed",
        "n_words_removed",
        "fingerprint",
    ]
    docs_df = with_colliding_columns(
        make_full_documents_df(spark, EDGE_CASE_DOCS).withColumn("source", lit(None)),
        *colliding_cols,
    )
    result_df = stage(spark, docs_df, folder)
    rows = result_df.collect()
    assert_colliding_columns_preserved(rows)
    assert result_df.columns == docs_df.columns and all(
        row[name] == "mine" for row in rows for name in colliding_cols
    )
    assert {(None, make_prose(904)), (2, make_prose(902)), (2, make_prose(903))} < {
        (row.doc_id, row.text) for row in rows
    }


def test_handles_empty_corpus(spark, tmp_path):
    with_colliding_columns(make_full_documents_df(spark, [])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
