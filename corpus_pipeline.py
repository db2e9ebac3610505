"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the input
directory. All stages except the last preserve the input columns, regardless of
their names, and keep ``n_chars`` in sync with the text. Texts are never
truncated, all columns are nullable, and empty input produces empty output.

    spark-submit corpus_pipeline.py <input folder> <output folder>

If the job is interrupted, rerunning the command resumes after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from earlyrisk.errors import InputError
from earlyrisk.llm.line_dedup import remove_boilerplate_lines
from earlyrisk.llm.packing import pack_documents
from earlyrisk.llm.quality_rules import fit_ngram_model, evaluate_quality
from earlyrisk.llm.queries import PACKING_VOCABULARY, read_table, get_vocabulary_path
from earlyrisk.llm.simhash import drop_near_duplicates
from earlyrisk.llm.span_dedup import remove_repeated_spans
from earlyrisk.operators.reshape import stack
from earlyrisk.session import build_session, new_scratch_path, short_lived_scratch
from earlyrisk.sources.store import TableStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null text.

    Duplicate rows are kept or dropped together. The n-gram model is trained on the labelled documents in ``sf_dir``.
    """
    model = fit_ngram_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return _restore_columns(
        evaluate_quality(_pack_passthrough_columns(docs), model).filter("kept"), docs
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents left empty as a result.

    An all-boilerplate document may just be heavily duplicated, so its first copy in each source is kept intact
    for later stages. Rows with a null source are treated as one source, each duplicate row counts as a separate
    page, and rows with null text are kept.
    """
    cleaned = remove_boilerplate_lines(
        _pack_passthrough_columns(docs, "doc_id", "source"), spare_first_copy=True
    )
    return _restore_trimmed_docs(cleaned, docs, "n_lines_removed")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates.

    Null texts and texts with no words form one cluster, null ids sort last, and duplicate rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen sentence spans and drop documents left empty as a result.

    Null ids sort first, copies of the same row are not matched against each other, and rows with null text are kept.
    """
    return _restore_trimmed_docs(
        remove_repeated_spans(_pack_passthrough_columns(docs, "doc_id")),
        docs,
        "n_words_removed",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a 4096-token sequence.

    All rows are packed, including those with a null id. A null text produces only the end-of-document token.
    """
    return pack_documents(docs, get_vocabulary_path(PACKING_VOCABULARY)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    ``output`` is a ``TableStore`` root with one directory per stage; stages already stored there are skipped.
    If it is omitted, results are written to the shared scratch directory and last until the process exits.

    Raises:
        InputError: If ``output`` contains a run for a different input directory.
    """
    store = TableStore(spark, output or new_scratch_path(spark))
    if store.notes.get("corpus", str(sf_dir)) != str(sf_dir):
        raise InputError(
            f"{store.root} holds a run over {store.notes['corpus']}; choose a new folder"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            with short_lived_scratch(spark), store.commit(corpus=str(sf_dir)) as commit:
                stage(spark, docs, sf_dir).write.parquet(commit.replace_folder(name))
        docs = spark.read.parquet(store.folder(name))
    return docs


def compute_stage_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return ``n_docs`` and ``n_chars`` for the input (``step`` 0) and each cleaning stage of a completed run."""
    store = TableStore(spark, output)
    stage_outputs = {
        name: spark.read.parquet(store.folder(name)) for name, _ in STAGES[:-1]
    }
    tables = {
        "input": read_table(spark, store.notes["corpus"], "documents"),
        **stage_outputs,
    }
    count_exprs = ["count(*) as n_docs", "coalesce(sum(length(text)), 0) as n_chars"]
    return stack(
        {
            name: tables[name].selectExpr(f"{step} as step", *count_exprs)
            for step, name in enumerate(tables)
        },
        "stage",
    )


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, and nest all columns but ``text`` in ``rest`` to avoid name collisions."""
    return docs.select(
        "text", *required_cols, expr("struct(* except (text))").alias("rest")
    )


def _restore_columns(
    rows: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` in their original order, applying any ``overrides``."""
    columns = (
        {name: col("rest")[name] for name in docs.columns}
        | {"text": col("text")}
        | overrides
    )
    return rows.select(*[columns[name].alias(name) for name in docs.columns])


def _restore_trimmed_docs(
    rows: DataFrame, docs: DataFrame, removed_count_col: str
) -> DataFrame:
    remaining = rows.filter((col(removed_count_col) == 0) | col("text").rlike(r"\S"))
    return _restore_columns(remaining, docs, n_chars=length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "input", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    session = build_session()
    run(session, options.input, options.output)
    compute_stage_counts(session, options.output).orderBy("step").show()
    print(
        f"The packed pieces are in {TableStore(session, options.output).folder('packing')}"
    )
