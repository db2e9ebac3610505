"""Queries that run each corpus operator with its production settings on the tables in a folder.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding)
as ``<table>.parquet``. Vocabularies are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, lower, lpad

from earlyrisk.errors import InputError
from earlyrisk.llm.html_extraction import extract_main_text, fit_node_model
from earlyrisk.llm.html_layouts import generate_synthetic_pages
from earlyrisk.llm.line_dedup import remove_boilerplate_lines
from earlyrisk.llm.neighbours import build_index, find_nearest_neighbours
from earlyrisk.llm.packing import pack_documents
from earlyrisk.llm.piece_coding import PieceCodec
from earlyrisk.llm.quality_ranker import fit_ranker, rank_documents, with_features
from earlyrisk.llm.quality_rules import fit_ngram_model, evaluate_quality
from earlyrisk.llm.simhash import near_duplicate_groups
from earlyrisk.llm.span_dedup import remove_repeated_spans
from earlyrisk.llm.url_filter import apply_url_rules
from earlyrisk.session import materialize, create_small_df

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
N_TRAINING_LAYOUTS = 1500
QUALITY_SCORE_THRESHOLD = 0.3

URL_VERDICTS_SQL = """
WITH located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule_host || rule_path) DESC LIMIT 1
) ON true
"""

REMOVE_BOILERPLATE_SQL = """
WITH numbered AS (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS host_pages, doc_id, source, text
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT page, host_pages, source, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS position FROM numbered)
), judged AS (
    SELECT page, line, position, content != '' AND pages >= 3 AND pages / host_pages > 0.02 AS dropped
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS pages FROM lines)
), rebuilt AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_lines_removed
    FROM judged GROUP BY page
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM numbered LEFT JOIN rebuilt USING (page)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict under ``URL_RULES`` and the matching rule."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and token id checksum."""
    docs = read_table(spark, folder, "documents")
    chunks = pack_documents(
        docs, get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without sentence spans that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the n-gram classifier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return evaluate_quality(
        docs, fit_ngram_model(docs, read_table(spark, folder, "labels"))
    ).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score. Labels for 20% of the ids are held out for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    features_df = materialize(with_features(docs).select("doc_id", "features"))
    ranker = fit_ranker(
        features_df, read_table(spark, folder, "labels").filter(~held_out)
    )
    ranked = rank_documents(features_df, ranker, score_at_cut=QUALITY_SCORE_THRESHOLD)
    return ranked.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with per-source boilerplate lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs, "source").drop("source")


def piece_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    codec = PieceCodec(spark, get_vocabulary_path(PIECE_MODEL, tokenizer_dir))
    encoded = codec.encode(read_table(spark, folder, "documents"), verify=True)
    return encoded.select(
        "doc_id", "ids", array_size("ids").cast("long").alias("n_tokens"), "round_trips"
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article text. The pages are unlabelled, so the model is trained on synthetic layouts."""
    model = fit_node_model(generate_synthetic_pages(spark, N_TRAINING_LAYOUTS))
    return extract_main_text(read_table(spark, folder, "pages"), model).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        materialize(build_index(vectors)), vectors.filter("vec_id % 50 = 0"), 5
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = near_duplicate_groups(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
