"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    monotonically_increasing_id,
    struct,
)

from earlyrisk.llm.batches import (
    Columns,
    document_key,
    unique_column_name,
    with_computed_columns,
)
from earlyrisk.llm.components import find_connected_components
from earlyrisk.llm.pivots import SLICE_ROWS, find_spanning_edges
from earlyrisk.llm.salting import SaltedGroups
from earlyrisk.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and only A-Z is lowercased. Repeated shingles count once per occurrence. A text
    with fewer than ``shingle_words`` words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full ``text``, or 0 if it is null."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                compute_simhash(text or b"", shingle_words)
                for text in texts.to_pylist()
            ]
        }

    return with_computed_columns(
        docs, col("text").cast("binary"), compute_fingerprints, "fingerprint long"
    )


def cluster_fingerprints(
    members: DataFrame, max_distance: int = MAX_DISTANCE, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add a ``component`` column with the minimum ``member`` in each row's connected component.

    Rows are connected if the Hamming distance between their ``fingerprint`` values is at
    most ``max_distance``. Identical fingerprints are deduplicated before the search.
    """
    # Salt by row position to spread even duplicates with null ids. Materialize so positions survive task retries.
    indexed = materialize(members.withColumn("position", monotonically_increasing_id()))
    fingerprint_groups = SaltedGroups(indexed, ["fingerprint"], "position")
    distinct = materialize(fingerprint_groups.summary(F.min("member").alias("least")))
    roots = find_connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, slice_rows)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.select(
        coalesce("root", "fingerprint").alias("root"),
        struct(*distinct.columns).alias("copies"),
    )
    components = SaltedGroups(with_roots, ["root"], "copies").with_summary(
        F.min("copies.least").alias("component")
    )
    return fingerprint_groups.join(
        components.select("copies.*", "component").drop("least")
    ).drop("position")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its cluster.

    The search is exact: all pairs within ``max_distance`` share a cluster. Null and blank texts have
    fingerprint 0 and are clustered like any other. Duplicate rows are preserved. Rows with a
    null id are also clustered, and ``component_id`` is null only if every id in the cluster is null.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    clustered = _cluster_documents(docs, col("doc_id"), shingle_words, max_distance)
    return clustered.select(
        col("member").alias("doc_id"),
        "fingerprint",
        col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` (nulls last) in each near-duplicate cluster.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary
    one is kept. All columns are preserved. Null and blank texts fall into a single cluster.
    """
    member_key = struct(
        col("doc_id").isNull().alias("unnamed"), document_key(col("text")).alias("key")
    )
    keys_to_keep = (
        _cluster_documents(docs, member_key, shingle_words, max_distance)
        .filter("member = component")
        .select("member")
        .distinct()
    )
    row_col = unique_column_name(docs, "row")
    # Cast to the exact type of the materialized key so that the join can reuse the groupBy shuffle.
    deduplicated = docs.groupBy(
        member_key.cast(keys_to_keep.schema[0].dataType).alias("member")
    ).agg(first(struct("*")).alias(row_col))
    return deduplicated.join(keys_to_keep, "member", "left_semi").select(f"{row_col}.*")


def _cluster_documents(
    docs: DataFrame, member_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    members = with_fingerprints(
        docs.select(member_key.alias("member"), "text"), shingle_words
    ).drop("text")
    return cluster_fingerprints(members, max_distance)
