"""Allow or block pages by URL host and path, without joining the pages to the rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    from_json,
    least,
    left,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from earlyrisk.errors import InputError
from earlyrisk.llm.batches import (
    Columns,
    to_valid_utf8,
    unique_column_name,
    with_computed_columns,
)
from earlyrisk.llm.bloom import MAX_CASCADE_BYTES, BloomCascade, build_cascades
from earlyrisk.session import materialize

# In order of precedence, for rules that are listed with both verdicts.
VERDICTS = ("block", "allow")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# A matched rule key and its index in the URL's candidate keys.
_HIT_TYPE = "struct<place: int, key: string>"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``. Empty if absent."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best-matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has a ``host``, a ``path`` (empty or null matches any path) and a ``verdict``,
    ``allow`` or ``block``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest ``host + path`` takes precedence, then the longer
    host, then ``block``. If no rule matches, as for a null URL or one without ``://``,
    ``rule`` is null and the verdict is ``default``. Rows are evaluated independently;
    duplicate rows and other columns are preserved. Empty input gives empty output.

    The rules are compiled into a Bloom filter cascade over all candidate keys of these
    pages. The cascade is exact only for those keys, so ``pages``, which is read three
    times, must not change between reads. At most ``max_bytes`` are broadcast at once:
    a larger rule set is split into several cascades, and the pages are materialized between them.

    Raises:
        InputError: If a rule is malformed.
    """
    rules = _checked(rules)
    rule_shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )
    parsed_df = pages.withColumns(
        {
            "host": extract_host(to_valid_utf8("url")),
            "path": extract_path(to_valid_utf8("url")),
        }
    )
    candidates = _candidate_keys(sorted(map(list, rule_shapes)))

    rule_keys_df = rules.select(
        _rule_key(col("verdict"), col("host"), col("path")).alias("key")
    )
    cascades = build_cascades(
        rule_keys_df, parsed_df.select(explode(candidates).alias("key")), max_bytes
    )

    best_hit_col = unique_column_name(parsed_df, "best")
    unmatched_df = parsed_df.withColumn(best_hit_col, lit(None).cast(_HIT_TYPE))
    matched_df = _update_best_hit(
        unmatched_df, best_hit_col, candidates, next(cascades)
    )
    for cascade in cascades:
        matched_df = _update_best_hit(
            materialize(matched_df), best_hit_col, candidates, cascade
        )
    verdict_and_rule = split(col(best_hit_col)["key"], " ", 2)
    result_columns = {
        "rule": verdict_and_rule[1],
        "verdict": coalesce(verdict_and_rule[0], lit(default)),
    }
    return matched_df.withColumns(result_columns).drop(best_hit_col)


def _update_best_hit(
    rows: DataFrame, best_hit_col: str, candidates: Column, cascade: BloomCascade
) -> DataFrame:
    """Update ``best_hit_col`` with the first candidate key found in the cascade, if that key has higher precedence."""
    broadcast_cascade = rows.sparkSession.sparkContext.broadcast(cascade)
    hit_col = unique_column_name(rows, "hit")

    def find_first_hits(key_lists: pa.Array) -> Columns:
        keys = key_lists.flatten()
        row_indices = pc.list_parent_indices(key_lists).to_numpy()
        encoded = keys.dictionary_encode()
        hits = np.flatnonzero(
            broadcast_cascade.value.holds(encoded.dictionary.to_numpy(False))[
                encoded.indices.to_numpy()
            ]
        )
        matched_rows, first_indices = np.unique(row_indices[hits], return_index=True)
        first_hits = np.full(len(key_lists), -1)
        first_hits[matched_rows] = hits[first_indices]
        ranks = first_hits - np.searchsorted(row_indices, np.arange(len(first_hits)))
        fields = [ranks, keys.take(pa.array(first_hits, mask=first_hits < 0))]
        return {
            hit_col: pa.StructArray.from_arrays(
                fields, ["place", "key"], mask=pa.array(first_hits < 0)
            )
        }

    probed_df = with_computed_columns(
        rows, candidates, find_first_hits, f"{hit_col} {_HIT_TYPE}"
    )
    return probed_df.withColumn(best_hit_col, least(best_hit_col, hit_col)).drop(
        hit_col
    )


def _checked(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(to_valid_utf8("host"))
    path = coalesce(to_valid_utf8("path"), lit(""))
    rules = rules.select(host.alias("host"), path.alias("path"), "verdict")
    is_valid = (
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    if malformed := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise InputError(
            f"A rule needs a host, a path that starts with / and a verdict in {VERDICTS}: {malformed}"
        )
    return rules


def _candidate_keys(rule_shapes: list[list[int]]) -> Column:
    """Build a URL's lookup keys in precedence order: one per verdict and rule shape (host label count, path length)."""

    def truncate_url(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        path = left("path", shape[1])
        sort_keys = [
            (length(host) + length(path)).alias("length"),
            length(host).alias("host_length"),
        ]
        return struct(*sort_keys, host.alias("host"), path.alias("path"))

    def build_keys(truncated_url: Column) -> Column:
        return array(
            *[
                _rule_key(lit(verdict), truncated_url["host"], truncated_url["path"])
                for verdict in VERDICTS
            ]
        )

    truncated_urls = transform(
        from_json(lit(str(rule_shapes)), "array<array<int>>"), truncate_url
    )
    return array_distinct(
        flatten(transform(sort_array(truncated_urls, asc=False), build_keys))
    )


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
