"""Tests for URL rules and the Bloom filter cascade. All URLs are fictitious."""

import numpy as np
import pytest

from earlyrisk.errors import InputError
from earlyrisk.llm import queries, url_filter
from earlyrisk.llm.bloom import MIN_CASCADE_BYTES, build_cascades
from earlyrisk.llm.url_filter import apply_url_rules
from earlyrisk.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import sort_rows, get_query_plan, collect_sorted

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://NET?x=/",
    "https://A.Example.NET/en/x?q=1#f",
    *["https://example.net/EN/"] * 2,
    "https://notexample.net/en/",
    "https://example.net/en",
    "https://example.net:8080/en/",
    "https://example.network/en/",
    "https://É.example.com/de/ü\nx",
    "https://example.org#/fr/",
    "https://example.org/fr/?next=http://example.net/",
    "x?y://.net/",
    "https://" + "a." * 20_000 + "example.com/de/" + "b" * 100_000,
]


def make_rules_df(spark, rules):
    return create_small_df(spark, rules, "host string, path string, verdict string")


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_colliding_columns(
        create_small_df(spark, list(zip(urls)), "url string").repartition(3),
        "host",
        "Verdict",
    )
    return apply_url_rules(pages_df, make_rules_df(spark, rules), **options)


def test_edge_case_url_verdicts_match_brute_force(spark):
    rows = run_url_filter(spark, EDGE_CASE_URLS, queries.URL_RULES).collect()
    assert_colliding_columns_preserved(rows)
    actual = sort_rows(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )
    assert actual == sort_rows(
        (url, *brute_force.get_url_verdict(url, queries.URL_RULES))
        for url in EDGE_CASE_URLS
    )
    assert (
        "https://A.Example.NET/en/x?q=1#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ) in actual


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        ("b.test", "/xy", "block"),
        ("A.b.test", "/", "allow"),
        ("c.test", None, "allow"),
        ("c.test", "", "block"),
    ]
    result_df = run_url_filter(spark, ["http://a.b.test/xy", "http://c.test"], rules)
    assert collect_sorted(result_df.select("rule", "verdict")) == [
        ("a.b.test/", "allow"),
        ("c.test", "block"),
    ]
    assert "Join" not in get_query_plan(result_df)


def test_cascade_is_exact_on_universe_despite_first_level_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr(
        "nullif(concat('k', id % 40000), 'k7') as key"
    )
    members_df = spark.range(0, 50_000, 20).selectExpr("concat('k', id) as key")
    (cascade,), key_ids = build_cascades(members_df, universe_df), np.delete(
        np.arange(40_000), 7
    )
    keys = np.array([f"k{key_id}" for key_id in key_ids], object)
    assert np.array_equal(cascade.holds(keys), key_ids % 20 == 0)
    assert cascade.levels[0].may_hold(keys).sum() > 2100 and len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 2500
    with pytest.raises(InputError, match="max_bytes=100"):
        next(build_cascades(members_df, universe_df, max_bytes=100))


def test_rules_over_broadcast_limit_are_split_without_changing_verdicts(
    spark, monkeypatch
):
    cascade_sizes = []

    def spy_build_cascades(*args):
        for cascade in build_cascades(*args):
            cascade_sizes.append(sum(level.words.nbytes for level in cascade.levels))
            yield cascade

    monkeypatch.setattr(url_filter, "build_cascades", spy_build_cascades)
    verdicts = {"/": "block", "/a/": "allow", "/a/b": "block"}
    rules = [
        (f"s{site}.test", path, verdict)
        for site in range(100)
        for path, verdict in verdicts.items()
    ]
    urls = [
        None,
        *[
            f"http://www.s{site}.test{path}x"
            for site in range(150)
            for path in verdicts
        ],
    ]
    rows = run_url_filter(spark, urls, rules, max_bytes=MIN_CASCADE_BYTES).collect()
    assert_colliding_columns_preserved(rows)
    actual = sort_rows(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )
    assert actual == sort_rows(
        (url, *brute_force.get_url_verdict(url, rules)) for url in urls
    )
    assert len(cascade_sizes) > 1 and max(cascade_sizes) <= MIN_CASCADE_BYTES


def test_handles_empty_pages_and_empty_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).collect() == []
    assert collect_sorted(
        run_url_filter(spark, ["http://example.net/"], []).select("rule", "verdict")
    ) == [(None, "allow")]


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("net", "en", "block"), ("net", "/", None)]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(InputError, match="A rule needs"):
        run_url_filter(spark, [], [rule])
