"""Tests for main-text extraction on hand-written pages and unseen layouts. All pages and comments are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earlyrisk.errors import InputError
from earlyrisk.llm.html_extraction import (
    select_best_subtrees,
    extract_main_text,
    fit_node_model,
)
from earlyrisk.llm.html_features import NodeFeatures
from earlyrisk.llm.html_layouts import generate_synthetic_pages
from earlyrisk.llm.html_tree import BlockTrees
from earlyrisk.llm.queries import N_TRAINING_LAYOUTS, read_table
from earlyrisk.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_prose,
    with_colliding_columns,
)

ONE, TWO, THREE, OTHER = (make_prose(seed, sentences=4) for seed in range(4))
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'

# Test case name -> (HTML, expected main-text blocks).
PAGES = {
    "landmarks": (
        f"""<!DOCTYPE html><title>Tab</title><style>p {{ color: red }}</style><script>var end = "</p>";</script>
        <header><h1>The Daily Example</h1><nav>{MENU}</nav></header>
        <div class="cookie-banner">We use cookies to improve your experience here. <button>Accept</button></div>
        <main><article><h1>Fish &amp; chips</h1><p>{ONE}<div class="ad">Buy two, get one free, today only.</div>
        <h2>Second   part</h2><p>{TWO} <a href="/x">See</a>&#32;<b>caf&eacute;</b>s.
        <ul><li>salt<li>vinegar</ul></article>
        <section id="comments"><h2>Comments</h2>
        {f'<div class="comment"><b>reader</b><p>{OTHER}</p></div>' * 6}</section>
        </main><aside><h3>About</h3><p>{OTHER}</p></aside><footer>&copy; 2020 Example</footer>""",
        ["Fish & chips", ONE, "Second part", f"{TWO} See cafés.", "salt", "vinegar"],
    ),
    "class names": (
        f"""<div id="page" class="has-sidebar"><div id="topMenu">{MENU}</div>
        <div class="post"><h2>A title</h2><div class="entry-content"><p>{ONE}</p><p>Short.</p>
        <blockquote><p>{TWO}</p></blockquote></div>
        <div class="share"><a href="#">Share</a> <a href="#">Mail</a></div></div>
        <div class="comment-list"><p>{OTHER}</p><p>{OTHER}</p><p>{OTHER}</p></div>
        <form><p>Sign up for our weekly letter.</p><label>Address</label><input></form>
        <div class="sidebar"><p>{OTHER}</p>{MENU}</div><div class="site-footer">All rights reserved.</div></div>""",
        ["A title", ONE, "Short.", TWO],
    ),
    "no hints": (
        f"""<div>{MENU}</div><div><div><h1>Plain</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div>
        <div><h3>More</h3>{MENU}</div></div><div><p>© Example. Terms apply.</p></div>""",
        ["Plain", ONE, TWO, THREE],
    ),
    "a layout table": (
        f"<table><tr><td>{MENU}<td><h1>Old style</h1>{ONE}<br><br>{TWO}<br><br>{THREE}</table><p>© Example",
        ["Old style", ONE, TWO, THREE],
    ),
    "nothing but paragraphs": (f"<p>{ONE}</p><p>{TWO}</p>", [ONE, TWO]),
    "no markup": (f"  {ONE}\n\t{TWO} ", [f"{ONE} {TWO}"]),
    "a very short article": (
        f"<nav>{MENU}</nav><article><p>Hi.</p></article><footer>{OTHER}</footer>",
        ["Hi."],
    ),
    "nothing but clutter": (
        f"<nav>{MENU}</nav><div class=ad>{OTHER}</div><footer>© Example</footer>",
        [],
    ),
    "a very long article": (
        f"<nav>{MENU}</nav><article>{f'<p>{ONE}' * 5000}</article>",
        [ONE] * 5000,
    ),
    "very deep nesting": (
        f"{'<div>' * 3000}<article><h1>Deep</h1><p>{ONE}</p></article>",
        ["Deep", ONE],
    ),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_node_model(generate_synthetic_pages(spark, N_TRAINING_LAYOUTS))


@pytest.fixture(scope="module")
def extracted(spark, model):
    pages_df = create_small_df(
        spark,
        [(name, html) for name, (html, _) in PAGES.items()] * 2,
        "name string, html string",
    )
    return extract_main_text(with_colliding_columns(pages_df, "text"), model).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_hand_written_pages(extracted, name):
    expected = "\n".join(PAGES[name][1])
    assert [(row.text, row.n_chars) for row in extracted if row.name == name] == [
        (expected, len(expected))
    ] * 2
    assert_colliding_columns_preserved(extracted)


def test_sample_pages_match_reference_extraction(spark, school, model):
    rows = extract_main_text(read_table(spark, school, "pages"), model).collect()
    assert [row.text for row in rows] == [
        brute_force.extract_article_text(row.html) for row in rows
    ]


def test_generalises_to_unseen_layouts(spark, model):
    rows = extract_main_text(
        generate_synthetic_pages(spark, 300, seed=1), model
    ).collect()
    actual, expected = (
        Counter(word for row in rows for word in row[column].split())
        for column in ("text", "main_text")
    )
    assert (actual & expected).total() >= 0.95 * max(actual.total(), expected.total())


def test_empty_input_extracts_nothing_and_fails_training(spark, model):
    assert extract_main_text(generate_synthetic_pages(spark, 0), model).collect() == []
    with pytest.raises(InputError, match="no text to learn from"):
        fit_node_model(generate_synthetic_pages(spark, 0))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p><b>one<br><p>two</b> <i>and</i>a half</p></p>three</div>",
            ["one", "two anda half", "three"],
        ),
        (
            "a<!-- b --><span hidden>c<div>d</div></span><p style='display: none'>e<p>f<svg>g</svg>",
            ["a", "f"],
        ),
        (
            "<select><option>x</select>y &lt;p&gt; &#x1F600; &amp;amp; 1 < 2 &nbsp;z",
            ["y <p> 😀 &amp; 1 < 2 z"],
        ),
        ("<p>in<noscript><p>hidden</p></noscript>tact<script>unclosed", ["intact"]),
        ("<![ odd ]>cut off <a href='" + "<a " * 20_000, ["cut off"]),
        (f"\ufeff&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [text for text in BlockTrees.of([html]).texts if text] == blocks


TAGS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div a li td tr b svg article div\thidden".split()
]


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([*TAGS, "x", "<br/>", "<![", "<!--", "&#"])
        | st.text(max_size=3)
    ).map("".join)
)
def test_arbitrary_html_yields_valid_tree_and_finite_features(html):
    trees = BlockTrees.of([html, html])
    assert (trees.stops > np.arange(len(trees.stops))).all() and (
        trees.stops <= trees.stops[trees.parents]
    ).all()
    first, second = np.split(NodeFeatures(trees).matrix(), 2)
    assert np.isfinite(first).all() and np.array_equal(first, second)


def test_subtree_selection_maximises_gain_without_orphan_nodes():
    trees = BlockTrees.of(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    masks = np.array(
        [
            (True, *flags)
            for flags in product([False, True], repeat=len(trees.parents) - 1)
        ]
    )
    valid_masks = masks[(masks <= masks[:, trees.parents]).all(axis=1)]
    for gains in np.random.default_rng(0).normal(size=(200, len(trees.parents))):
        assert np.array_equal(
            select_best_subtrees(trees, gains),
            valid_masks[(valid_masks @ gains).argmax()],
        )
