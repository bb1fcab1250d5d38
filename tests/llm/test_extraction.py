"""The pages written out here are made up for the tests."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkbars.llm import extraction, queries
from sparkbars.llm.boosting import BoostedTrees
from sparkbars.llm.dom import DomForest
from sparkbars.llm.node_features import node_features
from sparkbars.llm.page_layouts import practice_page
from tests.llm.samples import sort_rows, read_table_rows, with_conflicting_columns

FIRST_PARAGRAPH = "The ferry left the harbour at dawn, and the passengers watched the town grow small behind them."
SECOND_PARAGRAPH = "By noon the wind had turned, so the captain changed course and made for the sheltered side of the island."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Nobody spoke.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"A crossing {FIRST_PARAGRAPH} Nobody spoke. {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
COMMENT_HTML = "<p>I took that ferry last year, and I must say that it was the finest trip that I have ever made, truly.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Paper</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        <header><h1>A crossing</h1></header>{BODY_HTML}
        <aside>Also read our other story, which is about trains.</aside></article>
        <section id="comments"><article>{COMMENT_HTML * 4}</article></section></main>
        <footer>All rights reserved.</footer>""",
    "named": f"""<div class="cookie-banner">We use cookies to improve this site. <button>Fine</button></div>
        <div class="page has-sidebar"><div id="menu">{NAV_LINKS_HTML}</div><div class="post"><h1>A crossing</h1>
        <div class="entry-content">{BODY_HTML}<div class="ad">Buy boats, now at half the price.</div></div>
        <div class="commentList">{COMMENT_HTML * 3}</div></div><div class="sidebar">{COMMENT_HTML}</div></div>""",
    "nameless": f"""<div>{NAV_LINKS_HTML}</div><div><div><h1>A crossing</h1>{BODY_HTML}</div><div><h3>Replies</h3>
        {f"<div><b>Sam</b>{COMMENT_HTML}</div>" * 3}</div></div><div><h3>More</h3>{NAV_LINKS_HTML}</div><div>© Paper</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>A crossing</h1>{BODY_HTML}</table><form><label>Mail</label><input></form>",
    "hidden": f"""<article><h1>A crossing</h1>{BODY_HTML}<div hidden>{COMMENT_HTML}</div>
        <form><p>Sign up.</p><input></form></article>""",
    "bare": f"<h1>A crossing</h1>{BODY_HTML}",
    "linked headline": f'<nav>{NAV_LINKS_HTML}</nav><article><h1><a href="/a">A crossing</a></h1>{BODY_HTML}</article>',
    "unnamed comments": f"<article><h1>A crossing</h1>{BODY_HTML}</article><div>{f'<div>{COMMENT_HTML}</div>' * 6}</div>",
    "loose comments": f"<article><h1>A crossing</h1>{BODY_HTML}</article>{'<div>Great read, thank you.</div>' * 6}",
}

NOTE = "The line was opened long ago, and few remember why."

# Maps an HTML snippet inserted after an article's last paragraph to the text it should add to the output.
EXPECTED_TEXT_BY_SNIPPET = {
    f'<p class="margin-top">{NOTE}</p>': NOTE,
    f'<section id="legal-history"><h2>Legal history</h2><p>{NOTE}</p></section>': f"Legal history {NOTE}",
    f'<section id="social-impact"><p>{NOTE}</p></section>': NOTE,
    f'<h2 id="rail-links">Rail links</h2><p>{NOTE}</p>': f"Rail links {NOTE}",
    '<ins class="ad">Buy boats, now at half the price.</ins>': "",
    f'<p>{NOTE} <span class="advert">Buy <span>boats</span> today.</span> It still runs.</p>': f"{NOTE} It still runs.",
    f'<p>{NOTE} It st<span style="display:none">cheap boats</span>ill runs.</p>': f"{NOTE} It still runs.",
    f'<p>{NOTE} It <span class="term">still</span> runs.</p>': f"{NOTE} It still runs.",
    f"<p>{NOTE} It is un<x-stress>believ</x-stress>a<blink>ble</blink>.</p>": f"{NOTE} It is unbelievable.",
    "<script src=/js/>var x = 1;</script>": "",
    f"<p>{NOTE}<svg><svg><text>1</text></svg><svg/><text>axis label</text></svg></p>": NOTE,
    f"<related-stories><p>{NOTE}</p></related-stories>": "",
    f"<div><b>Sam</b>{COMMENT_HTML}</div>" * 6: "",
}

HTML_FRAGMENTS = "< > </ / <p> </p> <li> <a href </a> <h1> <span class=ad = ' \" <!-- --> <svg &# 1 x".split()


@pytest.fixture(scope="module")
def extract(spark):
    model = extraction.fit_extractor(
        with_conflicting_columns(spark.createDataFrame([(None,), ("",)], "html string"))
    )

    def extract_texts(pages: list[str | None]) -> list[str]:
        pages_df = with_conflicting_columns(
            spark.createDataFrame(enumerate(pages), "page_id long, html string")
        )
        return [
            text
            for _, text in sorted(
                pages_df.select(
                    "page_id", extraction.extract_main_text("html", model)
                ).collect()
            )
        ]

    return extract_texts


def test_main_text_query_returns_article_text(spark, data_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>.*</article>", page, re.S)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.page_main_texts(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_extracts_article_from_handwritten_layouts(extract):
    assert dict(zip(LAYOUTS, extract(list(LAYOUTS.values())))) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def test_removes_only_boilerplate_inside_article(extract):
    actual = extract(
        [
            f"<nav>{NAV_LINKS_HTML}</nav><article><h1>A crossing</h1>{BODY_HTML}{snippet}</article>"
            for snippet in EXPECTED_TEXT_BY_SNIPPET
        ]
    )
    assert {
        snippet: text.removeprefix(ARTICLE_TEXT).strip()
        for snippet, text in zip(EXPECTED_TEXT_BY_SNIPPET, actual)
    } == EXPECTED_TEXT_BY_SNIPPET


def test_learns_attribute_tokens_from_corpus(spark):
    def make_page(inner_html, outer_html=""):
        return f"{outer_html}<article><h1>A crossing</h1>{BODY_HTML}{inner_html}{BODY_HTML}</article>"

    ad_html = f'<div class="werbung">{NOTE}</div>'
    corpus_df = spark.createDataFrame(
        [(make_page(f"<p>Part {i}.</p>", ad_html),) for i in range(20)], "html string"
    )
    actual = corpus_df.select(
        extraction.extract_main_text(
            F.lit(make_page(ad_html)), extraction.fit_extractor(corpus_df)
        )
    ).first()[0]
    assert actual == ARTICLE_TEXT + ARTICLE_TEXT[10:]


def test_keeps_element_with_unknown_attribute_token(extract):
    page = f'<article><h1>A crossing</h1>{BODY_HTML}<div class="werbung">{NOTE}</div>{BODY_HTML}</article>'
    assert extract([page]) == [f"{ARTICLE_TEXT} {NOTE}{ARTICLE_TEXT[10:]}"]


def test_accuracy_on_held_out_layouts_without_annotations(extract):
    pages, expected = [practice_page(seed) for seed in range(10**6, 10**6 + 300)], []
    for page in pages:
        forest = DomForest([page])
        is_main_text = forest.has("wanted")[
            forest.nearest(forest.has("wanted") | forest.has("unwanted"))
        ]
        expected += extraction.join_kept_text(forest, is_main_text)
    actual = extract([re.sub(r' data-main-text="\w+"', "", page) for page in pages])
    assert (
        np.mean(
            [
                actual_text == expected_text
                for actual_text, expected_text in zip(actual, expected)
            ]
        )
        > 0.85
    )


def test_handles_edge_case_pages(extract):
    long_page = f"<article><h1>A crossing</h1>{BODY_HTML * 5000}</article>"
    deep_page = f"{'<div>' * 20_000}<article><h1>A crossing</h1>{BODY_HTML}"
    pages = [
        None,
        "",
        "<script>only()</script>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        FIRST_PARAGRAPH,
        long_page,
        deep_page,
        deep_page,
    ]
    assert extract(pages) == [
        "",
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        "A crossing" + ARTICLE_TEXT[10:] * 5000,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]


def test_parses_text_blocks_from_malformed_html():
    page = """<title>T</title><script>x = "</p>"</script><!-- <p>no</p> -->
        <P title="a>b">fi<b>sh</b> &amp;\n chips<br>1 < 2
        <p>caf&#233; &lt;b&gt;</div></span><style>p {}</style><li>one<li>two<a href="x"""
    assert list(filter(None, DomForest([page]).texts)) == [
        "fish & chips 1 < 2",
        "café <b>",
        "one",
        "two",
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_html_yields_valid_tree_and_finite_features(fragments):
    forest = DomForest([" ".join(fragments), "".join(fragments)])
    assert (
        (forest.parent <= forest.index) & (forest.end <= forest.end[forest.parent])
    ).all()
    assert np.isfinite(list(node_features(forest, {}).values())).all()


@settings(deadline=None, max_examples=100)
@given(st.randoms(use_true_random=True))
def test_decode_hierarchy_finds_optimal_consistent_labelling(rng):
    parents = np.array([rng.randrange(max(node, 1)) for node in range(8)])
    log_odds = np.array([rng.gauss(0, 1) for _ in parents])
    labellings = (np.array([True, *rest]) for rest in product([False, True], repeat=7))
    expected = max(
        (mask for mask in labellings if mask[parents[mask]].all()),
        key=lambda mask: log_odds[mask].sum(),
    )
    assert extraction.decode_hierarchy(parents, log_odds).tolist() == expected.tolist()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000), np.float32)
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    model = BoostedTrees.fit(features[:, :4000], labels[:4000], trees=20, depth=3)
    assert np.mean((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.95
