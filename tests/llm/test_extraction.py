"""Tests for text block parsing and main text extraction on held-out pages. The test pages are synthetic."""

import re
import time
from collections import Counter
from html import unescape
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm import queries
from clicksieve.llm.web.block_features import FEATURES, block_features
from clicksieve.llm.web.blocks import parse_page
from clicksieve.llm.web.decision_tree import DecisionTree
from clicksieve.llm.web.extraction import (
    extract_main_text,
    fit_block_classifier,
    extract_texts_from_html,
)
from clicksieve.llm.web.starter_pages import generate_synthetic_pages
from clicksieve.session import create_small_df
from tests.helpers import count_rows
from tests.llm.corpora import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<header><a href=/>{w}</a><p>{s}</p></header><nav>{links}</nav><main><article><h1>{title}</h1>{first}
        <aside>{s}</aside>{rest}<footer>{w}</footer></article><section id=comments><h2>{w}</h2><article><p>{s}</p>
        </article></section></main><aside><p>{s}</p></aside><form><label>{s}</label></form><footer>{s}</footer>""",
    "named": """<div id=cookieBar>{s}</div><div class="page has-sidebar"><div class=top-menu>{links}</div>
        <div class=entry-content><h1>{title}</h1>{first}<p class=ad-slot>{s}</p>{rest}</div><div class=comment-list>
        <p>{s}</p><p>{s}</p></div><div id=sidebar><p>{s}</p></div></div><div class=site-footer>{s}</div>""",
    "bare": """<div class=x1>{links}</div><div class=x2>{s} <a href=/ok>{w}</a></div><div class=x3><div class=x4>
        <h1>{title}</h1>{first}{rest}</div><div class=x5><h3>{w}</h3><div><b>{w}</b><p>{s}</p></div><div><b>{w}</b>
        <p>{s}</p></div></div><div class=x6><h3>{w}</h3>{links}</div></div><div class=x7>{s}</div>""",
    "misleading": """<div class=masthead><h1>{w}</h1></div><div class=content-with-ads><h1>{title}</h1>
        <div class="post-body share-bar-top">{first}{rest}</div><div class=post-comments><p>{w}</p></div></div>""",
    "in parts": """<nav>{links}</nav><article><h1>{title}</h1><div class=a>{first}</div><div class=promo>{s}</div>
        <div class=b>{rest}</div></article><div>{s}</div>""",
    "alone": "<h3>{title}</h3>{first}{rest}",
    "table": """<table><tr><td colspan=2>{w}<tr><td>{links}<td><h1>{title}</h1>{first}{rest}<tr><td>{s}</table>""",
    "untitled": """<div>{links}</div><div><h2>{title}</h2>{first}{rest}</div><div>{s}</div>""",
    "in a form": """<form id=page><nav>{links}</nav><div><h1>{title}</h1>{first}{rest}</div>
        <footer>{s}</footer></form>""",
}
PARAGRAPH_TEMPLATES = ("<p>{}</p>", "<p>{}", "<div>{}</div>", "{}<br><br>")
HTML_FRAGMENTS = '<p> </p> <div> </div> <h1> <table> <td> <main> <nav> <a href=x> < > " = & word <!-- <script>'.split()


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(generate_synthetic_pages(spark))


def make_page(rng: Random, layout: str, paragraph_template: str) -> tuple[str, str]:
    title = prose(rng, 6)
    texts = [
        prose(rng, rng.choice([4, 15, 40, 60, 90])) for _ in range(rng.randint(4, 9))
    ]
    boilerplate = prose(rng, rng.choice([8, 18, 70]))
    links = (
        "<ul>"
        + "".join(f"<li><a href=/{i}>{prose(rng, 2)}</a>" for i in range(5))
        + "</ul>"
    )
    first, rest = (
        "".join(map(paragraph_template.format, part)) for part in (texts[:2], texts[2:])
    )
    html = layout.format(
        title=title, first=first, rest=rest, links=links, w=prose(rng, 2), s=boilerplate
    )
    return html, " ".join([title, *texts])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e</p>tail", ["a bc d e", "tail"]),
        ("<P>&lt;b&gt; &amp;amp; &#233;&#x41;&nbsp;x &am", ["<b> &amp; éA x &am"]),
        (
            '<script>var t="</p>"</script><STYLE>p{}</STYLE ><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        (
            '<div title="a>b">1 < 2</div><svg/>seen<title>unseen</title>',
            ["1 < 2", "seen"],
        ),
        ("<ul><li>one<li>two</ul></div></p>three<!-- open", ["one", "two", "three"]),
        ("text<script>never closed", ["text"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
)
def test_blocks_contain_visible_text(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_block_features_include_adjacent_blocks():
    features = block_features(
        parse_page("<p><a href=/>a b</a> c d<p>e<p><a href=/>f g h</a>")
    )
    middle_block = dict(zip(FEATURES, features[1]))
    assert (middle_block["previous_words"], middle_block["previous_link_density"]) == (
        4,
        0.5,
    )
    assert (middle_block["next_words"], middle_block["next_link_density"]) == (3, 1)


def test_decision_tree_learns_rule_and_prunes_noise():
    features = np.random.default_rng(0).integers(20, size=(2_000, 3)).astype(float)
    labels = (features[:, 0] > 9) & (features[:, 2] < 5) | (features[:, 1] > 17)
    noisy_labels = labels ^ (np.arange(2_000) % 50 == 0)
    tree = DecisionTree.fit(
        features[:1_500],
        noisy_labels[:1_500],
        max_depth=12,
        min_leaf_rows=1,
        leaf_cost=2,
    )
    assert (tree.predict(features[1_500:]) == labels[1_500:]).all()


@pytest.mark.parametrize("paragraph", PARAGRAPH_TEMPLATES)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(classifier, layout, paragraph):
    rng = Random(9)
    pages, expected = zip(
        *(make_page(rng, LAYOUTS[layout], paragraph) for _ in range(40))
    )
    assert (
        np.mean(np.array(extract_texts_from_html(pages, classifier)) == expected) >= 0.9
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_accepts_arbitrary_markup(classifier, fragments):
    (text,) = extract_texts_from_html([" ".join(fragments)], classifier)
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<", "<!--", "<svg ", "<li>x</div>", "<h1>x"]
)
def test_pathological_pages_take_linear_time(classifier, unit):
    start = time.process_time()
    extract_texts_from_html([unit * 50_000], classifier)
    assert time.process_time() - start < 10


def test_keeps_heading_in_article_header_but_not_in_aside(classifier):
    text = prose(Random(11), 80)
    html = f"<article><header><h1>Title</h1></header><p>{text}</p><aside><h1>Also read</h1><p>x y z</aside></article>"
    assert extract_texts_from_html([html], classifier) == [f"Title {text}"]


def test_handles_edge_case_rows(spark, classifier):
    paragraphs = [prose(Random(seed), 50) for seed in range(5_000)]
    long_page = f"<article><p>{'<p>'.join(paragraphs)}</article>"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", "<nav>x</nav>"),
        (3, "u", "<nav>x</nav>"),
        (4, "u", long_page),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "1 AS text")
    extracted_df = extract_main_text(pages_df, classifier)
    assert count_rows(extracted_df) == Counter(
        (*row[:2], " ".join(paragraphs) if row[0] == 4 else "") for row in rows
    )
    assert extract_main_text(
        create_small_df(spark, [], PAGE_SCHEMA), classifier
    ).isEmpty()


def test_extracts_nothing_when_trained_without_labelled_blocks(spark):
    for rows in ([], [(None, None)]):
        classifier = fit_block_classifier(
            create_small_df(spark, rows, "html string, text string")
        )
        assert extract_texts_from_html(["<p>text"], classifier) == [""]


def test_query_extracts_article_from_every_input_page(spark, data_dir):
    def get_article_text(html: str) -> str:
        return " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )

    pages = queries.read_table(spark, data_dir, "pages").collect()
    expected = Counter(
        (
            page.page_id,
            page.url,
            get_article_text(page.html),
            len(get_article_text(page.html)),
        )
        for page in pages
    )
    assert count_rows(queries.main_text(spark, data_dir)) == expected
