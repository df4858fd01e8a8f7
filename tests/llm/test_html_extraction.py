"""All pages in these tests, including their users and comments, are synthetic."""

import html
import re

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.html_blocks import PATH_BIT, leaf_blocks
from starmart.llm.html_examples import generate_layout_examples
from starmart.llm.html_extraction import (
    vectorize_blocks,
    extract_main_text,
    fit_block_labeller,
    extract_article_texts,
)
from starmart.llm.lstm import BiLstm
from tests.compare import assert_rows
from tests.llm.corpus import documents, with_clashing_columns

ARTICLE = [
    "The river is back",
    "After three dry summers the river has returned to its old bed, and the town is glad of it.",
    "Nobody knows why.",
    "Engineers will measure the flow every week until spring, and then report their findings to the council.",
]
ARTICLE_HTML = f"<h1>{ARTICLE[0]}</h1>" + "".join(
    f"<p>{line}</p>" for line in ARTICLE[1:]
)
NAV_HTML = '<ul><li><a href="/">Start</a><li><a href="/w">Weather</a><li><a href="/s">Sport</a></ul>'
COMMENT_HTML = "<p>I walked along there last week and could hardly believe how much water there was.</p>"
HTML_LAYOUTS = {
    "tags": f"""<header><h1>Valley Post</h1><nav>{NAV_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <aside>{COMMENT_HTML}</aside></article><section id="comments"><article>{COMMENT_HTML}</article></section></main>
        <form><p>Get our letter every Friday.</p><button>Join</button></form><footer>{COMMENT_HTML}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="topNav">{NAV_HTML}</div>
        <div class="cookie-bar">This site stores cookies.</div><div class="story-body">{ARTICLE_HTML}
        <div class="advertisement">{COMMENT_HTML}</div></div><div class="sidebar">{COMMENT_HTML}</div>
        <ol class="comment-list"><li>{COMMENT_HTML}<li>{COMMENT_HTML}</ol><div id="footer">Valley Post</div></div>""",
    "nothing": f"""<div class="x1">{NAV_HTML}</div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3"><h3>More</h3>{NAV_HTML}</div><div class="x4">&copy; 2021 Valley Post</div>""",
    "ids within a form": f"""<form method="post"><div id="nav">{NAV_HTML}</div><div id="content">{ARTICLE_HTML}</div>
        <div id="footer">{COMMENT_HTML}</div></form>""",
    "classes within a layout class": f"""<div class="menu">{NAV_HTML}</div><div class="layout sidebar-right">
        <div class="post">{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_HTML}</div></div>""",
    "tags after an unclosed advert": f"""<nav>{NAV_HTML}</nav><div class="ad">Boats for hire, by the hour.
        <article>{ARTICLE_HTML}</article><footer>{COMMENT_HTML}</footer>""",
    "tags and a state class": f"""<nav>{NAV_HTML}</nav><article class="post comments-open">{ARTICLE_HTML}</article>
        <section class="comments">{COMMENT_HTML}{COMMENT_HTML}</section>""",
    "custom elements": f"""<cookie-banner>This site stores cookies.</cookie-banner><main>{ARTICLE_HTML}</main>
        <site-footer>Printed and published in the valley.</site-footer>""",
}


def pages(spark, rows):
    return documents(spark, rows).selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(pages(spark, []))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp;lt; b&#33;\n <b>c</b>d<br>e<p>f", ["a &lt; b! cd e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a</i></div>',
            ["a"],
        ),
        ("<div>a<div hidden><p>b</div>c<hr>d</div>e", ["ac", "d", "e"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f", list("abcdef")),
        ("1 < 2 <![odd]> &", ["1 < 2 &"]),
    ],
)
def test_leaf_blocks(page, expected):
    assert [block.text for block in leaf_blocks(page)] == expected


def test_block_belongs_to_innermost_fully_enclosing_region():
    page = '<form><main><p><span class="ad">a</span><p><span class="ad">b</span> c</main>d<x-menu>e</x-menu>'
    region_bits = {block.text: block.region.parts for block in leaf_blocks(page)}
    expected = {"a": ".advert", "b c": "main", "d": "form", "e": ".menu"}
    assert region_bits == {text: PATH_BIT[name] for text, name in expected.items()}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5, embedded=3, hidden=2)
    lengths = np.array([2, 0, 4, 1])
    network.weights = {
        name: rng.normal(size=values.shape) for name, values in network.weights.items()
    }
    vectors = rng.normal(size=(7, 5))
    labels = rng.integers(0, 2, 7)

    def compute_loss():
        logits = network.logits(network.embed(vectors), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    baseline_loss = compute_loss()
    for name, gradient in network.gradients(vectors, labels, lengths).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        network.weights[name] -= step


@pytest.mark.parametrize("named_by", HTML_LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, named_by):
    assert extract_article_texts(labeller, [HTML_LAYOUTS[named_by]]) == [
        "\n".join(ARTICLE)
    ]


def test_accuracy_on_unseen_layouts(labeller):
    correct = []
    for blocks, labels in generate_layout_examples(ARTICLE, 200, seed=1):
        embeddings = labeller.embed(np.concatenate(list(vectorize_blocks(blocks))))
        correct += list(
            (labeller.logits(embeddings, np.array([len(blocks)])) > 0) == labels
        )
    assert np.mean(correct) > 0.98


def test_handles_edge_case_long_and_deeply_nested_pages(spark, labeller):
    long_page = f"<nav>{NAV_HTML}</nav><article>{ARTICLE_HTML * 3_000}</article><footer>{COMMENT_HTML}</footer>"
    rows = [
        (1, None),
        (2, ""),
        (None, "<script>"),
        (3, long_page),
        (4, "<div>" * 30_000 + HTML_LAYOUTS["tags"]),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(pages(spark, [*rows, rows[-1]])), labeller
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (3, "\n".join(ARTICLE * 3_000)),
        *[(4, "\n".join(ARTICLE))] * 2,
    ]
    assert_rows(extracted_df.select("page_id", "text"), expected)
    assert extract_main_text(pages(spark, []), labeller).collect() == []


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    for row in (
        queries.html_extraction(spark, sample_dir)
        .join(pages_df, ["page_id", "url"])
        .collect()
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        expected = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        assert (row.text, row.n_chars) == (expected, len(expected))
