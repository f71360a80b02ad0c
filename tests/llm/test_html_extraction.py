"""Test sum-product inference against enumeration, and text extraction on unseen synthetic layouts."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallybook.llm import dom
from tallybook.llm.documents import read_corpus_table
from tallybook.llm.html_extraction import (
    extract_text,
    label_from_markup,
    train_extractor,
)
from tallybook.llm.page_features import prior_model
from tallybook.llm.tree_model import NodeFeatures, Forest, TreeModel
from tallybook.sources.parquet import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import prose

PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    "The headline",
    prose(1, 60),
    "Short.",
    f"{prose(2, 20)} a link {prose(3, 25)}",
]
HEADLINE, BODY = f"<h1>{BLOCKS[0]}</h1>", "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
BODY = BODY.replace("a link", '<a href="/x">a link</a>')
MENU = "<ul>" + '<li><a href="/">Section</a></li>' * 5 + "</ul>"
OTHER = f"<p>{prose(4, 30)}</p>"
LAYOUTS = [
    f"""<body class="has-sidebar"><header><h1>Site</h1><nav>{MENU}</nav></header>
    <div id="cookieNotice">{OTHER}</div><main><article><header>{HEADLINE}</header>{BODY}
    <div class="ad">{OTHER}</div><div><a href="/s">Share</a> <a href="/p">Print</a></div>
    <section id="comments">{f"<article>{OTHER}</article>" * 30}</section></article>
    <form><label>Name</label><input name=n><textarea>Write <p>here</textarea></form></main>
    <aside>{OTHER}</aside><footer>{OTHER}</footer>""",
    f"""<form><div class="top">{MENU}</div><div class="content-sidebar-wrap">{HEADLINE}
    <div class="post-body">{BODY}</div><div class="sidebar">{OTHER * 4}</div></div></form>""",
    f"<div>{MENU}</div><div>{prose(5, 9)}</div><div><div>{HEADLINE}{BODY}</div></div><div>© Us",
    f"<table><tr><td>{MENU}<td>{HEADLINE}{BODY}<tr><td>{prose(6, 12)}</table>",
]


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return train_extractor(
        label_from_markup(read_corpus_table(spark, sample_tables, "pages"))
    )


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    features = rng.integers(0, 6, (9, 2))
    edge_types = rng.integers(0, 3, 9)
    model = TreeModel(rng.normal(size=6), rng.normal(size=(3, 2, 2)))
    labellings = np.array(list(product((0, 1), repeat=9)))
    edge_scores = model.potentials[edge_types, labellings[:, parents], labellings] * (
        parents >= 0
    )
    unnormalized_probs = np.exp(
        labellings @ model.weights[features].sum(axis=1) + edge_scores.sum(axis=1)
    )
    marginals, _, log_partition = model.infer(
        NodeFeatures(Forest(parents, depths), features, edge_types)
    )
    assert marginals[:, 1] == pytest.approx(
        unnormalized_probs @ labellings / unnormalized_probs.sum()
    )
    assert log_partition == pytest.approx(np.log(unnormalized_probs.sum()))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a <B>b</B>c\n\t d<p>&lt;p&gt; &amp;amp; &#233;&nbsp;x",
            ["a bc d", "<p> &amp; é x"],
        ),
        (
            '<script>x="</p><script>"</script>a<style>p{}</style><!-- <p>c</p> -->b',
            ["ab"],
        ),
        ('<p title="1 > 0">1 < 2<br>next</div></p></p><title>open', ["1 < 2", "next"]),
        (
            "a<div hidden><div>b</div>c</div>d<span style='display: none'>e</span>",
            ["a", "d"],
        ),
        (
            "<svg/>a <svg><text>b</text></svg><button>never closed <p",
            ["a never closed"],
        ),
    ],
)
def test_parses_visible_text_from_malformed_html(page, blocks):
    assert [text for text in dom.Nodes([page]).texts if text] == blocks


def test_extracts_exact_article_text_from_held_out_pages(spark, model, large_tables):
    pages = read_corpus_table(spark, large_tables, "pages")
    for row in extract_text(pages, model).join(pages, "page_id").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_extracts_article_from_unseen_layouts(spark, model):
    pages = create_local_dataframe(
        spark, [(n, "url", page) for n, page in enumerate(LAYOUTS)], PAGE_SCHEMA
    )
    results = sorted(extract_text(pages, model).collect())
    assert [row.text.split("\n") for row in results] == [BLOCKS] * len(LAYOUTS)


def test_returns_one_row_per_edge_case_page(spark, model):
    cases = [
        (None, None, ""),
        (1, "", ""),
        (1, "", ""),
        (2, f"<nav>{MENU}</nav><article></article><footer>small print</footer>", ""),
        (3, "no markup at all 🙂", "no markup at all 🙂"),
        (4, "<div>" * 3000 + BODY, "\n".join(BLOCKS[1:])),
        (5, f"<article>{BODY * 3000}", "\n".join(BLOCKS[1:] * 3000)),
    ]
    pages = create_local_dataframe(
        spark, [(n, None, page) for n, page, _ in cases], PAGE_SCHEMA
    )
    result_df = extract_text(pages.selectExpr("*", "1 AS text", "2 AS n_chars"), model)
    expected = Counter((n, None, text, len(text)) for n, _, text in cases)
    assert corpus.row_counts(result_df, "page_id", "url", "text", "n_chars") == expected


def test_trained_extractor_removes_boilerplate_missed_by_prior(spark):
    def make_labelled_page(n: int) -> tuple:
        content = [prose(n, 30), prose(n + 500, 30)]
        body = f'<p>{content[0]}<div class="k7"><p>{prose(n + 900, 30)}</div><div><p>{content[1]}</div>'
        return n, "url", f"<article>{body}</article>", "\n".join(content)

    pages = create_local_dataframe(
        spark,
        [make_labelled_page(n) for n in range(320)],
        f"{PAGE_SCHEMA}, text string",
    )
    holdout_df = pages.filter("page_id >= 300")
    extractor = train_extractor(pages.filter("page_id < 300"))
    assert corpus.row_counts(
        extract_text(holdout_df, extractor), "text"
    ) == corpus.row_counts(holdout_df, "text")
    assert corpus.row_counts(
        extract_text(holdout_df, prior_model()), "text"
    ) != corpus.row_counts(holdout_df, "text")
