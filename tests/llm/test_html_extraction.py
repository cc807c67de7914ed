"""HTML extraction tests. All pages not read from the sample tables are synthetic."""

import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest

from lading.llm import queries
from lading.llm.chain_crf import Chain, ChainBatch, ChainCrf
from lading.llm.html_blocks import extract_leaf_blocks
from lading.llm.html_extraction import MainTextModel, generate_training_pages
from lading.sources.tables import read_table

FIRST_PARAGRAPH = "The harbour reopened on Monday after a week of storms that kept every boat at its mooring."
SECOND_PARAGRAPH = "Repairs to the outer wall will take until spring, and cost more than the town had saved."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>Costs</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Harbour reopens {FIRST_PARAGRAPH} Costs {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">Local news</a></ul>'
COMMENT_TEXT = "I walked along the wall only yesterday and it looked perfectly sound to me, I must say."

LAYOUTS = [
    f"<header><h1>Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f"<footer>Filed under boats</footer></article><section id=comments><h2>Comments</h2>"
    f"<article><p>{COMMENT_TEXT}</p></article></section></main><aside><p>{COMMENT_TEXT}</p></aside>",
    f'<body class="sidebar-left"><div id="cookieNotice">We use cookies. <button>OK</button></div>'
    f'<div class="wrap has-sidebar"><div class="post-body">{ARTICLE_HTML}<div class="ad">Buy rope!</div>'
    f'</div><div class="comment"><p>{COMMENT_TEXT}</p></div></div><div id=foot>&copy; Gazette</div>',
    f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>{NAV_LINKS_HTML}</div>"
    f"<form><p>Get our letter every week.</p><input></form><div class=x4>&copy; Gazette</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Gazette</table>",
    f"<form><div class=menu>{NAV_LINKS_HTML}</div><div class=content>{ARTICLE_HTML}</div></form>",
    f"<div class=sidebar-right><main>{ARTICLE_HTML}</main><aside>{NAV_LINKS_HTML}</aside></div>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>&copy; Gazette</div>",
    f"<nav>{NAV_LINKS_HTML}</nav><article><header><h1>Harbour reopens</h1></header><section><p>{FIRST_PARAGRAPH}"
    f"</section><section><h2>Costs</h2><p>{SECOND_PARAGRAPH}</section></article>",
]


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return MainTextModel.fit(
        generate_training_pages(read_table(spark, sample_tables, "pages"))
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#233;&nbsp;f", ["ab c d", "e &lt; é f"]),
        ('<script>var t="</p>"</SCRIPT ><style>p{}</style>a<!-- <p> -->b', ["ab"]),
        ("<div title=\"a>b\" x='<p>'>1 < 2 <3</div>x", ["1 < 2 <3", "x"]),
        ("<div>a<div>b</div>c</span></div>", ["a", "b", "c"]),
        (
            '<p hidden>a<p>b<i style="display: none">c</i><svg><g>d</g></svg><svg/>e',
            ["be"],
        ),
        ("<head><title>a</title><body>b<!-- never closed <p>c", ["b"]),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
    ],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


@pytest.mark.parametrize("html", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, html):
    assert model.extract(html) == ARTICLE_TEXT


def test_page_main_texts_extracts_all_sample_articles(spark, large_tables):
    expected = []
    for page_id, url, html in read_table(spark, large_tables, "pages").collect():
        article = re.search("<article>.*</article>", html, re.DOTALL)[0]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        sorted(map(tuple, queries.page_main_texts(spark, large_tables).collect()))
        == expected
    )


def test_model_trains_on_single_long_page(spark):
    text = " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000)
    html = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{text}</article><footer>{COMMENT_TEXT}</footer>"
    training_pages = generate_training_pages(
        spark.createDataFrame([(html,)], "html string")
    )
    assert MainTextModel.fit(training_pages).extract(html) == text


def test_handles_empty_long_and_malformed_pages(spark, model):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    malformed_pages = [
        "<div><b>" * 30_000 + "</i>" * 30_000,
        '<a x="' * 50_000,
        "<" * 100_000 + "<nav>",
    ]
    rows = list(
        enumerate(
            [
                None,
                "",
                f"<nav>{NAV_LINKS_HTML}</nav>",
                long_page,
                long_page,
                *malformed_pages,
            ]
        )
    )
    pages_df = spark.createDataFrame(rows, "text long, html string")
    actual = [
        text
        for _, text in sorted(
            pages_df.select("text", model.main_text("html")).collect()
        )
    ]
    assert actual[:7] == [
        "",
        "",
        "",
        *2 * [" ".join([FIRST_PARAGRAPH] * 20_000)],
        "",
        "",
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None)] * 2])
def test_page_main_texts_handles_empty_or_all_null_table(spark, tmp_path, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = queries.page_main_texts(spark, str(tmp_path)).collect()
    assert list(map(tuple, actual)) == [(None, None, "", 0)] * len(rows)


def test_viterbi_and_gradient_match_brute_force():
    chains = [Chain(["ab", "b", "c", "ac", "a"], [0, 1, 0, 1, 1], [0, 1, 1, 0, 1])]
    chains.append(Chain(["c"], [0], [1]))
    batch = ChainBatch(chains, 2)
    params = np.random.default_rng(2).normal(size=11)

    def score(params, chain, labels):
        weights, transitions = batch.split(params)
        active_features = "".join(
            names for names, label in zip(chain.features, labels) if label
        )
        transition_scores = (
            transitions[edge][pair]
            for edge, pair in zip(chain.edges[1:], pairwise(labels))
        )
        return sum(weights["abc".index(name)] for name in active_features) + sum(
            transition_scores
        )

    def log_likelihood(params, chain):
        scores = [
            score(params, chain, labels)
            for labels in product((0, 1), repeat=len(chain.labels))
        ]
        return score(params, chain, chain.labels) - np.logaddexp.reduce(scores)

    def central_difference(step):
        return sum(
            log_likelihood(params + step, c) - log_likelihood(params - step, c)
            for c in chains
        )

    numerical_gradient = [
        central_difference(step) / 2e-5 for step in 1e-5 * np.eye(len(params))
    ]
    assert batch.gradient(params) == pytest.approx(numerical_gradient, abs=1e-6)
    weights, transitions = batch.split(params)
    crf = ChainCrf(dict(zip("abc", weights.tolist())), transitions.tolist())
    best_labels = max(
        product((0, 1), repeat=5), key=lambda labels: score(params, chains[0], labels)
    )
    assert crf.decode(*chains[0][:2]) == list(best_labels)
