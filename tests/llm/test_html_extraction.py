"""Tests for main-text extraction: HTML parsing, BiLSTM gradients and generalisation to unseen layouts.

All pages defined here are synthetic.
"""

import re
from html import unescape

import numpy as np
import pytest

from ratehouse.llm.html_blocks import leaf_blocks
from ratehouse.llm.html_extraction import extract_main_text, train_block_labeller
from ratehouse.llm.lstm import BiLstm
from ratehouse.llm.queries import read_table
from tests.llm.made_up import prose, table, with_clashing_columns

SITE_TEMPLATES = [
    """<body><div id="cookie-banner"><p>We use cookies. {n0}</p><button>OK</button></div><header><h1>Daily Site</h1>
    <nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header><p>{p0}</p><p>{p1}</p>
    <div class="ad-slot">{n1}</div><h2>{heading}</h2><p>{p2}</p></article><section id="comments"><h3>2 comments</h3>
    <article class="comment"><p>{long0}</p></article><article class="comment"><p>{long1}</p></article></section></main>
    <aside><h3>More</h3><p>{n2}</p></aside><footer><p>{n3}</p></footer></body>""",
    """<body><div class="siteHeader">{menu}</div><div id="wrap"><div class="sidebar-left"><p>{long0}</p></div>
    <div class="post"><h1>{title}</h1><div class="entry"><p>{p0}<p>{p1}<h2>{heading}</h2><p>{p2}</div></div>
    <form><p>{n0}</p><label>Mail</label><input></form><div class="user-comments"><div><p>{long1}</p></div></div></div>
    <div id="footer">{n1}</div>""",
    """<body><div class="x1">{menu}</div><div class="q7"><div class="z3"><h1>{title}</h1><p>{p0}</p><p>{p1}</p>
    <h2>{heading}</h2><p>{p2}</p></div><div class="k2"><h4>Also</h4>{menu}</div></div><div class="y9">© {n0}</div>""",
    """<table><tr><td>{menu}</td><td><div><h1>{title}</h1><p>{p0}</p><p>{p1}</p><h3>{heading}</h3><p>{p2}</p></div>
    </td></tr></table><div class="legal">{n0}</div>""",
    """<form class="page with-sidebar no-ads">{menu}<article class="post comments-open"><h1>{title}</h1><p>{p0}</p>
    <p>{p1}</p><h2>{heading}</h2><p>{p2}</p><div id="comments"><p>{long0}</p></div></article>
    <div class="sidebar"><p>{long1}</p></div></form>""",
]


def make_pages_df(spark, htmls):
    rows = ((1, html, 0) for html in htmls)
    return with_clashing_columns(
        table(spark, "page_id bigint, html string, text int", rows)
    )


def make_line(seed, word_count: int) -> str:
    return " ".join(prose(seed, word_count).split())


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(
        read_table(spark, sample_dir, "pages").where("page_id % 2 = 0")
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp; <b>b</b>c&nbsp;\n d<br>e<p>&#x1FA99;&lt;p&gt;",
            ["a & bc d e", "🪙<p>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a<div>b</div>c',
            ["a", "b", "c"],
        ),
        ('<p title="a > b">1 < 2</b></i></div></p>AT&T', ["1 < 2", "AT&T"]),
        (
            "<div hidden><div>a</div>b</div>c<p><span style='display: none'>d</p>e",
            ["c", "e"],
        ),
        ("<![if odd]>a<![junk[ b ]]><ul><li>c<li>d</ul><a href='cut", ["a", "c", "d"]),
        (f"&#{'9' * 5000};", ["�"]),
        ("<div>" * 20_000 + "deep" + "</x>" * 20_000, ["deep"]),
    ],
    ids=range(7),
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in leaf_blocks(html)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(3, 4, rng, np.float64)
    inputs = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(0, 2, 9)

    def compute_loss() -> float:
        logits = network.logits(inputs, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    param_grads, input_grads = network.gradients(inputs, offsets, labels)
    for values, gradient in zip(
        [*network.parameters, inputs], [*param_grads, input_grads]
    ):
        baseline_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_block_change_affects_all_logits_in_its_own_page_only():
    rng = np.random.default_rng(1)
    network = BiLstm.untrained(3, 4, rng, np.float64)
    inputs = rng.normal(size=(9, 3))
    offsets = np.array([0, 3, 9])
    baseline_logits = network.logits(inputs, offsets)
    inputs[5] += 1
    assert (network.logits(inputs, offsets) != baseline_logits).tolist() == [
        False
    ] * 3 + [True] * 6


def test_extracts_article_from_held_out_pages(spark, sample_dir, labeller):
    held_out_pages = extract_main_text(
        read_table(spark, sample_dir, "pages").where("page_id % 2 = 1"), labeller
    ).collect()
    assert held_out_pages
    for page in held_out_pages:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        expected = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        assert page.text == "\n".join(filter(None, expected))


def test_extracts_article_from_unseen_layouts(spark, labeller):
    article = {
        "title": make_line(0, 6),
        "p0": make_line(1, 66),
        "p1": make_line(2, 33),
        "heading": make_line(3, 3),
        "p2": make_line(4, 88),
    }
    boilerplate = {f"n{n}": make_line(10 + n, 11) for n in range(4)} | {
        f"long{n}": make_line(20 + n, 55) for n in range(2)
    }
    menu = "<ul><li><a href='/'>Start</a><li><a href='/a'>World news</a><li><a href='/b'>Sport</a></ul>"
    result_df = extract_main_text(
        make_pages_df(
            spark,
            [
                template.format(menu=menu, **article, **boilerplate)
                for template in SITE_TEMPLATES
            ],
        ),
        labeller,
    )
    assert [page.text.split("\n") for page in result_df.collect()] == [
        list(article.values())
    ] * len(SITE_TEMPLATES)


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [make_line(n, 22) for n in range(4000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<html><script>x</script>", ""),
        (make_line(1, 22), make_line(1, 22)),
    ] * 2
    cases.append(
        (
            f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End",
            "\n".join(paragraphs),
        )
    )
    actual_rows = extract_main_text(
        make_pages_df(spark, [html for html, _ in cases]), labeller
    ).collect()
    assert [(page.html, page.text) for page in actual_rows] == cases


def test_empty_table(spark):
    assert (
        extract_main_text(
            make_pages_df(spark, []),
            train_block_labeller(make_pages_df(spark, []), layouts=40),
        ).collect()
        == []
    )
