"""Tests for article extraction on the sample pages and on layouts unseen during training."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from panelcast.llm.block_labeller import BlockFeatures, init_labeller
from panelcast.llm.html_blocks import parse_blocks
from panelcast.llm.main_text import extract_articles, fit_extractor, extract_main_text
from panelcast.llm.queries import page_articles
from panelcast.llm.tables import read_pages
from tests.llm.support import generate_text
from tests.support import get_test_data_dir

TEXTS = {
    name: " ".join(generate_text(n, 45).split()) + "."
    for n, name in enumerate("abcxyz")
}
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
STORY = "<h1>The title</h1><p>{a}<p>{b}</p><h2>A heading</h2><ul><li>one item<li>another</ul><p>{c}"
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{STORY}</article>"
    "<section id=comments><h3>2 comments</h3><article><p>{x}</p></article></section></main>"
    "<aside><p>{y}</p></aside><footer>{z}</footer>",
    "names": f"<div class=cookie-bar>{{x}}</div><div id=topMenu>{MENU}</div><div id=page>"
    f"<div class=sidebar><p>{{y}}</div><div class=entry-content>{STORY}</div>"
    "<div class=comment-list><div class=comment><p>{z}</div></div></div>"
    "<div id=footer>© Site</div>",
    "inserts": "<article><h1>The title</h1><p>{a}</p><div class=ad-slot>{x}</div><p>{b}</p>"
    "<h2>A heading</h2><ul><li>one item<li>another</ul><form><p>{y}</p><button>Go</button></form>"
    "<p>{c}</p><div class=comments><p>{z}</p></div></article>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td>{MENU}</table><div>© 2020 Site</div>",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_extractor(read_pages(spark, get_test_data_dir("sf0.001")))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a &amp; <b>b</b>c\n &#x1F600;<br>d<p>e", ["a & bc 😀 d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script>a<style>p{}</style><!-- <p>c -->b",
            ["ab"],
        ),
        ("a<br> <br>b</div></p><![oops]>c<hr>d", ["a", "bc", "d"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=["inline", "invisible", "broken", "deep", "huge numbers"],
)
def test_parse_blocks_returns_visible_text(markup, expected):
    assert [block.text for block in parse_blocks(markup)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = init_labeller(rng, np.float64)
    features = BlockFeatures.of(
        [parse_blocks(page.format(**TEXTS)) for page in [*LAYOUTS.values(), ""]]
    )
    labels = rng.integers(0, 2, features.bounds[-1])
    gradients = model.gradients(features, labels)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(features))).mean()

    for name, weights in vars(model).items():
        delta = rng.normal(0, 1e-7, weights.shape)
        base_loss = compute_loss()
        active_delta = (
            delta[getattr(features, name).rows] if name in ("paths", "words") else delta
        )
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradients[name] * active_delta).sum(), rel=1e-3
        )
        weights -= delta


def test_extracts_exact_articles_from_held_out_pages(spark, labeller):
    pages_df = read_pages(spark, get_test_data_dir("sf0.1"))
    for markup, text in pages_df.select(
        "html", extract_main_text("html", labeller)
    ).collect():
        fragments = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        ]
        assert text == "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(labeller, layout):
    expected_blocks = [
        "The title",
        "{a}",
        "{b}",
        "A heading",
        "one item",
        "another",
        "{c}",
    ]
    (article,) = extract_articles([LAYOUTS[layout].format(**TEXTS)], labeller)

    assert article.split("\n\n") == [block.format(**TEXTS) for block in expected_blocks]


def test_handles_null_empty_and_long_pages(spark, labeller):
    long_page = f"<nav>{MENU}</nav><article>{f'<p>{TEXTS["a"]}' * 5000}</article>"
    pages_df = spark.createDataFrame(
        list(zip([None, "", "<p> ", long_page])), "html string"
    )

    texts = [
        row[0] for row in pages_df.select(extract_main_text("html", labeller)).collect()
    ]

    assert texts == ["", "", "", "\n\n".join([TEXTS["a"]] * 5000)]


def test_empty_input_returns_no_articles(spark, empty_dir):
    result_df = page_articles(spark, empty_dir)
    assert result_df.isEmpty() and result_df.columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]
