"""Tests for main text extraction. The pages defined here, including notices, comments and malformed markup, are synthetic."""

import html
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import lstm, queries
from playmart.llm.main_text import BlockLabeller
from playmart.llm.markup import Page
from playmart.llm.page_examples import SyntheticPageGenerator
from tests.llm.support import LONG_TEXT, random_text
from tests.support import rows

NEWS_PAGE = """<!DOCTYPE html><html><head><title>Tides</title><style>p {margin: 0}</style></head>
<body class="has-sidebar"><div id="cookieNotice"><p>This site stores small files on your device.</p></div>
<header><h1>The Harbour Post</h1><nav><ul><li><a href="/">Home</a><li><a href="/sea">Sea</a></ul></nav></header>
<main><article class="post"><h1>Why tides &amp; moons agree</h1>
<p>The sea rises twice a day,   and <a href="/moon">the moon</a> is
   <b>mostly</b> to blame.<script>document.write("<p>never shown</p>")</script>
<div class="ad-slot"><p>Boats for sale at prices that you will not find anywhere else on this coast.</p></div>
<h2>Spring tides</h2><ul><li>New moon<li>Full moon</ul><blockquote>Time and tide wait for none.</blockquote>
<section class="comments"><article><p>I have sailed for forty years, and never knew any of this.</p></article></section>
</article><aside><h3>Related</h3><p>Ten knots that everyone should know, and how to tie them in the dark.</p></aside>
</main><form><label>Your address</label><input name="mail"><button>Join</button></form>
<footer>&copy; The Post</footer>"""


@pytest.fixture(scope="module")
def labeller() -> BlockLabeller:
    return BlockLabeller.from_pages([Page(f"<p>{random_text(1, 3000)}")])


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<P>a<b>b</B> c<p>d<br>e</div><hr>f", ["ab c", "d e", "f"]),
        (
            "<p title='a > b' x=\"<p>\">1 < 2 &lt;i&gt;&nbsp;&#x1F3B6;&amp;lt;",
            ["1 < 2 <i> 🎶&lt;"],
        ),
        ("a<!-- <p>b</p> -->c<SCRIPT>x = '</p>'</script >d<style>", ["acd"]),
        ("<td>a<td>b<tr><td>c</table>d<a href='", ["a", "b", "cd"]),
        (f"&#{'9' * 5000};", ["�"]),
        ("<div class='a>b</div> <!-- open", ["b"]),
    ],
    ids=[
        "blocks and inline tags",
        "references",
        "unshown content",
        "missing ends",
        "huge number",
        "open quote",
    ],
)
def test_parses_html_into_text_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "</div>",
        "<a ",
        '<a b="',
        "<!--",
        "<script ",
        "<p x= = ",
        "<li><ul>",
        "&",
    ],
)
def test_parsing_pathological_markup_is_not_quadratic(unit):
    page = Page(f"text<p>{unit * 100_000}")
    assert page.blocks[0].text == "text" and len(page.inherited({"<div>": 1})) == len(
        page.blocks
    )


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = lstm.InputBatch(
        rng.random((9, 5)),
        rng.random((9, 4)),
        rng.random((9, 2)),
        np.array([3, 0, 5, 1]),
    )
    weights = {
        name: 4 * values.astype(float)
        for name, values in lstm.init_weights(inputs, rng).items()
    }
    labels = rng.integers(2, size=9)
    for name, gradient in lstm.compute_gradients(weights, inputs, labels).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_logits = [
            lstm.log_odds(
                {**weights, name: weights[name] + sign * perturbation}, inputs
            )
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            np.mean(np.logaddexp(0, logits) - labels * logits)
            for logits in perturbed_logits
        )
        assert (gradient * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_lstm_learns_long_range_dependencies_in_both_directions():
    rng = np.random.default_rng(0)

    def make_batch():
        """Build pages of identical blocks except for a start and an end marker, which enclose the main text."""
        positions, (start, end) = (
            np.arange(24),
            rng.integers([0, 12], [12, 24], (32, 2)).T[:, :, None],
        )
        markers = (
            np.stack([positions == start, positions == end], axis=2)
            .reshape(-1, 2)
            .astype(np.float32)
        )
        zeros = np.zeros((len(markers), 1), np.float32)
        return (
            lstm.InputBatch(markers, zeros, zeros, np.full(32, 24)),
            ((start < positions) & (positions < end)).ravel(),
        )

    weights, (inputs, labels) = lstm.fit(iter(make_batch, None), 200, rng), make_batch()
    assert ((lstm.log_odds(weights, inputs) > 0) == labels).mean() > 0.99


def test_removes_boilerplate_around_and_inside_article(labeller):
    assert labeller.extract(pa.array([NEWS_PAGE]))[0].as_py().split("\n") == [
        "Why tides & moons agree",
        "The sea rises twice a day, and the moon is mostly to blame.",
        "Spring tides",
        "New moon",
        "Full moon",
        "Time and tide wait for none.",
    ]


def test_extracts_article_despite_misleading_ancestor_tags_and_classes(labeller):
    source = '<form><div class="sidebar-layout"><main class="has-ads"><article class="tag-cookies"><p>Bake for an hour.'
    assert labeller.extract(pa.array([source])).to_pylist() == ["Bake for an hour."]


def test_extracts_main_text_by_structure_without_semantic_markup(labeller):
    paragraphs = [random_text(seed, 60) for seed in range(4)]
    menu = f"<div><ul>{'<li><a href=x>Link</a>' * 5}</ul></div>"
    source = f"<body>{menu}<div><p>{'<p>'.join(paragraphs)}</div>{menu}</body>"
    plain_text = "Nothing but text."
    assert labeller.extract(pa.array([source, plain_text])).to_pylist() == [
        "\n".join(paragraphs),
        plain_text,
    ]


def test_labeller_is_accurate_on_unseen_layouts(labeller):
    generator = SyntheticPageGenerator(random_text(2, 3000).split(), Random(99))
    pages, labels = zip(*(generator.draw() for _ in range(500)))
    assert (
        np.concatenate(labeller.label(pages)) == np.concatenate(labels)
    ).mean() > 0.98


def test_long_pages_are_included_in_training_and_page_counts(spark):
    many_blocks = f"<article class=almanac>{''.join(f'<p>{random_text(seed, 8)}' for seed in range(400))}</article>"
    many_bytes = f"<article class=gazette><p>{random_text(1, 30_000)}</article>"
    pages_df = spark.createDataFrame(
        [(many_blocks,), (many_bytes,), ("<p>No article here.",)], "html string"
    )
    model = BlockLabeller.train(pages_df)
    assert {"almanac", "gazette"} <= model.marks.keys() and (
        model.real_pages,
        model.marked_pages,
    ) == (3, 2)
    assert model.label([Page(many_blocks)])[0].all()
    assert BlockLabeller.train(pages_df, sample_bytes=1).real_pages == 1


def test_extracts_article_from_every_sample_page(spark, sample_data):
    expected = []
    for page_id, url, source in rows(pq.read_table(f"{sample_data}/pages.parquet")):
        [article] = re.findall(r"(?s)<article>(.*)</article>", source)
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split(r"</?(?:p|h1|b|br)>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(rows(queries.page_texts(spark, sample_data))) == sorted(expected)


def test_page_texts_handles_edge_case_pages_and_empty_corpus(
    spark, odd_corpus, empty_corpus
):
    duplicate_row = (4, "u", "Twice & again 🎶", 15)
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "<", 1),
        duplicate_row,
        duplicate_row,
    ]
    expected.append((None, "u", LONG_TEXT, len(LONG_TEXT)))
    assert Counter(rows(queries.page_texts(spark, odd_corpus))) == Counter(expected)
    assert rows(queries.page_texts(spark, empty_corpus)) == []
