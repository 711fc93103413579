"""Blocks of pages, the chain of labels, and the accuracy of main text on pages not learned from."""

import itertools
import time

import numpy as np
import pytest

from sparkfit.llm.main_text import PageModel, add_main_text, best_labels, features_of, main_text, train_extractor
from sparkfit.llm.page_blocks import Block, split_blocks
from sparkfit.llm.page_layouts import labelled_pages


@pytest.fixture(scope="module")
def model():
    return train_extractor(labelled_pages())


def test_blocks_of_untidy_markup():
    html = (
        'a &lt; b &amp; c<!-- <p>no</p> --><p class=ad>One<p>Two <a href="x>y">th<br>ree</a>\n four</p>five'
        "<script>if (a<b) '<p>no</p>'</script><ul><li>6<li><b>7</ul><![if x]>8<style>no</style><td>9<td title='>'>10</td><p"
    )
    blocks = split_blocks(html)
    assert [b.text for b in blocks] == ["a < b & c", "One", "Two th ree four", "five", "6", "7", "8", "9", "10"]
    assert [".ad" in b.names for b in blocks] == [False, True] + [False] * 7
    assert split_blocks(None) == split_blocks("") == split_blocks("<p> &nbsp; </p>") == []


@pytest.mark.parametrize("piece", ["<", '<a "', "<!--", '<a x="', "<div>", "<p><b>", "<script", "</div>", "<li><ul>", "&#", "<![x"])
def test_long_broken_pages_take_no_longer(piece):
    started = time.monotonic()
    split_blocks(piece * 50_000)
    assert time.monotonic() - started < 10


def test_best_labels_equal_trying_all():
    rng = np.random.default_rng(8)
    near = [frozenset("a"), frozenset("b")]
    for _ in range(30):
        blocks = [Block("", frozenset(), near[rng.integers(2)], (str(i),)) for i in range(7)]
        model = PageModel({str(i): rng.normal() for i in range(7)} | {"a": 0.3, "b": -0.2}, rng.normal(size=(2, 2, 2)))

        def score(labels):
            own = sum(model.weights[f] for b, label in zip(blocks, labels) if label for f in features_of(b))
            pairs = zip(blocks, blocks[1:], labels, labels[1:])
            return own + sum(model.links[int(a.near == b.near), x, y] for a, b, x, y in pairs)

        assert tuple(best_labels(blocks, model, {})) == max(itertools.product((0, 1), repeat=7), key=score)


PAGES = {
    # A blog with a theme of many nested elements.
    "<body class=home><header id=masthead><p class=site-title><a href=/>My blog</a></p><nav><ul><li><a href=/>Home</a></ul></nav></header>"
    "<div id=content class=site-content><main><article class=post><header class=entry-header><h1>How to bake bread</h1></header>"
    "<div class=entry-content><p>Flour, water and salt are all you need.</p><p>Knead.</p><ul><li>500 g flour</li><li>Salt</li></ul></div>"
    "</article><div id=comments><ol class=comment-list><li><p>My bread came out wonderful, thank you so much!</p></li></ol></div></main>"
    "<aside class=widget-area><h2>Recent posts</h2><ul><li><a href=/x>Other post</a></ul></aside></div><footer>&copy; Example</footer>":
    "How to bake bread\nFlour, water and salt are all you need.\nKnead.\n500 g flour\nSalt",
    # Plain elements with names, and an advert and a form between the paragraphs.
    "<div class=cookie-banner><p>We use cookies to improve your visit.</p><button>Accept</button></div><div id=menu><a href=/a>News</a></div>"
    "<div id=content><h1>The story</h1><p>First paragraph, with a <a href=/l>link</a> inside it.</p><div class=ad>Buy our shoes now!</div>"
    "<p>Second paragraph.</p><div class=newsletter><form><p>Sign up for our letter</p></form></div><p>Third &amp; last paragraph.</p></div>"
    "<div id=sidebar><h3>Popular</h3><p>A teaser that is fairly long and looks like prose.</p></div><div id=footer>Imprint</div>":
    "The story\nFirst paragraph, with a link inside it.\nSecond paragraph.\nThird & last paragraph.",
    # No hints at all.
    "<h1>Notes</h1><p>Only a paragraph here, nothing more than that.</p><p>And another one follows.</p>":
    "Notes\nOnly a paragraph here, nothing more than that.\nAnd another one follows.",
    # Comments inside the article.
    "<nav><a href=/>Home</a></nav><article><h1>Head</h1><p>One sentence of text.</p><aside>Related: something else.</aside>"
    "<p>Two sentences of text. Yes.</p><section class=comments><h2>Comments</h2><p>What a lovely text this is, well done.</p></section>"
    "</article><footer>About us</footer>":
    "Head\nOne sentence of text.\nTwo sentences of text. Yes.",
}


@pytest.mark.parametrize("html", PAGES)
def test_pages_of_usual_kinds(model, html):
    assert main_text(html, model, {}) == PAGES[html]


def test_unseen_layouts(model):
    found = wanted = right = 0
    for html, text in labelled_pages(300, seed=99):
        lines, known = set(main_text(html, model, {}).split("\n")), set(text.split("\n"))
        found, wanted, right = found + len(lines), wanted + len(known), right + len(lines & known)
    assert right / found > 0.97 and right / wanted > 0.97


def test_stored_pages_give_their_article(spark, data_dir, model):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    for row in add_main_text(pages, model, "main").collect():
        article = row.html.split("<article>")[1].split("</article>")[0]
        assert row.main == "\n".join(b.text for b in split_blocks(article))


def test_odd_pages(spark, model):
    pages = spark.createDataFrame([(1, None), (1, ""), (None, "<nav>x</nav>"), (2, "<p>" + "word. " * 200_000)], "text long, html string")
    found = add_main_text(pages, model, "main").collect()
    assert [len(r.main) for r in found] == [0, 0, 0, 1_199_999]
    assert add_main_text(pages.limit(0), model, "main").count() == 0
    with pytest.raises(ValueError, match="already have"):
        add_main_text(pages, model, "Text")
