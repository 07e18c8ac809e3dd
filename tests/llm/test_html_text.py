"""The page extractor on small pages made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from stockroom.llm import html_text as H
from stockroom.llm.page_layouts import labelled_pages


def page(article, title="t"):
    return (f"<html><head><title>{title}</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav><div class=\"ad\">Buy now.</div>"
            f"<article>{article}</article><!-- <p>no</p> --><footer>&copy; us</footer></body></html>")


@pytest.fixture(scope="module")
def field():
    texts = [[f"Title {i}", f"The first, longer paragraph of page {i}.", f"Another one {i}."] for i in range(40)]
    return H.train([(page(f"<h1>{own[0]}</h1><p>{own[1]}</p><p>{own[2]}</p>"), "\n\n".join(own)) for own in texts])


def test_blocks():
    found = [b.text for b in H.blocks("a &amp; b<p>x\n <b>y</b>z<br>w&nbsp;v<p>second<script>var t='</p>';</script> part<ul><li>1<li>2</ul>tail &lt;b&gt;")]
    assert found == ["a & b", "x yz w v", "second part", "1", "2", "tail <b>"]


def test_viterbi_and_chances_match_all_paths():
    rng = np.random.default_rng(0)
    scores, steps = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
    paths = list(itertools.product((0, 1), repeat=6))
    value = [scores[range(6), p].sum() + sum(steps[a, b] for a, b in zip(p, p[1:])) for p in paths]
    assert tuple(H.viterbi(scores, steps)) == paths[int(np.argmax(value))]
    chance = np.exp(value) / np.exp(value).sum()
    labels, pairs = H._expected(scores, steps)
    assert np.allclose(labels[:, 1], [sum(c for c, p in zip(chance, paths) if p[i]) for i in range(6)])
    assert np.isclose(pairs[0, 1], sum(c * sum(a < b for a, b in zip(p, p[1:])) for c, p in zip(chance, paths)))


def test_extracts_the_article(spark, field):
    rows = [(1, page("<h1>A title</h1><p>Some &quot;text&quot;, with   a <a href='/x'>link</a>.</p>"), 5), (2, None, 5), (3, "", 5), (4, "<p", 5), (4, page(f"<p>{'long text, ' * 20000}</p>"), 5)]
    docs = spark.createDataFrame(rows, "page_id long, html string, text int")
    found = [r.text for r in H.extract_main_text(docs, field).orderBy("page_id").collect()]
    assert found[0] == 'A title\n\nSome "text", with a link.' and found[1] == found[2] == ""
    assert max(map(len, found)) == 20000 * 11 - 1
    assert H.extract_main_text(docs.limit(0), field).collect() == []


def test_svg_closed_in_its_tag_ends_there():
    assert [b.text for b in H.blocks('<p>one <svg class="a>b"/> two</p><svg><text>no</text></svg><p>three</p>')] == ["one two", "three"]


def test_held_out_layouts_and_deep_nesting():
    field = H.train(labelled_pages(900))
    unseen = labelled_pages(200, seed=9)
    assert sum(H.main_text(field, page) == main for page, main in unseen) >= 160
    deep = lambda part: "<div>" * 12 + part + "</div>" * 12
    article = f"<article>{deep('<h1>A long title here</h1><p>The first paragraph, with some words in it.</p><p>And another one follows it.</p>')}</article>"
    comments = f'<section class="comments">{deep("<p>I liked this page, it was good.</p>")}</section>'
    page = f"<body>{deep('<nav><a href=/>Home</a></nav>')}{article}{comments}<footer>{deep('<p>All rights belong to us, of course.</p>')}</footer></body>"
    assert H.main_text(field, page) == "A long title here\n\nThe first paragraph, with some words in it.\n\nAnd another one follows it."
