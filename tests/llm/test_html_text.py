"""Main text of web pages.  All pages and their words are made up."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from opulens.llm.html_text import OPEN, Page, element_features, extract_text, keep_elements, page_text, train_extractor
from opulens.llm.page_layouts import labelled_page

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<div class="cookie-notice"><p>We use cookies, as everyone does. Is that all right?</p><button>Yes</button></div>
<header><a href="/">Daily Heron</a></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Birds</a></li></ul></nav>
<form class="search"><label>Search</label><input name="q"><button>Go</button></form>
<article><h1>Herons &amp; egrets</h1><p>Herons   wade in
shallow water, and <b>wait</b> there.<br>They eat fish.<p>Egrets are white &ndash; mostly.
<div class="ad">Buy a pair of binoculars today!</div><ul><li>They nest in trees.</li><li>Some nest in reeds.</li></ul></article>
<aside class="sidebar"><h3>Most read</h3><p>A gull took the mayor's sandwich, and nobody did anything about it.</p></aside>
<section class="comments"><div class="comment"><b>Kim</b><p>I saw a heron once, near the old mill. It was very still.</p></div></section>
<footer>&copy; Daily Heron. All rights reserved.</footer></body></html>"""
TEXT = "Herons & egrets\nHerons wade in shallow water, and wait there. They eat fish.\nEgrets are white – mostly.\nThey nest in trees.\nSome nest in reeds."


@pytest.fixture(scope="module")
def judge(spark):
    return train_extractor(spark)


def test_article_without_its_surroundings(spark, judge):
    odd = [None, "", "Just a line of text, without any markup.", "<p>", "<script>var a = '<p>no</p>'", "<div>" * 3000 + "Deep down, there is a sentence.", "a < b &amp;&lt;"]
    rows = [(i, h, "old", 1) for i, h in enumerate([PAGE, PAGE, *odd])]
    df = spark.createDataFrame(rows, "page_id long, html string, text string, label int")
    got = {r["page_id"]: r for r in extract_text(df, judge).collect()}
    assert got[0]["text"] == got[1]["text"] == TEXT and got[0]["html"] == PAGE and got[0]["label"] == 1
    assert [got[i]["text"] for i in (2, 3, 5, 6)] == [""] * 4
    assert got[4]["text"] == odd[2] and got[7]["text"] == "Deep down, there is a sentence."
    assert extract_text(df.limit(0), judge).count() == 0


def test_unseen_layouts(judge):
    right = 0
    for number in range(50_000, 50_300):
        html, main = labelled_page(number)
        page = Page(html)
        kept = keep_elements(page.parent, judge(element_features(page)))
        right += all(kept[r[0]] == (r[1].strip() in main) for r in page.runs if r and r[1].strip())
    assert right >= 0.93 * 300


def test_labels_are_the_likeliest_without_a_clash():
    rng = np.random.default_rng(2)
    for _ in range(60):
        parent = [-1, *(int(rng.integers(0, i)) for i in range(1, 7))]
        margins = rng.normal(0, 3, 7)
        keep, drop = -np.logaddexp(0, -margins), -np.logaddexp(0, margins)

        def likelihood(labels):
            clash = any(p >= 0 and labels[p] != "open" and labels[p] != label for p, label in zip(parent, labels))
            return -np.inf if clash else sum({"keep": keep[i], "drop": drop[i], "open": OPEN}[label] for i, label in enumerate(labels))

        best = max(itertools.product(["keep", "drop", "open"], repeat=7), key=likelihood)
        assert keep_elements(parent, margins) == [m > 0 if label == "open" else label == "keep" for label, m in zip(best, margins)]


def test_blocks_and_white_space():
    page = Page("<div>one<br>two <i>th</i>ree<p>four<li>five</li></b> six</div>seven")
    assert page_text(page, [True] * len(page.parent)) == "one two three\nfour\nfive\nsix\nseven"
