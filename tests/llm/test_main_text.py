"""Main text of pages: a page with all usual parts, layouts not learnt from, and odd markup, all made up here."""

from __future__ import annotations

import os
import re
from html import unescape

import pytest

from stocksight.llm.main_text import Page, main_texts, trained_model
from stocksight.llm.page_layouts import MARK, _Page

STORY = ("The harbour opens at six.", "Boats &amp; nets are counted <b>twice</b>,\n\tthen sold.",
         "Nobody asks where the fish came from, as everybody knows the bay and its tides well enough.")
BUSY = f"""<!doctype html><html><head><title>Harbour</title><style>p {{ }}</style></head><body>
<div id="cookie-notice">We use cookies. <button>Accept</button></div>
<header class="site-header"><h1>The Daily Tide</h1><nav><a href="/">Home</a> <a href="/sea">Sea</a></nav></header>
<div class="wrapper"><div class="article-body"><h2>{STORY[0]}</h2><p>{STORY[1]}</p>
<div class="advert">Buy two anchors today.</div><script>if (a < b) x("</p>")</script><p>{STORY[2]}</p></div>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten knots to know</a></li></ul></aside></div>
<form class="newsletter">Get our letter <input name=mail></form>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I was there and saw it all, it was quite a
morning, and the tide was lower than ever before.</p></div></section>
<footer>&copy; The Daily Tide</footer></body></html>"""


def extracted(*pages: str) -> list[str]:
    return trained_model().texts([Page(p) for p in pages])


def test_page_with_all_usual_parts():
    expected = " ".join(re.sub("<[^>]*>", "", unescape(" ".join(STORY))).split())
    assert extracted(BUSY) == [expected]


def test_layouts_that_the_model_has_not_seen():
    pages = [_Page(seed).html() for seed in range(50_000, 50_300)]
    right = 0
    for html, found in zip(pages, extracted(*(h.replace(MARK, "") for h in pages)), strict=True):
        page = Page(html)
        main = {e for e, t in page.pieces if MARK in t}
        right += page.text([e in main for e in range(len(page.tags))]).replace(MARK, "") == found
    assert right >= 0.92 * len(pages)


def test_articles_of_the_tables(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    html = {r.page_id: r.html for r in pages.collect()}
    for row in main_texts(pages).collect():
        inside = re.search("<article>(.*)</article>", html[row.page_id], re.S)[1]
        plain = re.sub("<[^>]*>", "", re.sub("</?(?:p|h1|br)>", " ", inside))
        assert row.text == " ".join(unescape(plain).split())


def test_odd_pages(spark):
    rows = [(1, None, None, "x"), (None, "u", "", "x"), (2, "u", BUSY, "x"), (2, "u", BUSY, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((str(r.page_id), r.url, len(r.text)) for r in main_texts(pages).collect() if r.url)
    assert [f[:2] for f in found] == [("2", "u"), ("2", "u"), ("None", "u")] and found[2][2] == 0 < found[0][2]
    assert main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html", ["<" * 100_000, "<a " * 100_000, "<div>" * 50_000 + "x", '<a b="' * 50_000,
                                  "</b>" * 50_000, "<!--" * 50_000, "<p>x" * 50_000, "<li><ul>" * 30_000])
def test_broken_markup_ends(html):
    extracted(html)
