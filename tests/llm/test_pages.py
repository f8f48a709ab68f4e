"""Main text of pages: marked articles, template lines shared with the nearest page, and odd markup."""

from __future__ import annotations

import random
import re
import time
from html import unescape

import pytest

from pacewise.llm import pages as module
from tests.conftest import data_dir

KIND = "page_id long, url string, html string"


@pytest.mark.parametrize("table", [4, module.TABLE_BITS])
def test_common_subsequence_is_longest(monkeypatch, table):
    monkeypatch.setattr(module, "TABLE_BITS", table)
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(module.common_subsequence(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)


def test_given_pages_yield_their_articles(spark):
    rows = {r.page_id: r for r in module.page_texts(spark, data_dir()).collect()}
    pages = spark.read.parquet(f"{data_dir()}/pages.parquet").collect()
    assert len(rows) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("<br>", " ", re.sub("</?b>", "", article)))
        want = "\n".join(t for b in blocks if (t := " ".join(unescape(b).split())))
        assert (rows[page.page_id].text, rows[page.page_id].n_chars) == (want, len(want))


def test_unmarked_pages_lose_the_lines_of_their_neighbour(spark):
    page = "<body><div>Our shop</div><div>{}</div><p>{}</p><div>All rights kept</div></body>"
    rows = [
        (1, "http://a.example/x/1", page.format("First", "own <i>text</i> &amp; more")),
        (2, "https://a.example/x/2?q=1", page.format("Second", "other\n text")),
        (3, "http://b.example/x/3", page.format("Third", "alone")),
        (4, None, page.format("Fourth", "no address")),
    ]
    got = {r.page_id: r.text for r in module.extract_text(spark.createDataFrame(rows, KIND)).collect()}
    assert got[1] == "First\nown text & more" and got[2] == "Second\nother text"
    assert got[3] == "Our shop\nThird\nalone\nAll rights kept" and got[4].startswith("Our shop\nFourth")


def test_neighbours_are_near_and_no_copies(spark):
    page = "<div>{} menu</div><p>{}</p>"
    rows = [(i, url, page.format("Shop", "one")) for i, url in enumerate(["http://a.example/shop/1", "https://a.example/shop/1", "http://a.example/shop/1?q=2", "http://a.example/shop/1/"])]
    rows += [(10, "http://a.example/shop/2", page.format("Shop", "two")), (11, "http://a.example/blog/1", page.format("Blog", "three"))]
    rows += [(12, "http://a.example/blog/2", page.format("Blog", "four")), (13, "http://b.example/1", "<p>alone"), (14, "http://b.example/2", "<p>alone")]
    got = {r.page_id: r.text for r in module.extract_text(spark.createDataFrame(rows, KIND)).collect()}
    assert got == {0: "one", 1: "one", 2: "one", 3: "one", 10: "two", 11: "three", 12: "four", 13: "alone", 14: "alone"}


def test_names_do_not_mark_the_main_article_or_headings():
    text = lambda html: module.main_text(module.page_lines(html), None)
    assert text("<body class=has-sidebar><article><p>own</article>") == "own"
    page = "<div class=content-sidebar-wrap><article><h1 class=article-header>T</h1>own</article></div>"
    assert text(page + "<div class=comments><article>a long comment</article></div>") == "T\nown"
    assert text("<article>own</article><div class=related><article>another one</article></div>") == "own"
    assert text("<p class=promo>buy<p>one<ul><li class=ad>x<li>two<ul><li>three</ul></ul><p class=promo>buy<div>four</div>") == "one\ntwo\nthree\nfour"


def test_names_of_subjects_do_not_mark_parts_of_an_article():
    text = lambda html: module.main_text(module.page_lines(html), None)
    page = "<article><p class=share-price>up</p><section id=related-work>earlier</section><section id=menu>soup</section>{}</article>"
    extra = "<section class=comments>me too</section><div class='ad top'>buy</div><p class=advert>buy</p><div class=share>post it</div>"
    assert text(page.format(extra)) == "up\nearlier\nsoup"


def test_broken_markup_and_many_lines_take_no_longer_than_their_length():
    start = time.monotonic()
    assert module.page_lines("<div><i>" * 20_000 + "x" + "</b></div>" * 20_000) == [("x", module.UNMARKED)]
    lines = [*range(30_000)]
    assert len(module.common_subsequence(lines, [-1, *lines[:9], *lines[10:]])) == 29_999
    assert time.monotonic() - start < 60


def test_odd_pages(spark):
    html = "<nav>menu</nav><article><header><h1>T</h1></header>a<br>b<script>x<p></script><div class='ad top'>buy</div><p>c<p>d</b></article><aside>e"
    rows = [(1, "u", None), (2, "u", ""), (3, "", "<p"), (4, "u", html), (4, "u", html), (None, None, "plain &lt; text"), (5, "u", "<ul>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, KIND).selectExpr("*", "'x' as text", "1 as neighbour", "2 as host")
    got = [(r.page_id, r.text, r.n_chars) for r in module.extract_text(pages).collect()]
    want = [(1, "", 0), (2, "", 0), (4, "T\na b\nc\nd", 9), (4, "T\na b\nc\nd", 9), (None, "plain < text", 12), (5, "deep", 4)]
    assert sorted((g for g in got if g[0] != 3), key=str) == sorted(want, key=str) and len(got) == 7
    assert module.extract_text(pages.limit(0)).collect() == []
