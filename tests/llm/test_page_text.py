"""Main text of pages made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.page_text import extract_text, main_text

ARTICLE = "<h1>The title</h1><p>A long first paragraph, with commas, and an end.</p><p>Short.</p>"
BODY = "The title\nA long first paragraph, with commas, and an end.\nShort."

BESIDE = {
    "menu": "<nav><ul><li><a href=/>Home, sweet, home</a></li></ul></nav>",
    "advert": "<div class='ad-slot'><p>Buy, buy, buy, and buy it now, or else never.</p></div>",
    "sidebar": "<div id=leftSidebar><p>Other news, and more, and more of it, every day.</p></div>",
    "footer": "<footer>&copy; A company, a street, a town</footer>",
    "notice": "<div role=dialog>We use cookies, as all do, so accept, please.</div>",
    "form": "<form><p>Your name, your mail</p><input name=x><button>Send</button></form>",
    "script": "<script>var a = '</p><p>1, 2, 3';</script><style>p{}</style>",
    "comments": "<section class=comments><article class=comment><p>I, too, think, so, yes, indeed, my friend.</p></article></section>",
}


@pytest.mark.parametrize("part", BESIDE)
@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<div class=post>{}</div>", "<main><div>{}</div></main>"])
def test_parts_beside_the_article_go(part, wrap):
    page = wrap.format(ARTICLE)
    assert main_text(f"<html><body>{BESIDE[part]}{page}</body></html>") == BODY
    assert main_text(f"<html><body>{page}{BESIDE[part]}") == BODY
    assert main_text(f"<html><body>{wrap.format(ARTICLE + BESIDE[part])}") == BODY


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("  \n", ""), ("<nav><p>only a menu</p></nav>", ""), ("plain &lt;text&gt; &amp more", "plain <text> & more"),
        ("<article><p><b>one<br><p>two  \n three</article>", "one\ntwo three"), ("<p>a<b>b</b>c<br>d", "abc d"),
        ("<article><p>x</p><p>cut <a hr", "x\ncut"), ("<article><p>x</p><!-- never closed", "x"), ("&am", "&am"),
        ("<article><header><h1>T</h1></header><p>x</article>", "T\nx"), ("<header><h1>Site</h1></header><article>x</article>", "x"),
        ("<body class='has-sidebar no-comments'><p>x", "x"), ("<p>x</p><table><tr><td>1<td>2</table><ul><li>3<li>4</ul>", "x\n1\n2\n3\n4"),
        ("<table><tr><td><a href=1>one</a><td><p>Text, and more text.<p>b</table>", "Text, and more text.\nb"),
        ("<div class='page-with-menu'><article><p>x</p></article></div>", "x"), ("<div class=sidebar-page><article>x</article></div>", "x"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_whole_long_and_deep_pages():
    start = time.monotonic()
    assert main_text("<article>" + "<p>word, word" * 50_000 + "</article>").count("\n") == 49_999
    assert main_text("<article>" + "<div>" * 50_000 + "x" + "</b></div>" * 50_000) == "x"
    assert time.monotonic() - start < 30


def test_table_keeps_its_rows_and_other_columns(spark):
    page = f"<nav>menu</nav><article>{ARTICLE}</article>"
    pages = spark.createDataFrame([(1, page), (1, page), (None, None), (2, "")], "page_id long, html string").withColumn("text", F.lit(7))
    got = extract_text(pages)
    assert got.columns == ["page_id", "html", "text"]
    assert sorted(r.text for r in got.collect()) == ["", "", BODY, BODY]
    assert extract_text(pages.limit(0)).count() == 0
