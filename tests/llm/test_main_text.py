"""Main texts of small pages. All pages are made up for the tests."""

import pytest

from lumbung.llm.main_text import Page, extract_main_text

MENU = "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About us</a></ul></nav>"
FOOTER = "<footer>&copy; made.example &middot; All of these words stand at the foot of every page.</footer>"
LONG = "Rice came in by boat on Monday, and the depot sold it all within two days, as its keeper says."


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body>{MENU}{body}{FOOTER}</body></html>"


CASES = {
    "article": (page(f"<article><h1>Rice</h1><p>{LONG}</p><p>Yes.</p></article>"), f"Rice {LONG} Yes."),
    "unclosed tags": (page(f"<article><h1>Rice</h1><p><b>{LONG}<br><p>Yes.</p><p>{LONG}</article>"), f"Rice {LONG} Yes. {LONG}"),
    "one short word": (page("<article><p>Yes"), "Yes"),
    "references": (page("<article><p>Salt &amp; rice &lt;now&gt;&nbsp;&#233;&amp;</p></article>"), "Salt & rice <now> é&"),
    "inline tags join words": (page("<article><p>wa<b>ter</b>\n\t way</p><div>x<span>y</span></div></article>"), "water way xy"),
    "script with tags": (page('<script>var t="</p><article>";</script><article><p>Text</p></article>'), "Text"),
    "comments": (
        page(f'<article><p>{LONG}</p></article><section class="comments"><article class="comment"><p>{LONG * 3}</p></article></section>'),
        LONG,
    ),
    "comments inside": (page(f'<article><p>{LONG}</p><div id="reader-comments"><p>{LONG}</p></div></article>'), LONG),
    "adverts and forms inside": (
        page(f'<article><p>{LONG}</p><div class="ad-slot">Buy!</div><form><p>Mail</p><input></form><aside>More</aside><p>End</p></article>'),
        f"{LONG} End",
    ),
    "headers": (
        page(f"<header><h1>Site</h1></header><article><header><h1>Rice</h1><p>By K.</p></header><p>{LONG}</p></article>"),
        f"Rice {LONG}",
    ),
    "no article element": (
        page(f'<div class="has-sidebar"><div id="text"><h1>Rice</h1><p>{LONG}</p><p>{LONG}</p></div><div class="sidebar">{LONG * 9}</div></div>'),
        f"Rice {LONG} {LONG}",
    ),
    "links beside the text": (
        page(f"<div><div><p>{LONG}</p><p>{LONG}</p></div><div>" + f"<p><a href=/x>{LONG}</a></p>" * 9 + "</div></div>"),
        f"{LONG} {LONG}",
    ),
    "several sections": (
        page(f"<div><h1>Rice</h1><section><p>{LONG}</p><p>{LONG}</p></section><section><p>{LONG}</p></section></div>"),
        f"Rice {LONG} {LONG} {LONG}",
    ),
    "form around the page": (f"<body><form id=all><div><h1>Rice</h1><p>{LONG}</p></div></form></body>", f"Rice {LONG}"),
    "text in table cells": (page(f"<article><table><tr><td>a<td>b<tr><td>c</table><p>{LONG}</p></article>"), f"a b c {LONG}"),
    "a list of terms stays": (page("<article><ul><li>one<li>two<li><a href=/t>three</a></ul></article>"), "one two three"),
    "no tags": ("just  words &amp; more", "just words & more"),
    "menus only": (page(""), ""),
    "cut within a tag": (f"<body><article><p>{LONG}</p><p cla", LONG),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text_of_a_page(name):
    html, text = CASES[name]
    assert Page(html).main_text() == text


def test_very_deep_and_very_long_pages():
    assert Page("<div>" * 30_000 + "deep" + "</div>" * 30_000).main_text() == "deep"
    assert Page("<p><b>" * 30_000 + "end").main_text() == "end"
    assert Page("<article><p>" + "word " * 400_000).main_text() == ("word " * 400_000).strip()


def test_every_row_is_extracted(spark):
    html = page(f"<article><p>{LONG}</p></article>")
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, "x"), (None, "u", "", None), (3, "v", " \n", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((tuple(r) for r in extract_main_text(pages).collect()), key=repr)
    size = len(LONG)
    expected = [(1, "u", LONG, size), (1, "u", LONG, size), (2, None, "", 0), (None, "u", "", 0), (3, "v", "", 0)]
    assert found == sorted(expected, key=repr)
    assert extract_main_text(pages.limit(0)).count() == 0
