"""Main text of web pages. All pages are made up for the test."""

from __future__ import annotations

import pytest

from peoplestar.llm.html_text import extract_text, main_text

PROSE = "Rivers carry sand, stones and wood to the sea; most of it stays there."
REMARK = "<p>I disagree, strongly so! There are many reasons, and here are all of them.</p>"

PAGES = {
    "marked article": (f"<nav><a href=x>Home</a></nav><article><header><h1>A &amp; B</h1></header><p>{PROSE}<ul><li>one<li>two</ul>"
                       f"</article><aside><p>{PROSE}</p></aside><footer>&copy; me</footer>", f"A & B\n\n{PROSE}\n\none\n\ntwo"),
    "named containers": (f"<div class='cookie-notice'><p>{PROSE}</p></div><div class=post><h1>Title</h1><div class=entry><p>{PROSE}</p>"
                         f"<p>Short.</p><p>{PROSE}</p></div></div><div id=comments>{REMARK * 9}</div>", f"Title\n\n{PROSE}\n\nShort.\n\n{PROSE}"),
    "unnamed menu": (f"<div><a href=1>News</a></div><div><a href=2>Sport</a></div><div><p>{PROSE}</p><p>{PROSE}</p></div>", f"{PROSE}\n\n{PROSE}"),
    "comments inside the article": (f"<article><p>{PROSE}</p><section class=comments>{REMARK}</section></article>", PROSE),
    "one word beside a long advert": (f"<div class=ad>{PROSE * 5}</div><article><p>Yes</p></article>", "Yes"),
    "page inside a form": (f"<form><div><p>{PROSE}</p></div></form>", PROSE),
    "form beside the text": (f"<div><p>{PROSE}</p></div><form><p>Your name, please.</p></form>", PROSE),
    "badly nested and cut": (f"<article><p><b>{PROSE}<br><p>a < b &amp\n c</p><p>end &quot;</p><foot", f"{PROSE}\n\na < b & c\n\nend \""),
    "scripts and comments": ("<article><script>var t='</p>';</script><!-- <p>no</p> --><style>p{}</style><p>yes</p></article>", "yes"),
    "white space and tables": ("<article>a\n\t b<br>c<table><tr><td>x<td>y</table></article>", "a b c\n\nx\n\ny"),
    "no markup": ("plain text", "plain text"), "only markup": ("<div><p></p></div>", ""), "blank": (" \n ", ""), "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_deep_and_long_pages_are_whole():
    assert main_text("<div>x" * 20_000).split() == ["x"] * 20_000
    assert main_text(f"<article>{'<p>' + PROSE + '</p>' * 2}</article>" * 3000).count(PROSE) == 3000
    assert main_text('<a "' * 20_000 + "<p>end</p>") in ("", "end")


def test_every_page_has_a_row(spark):
    rows = [(1, "u", None, "x"), (1, "u", "<p>a</p>", "x"), (None, None, "<p>a</p>", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(table).collect()), key=repr) == [(1, "u", ""), (1, "u", "a"), (None, None, "a")]
    assert extract_text(table.where("false")).count() == 0
