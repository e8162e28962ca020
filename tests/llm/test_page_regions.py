"""Which parts of a page count as its text. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from chatlens.llm import page_text

PAGE = ('<html><body><nav><a href="/a">Menu</a></nav><main><article><h1>Title</h1><p>{long}</p>{part}<p>{long}</p></article>{after}</main>'
        "<footer>Imprint</footer></body></html>")
LONG = "Sentence after sentence of the story. " * 8


@pytest.mark.parametrize("part, kept", [
    ('<h2 id="related-work">Related work</h2>', "Related work"),
    ('<section id="social-impact"><p>Impact</p></section>', "Impact"),
    ('<p class="notice">Read our notice<p>Next', "Next"),
    ('<ul><li id="share-prices">Shares<li>Bonds</ul>', "Shares\nBonds"),
    ('<ul><li class="ad">Buy<ul><li>Now</ul><li>Bonds</ul>', "Bonds"),
    ('<table><tr><td class="sponsored">Buy<td>1<tr><td>2</table>', "1\n2"),
    ('<div class="cookie-notice site-box">Cookies</div>', ""),
    ('<div class="adSlot">Buy</div>', ""),
    ('<div role="navigation">Up</div>', ""),
])
def test_parts_of_an_article(part, kept):
    assert page_text.main_text(PAGE.format(long=LONG, part=part, after="")) == "\n".join(filter(None, ["Title", LONG.strip(), kept, LONG.strip()]))


def test_density_chooses_among_articles():
    links = "".join(f'<article><a href="/{i}">Story {i}</a></article>' for i in range(12))
    page = f"<body><div><article><h1>Title</h1><p>{LONG}</p></article></div><div>{links}</div></body>"
    assert page_text.main_text(page) == f"Title\n{LONG.strip()}"


def test_pages_without_marked_articles():
    page = f'<body><div><a href="/">Home</a></div><div><h1>Title</h1><p>{LONG}</p><table><tr><td>1</td></tr></table><p>{LONG}</p></div></body>'
    assert page_text.main_text(page) == f"Title\n{LONG.strip()}\n1\n{LONG.strip()}"


def test_no_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).collect() == []
