"""Main text of web pages from the density of text between tags.

Parser events of the standard library stream past once and give the page as
lines, one per block element. Each line's ratio of text to tags is smoothed with a
Gaussian, so a short line among long ones counts as part of them. The content is the
smallest element that holds all lines above a threshold, so that no heading, table
or short paragraph between them is lost. If some of these lines lie in elements that
the page marks as articles, the content is all articles that hold more than links. Elements that are boilerplate by their name (menus, forms,
scripts) or by their class (adverts, comments) are never part of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.arrow import text_slices

#: Elements that hold other blocks.
CONTAINERS = {"article", "main", "section", "div", "body", "table", "td", "th", "ul", "ol", "dl", "blockquote", "figure", "details", "center"}
#: Containers that are part of a text and never hold a whole one.
PARTS = {"section", "table", "td", "th", "ul", "ol", "dl", "blockquote", "figure", "details"}
#: Elements that start a new line but hold no other blocks.
LINES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "hr", "figcaption", "caption", "summary", "address", "html", "head"}
#: Elements that are never content.
BOILERPLATE = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "title", "iframe", "button", "select",
               "textarea", "dialog", "svg", "canvas", "object", "menu"}
#: Words that mark an element as boilerplate if its class, role or id holds no others than these and ``LAYOUT``.
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
         "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related",
         "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Words that tell where an element is and not what it holds.
LAYOUT = {"area", "bar", "block", "bottom", "box", "column", "container", "content", "global", "inner", "item", "items", "left", "links", "list", "main",
          "page", "panel", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper"}
#: Marks that only count outside an article, where they name its own heading.
OUTER_MARKS = {"header", "masthead"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Open elements that a start tag ends, unless one of the others was opened since.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"td", "th", "tr"}, {"table"})}
#: Elements that no paragraph can hold; their start ends an open one.
BLOCKS = (CONTAINERS - {"td", "th"}) | (LINES - {"html", "head", "tr", "caption"}) | {"nav", "footer", "aside", "form", "header", "menu", "dialog"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 1.0


class Lines(HTMLParser):
    """Collects the lines of a page outside boilerplate, each with its region, text and number of tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, bool, str, int, int]] = []
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, region, boilerplate, article
        self.around = [0]  # the region around each region; 0 is the page
        self.text: list[str] = []
        self.tags = self.linked = self.links = self.skipping = self.articles = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.open[-1][1] if self.open else 0, any(x[3] for x in self.open), text, self.tags, self.linked))
            self.tags = self.linked = 0
        self.text.clear()

    def is_boilerplate(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        inside = any(x[3] for x in self.open)
        if tag in BOILERPLATE or tag == "header" and not inside:
            return True
        if tag in ("html", "body", "main"):
            return False
        marks = MARKS if inside else MARKS | OUTER_MARKS
        for name, value in attributes:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name in ("class", "id", "role") and tag not in HEADINGS:
                for own in (value or "").split():
                    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", own).lower()))
                    if words & marks and words <= marks | LAYOUT:
                        return True
        return False

    def end_from(self, at: int) -> None:
        """End the open elements from position ``at`` on."""
        self.end_line()
        self.skipping -= sum(x[2] for x in self.open[at:])
        del self.open[at:]

    def end_open(self, tag: str) -> None:
        """End the elements that HTML ends where ``tag`` starts."""
        ended, outer = ENDED_BY.get(tag, (set(), set()))
        for at in reversed(range(len(self.open))):
            if self.open[at][0] in outer:
                break
            if self.open[at][0] in ended:
                self.end_from(at)
                break
        if tag in BLOCKS:
            at = next((i for i in reversed(range(len(self.open))) if self.open[i][0] == "p"), None)
            if at is not None:
                self.end_from(at)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID - {"hr"}:
            self.tags += 1
            return
        self.end_open(tag)
        article = tag in ("article", "main")
        boilerplate = self.is_boilerplate(tag, attributes)
        if article and not boilerplate and self.skipping and not self.articles:
            # The first article can't be part of an advert or a menu; one of those was left open.
            self.end_line()
            del self.open[next(i for i, x in enumerate(self.open) if x[2]):]
            self.skipping = 0
        if tag in CONTAINERS or tag in LINES or tag == "header" or boilerplate:
            self.end_line()
        if tag in CONTAINERS or boilerplate or tag == "header":
            region = self.open[-1][1] if self.open else 0
            if tag not in PARTS:
                self.around.append(region)
                region = len(self.around) - 1
            self.open.append((tag, region, boilerplate, article and not boilerplate and not self.skipping))
            self.skipping += boilerplate
            self.articles += article and not self.skipping
        self.tags += 1
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = 0
        if tag in CONTAINERS or tag in LINES or tag in BOILERPLATE or tag == "header":
            self.end_line()
        at = next((i for i in reversed(range(len(self.open))) if self.open[i][0] == tag), None)
        if at is not None:
            self.end_from(at)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Ratios averaged with their neighbours by a Gaussian that ends at three deviations."""
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    weight = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    return np.convolve(np.pad(ratios, len(reach) // 2, mode="edge"), weight / weight.sum(), mode="valid")


def smallest_around(regions: set[int], around: list[int]) -> int:
    """The smallest region that holds all the given ones; a region has a higher number than those around it."""
    common = max(regions)
    for other in regions:
        while common != other:
            if common > other:
                common = around[common]
            else:
                other = around[other]
    return common


def main_text(html: str | None) -> str:
    """The content lines of a page, joined by line feeds (null or no content: empty)."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    own = np.array([max(0, len(text) - 2 * linked) / (1 + tags) for _, _, text, tags, linked in lines])
    ratio = smoothed(own)
    high = ratio >= min(ratio.std(), ratio.max())
    if (high & (own > 0)).any():  # otherwise all of the page is links
        high &= own > 0
    marked = any(x[1] for x, y in zip(lines, high) if y)
    # Of marked articles the short ones count too, if they are more than links.
    found = {x[0] for x, y, z in zip(lines, high, own) if (x[1] and (y or z > 0) if marked else y)}
    content = smallest_around(found, parser.around)
    inside = [False] * len(parser.around)
    for region, outer in enumerate(parser.around):
        inside[region] = region == content or inside[outer]
    return "\n".join(x[2] for x in lines if inside[x[0]] and (x[1] or not marked))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages``; other columns than page_id, url and html are ignored.

    A null html, or one without content, has an empty text. Pages are taken whole
    and repeated rows give repeated results.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(extract, "page_id long, url string, text string")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages`` with its number of code points."""
    texts = extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
