"""Main text of web pages by the ratio of text to tags."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article.
ASIDE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select "
    "style svg template textarea title".split()
)
#: Classes and ids that mark such a part where the element doesn't.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo "
    "related share sidebar social sponsored subscribe widget "
    "comment-list comments-area cookie-banner cookie-notice left-sidebar main-menu main-nav nav-menu "
    "related-posts right-sidebar share-buttons site-footer site-header site-nav social-share".split()
)
#: Elements before which an open paragraph ends, and those whose inside it doesn't reach.
BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split()
)
SCOPES = frozenset("applet button caption html marquee object table td template th".split())
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)  # Gaussian, over two lines each way
MAIN_SHARE = 0.7  # of the content that the article's element holds at least


class PageLines(HTMLParser):
    """Cuts a page into lines of text while it is parsed: for each its text, the
    tags met since the last line, the element it stands in, and how many of its
    characters are links. ``named`` elements have the class or id of a side part."""

    def __init__(self) -> None:
        super().__init__()
        self.parents, self.tags, self.skipped = [0], ["page"], [False]
        self.named: list[int] = []
        self.open, self.open_tags = [0], Counter()
        self.parts: list[str] = []
        self.seen = self.linked = 0
        self.lines: list[tuple[str, int, int, int]] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.lines.append((text, self.seen, self.open[-1], self.linked))
            self.seen = 0
        self.linked = 0

    def close_element(self, tag: str) -> None:
        while self.open_tags[tag]:
            closed = self.tags[self.open.pop()]
            self.open_tags[closed] -= 1
            if closed == tag:
                break

    def handle_starttag(self, tag, attrs) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in BLOCKS and self.open_tags["p"]:
            around = next(t for t in (self.tags[e] for e in reversed(self.open)) if t == "p" or t in SCOPES)
            if around == "p":
                self.close_element("p")
        self.seen += 1
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id") and v).lower()
        if tag not in ("html", "body", "main", "article") and not ASIDE_NAMES.isdisjoint(names.split()):
            self.named.append(len(self.tags))
        within = self.skipped[self.open[-1]]
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.skipped.append(within or tag in ASIDE)
        self.open.append(len(self.tags) - 1)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag) -> None:
        if tag not in INLINE:
            self.end_line()
        self.seen += 1
        self.close_element(tag)

    def handle_data(self, data) -> None:
        if not self.skipped[self.open[-1]]:
            self.parts.append(data)
            self.linked += len(data) * bool(self.open_tags["a"])


    def held(self, amounts: Iterable[int]) -> list[int]:
        """The sum of an amount of each line, for every element with all inside it."""
        sums = [0] * len(self.tags)
        for (_, _, element, _), amount in zip(self.lines, amounts):
            sums[element] += amount
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def inside(self, elements: Iterable[int]) -> list[bool]:
        """For every element, whether it is one of these or within one."""
        found = [False] * len(self.tags)
        for element in elements:
            found[element] = True
        for element in range(1, len(found)):
            found[element] = found[element] or found[self.parents[element]]
        return found

    def content(self) -> list[int]:
        """The length of each line with much text for its tags, after smoothing
        over its neighbours, and 0 for other lines."""
        ratio = np.array([len(text) / max(1, tags) for text, tags, _, _ in self.lines])
        weight = np.convolve(np.ones(len(ratio)), SMOOTHING)[2:-2]
        smooth = np.convolve(ratio, SMOOTHING)[2:-2] / weight
        dense = smooth >= min(smooth.std(), smooth.max())
        return [len(line[0]) * bool(chosen) for line, chosen in zip(self.lines, dense)]

    def drop_named(self) -> None:
        """Drop the lines of elements named as side parts, except for those that
        hold most of the content of a page without an article elsewhere. Their
        tags count for the next line."""
        aside = self.inside(self.named)
        marked = self.inside(e for e, tag in enumerate(self.tags) if tag in ("article", "main"))
        if not any(marked[element] and not aside[element] for _, _, element, _ in self.lines):
            held = self.held(self.content())
            aside = self.inside(e for e in self.named if held[e] < MAIN_SHARE * held[0])
        lines, self.lines, seen = self.lines, [], 0
        for text, tags, element, linked in lines:
            seen += tags
            if not aside[element]:
                self.lines.append((text, seen, element, linked))
                seen = 0


def main_text(html: str) -> str:
    """The article of a page as one line of text.

    Lines with much text for their tags are content. An article or main element
    with most of it is taken whole. On other pages the article is the smallest
    element around all content, and the elements around that as long as they add
    more text than links: headings and short introductions often stand there.
    Lists of links beside the bulk of the text are left out, and so are parts
    such as menus, adverts and comments.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if page.lines and page.named:
        page.drop_named()
    if not page.lines:
        return ""
    content = page.content()
    held = page.held(content)
    around = [e for e in range(len(held)) if held[e] >= MAIN_SHARE * held[0]]
    marked = next((e for e in around if page.tags[e] in ("article", "main")), None)
    if marked is not None:
        inside = page.inside([marked])
        return " ".join(text for text, _, element, _ in page.lines if inside[element])
    whole = max(e for e in around if held[e] == held[0])
    sizes, links = page.held(len(line[0]) for line in page.lines), page.held(line[3] for line in page.lines)
    while whole:
        outer = page.parents[whole]
        if 2 * (links[outer] - links[whole]) > sizes[outer] - sizes[whole]:
            break
        whole = outer
    inside, bulk = page.inside([whole]), page.inside([around[-1]])
    return " ".join(
        text
        for (text, _, element, linked), chosen in zip(page.lines, content)
        if inside[element] and (bulk[element] or chosen or 2 * linked <= len(text))
    )


def _extract(html: str):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(html)
            texts = [main_text(value.as_py() or "") for value in batch.column(at)]
            yield batch.set_column(at, html, pa.array(texts, pa.string()))

    return extract


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the HTML of each page by its main text, empty for null, an empty
    page or one without text. Other columns stay as they are."""
    return pages.mapInArrow(_extract(html), pages.schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select(
        "page_id", "url", F.col("html").alias("text"),
        F.length("html").cast("long").alias("n_chars"),
    )
