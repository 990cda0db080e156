"""Main text of web pages, by the density of text between tags.

The standard library's parser streams a page as events.  Block elements cut the
text into lines; a line's ratio is its characters over its tags.  Parts that
name themselves as something else (menus, footers, adverts, forms, comments)
are left out first.  Over the other lines the ratios are smoothed with a
Gaussian kernel, and lines that reach the threshold mark the regions of the page
that hold its content; such a region is taken whole, short lines included.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line; every other element begins and ends lines.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements that show no text of their own place, within a line too.
_MUTED = frozenset("""audio button canvas datalist iframe map noscript object script select style svg template textarea title
video""".split())
# Elements that may stay open: the next one of the same kind closes them.
_CLOSED_BY_NEXT = frozenset("dd dt li p td th tr".split())
_REGIONS = frozenset("body div section article main td center".split())
_ARTICLES = ("article", "main")

_ASIDE_TAGS = frozenset("aside dialog footer form head menu nav".split())
_ASIDE_ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
toolbar""".split())
# Words in class names and ids that say that a part is no article text.
_ASIDE_WORDS = frozenset("""ad ads adsense advert adverts advertisement advertising alert announcement banner breadcrumb
breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion disqus footer gdpr legal login
masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination paywall popup promo promotion
recommendations recommended related replies respond responses share sharing sidebar signup social sponsor sponsored subscribe
subscription toast toolbar trending widget widgets""".split())
_COMMENT_WORDS = frozenset("comment comments reply replies response".split())
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# A name that starts with one of these describes a layout, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("has no with without".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2.0)


@dataclass(slots=True)
class _Block:
    """A block element; ``parent`` is its number in the page."""

    tag: str
    parent: int
    aside: bool
    in_article: bool
    lines: int = 0


@dataclass(slots=True)
class _Line:
    text: str
    block: int
    ratio: float
    linked: bool


def _is_aside(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element says of itself that it is no article text."""
    if tag in _ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or _HIDDEN.search(attributes.get("style") or ""):
        return True
    if (attributes.get("role") or "").lower() in _ASIDE_ROLES:
        return True
    if tag in ("html", "body", "main", "h1"):  # their names describe the layout
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = [p.lower() for p in _NAME_PART.findall(name)]
        if not parts or parts[0] in _LAYOUT_WORDS:
            continue
        if not (_COMMENT_WORDS if tag == "article" else _ASIDE_WORDS).isdisjoint(parts):
            return True
        if "header" in parts and not in_article and _ARTICLE_WORDS.isdisjoint(parts):
            return True
    return False


class _Page(HTMLParser):
    """Cuts a page into lines of text and remembers the block element of each."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks = [_Block("body", 0, False, False)]
        self.lines: list[_Line] = []
        # Open elements: tag, number of the block (None within a line), and whether the text is muted.
        self._open: list[tuple[str, int | None, bool]] = []
        self._tag_counts: Counter[str] = Counter()
        self._block = self._links = self._muted = 0
        self._pieces: list[str] = []
        self._tags = self._linked = 0
        self.feed(html)
        self.close()
        self._end_line()

    # Markup that the page breaks off in is no text: it reaches to the end.
    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return end if end >= 0 else len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end >= 0 else len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.lines.append(_Line(text, self._block, len(text) / max(self._tags, 1), 2 * self._linked > len(text)))
            self._tags = 0
        self._pieces, self._linked = [], 0

    def _close(self, depth: int) -> None:
        """Close all elements from place ``depth`` of the open ones on."""
        for tag, block, muted in reversed(self._open[depth:]):
            self._tag_counts[tag] -= 1
            self._links -= tag == "a"
            self._muted -= muted
            if block is not None:
                self._end_line()
                self._block = self.blocks[block].parent
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in _INLINE or tag in _MUTED:
            if tag == "br":
                self._pieces.append(" ")
            if tag not in _VOID:
                muted = tag in _MUTED or bool(attrs) and _is_aside(tag, dict(attrs), True)
                self._open.append((tag, None, muted))
                self._tag_counts[tag] += 1
                self._links += tag == "a"
                self._muted += muted
            return
        self._end_line()
        if tag in _VOID or tag in ("html", "body"):
            return
        last = self.blocks[self._block].tag
        if last == "p" or (last == tag and tag in _CLOSED_BY_NEXT):
            self._close(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][1] is not None))
        parent = self.blocks[self._block]
        aside = _is_aside(tag, dict(attrs), parent.in_article)
        self.blocks.append(_Block(tag, self._block, aside, parent.in_article or (tag in _ARTICLES and not aside)))
        self._block = len(self.blocks) - 1
        self._open.append((tag, self._block, False))
        self._tag_counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _MUTED:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if not self._tag_counts[tag]:
            return
        within = tag in _INLINE or tag in _MUTED
        for depth in range(len(self._open) - 1, -1, -1):
            name, block, _ = self._open[depth]
            if name == tag:
                self._close(depth)
                return
            if within and block is not None:
                return

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._pieces.append(data)
            if self._links:
                self._linked += len(data.strip())


def _left_out(blocks: list[_Block], released: tuple[str, ...] | None) -> list[bool]:
    """For each block whether it lies in a part that is no article text.

    Some parts wrap the whole article, such as a form around the page: those
    with one of the tags ``released`` (null: any tag) that hold an article or a
    main heading count as article text.
    """
    holds = [b.tag in ("article", "main", "h1") for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        holds[blocks[i].parent] |= holds[i]
    out = [False] * len(blocks)
    for i, b in enumerate(blocks[1:], 1):
        out[i] = out[b.parent] or (b.aside and not (holds[i] and (released is None or b.tag in released)))
    return out


def _regions(blocks: list[_Block], lines: list[_Line]) -> list[int]:
    """For each line the smallest part of the page that holds it and other lines."""
    own = list(range(len(blocks)))
    for i, b in enumerate(blocks[1:], 1):
        if b.tag not in _REGIONS:
            own[i] = own[b.parent]
    counts = [0] * len(blocks)
    for line in lines:
        counts[own[line.block]] += 1
    region = list(range(len(blocks)))
    for i in range(len(blocks) - 1, 0, -1):
        if own[i] == i and counts[i] == 1:
            region[i] = own[blocks[i].parent]
            counts[region[i]] += 1
    for i in range(1, len(blocks)):
        region[i] = region[region[i]]
    return [region[own[line.block]] for line in lines]


def _dense(lines: list[_Line]) -> np.ndarray:
    """Whether each line's smoothed ratio of text to tags reaches the deviation of all lines."""
    ratios = np.array([line.ratio for line in lines])
    weights = np.convolve(np.ones(len(lines)), _KERNEL)[2:-2]
    smooth = np.convolve(ratios, _KERNEL)[2:-2] / weights
    return smooth >= min(smooth.std(), smooth.max())


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    White space within a block becomes one space.  Null and empty pages give
    an empty text; markup that breaks off at the end of a page is ignored.
    """
    page = _Page(html or "")
    for released in (("form",), None):
        out = _left_out(page.blocks, released)
        lines = [line for line in page.lines if not out[line.block]]
        if lines:
            break
    else:
        return ""
    dense = _dense(lines)
    in_article = np.array([page.blocks[line.block].in_article for line in lines])
    sizes = np.array([len(line.text) for line in lines])
    if 10 * sizes[dense & in_article].sum() >= sizes[dense].sum():
        return "\n".join(line.text for line, inside in zip(lines, in_article) if inside)
    regions = _regions(page.blocks, lines)
    chosen = {r for r, d in zip(regions, dense) if d}
    return "\n".join(line.text for line, r in zip(lines, regions)
                     if page.blocks[line.block].tag == "h1" or (r in chosen and not line.linked))


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of the pages in column ``html`` as column ``text``, replacing one of that name."""
    extract = F.pandas_udf(lambda column: pd.Series([main_text(h) for h in column], dtype=object), "string")
    return pages.withColumn(text, extract(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
