"""Main text of web pages from text-to-tag ratios.

The standard library's parser streams a page's events into lines, one per block element. A line's ratio is
its text length over its number of tags; it counts for nothing inside elements that are furniture by their
name, role or class, and for more inside elements that declare themselves the article. A class only marks
furniture if the whole name says so, and never an element that holds nearly all of the page's text. The ratios are
smoothed with a Gaussian along the page, and a threshold splits them into content and the rest. A declared
article is taken or left as one region, so its short lines stay with it. Without one, the region is the
innermost element around all content, or what lies between its first and last line if only the page holds it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead
tr ul""".split())
#: Elements that never hold article text.
FURNITURE = frozenset("""aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript object
script select style svg template textarea title video""".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words that mark furniture in the name of a class or id, if the name has no others than these and those below.
FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs
comment comments commentlist consent cookie cookies disqus footer gdpr header login masthead menu menus modal nav navbar
navigation newsletter notice notices notification notifications pager pagination popup promo promotion related replies reply
respond search share sharing sidebar sidebars signup social sponsor sponsored sponsors subscribe subscription toolbar widget
widgets""".split())
LAYOUT_WORDS = frozenset("""area articles bar block body bottom box button buttons container content element entry form group icons inner
item items left link links list main outer panel posts primary right secondary section slot text thread title top unit wrap wrapper""".split())
DECLARED = frozenset(["article", "main"])
_PAGE = frozenset(["html", "body", *DECLARED])
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: An open element that a new one of the same group closes, unless one of the others stands between them.
_CLOSES = {"li": ("li", "ul", "ol", "menu"), "dt": ("dd", "dt", "dl"), "dd": ("dd", "dt", "dl"), "tr": ("tr", "table"),
           "td": ("td", "th", "tr", "table"), "th": ("td", "th", "tr", "table"), "option": ("option", "select")}

DECLARED_WEIGHT, THRESHOLD = 8.0, 0.25
WHOLE_PAGE = 0.9  # an element with this share of the text is no furniture, whatever its class
_KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """By what the element is: its name, its role, or that it is hidden."""
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    return tag not in _PAGE and any(
        name == "hidden" or (name == "aria-hidden" and value == "true") or (value and (
            (name == "role" and value.lower() in FURNITURE_ROLES)
            or (name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value))))
        for name, value in attrs)


def _named_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """By the whole name of a class or id: ``share-buttons`` is furniture, ``share-price`` and ``has-sidebar`` are not."""
    if tag in ("html", "body"):
        return False
    for name in " ".join(value for key, value in attrs if value and key in ("class", "id")).split():
        words = {w.lower() for w in _WORD.findall(name)}
        if words <= FURNITURE_WORDS | LAYOUT_WORDS and words & FURNITURE_WORDS - ({"header"} if in_article else set()):
            return True
    return False


class PageLines(HTMLParser):
    """Collects a page's lines: text, number of tags, and the declared article that each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, furniture, declared region (0: none)
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.path: list[tuple[str, int]] = []  # open elements, numbered
        self.paths: list[tuple[tuple[str, int], ...]] = []  # of each line
        self.named: set[int] = set()  # elements that their class calls furniture
        self.elements = 0
        self.tags = self.regions = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
            self.paths.append(tuple(self.path))
            self.tags = 0
        self.parts.clear()

    def _close(self, at: int) -> None:
        if any(tag in BLOCKS for tag, _, _ in self.open[at:]):
            self._end_line()
        del self.open[at:], self.path[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        ends, group = ("p",), BLOCKS - {"p"}
        if tag in _CLOSES:
            ends = tuple(t for t in _CLOSES[tag] if t in _CLOSES)
            group = frozenset(_CLOSES[tag]) - set(ends)
        if tag in BLOCKS or tag in _CLOSES:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self._close(i)
                    break
                if self.open[i][0] in group:
                    break
            if tag in BLOCKS:
                self._end_line()
        if tag in VOID or tag in ("td", "th"):
            self.parts.append(" " if tag in ("br", "td", "th") else "")
        if tag in VOID:
            return
        _, furniture, region = self.open[-1] if self.open else ("", False, 0)
        if tag in DECLARED and not region and not furniture and not _named_furniture(tag, attrs, False):
            self.regions += 1
            region = self.regions
        self.elements += 1
        self.path.append((tag, self.elements))
        if _named_furniture(tag, attrs, region > 0):
            self.named.add(self.elements)
        self.open.append((tag, furniture or _is_furniture(tag, attrs, region > 0), region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash; only void elements end at once

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                return

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.parts.append(data)


    def without_named(self) -> None:
        """Drop the lines of elements that their class calls furniture, but for those with nearly all of the text."""
        inside = [self.named.intersection(number for _, number in path) for path in self.paths]
        size: dict[int, int] = {}
        for (text, _, _), marks in zip(self.lines, inside):
            for mark in marks:
                size[mark] = size.get(mark, 0) + len(text)
        most = WHOLE_PAGE * sum(len(text) for text, _, _ in self.lines)
        small = {mark for mark, n in size.items() if n < most}
        keep = [not marks & small for marks in inside]
        self.lines = [line for line, k in zip(self.lines, keep) if k]
        self.paths = [path for path, k in zip(self.paths, keep) if k]


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """The article's text: one line per block, white space collapsed, character references decoded."""
    page = PageLines()
    page.feed(html)
    page.close()
    page._end_line()
    page.without_named()
    if not page.lines:
        return ""
    region = np.array([r for _, _, r in page.lines])
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in page.lines])
    dense = ratio > 1  # a line with more tags than letters is no content, also next to a long paragraph
    ratio *= np.where(region > 0, DECLARED_WEIGHT, 1.0)
    weight = np.convolve(np.ones(len(ratio) + 4), _KERNEL, "same")[2:-2]
    smooth = np.convolve(np.pad(ratio, 2), _KERNEL, "same")[2:-2] / weight
    content = (smooth >= threshold * smooth.max()) & (dense | (threshold <= 0))
    if not content.any():
        content = smooth == smooth.max()
    if (region > 0).any():
        content = np.isin(region, region[content & (region > 0)])
    else:  # short lines between the first and the last line of content belong to it
        at = np.flatnonzero(content)
        content[at[0] : at[-1] + 1] = True
        around = os.path.commonprefix([page.paths[i] if len(at) > 1 else page.paths[i][:-1] for i in at])
        if around and around[-1][0] not in _PAGE:
            content |= np.array([path[: len(around)] == around for path in page.paths])
    return "\n".join(text for (text, _, _), keep in zip(page.lines, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    The whole page is read and nothing of its article is cut. NULL, empty and text-free pages give an empty
    text of 0 characters. Repeated rows are each answered; other columns are left out. Markup that is not
    closed, or closed twice, is read as far as it makes sense.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = [main_text(h.as_py() or "") for h in rows.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
