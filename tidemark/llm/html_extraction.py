"""The main text of web pages.

The standard library's parser streams a page's events into lines, one per block
element.  Each line has a text-to-tag ratio.  The ratios are smoothed with a Gaussian
and the lines above a threshold are content.  An article with most of the content, or
else the smallest container of all content, is the region kept, whole, so short paragraphs and headings
between long ones stay.  Elements that announce themselves as menus, adverts, forms or comments don't count,
unless hardly any text is left without them.  Where only a part of a name says so, the ratios decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol "
    "p pre search section summary table tbody td tfoot th thead title tr ul".split())
#: Elements without main text.
ASIDES = frozenset(
    "aside button canvas datalist dialog footer form iframe menu nav noscript object script search select "
    "style svg template textarea title".split())
#: Words in a class, id or role that mark an element without main text.
ASIDE_WORDS = frozenset(
    "ad ads adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav "
    "navbar navigation newsletter notice notices pagination popup promo promoted promotion recommended "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: The same, but only outside an article, whose own header holds its title.
HEADER_WORDS = frozenset("header masthead".split())
#: Words about place and shape.  A name of these and the words above says what the element is.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container global group icons inner item left links list "
    "main outer page panel posts primary right row secondary section signup site slot stories thread top "
    "unit wrap wrapper".split())
#: Elements that names don't rule out.
ROOTS = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
_NAMES = re.compile(r"[a-z]+")

#: How sure it is that an element has no main text: a part of its name says so, its whole name, or its tag.
PLAIN, DOUBTFUL, NAMED, TAGGED = range(4)

SMOOTHING = 1.0
#: Content lines reach this share of the page's mean ratio.
THRESHOLD = 0.5
#: Names can't rule out all but this share of a page's text.
LEAST = 0.1
#: An article that holds at least this share of the content's characters is the region.
MOST = 2 / 3


class _Lines(HTMLParser):
    """Collects (text, tags, element) for each block of a page, and each element's parent, tag and grade."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parents: list[int] = [-1]
        self.names: list[str] = ["page"]
        self.grades: list[int] = [PLAIN]
        self.in_article: list[bool] = [False]
        self.open: list[int] = [0]
        self.times_open = Counter[str]()
        self.text: list[str] = []
        self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def end_line(self) -> None:
        if not self.text:
            return
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1]))
            self.tags = 0
        self.text.clear()

    def grade(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in ASIDES:
            return TAGGED
        if tag in ROOTS:
            return PLAIN
        telling = ASIDE_WORDS if self.in_article[self.open[-1]] else ASIDE_WORDS | HEADER_WORDS
        if tag in telling:
            return NAMED
        found = PLAIN
        for name, value in attrs:
            if value and name in ("class", "id", "role"):
                for words in map(set, map(_NAMES.findall, value.lower().split())):
                    if words & telling:
                        if words <= telling | LAYOUT_WORDS:
                            return NAMED
                        if name != "id":  # ids of headings and sections repeat words of the text
                            found = DOUBTFUL
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_line()
            self.close_paragraph(tag)
        if tag in VOID:
            return
        grade = self.grade(tag, attrs)
        if grade >= NAMED:
            self.end_line()
        self.parents.append(self.open[-1])
        self.in_article.append(self.in_article[self.open[-1]] or tag in ("article", "main"))
        self.names.append(tag)
        self.grades.append(grade)
        self.times_open[tag] += 1
        self.open.append(len(self.names) - 1)

    def close_from(self, depth: int) -> None:
        self.times_open.subtract(self.names[element] for element in self.open[depth:])
        del self.open[depth:]

    def close_paragraph(self, tag: str) -> None:
        """A block ends an open paragraph, and an item or cell the one before it."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[depth]]
            if name == "p" or name == tag and tag in ("li", "td", "th", "tr", "dt", "dd"):
                self.close_from(depth)
                return
            if name in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if self.times_open[tag] <= 0:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.names[self.open[depth]] == tag:
                if self.grades[self.open[depth]] >= NAMED:
                    self.end_line()
                self.close_from(depth)
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    reach = int(3 * sigma)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(ratios)), bell)[reach:reach + len(ratios)]
    return np.convolve(ratios, bell)[reach:reach + len(ratios)] / weights


def _held(page: _Lines, sizes: Iterable[tuple[int, float]]) -> np.ndarray:
    """The size of what each element holds, from the (element, size) of its own lines."""
    held = [0.0] * len(page.parents)
    for element, size in sizes:
        held[element] += size
    for element in range(len(held) - 1, 0, -1):  # children come after their parents
        held[page.parents[element]] += held[element]
    return np.array(held)


def _below(page: _Lines, roots: np.ndarray) -> np.ndarray:
    """Which elements are one of `roots` or lie in one."""
    inside = roots.tolist()
    for element in range(1, len(inside)):
        inside[element] = inside[element] or inside[page.parents[element]]
    return np.array(inside)


def main_text(html: str | None) -> str:
    """The page's main text, its blocks joined by line breaks; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    grades = np.array(page.grades)
    aside = _below(page, grades == TAGGED)
    shown = [line for line in page.lines if not aside[line[2]]]
    named = _below(page, grades == NAMED)
    lines = [line for line in shown if not named[line[2]]]
    held = _held(page, ((element, len(text)) for text, _, element in shown))
    if not any(page.in_article[e] for *_, e in lines) and sum(len(text) for text, *_ in lines) < LEAST * held[0]:
        # hardly anything is left, so the element with most of the text is no aside, whatever its name says
        named = _below(page, (grades == NAMED) & (held <= held[0] / 2))
        lines = [line for line in shown if not named[line[2]]]
    if not lines:
        return ""
    sizes = np.array([len(text) for text, *_ in lines], dtype=float)
    dense = sizes / np.array([max(1, tags) for _, tags, _ in lines])
    ratios = smoothed(dense)
    content = np.where(ratios >= THRESHOLD * ratios.mean(), sizes, 0)
    own = _held(page, zip((element for *_, element in lines), dense >= THRESHOLD * dense.mean(), strict=True))

    held = _held(page, zip((element for *_, element in lines), content, strict=True))
    region = int(np.flatnonzero(held >= content.sum())[-1])
    if region in {element for *_, element in lines}:  # a block of text, not what contains it
        region = max(0, page.parents[region])
    above = int(np.flatnonzero(held >= MOST * content.sum())[-1])
    while above >= 0:
        if page.names[above] in ("article", "main"):
            region = above
            break
        above = page.parents[above]

    kept = _below(page, np.arange(len(grades)) == region) & ~_below(page, (grades == DOUBTFUL) & (own == 0))
    return "\n".join(text for text, _, element in lines if kept[element])


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and its number of code points.

    A null or empty page, or one without main text, has an empty text.  Broken or
    unclosed markup is read as far as it goes.  Repeated rows are extracted each.
    """
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return (pages.select("page_id", "url", texts("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def extract_page_texts(spark, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, root, "pages"))
