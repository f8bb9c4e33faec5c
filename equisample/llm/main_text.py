"""The main text of web pages, found by how much text their lines have for each tag.

A page is read as a stream of parser events and cut into lines, one for each block of
text. Where an author writes prose, lines hold much text and few tags; menus and
notices are the other way round. The text-to-tag ratio of every line is smoothed
with its neighbours', the smoothed ratios are split into a high and a low cluster,
and the element that holds the lines of the high one is the content region. All of
the region is kept, short paragraphs too, except for parts that are marked as something
else, such as adverts or reader comments.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody
tfoot thead tr ul""".split())
#: Elements that part words without ending a line.
GAPS = frozenset("br hr img input td th".split())
#: Blocks whose end tag may be missing: the next one ends them.
ENDED = frozenset("p li dt dd tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
APART = frozenset("""aside audio button canvas datalist dialog embed footer head iframe menu noscript object script select
style svg template textarea title video""".split())
#: Elements left out too, unless an article starts inside: some pages are one large form, and menus may lack their end tag.
AROUND = frozenset("form header nav search".split())
ARTICLES = frozenset(("article", "main"))
#: Roles, and words in names of classes and ids, that mark menus, notices, adverts, forms and comments.
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
NAMES = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notification outbrain pager pagination popup
promo promoted promotion recommended related share sharing sidebar signup skip social sponsor sponsored subscribe taboola
toolbar widget""".split())
#: First words of class names that tell what an element has around it, not what it is.
BESIDE = frozenset("has is no not with without".split())
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: Spread of the smoothing in lines, and the share of the clustered text that an element must hold to be the region.
SIGMA, MOST = 1.0, 0.8
KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA) ** 2)
KEPT, SOFT, HARD = 0, 1, 2


def _marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether the attributes of an element say that it is no part of an article."""
    a = dict(attrs)
    if "hidden" in a or a.get("aria-hidden") == "true" or (a.get("role") or "").lower() in ROLES:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{a.get('class') or ''} {a.get('id') or ''}".split():
        words = [w.lower() for w in WORD.findall(name)]
        if words and words[0] not in BESIDE and not NAMES.isdisjoint(words):
            return True
    return False


class Lines(HTMLParser):
    """The lines of a page: ``texts``, the number of ``tags`` in each, whether it is a heading, and the elements around it.

    The path of a line lists these elements, outermost first, by their numbers; ``articles``
    says of each number whether it is an article. Elements that hold a single block, such as
    paragraphs, are not listed.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.texts, self.tags, self.headings, self.paths, self.articles = [], [], [], [], []
        self._open: list[tuple[str, int, int]] = []  # tag, number, how far it is left out
        self._text, self._tags, self._heading = [], 0, False
        self.feed(html)
        self.close()
        self._end_line()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![CDATA[`` mean nothing in HTML and are skipped up to the next bracket."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.texts.append(text)
            self.tags.append(self._tags)
            self.headings.append(self._heading)
            self.paths.append(tuple(number for _, number, _ in self._open))
        self._text, self._tags, self._heading = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            if self._open and (self._open[-1][0] == "p" or self._open[-1][0] == tag in ENDED):
                self._open.pop()
        elif tag in GAPS:
            self._text.append(" ")
        self._tags += 1
        self._heading |= tag in HEADINGS
        if tag in VOID:
            return
        around = self._open[-1][2] if self._open else KEPT
        if tag in ARTICLES and around == SOFT:
            around = KEPT
        own = HARD if tag in APART or _marked(tag, attrs) else KEPT
        if tag in AROUND and not (tag == "header" and any(t in ARTICLES for t, _, _ in self._open)):
            own = max(own, SOFT)
        if own or tag in BLOCKS - ENDED - HEADINGS:
            self._open.append((tag, len(self.articles), max(around, own)))
            self.articles.append(tag in ARTICLES)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        for n in range(len(self._open) - 1, -1, -1):
            if self._open[n][0] == tag:
                del self._open[n:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open or self._open[-1][2] == KEPT:
            self._text.append(data)


def threshold(ratio: np.ndarray) -> float:
    """The value that splits ratios into two clusters with the least spread inside them; the upper one lies above it."""
    x = np.sort(ratio)
    if x[0] == x[-1]:
        return -1.0
    n = np.arange(1, len(x))
    below = np.cumsum(x)[:-1]
    between = (below / n - (x.sum() - below) / (len(x) - n)) ** 2 * n * (len(x) - n)
    between[x[1:] == x[:-1]] = -1.0
    return float(x[between.argmax()])


def main_text(html: str) -> str:
    """The main text of one page, its blocks joined by empty lines."""
    page = Lines(html)
    lines = np.arange(len(page.texts))
    marked = [i for i in lines if any(page.articles[e] for e in page.paths[i])]
    lines = np.array(marked) if marked else lines
    if not len(lines):
        return ""
    size = np.array([len(page.texts[i]) for i in lines], dtype=float)
    ratio = size / np.maximum([page.tags[i] for i in lines], 1)
    smooth = np.convolve(ratio, KERNEL)[3:-3] / np.convolve(np.ones(len(ratio)), KERNEL)[3:-3]
    least = threshold(smooth)
    held: dict[int, float] = {}
    for i, n in zip(lines[smooth > least], size[smooth > least]):
        for element in page.paths[i]:
            held[element] = held.get(element, 0.0) + n
    most = MOST * size[smooth > least].sum()
    # The innermost element with most of that text; an element has a higher number than those around it.
    region = max((e for e, n in held.items() if n >= most and (page.articles[e] or not marked)), default=None)
    if marked:
        return "\n\n".join(page.texts[i] for i in lines if region is None or region in page.paths[i])
    # Without an article element, the region has its headings in front, and parts of it without prose are something else.
    prose = {e for i in lines[(smooth > least) & (ratio > least)] for e in page.paths[i]}
    inside = [i for i in lines if region is None or region in page.paths[i]]
    depth = {i: 0 if region is None else page.paths[i].index(region) + 1 for i in inside}
    kept = [i for i in inside if prose.issuperset(page.paths[i][depth[i]:depth[i] + 1])]
    first = inside[0]
    while first and page.headings[first - 1]:
        first -= 1
    return "\n\n".join(page.texts[i] for i in [*range(first, inside[0]), *kept])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs page_id, url and html; other columns are ignored. A null html is an
    empty page, and a page without text has an empty one. Repeated rows are extracted each
    for itself. A ``header`` counts as part of the article only inside one, where it holds
    the headline.

    Returns page_id, url, text, n_chars.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    found = pages.select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
