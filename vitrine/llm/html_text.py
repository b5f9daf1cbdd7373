"""The readable text of web pages."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown or never part of an article.
HIDDEN = frozenset("script style noscript template svg iframe object canvas head title".split())
#: Elements that can stand in a head. Any other one, or text, ends a head without an end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
BOILERPLATE = frozenset("nav footer aside button select textarea menu dialog".split())
#: Words in a class, id or role that mark boilerplate. Those in a class or id, and forms, do not count
#: around the page's article, because wrappers are named after all that they hold.
MARKS = frozenset(
    "ads advert advertisement adverts breadcrumb breadcrumbs contentinfo footer masthead modal nav navbar newsletter "
    "pagination popup promo sidebar sponsor sponsored subscribe toolbar widget".split()
)
#: Words that can also be what a text is about, such as "share-price". They count if the rest of the name is one of BOXES.
SUBJECTS = frozenset(
    "ad banner comment comments complementary cookie cookies disclaimer header hidden menu navigation notice "
    "notification promotion related search share sharing social".split()
)
BOXES = frozenset(
    "area articles bar block bottom box button buttons consent container content form global group holder icons inner item "
    "items left link links list main message module outer overlay page panel posts primary reply respond right row "
    "secondary section signup site slot stories thread top unit wrap wrapper".split()
)
#: Those that mark an article element too: readers' comments are often articles of their own.
COMMENTS = frozenset(["comment", "comments"])
#: First words of names that say what a page has around its text, such as "has-sidebar".
LAYOUT = frozenset("has no with without".split())
#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
#: An open element of these ends when another of its group begins.
CLOSES = {t: {"p"} for t in BLOCKS - {"tr", "tbody", "thead", "tfoot", "option", "body", "html"}}
CLOSES |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: The search for an element to close does not leave these.
SCOPES = frozenset("article aside div footer form header li main nav section table td th ul ol".split())
REGIONS = frozenset("article main".split())
CONTAINERS = REGIONS | frozenset("body div section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass(slots=True)
class Element:
    """A container or an element that may be boilerplate, and the number of the one around it."""

    tag: str
    around: int
    container: bool
    marked: bool
    comments: bool


@dataclass(slots=True)
class Line:
    """A line of text, its characters in links, the tags around and in it, and the number of the element that holds it."""

    text: str
    linked: int
    tags: int
    element: int
    in_article: bool
    boilerplate: bool


@dataclass(slots=True)
class Open:
    """An open element: the number of the one that holds its lines, and what is true of all text in it."""

    tag: str
    element: int
    article: bool = False
    boilerplate: bool = False
    hidden: bool = False
    link: bool = False


def boilerplate_words(name: str) -> set[str]:
    """The words of a class, id or role that say that an element is boilerplate."""
    words = {w for w in re.split(r"[\W_\d]+", name) if len(w) > 1}
    if re.split(r"[\W_]+", name)[0] in LAYOUT:
        return set()
    return words & MARKS | (words & SUBJECTS if words <= MARKS | SUBJECTS | BOXES else set())


class _Lines(HTMLParser):
    """Turns parser events into lines and the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.elements = [Element("", 0, True, False, False)]
        self.open = [Open("", 0)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag stands in ``open``

    def read(self, html: str) -> None:
        """Parses a whole page. Comments without an end count as text, a tag that the page's end cuts off as nothing."""
        self.feed(html)
        while not self.cdata_elem and re.match(r"<[\w/!?]", self.rawdata):
            rest, self.rawdata = self.rawdata, ""
            if rest.startswith(("<!--", "<![")):  # as this one has no end, those after it have none either
                rest = rest.replace("<!--", "").replace("<![", "<! [")
            else:
                rest = rest[rest.find(">") + 1 :] if ">" in rest else ""
            self.feed(rest)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.open[-1]
            self.lines.append(Line(text, self.linked, max(1, self.tags), at.element, at.article, at.boilerplate))
            self.tags = 0
        self.parts, self.linked = [], 0

    def last(self, tags: set[str] | frozenset[str]) -> int:
        """Where the innermost open element with one of these tags stands; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def close_to(self, tags: set[str], within: frozenset[str]) -> None:
        found = self.last(tags)
        if found and found >= self.last(within):
            while len(self.open) > found:
                self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag == "body" or (self.open[-1].tag == "head" and tag not in IN_HEAD):
            self.close_to({"head"}, frozenset())
        if tag in CLOSES:
            self.close_to(CLOSES[tag], SCOPES - CLOSES[tag])
        if tag in VOID:
            return
        around = self.open[-1]
        element, article, boilerplate, hidden = around.element, around.article, around.boilerplate, around.hidden
        names: set[str] = set()
        roles: set[str] = set()
        for name, value in attrs:
            if name in ("class", "id", "role"):
                found = set().union(*map(boilerplate_words, (value or "").lower().split()))
                if name == "id" and (tag in HEADINGS or (tag == "section" and article)):
                    found &= COMMENTS if tag == "section" else set()  # made from the heading's text
                (roles if name == "role" else names).update(found)
            elif name == "hidden":
                hidden = True
        if tag in ("html", "body", "main"):  # named after what the page has, not what they are
            names, roles = set(), set()
        marks = COMMENTS if tag == "article" else MARKS | SUBJECTS
        marked = tag == "form" or not names.isdisjoint(marks)
        boilerplate = boilerplate or tag in BOILERPLATE or (tag == "header" and not article)
        boilerplate = boilerplate or not roles.isdisjoint(marks)
        container = tag in CONTAINERS and not article
        if container or marked or tag in REGIONS:
            self.elements.append(Element(tag, element, container, marked, not names.isdisjoint(COMMENTS)))
            element = len(self.elements) - 1
        self.places[tag].append(len(self.open))
        self.open.append(Open(tag, element, article or tag in REGIONS, boilerplate, hidden or tag in HIDDEN, around.link or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        self.close_to({tag}, frozenset() if tag in SCOPES else SCOPES)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_to({"head"}, frozenset())
        if not self.open[-1].hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.open[-1].link else 0


def _parse(html: str | None) -> _Lines:
    parser = _Lines()
    try:
        parser.read(html or "")
    except AssertionError:  # the parser refuses some malformed declarations: read them as comments
        parser = _Lines()
        parser.read(html.replace("<![", "<! ["))
    return parser


def page_lines(html: str | None) -> list[Line]:
    """All shown lines of a page in order; a null or empty page has none."""
    return _parse(html).lines


def visible_text(html: str | None) -> str:
    """All shown text, menus and the like included."""
    return "\n".join(line.text for line in page_lines(html))


def _inherited(elements: list[Element], flags: list[bool]) -> list[bool]:
    """Whether each element or one around it has its flag set."""
    flags = list(flags)
    for k, e in enumerate(elements):
        flags[k] = flags[k] or flags[e.around]
    return flags


def _inside(elements: list[Element], own: list[int]) -> list[int]:
    """The sum of ``own`` over each element and all elements in it."""
    total = list(own)
    for k in range(len(elements) - 1, 0, -1):
        total[elements[k].around] += total[k]
    return total


def _drop_marked(lines: list[Line], elements: list[Element]) -> None:
    """Sets ``boilerplate`` on the lines in marked elements.

    A mark does not count around the main element, around the longest article if that has
    more text than all unmarked elements, or around most of the page's text. Readers'
    comments are no part of that text, as they are often longer than the article.
    """
    marked = [e.marked for e in elements]

    def unmark_around(k: int) -> None:
        while k:
            k = elements[k].around
            marked[k] = False

    for k, e in enumerate(elements):
        if e.tag == "main":
            unmark_around(k)
    comments = _inherited(elements, [m and e.comments for m, e in zip(marked, elements)])
    under = _inherited(elements, marked)
    own, plain = [0] * len(elements), 0
    for line in lines:
        if not line.boilerplate and not comments[line.element]:
            own[line.element] += len(line.text)
            plain += 0 if under[line.element] else len(line.text)
    chars = _inside(elements, own)
    longest = max((k for k, e in enumerate(elements) if e.tag == "article"), key=chars.__getitem__, default=0)
    if chars[longest] > plain:
        unmark_around(longest)
    under = _inherited(elements, [m and 2 * n <= chars[0] for m, n in zip(marked, chars)])
    for line in lines:
        line.boilerplate = line.boilerplate or under[line.element]


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page: its lines joined by a line break.

    Each line gets its ratio of characters to tags, smoothed over its neighbours by a
    Gaussian of width ``sigma``. The lines of one container form a cluster, and the
    clusters that rise above the ratios' standard deviation are content, or the
    highest one if none does. A cluster is kept whole, so short lines and headings stay.
    A container of a single line is a paragraph of the container around it, and containers
    inside one whose own lines are content and most of its text stay with it. What stands beside
    content in the same container stays too, however short, unless most of it is links.
    Boilerplate elements never count, nor does text beside the page's article element.
    """
    page = _parse(html)
    lines, elements = page.lines, page.elements
    _drop_marked(lines, elements)
    ratios = np.array([0.0 if x.boilerplate else len(x.text) / x.tags for x in lines])
    if not ratios.any():
        return ""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    smooth = np.convolve(ratios, kernel)[reach:-reach] / weight
    article = any(x.in_article and not x.boilerplate for x in lines)
    used = [k for k, x in enumerate(lines) if not x.boilerplate and (x.in_article or not article)]
    count = [0] * len(elements)
    for k in used:
        count[lines[k].element] += 1
    count = _inside(elements, count)
    holder = [0] * len(elements)
    for k, e in enumerate(elements):
        holder[k] = k if e.container and (count[k] > 1 or e.tag in REGIONS) else holder[e.around]
    peaks: dict[int, float] = {}
    own = [0] * len(elements)
    for k in used:
        h = holder[lines[k].element]
        peaks[h] = max(peaks.get(h, 0.0), smooth[k])
        own[h] += len(lines[k].text)
    least = min(smooth.std(), max(peaks.values()))
    content = [peaks.get(k, -1.0) >= least for k in range(len(elements))]
    inside = _inside(elements, own)
    whole = _inherited(elements, [c and 2 * n > m for c, n, m in zip(content, own, inside)])
    linked = [0] * len(elements)
    for k in used:
        linked[holder[lines[k].element]] += lines[k].linked
    region = {holder[elements[k].around] for k, c in enumerate(content) if c}
    beside = _inherited(elements, [k in region for k in range(len(elements))])
    holds = _inside(elements, content)
    links = _inherited(elements, [2 * n > m and not c for n, m, c in zip(_inside(elements, linked), inside, holds)])
    kept = [c or w or (b and not x) for c, w, b, x in zip(content, whole, beside, links)]
    return "\n".join(lines[k].text for k in used if kept[holder[lines[k].element]])


def extract_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the article text of each page in ``text_col`` instead of ``html_col``.

    One row per input row; a page that is null, empty or without text gives an empty
    string. An existing column named ``text_col`` is replaced, other columns are kept.
    """
    keep = [F.col(c) for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*keep, F.col(html_col).alias(text_col))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array((main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], text], names=batch.schema.names)

    return rows.mapInArrow(read, rows.schema)
