"""Main text of web pages by scoring the page's element tree.

Parts that are never the article (menus, footers, forms, adverts, reader
comments ...) go first, by element, role or class name.  Each remaining block of
text then earns points for its length and its commas, and passes them to the
elements around it, less to those further out.  An element's points are
discounted by the share of its text that stands in links.  The best element is
the article's container; its siblings are kept if they score well beside it, or
if they are headings or plain paragraphs.  Where the page marks the article
itself (``<article>``, ``<main>``), the container is widened to that mark, so
that a short section beside a long one stays.

Defined results: a null or empty page, and one without text outside the parts
above, gives an empty text; markup that is never closed ends with the element
around it; a reference that can't be decoded stays as written; repeated rows
give the same text; other columns stay, and one that has the name of the result
is replaced; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr br img".split()
)
#: elements that never belong to an article
DROPPED = frozenset(
    "head title script style noscript template iframe object svg canvas audio video map nav footer aside form button "
    "select textarea input dialog menu".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: words in class names and ids that tell of parts beside the article
BESIDE = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs consent cookie cookies footer "
    "header login masthead menu modal nav navbar navigation newsletter notice notices notification popup promo promotion "
    "recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENTS = frozenset("comment comments commentlist disqus replies reply respond".split())
#: a class name with one of these words describes the page, not a part beside the article
STATES = frozenset("no has with without open closed enabled disabled".split())
#: with one of these words, a part named header is that of the article
ARTICLE = frozenset("article entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | {"p", "pre"}
#: pieces of a list, a table or a quotation, which are no containers of their own
PIECES = frozenset("li dt dd td th tr thead tbody tfoot caption table ul ol dl blockquote figure figcaption".split())
#: an open element of the second kind ends where one of the first kind starts
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
}
_SCOPES = frozenset("ul ol dl table select".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NO_SHOW = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: the page ends inside a tag or a comment
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
#: how much of a block's points its container and each element further out get
SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12, 1 / 15)


class _Element:
    __slots__ = ("tag", "parent", "children", "parts", "beside", "comments", "article", "main", "score", "length", "linked", "marks")

    def __init__(self, tag: str, parent: _Element | None, attrs: list[tuple[str, str | None]] = ()):
        self.tag, self.parent, self.children = tag, parent, []
        self.parts: list[str] = []  # of a block of text only
        self.score, self.length, self.linked = 0.0, 0, 0
        self.beside, self.comments = tag in DROPPED, False
        for name, value in attrs:
            if name in ("class", "id") and value:
                for word in value.split():
                    words = {w.lower() for w in _WORDS.findall(word)}
                    if words & STATES:
                        continue
                    self.comments |= bool(words & COMMENTS)
                    if tag not in ("main", "article"):
                        self.beside |= bool(words & (BESIDE - {"header"} if words & ARTICLE else BESIDE))
            elif name == "role" and value and value.lower() in DROPPED_ROLES or name == "hidden":
                self.beside = True
            elif name == "style" and value and _NO_SHOW.search(value):
                self.beside = True
        # the outermost marks around the element, itself included
        self.article = parent and parent.article or (self if tag == "article" and not self.comments else None)
        self.main = parent and parent.main or (self if tag == "main" else None)
        if tag == "header" and self.article is None:
            self.beside = True
        self.marks = int(tag in ("article", "main") and not self.comments)  # inside it, once the page is read


class _Tree(HTMLParser):
    """Builds the elements of a page; each run of text between block borders is an element ``#text``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("html", None)
        self.open, self.links, self.block = Counter(), 0, None
        self.elements = [self.root]

    def _enter(self, tag: str, attrs=()) -> _Element:
        element = _Element(tag, self.at, attrs)
        self.at.children.append(element)
        self.elements.append(element)
        return element

    def _leave_to(self, element: _Element) -> None:
        """Close ``element`` and all that is open inside it."""
        while self.at is not element:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent
        self.open[element.tag] -= 1
        self.at = element.parent

    def _close_open(self, tags: set[str], scopes: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``scopes`` is open inside it."""
        if not any(self.open[t] for t in tags):
            return
        found, at = None, self.at
        while at is not self.root and at.tag not in scopes:
            if at.tag in tags:
                found = at
            at = at.parent
        if found is not None:
            self._leave_to(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            return
        self.block = None
        if tag in ("html", "body"):
            return
        self._close_open({"p"} | HEADINGS if tag in HEADINGS else {"p"}, _SCOPES)
        if tag in ENDS_BEFORE:
            self._close_open(ENDS_BEFORE[tag], _SCOPES)
        element = self._enter(tag, attrs)
        if tag not in VOID:
            self.open[tag] += 1
            self.at = element

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        if tag in INLINE:
            return
        self.block = None
        if self.open[tag] > 0:
            at = self.at
            while at.tag != tag:
                at = at.parent
            self._leave_to(at)
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.block is None:
            if not data or data.isspace():
                return
            self.block = self._enter("#text")
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data.strip())


def _link_share(e: _Element) -> float:
    return min(e.linked / max(e.length, 1), 1)


def _kept_elements(elements: list[_Element]) -> list[_Element]:
    """Elements outside all parts that are beside the article, in page order."""
    for e in reversed(elements):
        if e.parent is not None and not e.comments:
            e.parent.marks += e.marks
    marks, out, gone = elements[0].marks, [], set()
    for e in elements:
        # a wrapper around every marked article is no part beside it, whatever its name
        wrapper = e.tag not in DROPPED and 0 < marks == e.marks
        if id(e.parent) in gone or e.comments or e.beside and not wrapper:
            gone.add(id(e))
        else:
            out.append(e)
    return out


def _container(block: _Element) -> _Element:
    """The element that a block of text belongs to: cells and items count for what holds their table or list."""
    at = block.parent
    if at.tag in PARAGRAPHS and at.parent.tag in ("td", "th"):
        return at.parent
    while at.tag in PARAGRAPHS or at.tag in PIECES:
        at = at.parent
    return at


def main_text(html: str | None) -> str:
    """The article's blocks of text in page order, one per line."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    if _UNFINISHED.match(tree.rawdata):
        tree.rawdata = ""  # the page ends inside a tag or comment
    tree.close()
    kept = _kept_elements(tree.elements)
    texts = {id(e): " ".join("".join(e.parts).split()) for e in kept if e.tag == "#text"}
    for e in kept:
        if e.tag == "#text":
            text = texts[id(e)]
            e.length = len(text)
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - _link_share(e))
            around = _container(e)
            for share in SHARES:
                around.score += points * share
                around = around.parent
                if around is None:
                    break
    for e in reversed(kept):  # what is inside an element comes before it here
        if e.parent is not None:
            e.parent.length += e.length
            e.parent.linked += e.linked

    worth = lambda e: e.score * (1 - _link_share(e))
    containers = [e for e in kept if e.length and e.tag != "#text"]
    if not containers:
        return ""
    best = max([e for e in containers if e.article] or [e for e in containers if e.main] or containers, key=worth)
    best = best.article or best.main or best
    chosen, marked = {id(best)}, best.tag in ("article", "main")
    for e in best.parent.children if best.parent else ():
        if marked:
            also = e.tag == "h1"
        else:
            also = e.tag in PARAGRAPHS | {"#text"} and _link_share(e) < 0.5 or worth(e) >= max(worth(best) / 5, 1)
        if also:
            chosen.add(id(e))
    lines = []
    for e in kept:
        if id(e) in chosen or id(e.parent) in chosen:
            chosen.add(id(e))
            if texts.get(id(e)):
                lines.append(texts[id(e)])
    return "\n".join(lines)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn(text_col, extracted(html_col))
