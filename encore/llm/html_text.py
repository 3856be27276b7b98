"""Main text of web pages by two passes over their blocks.

The first pass decides what it can: blocks inside menus, adverts, comments and the like are left out, as
are blocks made of links; long blocks with many stop words, or of some length in an article, are text.
Short blocks stay open. The second pass gives each the label of the nearest decided block, where leaving
the surrounding element counts as a greater distance than any number of blocks within it.

Some pages wrap their article in what looks like a part around it: a form around the whole page, a widget, a
layout class. So a mark of that kind is ignored where nearly all the text of the page is inside it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of the languages the pages are in.
STOP_WORDS = frozenset(
    (
        "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their "
        "there they this to was we were which will with you "
        "als am auf aus bei das dem den der des die durch ein eine einer es für hat ich im ist mit nicht nach oder sich "
        "sie sind so um und von vor war wie wird zu zum zur "
        "au aux avec ce ces dans de du elle en est et il la le les leur mais ne nous ou par pas plus pour que qui sa se "
        "ses son sont sur un une "
        "al como con del el entre era esta este fue la las lo los más no para pero por se sin sobre su sus una y"
    ).split()
)
#: Elements whose text is never shown.
HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "select", "textarea", "canvas"}
#: Elements around the article. Those in the second set may also wrap it.
AROUND = {"nav", "footer", "menu", "dialog", "button"}
MAYBE_AROUND = {"aside", "form"}
#: Elements that begin a block of their own.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a block's start closes if they are still open.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th"}
#: Words in the names of classes, ids and roles that mark what is not part of the article: readers' comments, and
#: parts of a page that may also wrap the article.
COMMENTS = re.compile(r"comments?|disqus|replies", re.IGNORECASE)
MARKED = re.compile(
    r"ads?|advert\w*|adsense|banner|breadcrumbs?|consent|cookies?|copyright|footer|gdpr|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget",
    re.IGNORECASE,
)
#: First words of names that tell about the rest of the page, such as has-sidebar.
ABOUT_OTHERS = {"has", "is", "no", "not", "with", "without"}
#: Characters of scripts that say in one what others say in about three letters.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
LONG, SHORT = 200, 70
MANY_LINKS, MANY_STOP_WORDS, SOME_STOP_WORDS = 0.5, 0.25, 0.1
#: An element with more than this share of the text of a page holds the article.
MOST = 0.75


def _marks(names: str) -> tuple[bool, bool]:
    """Whether the names mark readers' comments, and whether they mark another part around the article."""
    words = [re.split("[_-]+", name) for name in names.split()]
    words = [word for parts in words if parts[0].lower() not in ABOUT_OTHERS for word in parts]
    return any(map(COMMENTS.fullmatch, words)), any(map(MARKED.fullmatch, words))


@dataclass
class Block:
    """Text of one block: where it is (``inside``, the numbers of the open elements) and what it is made of.

    ``marks`` are the numbers of the elements that may be parts around the article."""

    inside: tuple[int, ...]
    around: bool
    marks: frozenset[int]
    article: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    good: bool | None = None
    text: str = ""


class _Blocks(HTMLParser):
    """Cuts a page into blocks; forgives elements that are never closed or closed twice."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # tag, number, around, marks, article
        self._open: list[tuple[str, int, bool, frozenset[int], bool]] = [("", 0, False, frozenset(), False)]
        self._count = self._links = self._hidden = 0
        self._head = False
        self._block: Block | None = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS and self._head and self._hidden == 1:  # the end tag of a head can be left out
            self._head, self._hidden = False, 0
        if tag in BLOCKS:
            self._block = None
            while self._open[-1][0] in CLOSED_BY_NEXT and (tag == self._open[-1][0] or self._open[-1][0] == "p"):
                self._open.pop()
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self._links += 1
        if tag in HIDDEN and not (tag == "head" and self._head):
            self._hidden += 1
            self._head = self._head or tag == "head"
        if tag in BLOCKS and tag not in VOID:
            _, _, around, marks, article = self._open[-1]
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "aria-label"))
            comments, marked = _marks(names) if tag not in ("html", "body", "article", "main") else (False, False)
            self._count += 1
            if marked or tag in MAYBE_AROUND or (tag == "header" and not article):
                marks = marks | {self._count}
            is_article = article or tag in ("article", "main")
            self._open.append((tag, self._count, around or comments or tag in AROUND, marks, is_article))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in HIDDEN and (tag != "head" or self._head):
            self._hidden = max(0, self._hidden - 1)
            self._head = self._head and tag != "head"
        if tag in BLOCKS:
            self._block = None
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] == tag:
                    del self._open[i:]
                    self._links = 0
                    break

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        if self._block is None:
            if not data.strip():
                return
            tag, _, around, marks, article = self._open[-1]
            inside = tuple(element[1] for element in self._open)
            self._block = Block(inside, around, marks, article, bool(re.fullmatch("h[1-6]", tag)))
            self.blocks.append(self._block)
        self._block.parts.append(data)
        if self._links:
            self._block.linked += len(data.strip())


def _decide(block: Block) -> bool | None:
    """First pass: text, not text, or open; marks are not looked at."""
    words = block.text.lower().split()
    stops = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
    size = len(block.text) + 2 * len(DENSE.findall(block.text))
    if block.around:
        return False
    if block.linked > MANY_LINKS * len(block.text):
        return None if block.heading else False  # headlines often link to their own page
    if block.article:
        return True if size >= SHORT else None
    if size >= LONG:
        return stops >= SOME_STOP_WORDS or stops == 0 or None  # no stop word at all: a language not listed
    if size >= SHORT and stops >= MANY_STOP_WORDS:
        return True
    return None


def _unwrap(blocks: list[Block]) -> None:
    """Blocks in marked elements are no text, but for elements that hold nearly all the text there is.

    Where an article is outside, only an element within an article can be one of those. An article whose text is
    all in marked elements, one for each paragraph, keeps them."""
    found = any(block.article and not block.marks and block.good is not False for block in blocks)
    total, held = 0, Counter()
    for block in blocks:
        if block.good or (block.good is None and not block.marks):
            total += len(block.text)
            if block.article or not found:
                held.update(dict.fromkeys(block.marks, len(block.text)))
    wrappers = {mark for mark, size in held.items() if size > MOST * total}
    bare = not wrappers and not any(block.good and not block.marks for block in blocks)
    for block in blocks:
        if block.marks - wrappers and not (bare and block.article):
            block.good = False


def _steps(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """Elements to leave on the way from one block to another, not counting the blocks' own."""
    shared = sum(1 for x, y in zip(a, b, strict=False) if x == y)
    return max(0, len(a) - 1 - shared)


def _inherit(blocks: list[Block]) -> None:
    """Second pass: each open block takes the label of its nearest decided neighbour, of two the one before."""
    decided = [block.good for block in blocks]
    after: list[int | None] = [None] * len(blocks)
    following = None
    for i in range(len(blocks) - 1, -1, -1):
        after[i] = following
        if decided[i] is not None:
            following = i
    before = None
    for i, block in enumerate(blocks):
        if decided[i] is not None:
            before = i
            continue
        near = [(_steps(block.inside, blocks[j].inside), abs(i - j), j) for j in (before, after[i]) if j is not None]
        block.good = bool(decided[min(near)[2]]) if near else True
        if block.article and not any(steps == 0 for steps, _, _ in near):
            block.good = True  # an article of short blocks only


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, one to a line; empty for a null or blank page.

    Character references are decoded and white space within a block becomes one blank.
    """
    parser = _Blocks()
    parser.feed(html or "")
    if not parser.rawdata.startswith("<!--"):  # a comment that is never closed runs to the end
        parser.close()
    blocks = []
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            block.good = _decide(block)
            blocks.append(block)
    _unwrap(blocks)
    _inherit(blocks)
    return "\n".join(block.text for block in blocks if block.good)


def extracted(html: str | Column = "html") -> Column:
    """Main text of each whole page."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return F.arrow_udf(run, "string")(html)
