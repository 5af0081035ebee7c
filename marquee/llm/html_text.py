"""Main text of web pages by minimum-cut labelling of their text blocks.

A page becomes blocks of text.  A classifier over length, links, element and share of
the page's text gives each block the cost of calling it content or boilerplate; these
are its capacities to the two terminals.  Blocks that follow each other, and more so
those of one container, are joined by edges, so that cutting between them costs too.
The minimum cut, found by maximum flow, splits the page at the least total cost: a
short line or a list of links stays with the paragraphs around it, while a container
apart whose text says little for it goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text belongs to the text around them, those of formulas included.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
    " math menclose mfenced mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style title noscript template textarea select option svg iframe object button annotation annotation-xml".split())
#: Elements that structure the text of the container around them.
PARTS = frozenset("p section header hgroup figure ul ol dl table thead tbody tfoot tr blockquote details".split())
#: Elements that hold short text in articles.
SHORT = frozenset("li dt dd td th caption figcaption pre blockquote summary".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements, ARIA roles and class or id words of boilerplate, and of articles.
BOILERPLATE = frozenset("nav aside footer form dialog menu".split())
BOILERPLATE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert alertdialog form menu menubar".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disclaimer"
    " disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies"
    " reply respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
ARTICLE = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
#: Lines above the comments of readers.
COMMENTS = re.compile(
    r"(?:\d+\s+)?(?:(?:reader|user)s?'?\s+)?(?:comments?|responses|replies|leave a (?:reply|comment)|kommentare?|commentaires?|comentarios?)(?:\s*\(?\d+\)?)?\s*:?", re.IGNORECASE
)

#: Capacities between a block and the one before it, and the one before it in its container.
FOLLOWS, RELATED = 1, 6
#: Cost of calling text beside the only article of a page content.
BESIDE = 64

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(>|\Z)", re.DOTALL)
_NAMES = re.compile(r"\b(class|id|role|itemprop|itemtype)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Element:
    """An open element, with what the markup says about the text in it."""

    def __init__(self, tag: str, attributes: str = "", around: Element | None = None):
        self.tag = tag
        self.ends: int | None = None  # number of blocks when it was closed
        self.block = around.block if around and tag in INLINE else self  # the element whose text this is
        self.container = around.container if around and (tag in PARTS or tag in INLINE or tag in SHORT or tag in HEADINGS) else self
        inside = around.articles if around else 0
        self.articles = inside + (tag == "article" or tag == "main" and not inside)
        self.top: Element | None = around.top if inside else self if self.articles else None  # the outermost article
        names = {kind.lower(): a or b or c for kind, a, b, c in _NAMES.findall(attributes)} if "=" in attributes else {}
        words = {w.lower() for kind, name in names.items() if kind != "role" for w in _WORD.findall(name)}
        #: Boilerplate by its element or role, or only by a name, which an article inside overrules.
        self.barred = bool(around and around.barred) or tag in BOILERPLATE or names.get("role", "").lower() in BOILERPLATE_ROLES or tag == "header" and not inside
        self.named = bool(around and around.named)
        if tag in ARTICLE:
            self.named = self.named and inside > 0
        elif tag not in ("html", "body") and not words & ARTICLE_WORDS:
            self.named = self.named or bool(words & BOILERPLATE_WORDS)


@dataclass
class Block:
    element: Element
    boilerplate: bool
    text: list[str] = field(default_factory=list)
    linked: int = 0


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in their order; tags may be left open or be cut off at the end."""
    stack, out, at, link = [Element("")], [], 0, 0
    opened: Counter[str] = Counter()
    block: Block | None = None

    def close(depth: int) -> None:
        for element in stack[depth:]:
            element.ends = len(out)
            opened[element.tag] -= 1
        del stack[depth:]

    for token in _TOKEN.finditer(html):
        if token.start() < at:
            continue
        if token.start() > at:
            block = _add(out, block, stack[-1], html[at : token.start()], link)
        at = token.end()
        tag = (token[2] or token[6] or "").lower()
        if not tag:
            continue
        if token[1] or token[5]:
            if tag == "a":
                link = 0
            if opened[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            while tag in _CLOSES and stack[-1].tag in _CLOSES[tag]:
                close(len(stack) - 1)
            stack.append(Element(tag, token[3] or token[7] or "", stack[-1]))
            opened[tag] += 1
            link = link or tag == "a"
        elif tag == "br" and block:
            block.text.append(" ")
        if tag not in INLINE and tag != "br":
            block = None
    if at < len(html):
        _add(out, block, stack[-1], html[at:], link)
    comments = 0
    for i, block in enumerate(out):
        block.text = [" ".join(unescape("".join(block.text)).split())]
        if i < comments:
            block.boilerplate = True
        elif len(block.text[0]) < 60 and COMMENTS.fullmatch(block.text[0]):
            # The rest of the container belongs to the readers, if there is any.
            ends = block.element.container.ends
            comments = len(out) if ends is None else ends
            block.boilerplate = block.boilerplate or comments > i + 1
    return [block for block in out if block.text[0]]


def _add(out: list[Block], block: Block | None, inner: Element, text: str, link: int) -> Block | None:
    if block is None:
        if text.isspace():
            return None
        block = Block(inner.block, inner.barred or inner.named)
        out.append(block)
    block.text.append(text)
    block.linked += len(text) if link else 0
    return block


def costs(found: list[Block]) -> list[int]:
    """The classifier: positive for content, negative for boilerplate, in units of the edges."""
    held: Counter[Element] = Counter()
    for block in found:
        held[block.element.container] += len(block.text[0])
    most = {side: max((n for container, n in held.items() if bool(container.articles) == side), default=1) for side in (False, True)}
    # Text beside an article counts less, the more so the more of the page is in articles.
    tops = {block.element.top for block in found} - {None}
    beside = BESIDE if len(tops) == 1 else round(BESIDE * sum(n for container, n in held.items() if container.articles) / max(1, held.total()))

    def cost(block: Block) -> int:
        text, element = block.text[0], block.element
        says = min(text.count(" ") + 1, 40) // 4 - 3 + (text[-1] in ".!?:;\"”»")
        says += 9 if element.tag in HEADINGS else 6 if element.tag in SHORT else 0
        says += round(7 * held[element.container] / most[bool(element.articles)]) - 3 - round(12 * min(1, block.linked / len(text)))
        return says - (beside if not element.articles else 8 if element.articles > 1 else 0)

    return [cost(block) for block in found]


def cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut, the largest such side if cuts tie.

    ``costs``: capacity from the source if positive, to the sink if negative;
    ``edges``: pairs of nodes with the capacity between them, either way.  All are whole
    numbers.  Each pass fills all shortest ways that have room, from their sources on.
    """
    left, near, to, room = list(costs), [[] for _ in costs], [], []
    for a, b, capacity in edges:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        sources = [a for a, x in enumerate(left) if x > 0]
        step = [-1] * len(left)
        for a in sources:
            step[a] = 0
        border, met, steps = sources, False, 0
        while border and not met:
            steps += 1
            reached = []
            for a in border:
                for way in near[a]:
                    b = to[way]
                    if room[way] and step[b] < 0:
                        step[b] = steps
                        reached.append(b)
                        met = met or left[b] < 0
            border = reached
        if not met:
            break
        tried = [0] * len(left)
        for source in sources:
            path, a = [], source
            while left[source] > 0:
                if left[a] < 0:
                    flow = min(left[source], -left[a], *(room[way] for way in path))
                    left[source] -= flow
                    left[a] += flow
                    for way in path:
                        room[way] -= flow
                        room[way ^ 1] += flow
                    path, a = [], source
                elif tried[a] == len(near[a]):
                    if not path:
                        break
                    a = to[path.pop() ^ 1]
                    tried[a] += 1
                else:
                    way = near[a][tried[a]]
                    if room[way] and step[to[way]] == step[a] + 1:
                        path.append(way)
                        a = to[way]
                    else:
                        tried[a] += 1
    # All that no way with room leads from to the sink.
    border = [a for a, x in enumerate(left) if x < 0]
    side = [x >= 0 for x in left]
    while border:
        b = border.pop()
        for way in near[b]:
            if room[way ^ 1] and side[to[way]]:
                side[to[way]] = False
                border.append(to[way])
    return side


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks, joined by single spaces."""
    found = [block for block in blocks(html or "") if not block.boilerplate]
    edges, last = [], {}
    for i, block in enumerate(found):
        if i and found[i - 1].element.articles == block.element.articles:
            edges.append((i - 1, i, FOLLOWS))
        container = block.element.container
        if container in last:
            edges.append((last[container], i, RELATED))
        last[container] = i
    return " ".join(block.text[0] for block, kept in zip(found, cut(costs(found), edges)) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 512):
            part = batch.slice(row, 512)
            texts = [main_text(html.as_py()) for html in part.column("html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row; null pages have an empty text."""
    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
