"""Pages as lists of elements and text blocks: reading HTML, however broken, and what on a page is no article.

Only what tells containers and blocks apart is kept: each element's tag, names, parent, and whether
it or one around it is page furniture (menus, notices, forms, comments and the like).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements that never hold anything.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their end tag, none of it shown as part of a page.
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
# Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math meter nobr "
    "output q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body center div main section td".split())
NOTHING = frozenset()
# Any block begins by ending an open line of text.
LINES = HEADINGS | {"p"}
# Some end an open block of their own kind instead, unless another list or table holds it.
ENDS = {
    "li": (frozenset(["li"]), frozenset(["ol", "ul", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}
# Blocks that an inline end tag does not reach across.
BLOCKS = CONTAINERS | LINES | frozenset("blockquote li ol table ul".split())
ARTICLES = frozenset(["article", "main"])

# Tags and roles of page furniture.
FURNITURE = frozenset("aside button dialog footer form head header menu nav object select svg".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in an element's class or id that mark it as furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget widgets".split()
)
COMMENT_NAMES = frozenset("comment comments commentlist discussion disqus replies respond".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    names: str = ""
    words: frozenset[str] = frozenset()
    role: str = ""
    linked: bool = False
    holds_article: bool = False
    furniture: bool = False


@dataclass(slots=True)
class Page:
    """``elements`` in page order, each after its parent, the first being the page itself.

    ``pieces`` are the runs of text between tags, each with its element's number; -1 parts blocks.
    """

    elements: list[Element] = field(default_factory=lambda: [Element("", -1)])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def attributes(text: str) -> tuple[str, frozenset[str], str]:
    """An element's classes without digits, the words in its class and id, and its role."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(text)}
    classes = ".".join(sorted({_DIGITS.sub("", name) for name in found.get("class", "").split()} - {""}))
    words = _WORD.findall(f"{found.get('class', '')} {found.get('id', '')}")
    return classes, frozenset(word.lower() for word in words), found.get("role", "").strip().lower()


def read_page(html: str | None) -> Page:
    """Read a page; tags left open, closed twice or cut off do no harm."""
    page, html, at = Page(), html or "", 0
    elements, pieces, open_, times_open = page.elements, page.pieces, [0], Counter()

    def close(tags: frozenset[str], fences: frozenset[str]) -> None:
        """End the innermost open element of these tags, unless one of ``fences`` stands in between."""
        if not any(times_open[tag] for tag in tags):
            return
        for i in range(len(open_) - 1, 0, -1):
            tag = elements[open_[i]].tag
            if tag in tags:
                times_open.subtract(elements[e].tag for e in open_[i:])
                del open_[i:]
                return
            if tag in fences:
                return

    while found := _TOKEN.search(html, at):
        if found.start() > at:
            pieces.append((open_[-1], html[at : found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            pieces.append((-1, ""))
        if found[1]:
            close(frozenset([tag]), BLOCKS if tag in INLINE else ENDS.get(tag, (NOTHING, NOTHING))[1])
        elif tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "br":
            pieces.append((open_[-1], " "))
        elif tag not in VOID:
            if tag not in INLINE:
                close(*ENDS.get(tag, (LINES, CONTAINERS)))
            parent = open_[-1]
            names = attributes(found[3]) if "=" in found[3] else ()
            elements.append(Element(tag, parent, *names))
            elements[-1].linked = tag == "a" or elements[parent].linked
            open_.append(len(elements) - 1)
            times_open[tag] += 1
    if at < len(html):
        pieces.append((open_[-1], html[at:]))
    mark_furniture(elements)
    return page


def mark_furniture(elements: list[Element]) -> None:
    """Mark elements that are no part of an article, and all within them.

    What holds an article or the main part of a page is a frame around it and stays, whatever its
    name; so do headings in the header of an article. Comments go even where they are articles.
    """
    for element in reversed(elements[1:]):
        if element.holds_article or element.tag in ARTICLES and not element.words & COMMENT_NAMES:
            elements[element.parent].holds_article = True
    in_article, in_header = [False] * len(elements), [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        around = elements[element.parent]
        in_article[i] = in_article[element.parent] or element.tag in ARTICLES
        # the header of an article, with nothing but itself to make it furniture
        in_header[i] = in_header[element.parent] or element.tag == "header" and in_article[i] and not around.furniture
        if element.tag in ("html", "body"):
            continue
        if in_header[i] and element.tag in HEADINGS:
            in_header[i] = False
            continue
        frame = element.holds_article or element.tag in ARTICLES
        element.furniture = (
            around.furniture
            or bool(element.words & COMMENT_NAMES)
            or not frame and (element.tag in FURNITURE or element.role in FURNITURE_ROLES or bool(element.words & FURNITURE_NAMES))
        )


def path_of(elements: list[Element], i: int) -> str:
    """The tags and classes from the page's root to an element; digits in classes are left out,
    so that pages made from one template have the same paths."""
    steps = []
    while i > 0:
        element = elements[i]
        steps.append(f"{element.tag}.{element.names}" if element.names else element.tag)
        i = element.parent
    return "/".join(reversed(steps))
