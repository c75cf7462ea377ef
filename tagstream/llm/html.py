"""Split an HTML page into text blocks, each with the branch of the page it stands in."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# A comment, a tag with its name and attributes, or a declaration.  What the page's end cuts
# off belongs to it, as in browsers.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+[^>]*)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""", re.DOTALL)
# An attribute's name, and its value in double, single or no quotes.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var br img wbr".split())
# Elements whose content is not markup; those but the first are read as text.
RAW = frozenset("script style textarea title xmp iframe noembed noframes plaintext".split())

# Elements that are never part of an article's text.
LEFT_OUT = frozenset(
    "head script style template noscript iframe object svg math canvas audio video map nav footer "
    "aside form button select input textarea dialog menu noembed noframes title".split())
# Names, in class, id or role, of parts beside the text.  Only a whole name tells: "sidebar" and
# "comments-area" do, "has-sidebar" and "comments-open" speak of the element in another way.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense adslot banner breadcrumb "
    "breadcrumbs comment comments commentlist complementary contentinfo cookie cookies copyright "
    "dialog disclaimer disqus footer form gdpr masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination popup promo "
    "promoted promotion recommended related replies reply respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription toolbar widget widgets "
    "alert consent reviews feedback topbar".split())
# The same for page headers outside an article; "post-header" and the like hold its headline.
HEADER_NAMES = frozenset(["header"])
HEADER_WORDS = frozenset("site main top global".split())
COMMENT_NAMES = frozenset("comment comments reply".split())
# Words that may stand in such a name and leave its meaning.
PLACE_WORDS = frozenset(
    "site main primary secondary top bottom area section list box block bar container wrapper wrap "
    "inner slot unit links buttons icons posts articles stories left right user post page".split())
NAME_PART = re.compile(r"[a-z]{2,}")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

#: Elements nested deeper have the path of the one at this depth, so paths stay short.
DEEPEST = 64

# A start tag ends an open element of these, up to the nearest of the others.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}


class Block(NamedTuple):
    """White space is single blanks; ``path`` names the open elements from the outermost."""

    path: str
    text: str


class _Element(NamedTuple):
    name: str
    path: str
    hidden: bool
    article: bool


def _names_one(value: str, parts: frozenset[str], more: frozenset[str] = PLACE_WORDS) -> bool:
    """Whether one of the names in an attribute's value is, as a whole, that of such a part."""
    for name in value.split():
        words = set(NAME_PART.findall(CAMEL.sub(" ", name).lower()))
        if not words.isdisjoint(parts) and words <= parts | more:
            return True
    return False


def _beside(name: str, attributes: str, top: _Element) -> tuple[bool, str]:
    """Whether an element below ``top`` stands beside the text, and its first class for the path."""
    first, beside = "", name in LEFT_OUT or (name == "header" and not top.article)
    if name == "form" and top.name in ("", "html", "body"):
        beside = False  # some sites put the whole page into one form
    for kind, *values in ATTRIBUTE.findall(attributes):
        kind, value = kind.lower(), "".join(values)
        if kind == "class":
            first = value.split(" ")[0]
        if kind == "role" or (kind in ("class", "id")
                              and name not in ("html", "body", "article", "main")):
            beside |= _names_one(value, ASIDE_NAMES) or (
                not top.article and _names_one(value, HEADER_NAMES, HEADER_WORDS))
        elif kind in ("class", "id") and name == "article":
            beside |= _names_one(value, COMMENT_NAMES)
        elif name not in ("html", "body"):
            beside |= (kind == "hidden" and value.lower() != "until-found"
                       or kind == "aria-hidden" and value.strip().lower() == "true")
    return beside, first


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, without the parts beside the text."""
    found: list[Block] = []
    stack = [_Element("", "", False, False)]
    buffer: list[str] = []
    still_open = Counter()  # by name, so that an end tag without a start costs no search

    def flush() -> None:
        if buffer:
            if text := " ".join(unescape("".join(buffer)).split()):
                found.append(Block(stack[-1].path, text))
            buffer.clear()

    def close(down_to: int) -> None:
        flush()
        still_open.subtract(item.name for item in stack[down_to:])
        del stack[down_to:]

    at = 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        if not stack[-1].hidden:
            buffer.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name in ("br", "p") and not still_open[name]:
                flush()
            for depth in range(len(stack) - 1, 0, -1) if still_open[name] else ():
                if stack[depth].name == name:
                    close(depth)
                    break
            continue
        top = stack[-1]
        beside, label = _beside(name, tag[3], top)
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.I).search(page, at)
            if not (top.hidden or beside):
                buffer.append(page[at:end.start() if end else len(page)])
            at = end.start() if end else len(page)
            continue
        if name == "br":
            buffer.append("\n")
        if name in VOID or (name in INLINE and not beside):
            if name not in INLINE:
                flush()
            continue
        if name not in INLINE:
            flush()
            # A new block ends an open paragraph, and a list item the one before it.
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == "p":
                    close(depth)
                    break
                if stack[depth].name not in INLINE:
                    break
            if name in ENDS:
                same, bounds = ENDS[name]
                for depth in range(len(stack) - 1, 0, -1) if any(map(still_open.get, same)) else ():
                    if stack[depth].name in same:
                        close(depth)
                        break
                    if stack[depth].name in bounds:
                        break
        elif beside:
            flush()
        top = stack[-1]
        step = f"/{name}.{label}" if label else f"/{name}"
        path = top.path + step if len(stack) <= DEEPEST else top.path
        still_open[name] += 1
        stack.append(_Element(name, path, top.hidden or beside,
                              top.article or name in ("article", "main")))
    flush()
    return found
