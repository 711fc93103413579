"""Splits web pages into blocks of text, the leaves of the page's tree, with their features."""

import re
from html import unescape
from typing import NamedTuple

# One comment, element without readable text, tag or declaration. What a page leaves open ends with it.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<unread>script|style|title|template|noscript|svg|iframe|object|textarea)\b[^>]*+(?:>|\Z).*?(?:</(?P=unread)\b[^>]*+(?:>|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby"
    " s samp small source span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base col embed hr input link meta param track".split())
ROOTS = {"html", "body"}
SECTIONS = frozenset("article main aside header footer nav section form".split())
# An element of these kinds ends where the next of its group begins.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}}
ITEMS |= {"tr": {"td", "th", "tr"}, "option": {"option"}}

SIZES = (2, 4, 8, 16, 32, 64)


class Block(NamedTuple):
    """Text without markup, the names of the elements around it, and what the text looks like.

    ``near`` has the names of the nearest element with any.
    """

    text: str
    names: frozenset[str]
    near: frozenset[str]
    looks: tuple[str, ...]


class _Element(NamedTuple):
    tag: str
    names: frozenset[str]
    near: frozenset[str]
    section: str
    is_link: bool


def _names(tag: str, attributes: str, section: str) -> set[str]:
    """Class names and the like, by word, and for a section what it lies in."""
    found = {tag, f"{section}>{tag}"} if tag in SECTIONS else set()
    for values in NAMES.findall(attributes):
        for word in NAME.findall("".join(values)):
            word = word.lower()
            found |= {f".{word}", f".{word[:4]}*"} if len(word) > 4 else {f".{word}"}
    return found


def _looks(text: str, tag: str, in_links: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    size = sum(words >= n for n in SIZES)
    links = round(3 * min(1, in_links / len(text)))
    return f"own {tag}", f"size {size}", f"links {links}", f"end {text[-1] in '.!?…:;'}", f"{size} {links}"


def split_blocks(html: str | None) -> list[Block]:
    """All blocks with text in page order; white space inside a block becomes one space.

    Character references are decoded. Scripts, styles and other text that is not
    shown are left out. A null or empty page has no blocks.
    """
    html = html or ""
    body = _Element("body", frozenset(), frozenset({"near body"}), "body", False)
    stack, depth, blocks = [body], {}, []
    parts: list[str] = []
    linked = at = 0
    is_link = False

    def finish() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            top = stack[-1]
            blocks.append(Block(text, top.names, top.near, _looks(text, top.tag, linked)))
        parts.clear()
        linked = 0

    def close() -> None:
        nonlocal is_link
        element = stack.pop()
        depth[element.tag] -= 1
        is_link = element.is_link

    def read(end: int) -> None:
        nonlocal linked
        if end > at:
            parts.append(unescape(html[at:end]))
            linked += is_link * len(parts[-1])

    for markup in MARKUP.finditer(html):
        read(markup.start())
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                is_link = not markup["end"]
            elif tag == "br":
                parts.append(" ")
        elif tag:
            finish()
            if markup["end"]:
                while depth.get(tag):
                    found = stack[-1].tag == tag
                    close()
                    if found:
                        break
            else:
                while stack[-1].tag == "p" or stack[-1].tag in ITEMS.get(tag, ()):
                    close()
                if tag not in EMPTY:
                    top = stack[-1]
                    own = _names(tag, markup["attributes"], top.section)
                    near = frozenset(f"near {name}" for name in own) or top.near
                    section = tag if tag in SECTIONS else top.section
                    stack.append(_Element(tag, top.names | own | {tag} - ROOTS, near, section, is_link))
                    depth[tag] = depth.get(tag, 0) + 1
    read(len(html))
    finish()
    return blocks
