"""A page's markup as the sequence of its text blocks.

A block is the text between two tags that start or end a paragraph-like
element; inline elements and line breaks stay inside it.  Each block knows
the elements around it with their classes and ids.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements that run within a line of text; all others part blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind, or the listed ones, begin.
CLOSED_BY = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "option": {"option"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                     "ol p pre section table ul".split())

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*/>"""  # an empty drawing; the other elements below need an end tag
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|object)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """Text with single spaces, names around it from the outside in, and how much of it is links."""

    text: str
    path: tuple[str, ...]
    linked: float = 0.0


@dataclass
class _Open:
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = [tag]
    if attributes:
        for groups in NAMED.findall(attributes):
            found += ("." + part.lower() for part in PART.findall("".join(groups)))
    return tuple(found)


def blocks_of(page: str | None) -> list[Block]:
    """Blocks with text, in page order; scripts, styles and comments are no text.

    Character references are decoded, white space becomes single spaces.
    Missing end tags, stray ones and tags cut off at the end are tolerated.
    """
    page = page or ""
    stack: list[tuple[str, tuple[str, ...]]] = []
    done: list[Block] = []
    paths: dict[tuple[str, ...], tuple[str, ...]] = {}  # blocks at the same place share their path
    now, links, at = _Open(), 0, 0

    def close() -> None:
        nonlocal now
        text = " ".join(html.unescape("".join(now.text)).split())
        if text:
            path = tuple(n for _, names in stack for n in names)
            done.append(Block(text, paths.setdefault(path, path), min(1.0, now.linked / len(text))))
        now = _Open()

    for found in TAG.finditer(page):
        if found.start() > at:
            piece = page[at:found.start()]
            now.text.append(piece)
            now.linked += len(piece) if links else 0
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                now.text.append(" ")
            elif name == "a":
                links = 0 if found["end"] else 1
            continue
        close()
        if found["end"]:
            if any(tag == name for tag, _ in stack):
                while stack.pop()[0] != name:
                    pass
        else:
            if stack and (name in CLOSED_BY.get(stack[-1][0], ()) or (stack[-1][0] == "p" and name in CLOSES_P)):
                stack.pop()
            if name not in VOID:
                stack.append((name, _names(name, found["attributes"])))
    now.text.append(page[at:])
    close()
    return done
