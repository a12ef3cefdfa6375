"""Reads HTML, however broken, into a tree of blocks with their texts."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field

_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|=|[^>=]++)*+"""
_MARKUP = re.compile(rf"<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?|<[!?/][^>]*+>?", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements that start and end a block of text; all others run within one.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul
""".split())

#: Elements whose content is never text of the page. Up to their end tag, markup in the first group is plain characters.
_RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
_UNSEEN = frozenset("template noscript object svg math select button audio video canvas".split())

#: What an opening element ends if it is still open, and the elements beyond which it doesn't look.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass
class PageTree:
    """Nodes in page order, parents first: each an element (``tag``, ``names``) or a text (``tag`` is empty).

    ``names`` holds the lower-case words of an element's class, id and role;
    ``linked`` says how many characters of a text lie in links.
    """

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, names: tuple[str, ...] = (), text: str = "", linked: int = 0) -> int:
        for column, value in ((self.parent, parent), (self.tag, tag), (self.names, names), (self.text, text), (self.linked, linked)):
            column.append(value)
        return len(self.parent) - 1


def _names(attributes: str) -> tuple[str, ...]:
    found = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            found += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
        elif name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE)):
            found.append("hidden")
    return tuple(found)


def read_page(page: str) -> PageTree:
    """The blocks and texts of a page.

    Character references are decoded and white space becomes single spaces. Missing
    and surplus end tags are mended as browsers do for text; an unfinished comment or
    script runs to the end of the page.
    """
    tree = PageTree()
    node = tree.add(-1, "html")
    opened: list[tuple[str, int]] = []  # blocks and unseen elements not yet closed, each with the node that texts in it belong to
    count: Counter[str] = Counter()
    pieces: list[str] = []
    link = -1  # the node in which a link was opened
    linked = unseen = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            tree.add(node, "", text=text, linked=min(linked, len(text)))
        pieces.clear()
        linked = 0

    def close(names: Container[str]) -> None:
        """Close elements up to the innermost one with one of these names."""
        nonlocal node, unseen, link
        flush()
        name = ""
        while name not in names:
            name, inner = opened.pop()
            count[name] -= 1
            unseen -= name in _UNSEEN
            link = -1 if link == inner else link
        node = opened[-1][1] if opened else 0

    while at < len(page):
        found = _MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at and not unseen:
            piece = page[at:end]
            pieces.append(html.unescape(piece) if "&" in piece else piece)
            linked += len(piece.strip()) if link >= 0 else 0
        if not found:
            break
        at = found.end()
        slash, name, attributes = found.groups()
        name = (name or "").lower()
        if name == "a":
            link = -1 if slash else node
        elif name == "br":
            pieces.append(" ")
        elif name in _RAW and not slash:
            ending = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = ending.end() if ending else len(page)
        elif name not in BLOCKS and name not in _UNSEEN:
            continue
        elif slash:
            if count[name]:
                close((name,))
        elif unseen or name in _UNSEEN:
            unseen += name in _UNSEEN
            opened.append((name, node))
            count[name] += 1
        else:
            flush()
            if opened and opened[-1][0] == "p":
                close(("p",))
            ended, beyond = _ENDS.get(name, ((), ()))
            if any(count[x] for x in ended) and next(x for x, _ in reversed(opened) if x in ended or x in beyond) in ended:
                close(ended)
            if name != "hr":
                node = tree.add(node, name, _names(attributes))
                opened.append((name, node))
                count[name] += 1
    flush()
    return tree
