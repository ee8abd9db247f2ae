"""Reads HTML as a tree of structural elements and blocks of text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements whose content is never part of a page's text. One without an end tag hides nothing, except as in ENDED_BY_OTHERS.
SKIPPED = set("template svg math object select button canvas audio video title iframe noscript".split())
#: Elements that also end before the first tag that can't stand in them, by the tags that can.
ENDED_BY_OTHERS = {"select": {"", "option", "optgroup", "hr"}, "title": {""}}
#: Elements that neither nest nor hold text. A head counts as one since its end tag may be left out; what it holds is skipped by itself.
VOID = set("area base col embed head hr img input link meta source track wbr br".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
#: An element of the first group is closed when one of the second begins beside it.
CLOSED_BY = {
    "p": set("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside nav header footer main form pre blockquote figure address hr".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
#: Elements nested more deeply count as part of their parent, as in browsers.
DEEPEST = 200

# Scripts, styles, text areas and comments run to the end of the page if nothing ends them. Titles, frames and
# noscript elements are also read as one piece, but only up to an end tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(title|iframe|noscript)(?=[\s/>])[^<]*(?:<(?!/?\2[\s/>])[^<]*)*</\2\s*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Element:
    """An element by its ``name`` (tag, class names, and ids after a ``#``) with its elements and texts in page order."""

    name: str
    children: list = field(default_factory=list)


@dataclass
class Text:
    """A block of text, white space reduced, and how many of its characters are links."""

    text: str
    link_chars: int


def _name(tag: str, attributes: str) -> str:
    found = set()
    for kind, *values in _NAMES.findall(attributes) if attributes else ():
        mark = "#" if kind.lower() == "id" else ""
        # Numbers in names tell items of one template apart, not templates. Dots part the names.
        found |= {mark + re.sub(r"\d+", "0", word.lower()).replace(".", "_") for word in "".join(values).split()}
    return ".".join([tag, *sorted(found)])


def _skips(marks: list[re.Match], end: int) -> dict[int, tuple[int, int]]:
    """For each start tag whose element is skipped: the number of the mark to go on with, and the place in the page."""
    found: dict[int, tuple[int, int]] = {}
    unclosed: dict[str, list[int]] = {}
    for k, mark in enumerate(marks):
        tag = (mark[4] or "").lower()
        if tag not in SKIPPED:
            continue
        if not mark[3]:
            if not mark[5].endswith("/"):
                unclosed.setdefault(tag, []).append(k)
        elif unclosed.get(tag):
            found[unclosed[tag].pop()] = k + 1, mark.end()
    for name, inner in ENDED_BY_OTHERS.items():
        for k in unclosed.get(name, ()):
            after = next((n for n in range(k + 1, len(marks)) if (marks[n][4] or "").lower() not in inner), len(marks))
            found[k] = after, marks[after].start() if after < len(marks) else end
    return found


def read_page(source: str) -> Element:
    """The page's tree. Markup that is cut off or never closed ends with the page."""
    root = Element("")
    stack, tags = [root], [""]
    pieces: list[str] = []
    links: list[str] = []
    in_link = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            stack[-1].children.append(Text(text, min(len(text), len(" ".join(html.unescape("".join(links)).split())))))
        pieces.clear()
        links.clear()

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            if in_link:
                links.append(text)

    at = number = 0
    marks = list(_MARKUP.finditer(source))
    skips = _skips(marks, len(source))
    while number < len(marks):
        match = marks[number]
        add(source[at : match.start()])
        at = match.end()
        tag = (match[4] or "").lower()
        number, at = skips.get(number, (number + 1, at))
        if not tag or tag in SKIPPED:
            continue
        if tag in INLINE:
            in_link = (tag == "a" and not match[3]) or (in_link and tag != "a")
        elif tag in VOID:
            if tag == "hr":
                end_block()
            else:
                add(" " if tag == "br" else "")
        elif match[3]:
            end_block()
            in_link = False
            if tag in tags:
                cut = len(tags) - 1 - tags[::-1].index(tag)
                del stack[cut:], tags[cut:]
        else:
            end_block()
            in_link = False
            while tag in CLOSED_BY.get(tags[-1], ()):
                stack.pop()
                tags.pop()
            element = stack[-1]
            if len(stack) < DEEPEST:
                element = Element(_name(tag, match[5]))
                stack[-1].children.append(element)
            stack.append(element)
            tags.append(tag)
    add(source[at:])
    end_block()
    return root
