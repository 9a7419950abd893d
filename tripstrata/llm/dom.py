"""Parser for a web page's block structure that tolerates malformed HTML, as browsers do.

Inline tags create no elements: their text is merged into the enclosing block. Parsing is iterative,
so there is no limit on nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that make up body text.
PROSE_TAGS = HEADING_TAGS | frozenset(
    """p pre blockquote ul ol li dl dt dd figure figcaption
    table caption thead tbody tfoot tr th td""".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside button center details dialog div fieldset footer form header hgroup legend
    main menu nav object section select summary svg""".split()
)
# Open elements that each start tag implicitly closes. <p> is omitted because every block tag closes it.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
_TOKEN = re.compile(
    r"""(?P<text> [^<]++ )
    | <!-- .*? (?: --> | \Z )
    | < (?P<unseen> script|style|title|textarea|noscript|template|iframe ) (?= [\s>] )
        .*? (?: </ (?P=unseen) \s* > | \Z )
    | < (?P<closing> /? ) (?P<tag> [a-z][^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >?
    | < [!?/] [^>]*+ >?
    | (?P<bracket> < )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DIGITS = re.compile("[0-9]+")


@dataclass
class Element:
    """A block-level element. ``names`` holds its class, id and role attributes, with digits removed."""

    tag: str
    names: str
    parent: int
    children: list[int] = field(default_factory=list)

    @property
    def label(self) -> str:
        """The element's structural signature (tag and names), independent of its text."""
        return f"{self.tag} {self.names}"


class Block(NamedTuple):
    """A text segment directly inside an element, with the fraction that is not link text."""

    element: int
    text: str
    unlinked: float


class Page:
    """Parsed elements and blocks in document order. Parents precede children; element 0 is the body."""

    def __init__(self, html: str | None) -> None:
        self.elements = [Element("body", "", -1)]
        self.blocks: list[Block] = []
        self._open, self._open_tags = [0], Counter()
        self._text = []
        self._link_chars = 0
        self._in_link = False
        for text, _, closing, tag, attributes, bracket in _TOKEN.findall(html or ""):
            if tag:
                self._on_tag(tag.lower(), bool(closing), attributes)
            elif text or bracket:
                self._text.append(unescape(text or bracket))
                self._link_chars += len(self._text[-1].strip()) if self._in_link else 0
        self._end_block()

    def _on_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if is_closing:
                self._close(tag)
            elif not (tag == "svg" and attributes.endswith("/")):
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := self.elements[self._open[-1]].tag
        ) == "p" or current_tag in tags_to_close:
            self._close(current_tag)
        self.elements[self._open[-1]].children.append(len(self.elements))
        self.elements.append(
            Element(
                tag,
                _parse_element_names(attributes) if attributes else "",
                self._open[-1],
            )
        )
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            self._in_link = False

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                Block(self._open[-1], text, max(0.0, 1 - self._link_chars / len(text)))
            )
        self._text, self._link_chars = [], 0


def _parse_element_names(attributes: str) -> str:
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = [values.get(name, "") for name in ("class", "id", "role")]
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        names.append("hidden")
    return " ".join(_DIGITS.sub("", " ".join(names)).split())
