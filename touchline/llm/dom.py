"""Single-pass, non-recursive HTML parser. Malformed markup produces a best-effort element tree and never raises."""

from __future__ import annotations

import html
import re
from collections import defaultdict

# HTML tags grouped by layout and parsing behaviour.
CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section".split()
)
TEXT_BLOCK_TAGS = set(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_IMPLIED_TAGS = {"html", "head", "body"}

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr", "caption"},
    **dict.fromkeys(
        ("tbody", "tfoot"), {"td", "th", "tr", "caption", "thead", "tbody"}
    ),
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]) {_ATTRIBUTE_LIST_PATTERN}
             (?:(?<=/)> | >?(?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
           | (?P<end>/)? (?P<tag>[a-z][^\s/>]*+) (?P<attributes>{_ATTRIBUTE_LIST_PATTERN}) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncate numeric character references: extra digits cannot change the result, but can exceed Python's int digit limit.
_EXCESS_DIGITS_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decoded(text: str) -> str:
    return html.unescape(_EXCESS_DIGITS_RE.sub(r"&#\1", text))


class Element:
    """An HTML element. `block` is the element itself if it is block-level, otherwise its nearest block ancestor."""

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE_RE.findall(attributes))
        }
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.children: list[Element] = []
        if parent:
            parent.children.append(self)


class Page:
    """A parsed HTML page with its `title`, `elements` and text `runs`.

    `elements` is in document order, starting with the body. Each run is a (text, element) pair, or None for a break.
    """

    def __init__(self, markup: str):
        self._current = Element("body", "", None)
        self._open = defaultdict(list)
        self.elements = [self._current]
        self.runs: list[tuple[str, Element] | None] = []
        self.title, pos = "", 0
        for match in _MARKUP_RE.finditer(markup):
            self._text(markup[pos : match.start()])
            pos = match.end()
            tag = (match["tag"] or "").lower()
            if (match["raw"] or "").lower() == "title":
                self.title = self.title or _decoded(match["content"] or "")
            elif match["end"]:
                self._end(tag)
            elif tag and tag not in _IMPLIED_TAGS:
                self._start(tag, match["attributes"])
        self._text(markup[pos:])
        self._open["body"].append(self.elements[0])
        self._close(self.elements[0])

    def _text(self, text: str) -> None:
        if text:
            self.runs.append((_decoded(text), self._current))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.block)
        elif tag == "a":
            self._end(tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self.runs.append(None)
        element = Element(tag, attributes, self._current)
        self.elements.append(element)
        if tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            self._open[tag].append(element)
            self._current = element

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched end tags are ignored, and an inline end tag never closes a block."""
        if self._open[tag] and (
            tag in _BLOCK_TAGS or self._open[tag][-1].block is self._current.block
        ):
            self._close(self._open[tag][-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
        if element.block is element:
            self.runs.append(None)
