"""Parse HTML, including malformed markup, into an element tree and blocks of visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain a single paragraph, and all elements that start a new text block.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html
    main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)

# Void elements, and elements whose content is excluded from the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Elements whose end tag may be omitted: start tag -> (open tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Numeric character references far outside the Unicode range, which can be too long for the standard library to convert.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    """An HTML element. ``parent`` is an index into the page's element list; the root is its own parent."""

    tag: str
    attributes: dict[str, str | None]
    parent: int


@dataclass
class Run:
    """A text run directly inside one ``element``.

    Runs with the same ``block`` number form a text block. ``holder`` is the index of the nearest block-level element.
    """

    text: str
    element: int
    holder: int
    block: int
    is_link: bool


def parse_page(html: str) -> tuple[list[Element], list[Run]]:
    """Return a page's elements, parents before children, and its visible text runs with character references decoded."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    return parser.elements, parser.runs


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", {}, 0)]
        self.runs: list[Run] = []
        # Stack of open elements: (element index, nearest block-level element index, hidden flag).
        self._open = [(0, 0, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._end(("p",), ("noscript", "template", "button", "object"))
        if tag in _BLOCK_TAGS or tag == "br":
            self._block += not self._open[-1][2]
        if tag not in _VOID_TAGS:
            parent_idx, container_idx, hidden = self._open[-1]
            element_idx = len(self.elements)
            attributes = dict(attrs)
            self.elements.append(Element(tag, attributes, parent_idx))
            self._depths[tag].append(len(self._open))
            hidden = (
                hidden
                or tag in _IGNORED_TAGS
                or bool(attributes)
                and _is_hidden(attributes)
            )
            self._open.append(
                (
                    element_idx,
                    element_idx if tag in _BLOCK_TAGS else container_idx,
                    hidden,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())
        if tag in _BLOCK_TAGS:
            self._block += not self._open[-1][2]

    def handle_data(self, data: str) -> None:
        element_idx, container_idx, hidden = self._open[-1]
        if not hidden:
            anchor_depths = self._depths["a"]
            is_link = (
                bool(anchor_depths)
                and "href" in self.elements[self._open[anchor_depths[-1]][0]].attributes
            )
            self.runs.append(
                Run(data, element_idx, container_idx, self._block, is_link)
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do, because the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end(
        self, tags: frozenset[str] | tuple[str, ...], boundary_tags: tuple[str, ...]
    ) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths[self.elements[self._open.pop()[0]].tag].pop()
