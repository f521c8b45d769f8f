"""Parse an HTML page into leaf text blocks and their enclosing elements.

The parser runs in linear time and tolerates malformed or arbitrarily nested markup.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# HTML element categories: void (no content), raw text (content is not markup), hidden (never
# shown) and inline (stays within a line of text). All other elements start a new block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "br": (),
    "button": (),
    "input": (),
    "label": (),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. `names` holds its classes, id and roles; `block` owns its text."""

    tag: str
    names: str
    parent: Element | None
    depth: int
    block: Element | None = None
    is_shown: bool = True


@dataclass(slots=True)
class Block:
    """A text block with HTML entities decoded and whitespace collapsed to single spaces."""

    text: str
    link_share: float
    element: Element
    repeats_title: bool


def parse_leaf_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible, non-empty blocks in order, and its block elements, parents first."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _END_OF_RAW_TEXT[tag].search(page, position).start()
            if tag == "title" and not parser.title:
                parser.title = " ".join(
                    _decode_entities(page[markup.end() : position]).split()
                )
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser:
    """Track the stack of open elements and accumulate text for the current block."""

    def __init__(self) -> None:
        root = Element("html", "", None, 0)
        root.block = root
        self.blocks = []
        self.elements = [root]
        self.title = ""
        self._stack = [root]
        self._open = defaultdict(list)
        self._parts = []
        self._linked = 0
        self._in_link = False

    def text(self, text: str) -> None:
        if self._stack[-1].is_shown:
            text = _decode_entities(text)
            self._parts.append(text)
            self._linked += self._in_link and len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            while (current := self._innermost()).tag in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close(current)
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        is_shown = self._stack[-1].is_shown and not is_hidden and tag not in HIDDEN_TAGS
        if is_block := is_shown and tag not in INLINE_TAGS:
            self.end_block()
        if (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        parent_block = self._stack[-1].block
        element = Element(
            tag, names, parent_block, len(self._stack), parent_block, is_shown
        )
        if is_block:
            element.block = element
            self.elements.append(element)
        self._stack.append(element)
        self._open[tag].append(element)
        self._in_link |= tag == "a" and "href" in attributes.lower()

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if open_elements := self._open.get(tag):
            # A misnested inline end tag must not close blocks that were opened inside its element.
            if (
                tag not in INLINE_TAGS
                or open_elements[-1].block is self._stack[-1].block
            ):
                self._close(open_elements[-1])
        elif tag in ("p", "br") and self._stack[-1].is_shown:
            self.end_block()

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_density = min(self._linked / len(text), 1)
            element = self._stack[-1].block
            self.blocks.append(
                Block(text, link_density, element, self.title.startswith(text))
            )
        self._parts, self._linked = [], 0

    def _innermost(self) -> Element:
        """Return the current block or hidden element, which a start tag may implicitly close."""
        top = self._stack[-1]
        return top.block if top.is_shown else top

    def _close(self, element: Element) -> None:
        if element.block is element:
            self.end_block()
        while len(self._stack) > element.depth:
            tag = self._stack.pop().tag
            self._open[tag].pop()
            self._in_link &= tag != "a"


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's joined class, id, role and itemprop values, and whether it is hidden."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(filter(None, map(values.get, ("class", "id", "role", "itemprop"))))
    style = values.get("style", "").lower().replace(" ", "")
    return (
        names,
        "hidden" in values or "display:none" in style or "visibility:hidden" in style,
    )
