"""Parse HTML into text blocks, each with its position in the element tree.

Crawled markup is often malformed, so the parser makes one linear pass, implicitly closes elements as a browser would,
and never raises.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from tonewatch.llm.page_vocabulary import (
    CONTAINER_TAGS,
    BOILERPLATE_LABEL,
    BOILERPLATE_WORDS,
    HEADER_WORDS,
    tokenize_names,
)

# Element names from the HTML standard, grouped by how they are parsed.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Truncates decimal character references: eight digits already exceed the Unicode range, and int() rejects
# strings with thousands of digits.
_DECIMAL_CODE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A node in the element tree.

    ``names`` joins its ``id``, class and other identifiers. ``block`` is the nearest block-level ancestor or itself.
    """

    tag: str
    parent: "Element | None" = None
    names: str = ""
    depth: int = 0
    hidden: bool = False
    linked: bool = False
    block: "Element | None" = None
    id: str = ""


@dataclass
class Block:
    """A run of text in ``element``. ``steps`` is the tree distance, in edges, from the previous block."""

    text: str
    element: Element
    link_share: float
    steps: int


class Page:
    """A parsed page with its text ``blocks`` and block-level ``elements`` (root first), both in document order."""

    def __init__(self, html: str):
        root = Element("")
        root.block = root
        self.elements, self.blocks = [root], []
        self._current = root
        self._open = defaultdict(list)
        self._texts, self._linked_texts = [], []
        self._shallowest = 0

        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup[2]:
                closing_slash = markup[1]
                tag = markup[2].lower()
                attribute_text = markup[3]
                if closing_slash:
                    self._end_tag(tag)
                elif tag not in _RAW_TEXT_TAGS:
                    self._start_tag(tag, attribute_text)
                elif not attribute_text.endswith("/"):
                    position = _RAW_TEXT_END[tag].search(html, position).end()
        self._add_text(html[position:])
        self._end_block()

    def _start_tag(self, tag: str, attribute_text: str) -> None:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        names = _extract_element_names(tag, attributes)
        is_block = tag in _BLOCK_TAGS or (
            not attribute_text.endswith("/") and self._is_inline_box(tag, names)
        )
        if is_block or tag == "br":
            self._end_block()
        while is_block and (
            self._current.block.tag == "p"
            or self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._current.block)
        if tag == "a":
            self._end_tag("a")
        if tag in _VOID_TAGS or (
            tag in _NON_PROSE_TAGS and attribute_text.endswith("/")
        ):
            return

        parent = self._current
        is_hidden = parent.hidden or tag in _NON_PROSE_TAGS
        element = Element(
            tag, parent, names, parent.depth + is_block, is_hidden, parent.linked
        )
        element.block = element if is_block else parent.block
        if attributes:
            _apply_attributes(element, attributes)
        if is_block:
            self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def _is_inline_box(self, tag: str, names: str) -> bool:
        """Check whether an inline or custom element has a boilerplate name and is between blocks, not mid-sentence."""
        if (
            not (tag in ("ins", "span") or "-" in tag)
            or self._current.block.tag not in CONTAINER_TAGS
        ):
            return False
        words = tokenize_names(names)
        return bool(words & BOILERPLATE_WORDS or words & HEADER_WORDS) and all(
            map(str.isspace, reversed(self._texts))
        )

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if open_elements := self._open[tag]:
            # Misnested formatting tags do not close the blocks inside them.
            if (
                tag in _NON_PROSE_TAGS
                or tag == "a"
                or open_elements[-1].block in (open_elements[-1], self._current.block)
            ):
                self._close(open_elements[-1])

    def _close(self, element: Element) -> None:
        if element.parent.block is not self._current.block:
            self._end_block()
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
        self._shallowest = min(self._shallowest, self._current.depth)

    def _add_text(self, text: str) -> None:
        if not self._current.hidden:
            text = unescape(_DECIMAL_CODE.sub(r"&#\1", text) if "&#" in text else text)
            self._texts.append(text)
            if self._current.linked:
                self._linked_texts.append(text)

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := _normalize_whitespace(self._texts):
            element = self._current.block
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            link_density = min(
                len(_normalize_whitespace(self._linked_texts)) / len(text), 1.0
            )
            self.blocks.append(
                Block(
                    text,
                    element,
                    link_density,
                    previous_depth + element.depth - 2 * self._shallowest,
                )
            )
            self._shallowest = element.depth
        self._texts, self._linked_texts = [], []


def _normalize_whitespace(texts: list[str]) -> str:
    return " ".join("".join(texts).split())


def _extract_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Join the class, id, role, itemprop, custom tag name and any boilerplate ARIA label, such as 'Comments'.

    ``<body>`` is skipped because its attributes describe the whole page.
    """
    if tag == "body":
        return ""
    names = [
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    ]
    if "-" in tag:
        names.append(tag)
    if "aria-label" in attributes and BOILERPLATE_LABEL.fullmatch(
        attributes["aria-label"]
    ):
        names.append(attributes["aria-label"])
    return " ".join(names)


def _apply_attributes(element: Element, attributes: dict[str, str]) -> None:
    element.id = attributes.get("id", "")
    if element.tag == "a" and "href" in attributes:
        is_permalink = (
            attributes["href"].startswith("#") and element.block.tag in HEADING_TAGS
        )
        element.linked = not is_permalink
    # Always treat <html> and <body> as visible, since some pages hide them until a script has run.
    if element.tag not in ("html", "body"):
        has_hidden_style = "style" in attributes and _INVISIBLE_STYLE.search(
            attributes["style"]
        )
        element.hidden |= (
            bool(has_hidden_style)
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
        )
