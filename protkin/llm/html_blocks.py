"""Lenient parsing of possibly malformed HTML into text blocks and their enclosing elements."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape

# HTML tags, grouped by how they affect text flow.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_CONTAINERS = frozenset("article body div main section".split())
_BREAKS = frozenset(("br", "hr"))
_EMPTY_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
# Eight digits already exceed every code point, and Python's int() rejects thousands of digits.
_OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. The page's root has no parent."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text, with its link character count and enclosing element."""

    text: str
    linked: int
    element: Element


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: Element
    in_link: bool = False
    hidden: bool = False


class Page:
    """A parsed page: visible ``blocks`` in document order, and ``elements`` with parents first.

    An inline element between blocks is treated as a block if ``treat_as_block`` returns true for
    it, e.g. an advert in a ``span``. This never applies within running text.
    """

    def __init__(self, html: str, treat_as_block: Callable[[Element], bool]) -> None:
        self._stands_apart = treat_as_block
        self.elements = [Element("body", {}, None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", self.elements[0])]
        self._open = Counter()
        self._texts, self._linked = [], 0
        offset = 0
        for markup in _MARKUP.finditer(html):
            self._text(html[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in _BREAKS:
                self._end_block()
            elif tag and tag not in _EMPTY_TAGS:
                (
                    self._end(tag)
                    if markup["end"]
                    else self._start(tag, markup["attributes"])
                )
        self._text(html[offset:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if (
            raw_text
            and (self._texts or not raw_text.isspace())
            and not self._stack[-1].hidden
        ):
            self._texts.append(unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw_text)))
            self._linked += self._stack[-1].in_link and len(self._texts[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, min(self._linked, len(text)), self._stack[-1].block)
            )
        self._texts, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag in BLOCKS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self._stack[-1].block.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in tags_to_close
            ):
                self._end(open_tag)
        elif raw_attributes.endswith("/") and tag != "a":
            return
        parent = self._stack[-1]
        hidden = tag in _NON_TEXT_TAGS or "hidden" in attributes
        hidden = hidden or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
        block = parent.block
        element = Element(tag, attributes, parent.block)
        if tag in BLOCKS or self._between_blocks() and self._stands_apart(element):
            self.elements.append(block := element)
        is_link = tag == "a" and "href" in attributes
        self._stack.append(
            _OpenElement(tag, block, parent.in_link or is_link, parent.hidden or hidden)
        )
        self._open[tag if tag in BLOCKS else (tag, block)] += 1

    def _between_blocks(self) -> bool:
        return not self._texts and self._stack[-1].block.tag in _CONTAINERS

    def _end(self, tag: str) -> None:
        """Close all elements up to the matching start tag. An inline tag cannot close a block."""
        if tag in BLOCKS:
            self._end_block()
        still_open = self._open[tag if tag in BLOCKS else (tag, self._stack[-1].block)]
        while still_open:
            if self._texts and self._stack[-1].block is not self._stack[-2].block:
                self._end_block()
            closed = self._stack.pop()
            self._open[
                closed.tag if closed.tag in BLOCKS else (closed.tag, closed.block)
            ] -= 1
            still_open = closed.tag != tag
