"""Parse HTML into a flat list of text blocks in a single pass, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from salesmart.llm.html_roles import ARTICLE, NO_MARK, Role, classify_element

# Block elements end a text block, void elements have no end tag, and non-text content is skipped.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Elements that are implicitly closed by a sibling with the same tag.
_SIBLING_TAGS = frozenset("a dd dt li td th".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:="[^"]*+"|='[^']*+'|[^>])*+)>?
        | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)

BLOCK_TYPE = """struct<
    text: string, words: int, link_density: double, tag: string, mark: int, furniture: boolean
>"""


class Block(NamedTuple):
    """Text between two block boundaries, with features derived from its enclosing elements."""

    text: str
    words: int
    link_density: float
    tag: str
    mark: int
    furniture: bool


class _Element(NamedTuple):
    """An open element with its own and inherited properties.

    ``box`` is the 1-based index, in document order, of the innermost enclosing ``Role.BOX`` element.
    """

    tag: str = ""
    block_tag: str = ""
    mark: int = NO_MARK
    in_side: bool = False
    in_frame: bool = False
    box: int = 0
    unseen: bool = False


def blocks_of(html: str) -> list[Block]:
    """Return non-empty text blocks in document order, with entities decoded and whitespace collapsed.

    A single ``<br>`` becomes a space; two in a row end the block.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open = Counter[str]()
        self._parts: list[str] = []
        self._linked_chars, self._after_break = 0, False
        self._boxes = 0
        self._boxes_before_headline: int | None = None

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].unseen:
            self._parts.append(text := unescape(raw_text))
            self._after_break &= text.isspace()
            if self._open["a"]:
                self._linked_chars += sum(map(len, text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag in _SIBLING_TAGS and tag in (self._stack[-1].block_tag, "a"):
            self.close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._stack.append(element := self._child(tag, attributes))
            self._open[tag] += 1
            is_headline = tag == "h1" and not (element.in_side or element.in_frame)
            if is_headline and self._boxes_before_headline is None:
                self._boxes_before_headline = self._boxes

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if self._parts and (words := "".join(self._parts).split()):
            parent, text = self._stack[-1], " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            in_box = parent.box > (self._boxes_before_headline or 0)
            context = (
                parent.block_tag,
                parent.mark,
                parent.in_side or parent.in_frame or in_box,
            )
            self.blocks.append(Block(text, len(words), link_density, *context))
        self._parts, self._linked_chars, self._after_break = [], 0, False

    def _child(self, tag: str, attributes: str) -> _Element:
        parent = self._stack[-1]
        is_block = tag in _BLOCK_TAGS and tag != "body"
        in_article = parent.mark == ARTICLE or self._open["main"] > 0
        role, mark = classify_element(tag, attributes, is_block, in_article)
        is_content_root = tag in ("article", "main")
        self._boxes += role is Role.BOX
        return _Element(
            tag,
            tag if is_block else parent.block_tag,
            max(parent.mark, mark),
            in_side=role is Role.SIDE or parent.in_side,
            in_frame=not is_content_root and (role is Role.FRAME or parent.in_frame),
            box=(
                0
                if is_content_root
                else self._boxes if role is Role.BOX else parent.box
            ),
            unseen=role is Role.UNSEEN or parent.unseen or tag in _NON_TEXT_TAGS,
        )
