"""Parse HTML into a tree of block elements with text blocks as leaves. Any input yields a tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from appgauge.llm.pages.cues import ElementCues, describe

TEXT, PHRASE = "#text", "#phrase"

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
# Attributes that can hide an inline element or carry cues.
_CUE_ATTRIBUTE_PATTERN = re.compile(
    r"hidden|none|class|id\b|role|itemprop|aria-label|data-ad", re.IGNORECASE
)
_EMPTY_DESCRIPTION = ElementCues()
# Tags grouped by HTML layout behavior. Raw-text and skipped elements never contribute page text.
_RAW_TEXT_TAGS = {"script", "style", "textarea"}
_SKIPPED_TAGS = set(
    """title noscript noframes iframe template svg canvas select button object video audio
    annotation""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym area b base bdi bdo big cite code data del dfn em embed font i img input ins
    kbd label link mark math meta mi mn mo mrow nobr picture q rp rt ruby s samp small source span
    strike strong sub sup time tt u var wbr""".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote br caption center col colgroup dd details dialog dir div dl
    dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu
    nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# The open elements that each start tag implicitly closes. Other block tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, {"p", *HEADING_TAGS}),
}
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.I)
    for tag in _RAW_TEXT_TAGS | _SKIPPED_TAGS
}


class InlineSpan(NamedTuple):
    """A span of block text inside an inline element that has its own ``node``."""

    node: int
    text: str


class Node(NamedTuple):
    """An element or a text block. ``parent`` is a node index, and a root points to itself.

    An inline element with boilerplate cues also gets a node, so it can be dropped without splitting
    its block. It is excluded from the block's ``text``, and ``pieces`` records its position.
    """

    parent: int
    depth: int
    tag: str
    cues: int = 0
    naming: int = 0
    style: str = ""
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    pieces: tuple[str | InlineSpan, ...] = ()


def collapse_whitespace(pieces: Iterable[str]) -> str:
    """Concatenate the pieces, trim the result and collapse whitespace runs to single spaces."""
    return " ".join("".join(pieces).split())


def parse_page(html: str, nodes: list[Node]) -> None:
    """Parse a page and append its nodes to ``nodes`` in document order, root first."""
    builder = _TreeBuilder(nodes)
    for text, closing, tag, attributes in _tokenize_html(html.removeprefix("\ufeff")):
        if text:
            builder.add_text(text)
        if tag and closing:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.end_block()


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``(preceding text, closing slash, tag, attributes)`` for each tag.

    Comments and entire raw-text or skipped elements are yielded with an empty tag name.
    """
    position, unclosed_tags = 0, set()
    while markup := _MARKUP_PATTERN.search(html, position):
        text = html[position : markup.start()]
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _END_TAG_PATTERNS and not (
            closing or attributes.endswith("/") or tag in unclosed_tags
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(html)
            else:
                unclosed_tags.add(tag)
        yield text, closing, (
            "" if tag in _END_TAG_PATTERNS or tag in _DOCUMENT_TAGS else tag
        ), attributes
    yield html[position:], "", "", ""


@dataclass
class _OpenInlineSpan:
    """An open inline element with boilerplate cues, its start offsets and same-tag nesting depth."""

    tag: str
    description: ElementCues
    first_piece: int
    link_chars: int
    nesting: int = 1


class _TreeBuilder:
    """Builds the node tree, tracking the open element stack and the current text block."""

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        # Tag and node index of each open element. Hidden elements and their descendants have no node.
        self._stack: list[tuple[str, int | None]] = [("", len(nodes))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str | InlineSpan] = []
        self._phrase: _OpenInlineSpan | None = None
        self._link_chars = self._inline_tags = self._link_depth = 0
        self._has_text = False
        nodes.append(Node(len(nodes), 0, "body"))

    def add_text(self, text: str) -> None:
        if self._stack[-1][1] is not None:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            self._has_text = self._has_text or not text.isspace()
            if self._link_depth:
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        is_inline = self._is_inline(tag)
        if is_inline:
            self._inline_tags += 1
            if tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._stack)
        else:
            self._start_block(tag)
        if tag in _VOID_TAGS:
            return
        is_plain_inline = tag in _INLINE_TAGS and not _CUE_ATTRIBUTE_PATTERN.search(
            attributes
        )
        description = (
            _EMPTY_DESCRIPTION if is_plain_inline else describe(tag, attributes)
        )
        if description.hidden or self._stack[-1][1] is None:
            self._push(tag, None)
        elif not is_inline:
            self._push(tag, self._add_element(tag, description))
        elif self._phrase:
            self._phrase.nesting += tag == self._phrase.tag
        elif description.naming and not self._open_tags["pre"]:
            self._phrase = _OpenInlineSpan(
                tag, description, len(self._pieces), self._link_chars
            )

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif tag in HEADING_TAGS and self._stack[-1][0] in HEADING_TAGS:
            tag = self._stack[-1][0]
        if self._phrase and tag == self._phrase.tag and self._stack[-1][1] is not None:
            self._phrase.nesting -= 1
            if not self._phrase.nesting:
                self._end_phrase()
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def end_block(self) -> None:
        parent = self._stack[-1][1]
        if parent is not None and self._phrase:
            self._end_phrase()
        if parent is None or not self._pieces:
            return
        text_pieces = [piece for piece in self._pieces if isinstance(piece, str)]
        text = collapse_whitespace(text_pieces)
        pieces = tuple(self._pieces) * (len(text_pieces) < len(self._pieces))
        if text or pieces:
            content = (
                text,
                min(self._link_chars, len(text)),
                self._inline_tags,
                pieces,
            )
            self._nodes.append(
                Node(parent, len(self._stack), TEXT, 0, 0, TEXT, *content)
            )
        self._pieces, self._has_text, self._link_chars, self._inline_tags = (
            [],
            False,
            0,
            0,
        )

    def _is_inline(self, tag: str) -> bool:
        """Return whether a tag is inline. Unknown or custom tags count as inline within text."""
        if tag in _INLINE_TAGS or tag in _BLOCK_TAGS:
            return tag in _INLINE_TAGS
        return self._has_text or self._stack[-1][0] in ("p", *HEADING_TAGS)

    def _start_block(self, tag: str) -> None:
        """End the current block and apply implied end tags. An enclosing span becomes a block."""
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ("p",))
        span = self._phrase
        if (
            span
            and self._stack[-1][1] is not None
            and self._stack[-1][0] not in implied_end_tags
        ):
            span_pieces, link_chars = self._take_phrase()
            self.end_block()
            self._push(span.tag, self._add_element(span.tag, span.description))
            self._pieces, self._link_chars = span_pieces, link_chars
        self.end_block()
        while self._stack[-1][0] in implied_end_tags:
            self._pop()

    def _add_element(self, tag: str, description: ElementCues) -> int:
        self._nodes.append(
            Node(self._stack[-1][1], len(self._stack), tag, *description[:3])
        )
        return len(self._nodes) - 1

    def _take_phrase(self) -> tuple[list[str], int]:
        """Remove the open span from the block and return its pieces and link character count."""
        span, self._phrase = self._phrase, None
        span_content = (
            self._pieces[span.first_piece :],
            self._link_chars - span.link_chars,
        )
        self._pieces, self._link_chars = (
            self._pieces[: span.first_piece],
            span.link_chars,
        )
        return span_content

    def _end_phrase(self) -> None:
        description = self._phrase.description
        span_pieces, link_chars = self._take_phrase()
        if text := collapse_whitespace(span_pieces):
            element = self._add_element(PHRASE, description)
            depth = len(self._stack) + 1
            span_pieces = [InlineSpan(element + 1, "".join(span_pieces))]
            self._nodes.append(
                Node(element, depth, TEXT, 0, 0, TEXT, text, min(link_chars, len(text)))
            )
        self._pieces += span_pieces

    def _push(self, tag: str, node: int | None) -> None:
        self._stack.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self.end_block()
        tag, _ = self._stack.pop()
        self._open_tags[tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        return tag
