"""Parse a batch of web pages into block-level DOM trees stored as flat arrays."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML block-level tags, grouped by semantic role.
BLOCK_KINDS = {
    "text": "",
    "box": "div section center details dialog hgroup",
    "article": "article",
    "main": "main",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "quotation": "blockquote pre figure figcaption address",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr",
    "cell": "td th",
    "navigation": "nav menu search",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "form": "form fieldset legend",
}
# Keywords commonly found in tag names, classes, ids and roles. Every group except "content" indicates boilerplate.
CUE_WORDS = {
    "content": "article content entry main post story prose",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager skip",
    "header": "header masthead topbar banner logo",
    "footer": "footer contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side complementary widget rail",
    "related": "related recommended popular trending teaser",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog overlay paywall disclaimer",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion",
    "details": "share sharing social tags byline meta",
}
KIND_CODES = {kind: code for code, kind in enumerate(BLOCK_KINDS)}

# Tags treated as void (no end tag), tags with non-text content, and tags that implicitly close an open element.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template"
    " textarea title video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_TAG_TO_KIND = {
    tag: KIND_CODES[kind] for kind, tags in BLOCK_KINDS.items() for tag in tags.split()
}
_WORD_TO_CUE_BIT = {
    word: 1 << bit
    for bit, words in enumerate(CUE_WORDS.values())
    for word in words.split()
}
_CUE_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Python's int() rejects strings with thousands of digits, and valid code points have at most seven significant digits.
_OVERLONG_CHAR_REF = re.compile(r"&#(\d{8,})")


@dataclass(frozen=True)
class BlockTrees:
    """The nodes of a batch of pages in document order; the subtree of node ``i`` is the slice ``i:stops[i]``.

    Internal nodes are block elements, and leaves of kind ``text`` hold the text
    runs between them. Each page has a root, which is its own parent. ``cues``
    is a bitmask with one bit per group in ``CUE_WORDS``.
    """

    parents: np.ndarray
    stops: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    cues: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    texts: list[str]

    @classmethod
    def of(cls, pages: Iterable[str | None]) -> BlockTrees:
        nodes: list[_Node] = []
        for html in pages:
            _BlockParser(nodes).read(html or "")
        numeric_fields = [
            (n.parent, n.stop, n.depth, n.kind, n.cues, n.link_chars, n.controls)
            for n in nodes
        ]
        return cls(
            *np.array(numeric_fields, np.int64).T.copy(), [node.text for node in nodes]
        )

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depths == 0)

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, excluding the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[1:]


@dataclass(slots=True)
class _Node:
    parent: int
    depth: int
    kind: int
    cues: int = 0
    stop: int = 0
    link_chars: int = 0
    controls: int = 0
    text: str = ""


class _OpenElement(NamedTuple):
    """An open element. ``node`` and ``block_place`` are the node index and stack index of the innermost block."""

    tag: str
    node: int
    block_place: int
    in_link: bool
    unseen: bool
    inline_cues: int


class _BlockParser(HTMLParser):
    """Appends one page's nodes to a shared list. Like a browser, it infers missing end tags and ignores unmatched ones."""

    def __init__(self, nodes: list[_Node]):
        super().__init__(convert_charrefs=True)
        self._nodes = nodes
        self._stack = [_OpenElement("", len(nodes), 0, False, False, 0)]
        self._places: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._run: list[str] = []
        self._run_link_chars, self._run_cues = 0, -1
        nodes.append(_Node(len(nodes), 0, KIND_CODES["box"]))

    def read(self, html: str) -> None:
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        self.feed(
            _OVERLONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
        )
        # Avoid flushing an unterminated tag or comment as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._close_from(0)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on all but a few known keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("input", "button", "select", "textarea"):
            self._nodes[self._stack[-1].node].controls += 1
        if tag in ("br", "hr") and not self._stack[-1].unseen:
            self._end_run()
        if tag in _VOID_TAGS:
            return
        is_block = tag in _TAG_TO_KIND
        if is_block:
            self._close_implied_by(tag)
        elif tag == "a":
            self.handle_endtag("a")

        parent = self._stack[-1]
        stack_index = len(self._stack)
        is_hidden = (
            parent.unseen
            or tag in _NON_TEXT_TAGS
            or any(map(_is_hiding_attribute, attrs))
        )
        cues = _compute_cue_mask(
            tag, *[value for name, value in attrs if value and name in _CUE_ATTRIBUTES]
        )
        if is_block and not is_hidden:
            self._end_run()
            self._stack.append(
                _OpenElement(
                    tag, len(self._nodes), stack_index, parent.in_link, False, 0
                )
            )
            self._add_node(parent.node, _TAG_TO_KIND[tag], cues | parent.inline_cues)
        else:
            in_link = parent.in_link or tag == "a"
            block_index = stack_index if is_block else parent.block_place
            self._stack.append(
                _OpenElement(
                    tag,
                    parent.node,
                    block_index,
                    in_link,
                    is_hidden,
                    cues | parent.inline_cues,
                )
            )
        self._places[tag].append(stack_index)

    def handle_endtag(self, tag: str) -> None:
        indices = self._places.get(tag)
        innermost = self._stack[-1]
        closes_blocks = tag in _TAG_TO_KIND or tag in _NON_TEXT_TAGS
        if indices and (
            closes_blocks
            or indices[-1] > innermost.block_place
            or self._stack[indices[-1]].unseen
        ):
            self._close_from(indices[-1])
        elif tag == "p" and not innermost.unseen:
            self._end_run()

    def handle_data(self, data: str) -> None:
        innermost = self._stack[-1]
        if not innermost.unseen:
            self._run.append(data)
            if not data.isspace():
                self._run_link_chars += len(data) * innermost.in_link
                self._run_cues &= innermost.inline_cues

    def _close_implied_by(self, tag: str) -> None:
        while True:
            block_index = self._stack[-1].block_place
            block = self._stack[block_index]
            if (
                block.unseen != self._stack[-1].unseen
                or block.tag != "p"
                and block.tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            self._close_from(block_index)

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            element = self._stack[-1]
            if element.block_place == len(self._stack) - 1 and not element.unseen:
                self._end_run()
                self._nodes[element.node].stop = len(self._nodes)
            self._places[self._stack.pop().tag].pop()

    def _end_run(self) -> None:
        """Flush the buffered text to a leaf node, which inherits the cues of inline elements enclosing the whole run."""
        if self._run and (text := " ".join("".join(self._run).split())):
            leaf = self._add_node(
                self._stack[-1].node, KIND_CODES["text"], self._run_cues
            )
            leaf.stop, leaf.text, leaf.link_chars = (
                len(self._nodes),
                text,
                min(self._run_link_chars, len(text)),
            )
        self._run, self._run_link_chars, self._run_cues = [], 0, -1

    def _add_node(self, parent: int, kind: int, cues: int) -> _Node:
        self._nodes.append(_Node(parent, self._nodes[parent].depth + 1, kind, cues))
        return self._nodes[-1]


@lru_cache(maxsize=4096)
def _compute_cue_mask(*names: str) -> int:
    return sum(
        {
            _WORD_TO_CUE_BIT.get(token.lower(), 0)
            for name in names
            for token in _NAME_PART.findall(name)
        }
    )


def _is_hiding_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return (
        name == "hidden"
        or name == "style"
        and bool(_INVISIBLE_STYLE.search(value or ""))
    )
