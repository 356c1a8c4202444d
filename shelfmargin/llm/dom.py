"""Parse possibly malformed HTML into a tree of block elements and their text."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML tag categories: block-level elements, void elements (no end tag) and prose elements.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# The open elements that each start tag implicitly closes. Every block element also closes an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header label menu nav object select svg video".split()
)
COMMENT_WORDS = frozenset("comment comments replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright disclaimer footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Neutral keywords that only describe an element's position, owner or shape.
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content entry form global inline inner item "
    "items left link links list main page panel post posts primary reader right secondary section site slot stories "
    "text thread top unit user wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|noscript|template|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<!\S)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(
    r"\b(?:has|with|no|tag|category)-\S+|([A-Z]?[a-z]+|[A-Z]+(?![a-z]))"
)
# Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{1000,};?")


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that an element is boilerplate."""

    NONE = 0
    # A class, id or role mixes a boilerplate keyword with other words, as in ``binary-search``.
    FAINT = 1
    # A class, id or role clearly indicates boilerplate, as in ``ad-slot``.
    NAMED = 2
    # The tag itself is boilerplate, or the element is hidden.
    DECLARED = 3


class Node(NamedTuple):
    """A block element, or a run of matching siblings such as the paragraphs of one container."""

    parent: int
    tag: str
    name: str
    mark: int


class Page:
    """A parsed page: ``nodes`` in parent-first order, and ``blocks`` as (node index, text, link text length) tuples."""

    def __init__(self, html: str):
        self.nodes = [Node(-1, "", "", BoilerplateLevel.NONE)]
        self.blocks: list[tuple[int, str, int]] = []
        self._last_child: dict[int, int] = {}
        self._latest: dict[Node, int] = {}
        # Stack of open elements: (tag, node that holds its text, boilerplate level of the enclosing inline elements).
        self._open: list[tuple[str, int, BoilerplateLevel]] = [
            ("", 0, BoilerplateLevel.NONE)
        ]
        self._num_open: Counter = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        parts = _MARKUP.split(html.lstrip("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        name, level = (
            _parse_attributes(tag, attributes)
            if attributes
            else ("", BoilerplateLevel.NONE)
        )
        if tag in BOILERPLATE_TAGS and not (
            tag == "header" and (self._num_open["article"] or self._num_open["main"])
        ):
            level = BoilerplateLevel.DECLARED
        if tag in BLOCK_TAGS:
            self._end_block()
            tags_to_close = ("p", *IMPLICITLY_CLOSED_TAGS.get(tag, ()))
            while (innermost := self.nodes[self._open[-1][1]].tag) in tags_to_close:
                self._end(innermost)
            _, parent, outer_level = self._open[-1]
            self._open.append(
                (
                    tag,
                    self._number(Node(parent, tag, name, max(level, outer_level))),
                    BoilerplateLevel.NONE,
                )
            )
        else:
            _, parent, outer_level = self._open[-1]
            is_code = self._num_open["pre"] or self._num_open["code"]
            self._open.append(
                (tag, parent, outer_level if is_code else max(level, outer_level))
            )
        self._num_open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline end tag never closes a block element."""
        if tag in BLOCK_TAGS:
            self._end_block()
        target_depth = self._num_open[tag] - 1
        while self._num_open[tag] > target_depth >= 0 and (
            tag in BLOCK_TAGS or self._open[-1][0] not in BLOCK_TAGS
        ):
            self._num_open[self._open.pop()[0]] -= 1

    def _number(self, node: Node) -> int:
        sibling = self._latest.get(node)
        if sibling is not None and (
            node.tag in PROSE_TAGS
            or node.name
            and sibling == self._last_child[node.parent]
        ):
            return sibling
        self._latest[node] = self._last_child[node.parent] = len(self.nodes)
        self.nodes.append(node)
        return len(self.nodes) - 1

    def _add_text(self, text: str) -> None:
        if self._open[-1][2] < BoilerplateLevel.NAMED:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REFERENCE.sub("&#0;", text))
                if "&" in text
                else text
            )
            if self._num_open["a"]:
                self._linked += len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0


def _parse_attributes(tag: str, attributes: str) -> tuple[str, BoilerplateLevel]:
    """Return the words in an element's class, id and role, and the boilerplate level from those and its visibility."""
    all_words = set()
    level = (
        BoilerplateLevel.DECLARED
        if _HIDDEN.search(attributes)
        else BoilerplateLevel.NONE
    )
    for attribute, value in _NAME_ATTRIBUTE.findall(attributes):
        # IDs on headings and sections are link anchors named after the topic.
        is_anchor = attribute.lower() == "id" and (
            tag in PROSE_TAGS or tag == "section"
        )
        for name in value.split():
            words = {word.lower() for word in _NAME_WORD.findall(name) if word}
            all_words |= words
            if words & BOILERPLATE_WORDS:
                only_boilerplate = words - LAYOUT_WORDS <= BOILERPLATE_WORDS
                is_comment = bool(words & COMMENT_WORDS)
                is_named = (
                    only_boilerplate and is_comment
                    if is_anchor
                    else only_boilerplate or is_comment
                )
                level = max(
                    level,
                    BoilerplateLevel.NAMED if is_named else BoilerplateLevel.FAINT,
                )
    return " ".join(sorted(all_words)), level


def build_child_lists(nodes: list[Node]) -> list[list[int]]:
    children: list[list[int]] = [[] for _ in nodes]
    for index, node in enumerate(nodes[1:], 1):
        children[node.parent].append(index)
    return children


def inherited(nodes: list[Node], flags: Iterable[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    propagated = list(flags)
    for index, node in enumerate(nodes[1:], 1):
        propagated[index] = propagated[index] or propagated[node.parent]
    return propagated


def subtree_sums(nodes: list[Node], values: Iterable[float]) -> list[float]:
    """Return the sum of ``values`` over each node and its descendants."""
    sums = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        sums[nodes[index].parent] += sums[index]
    return sums
