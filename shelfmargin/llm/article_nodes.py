"""Identify the article nodes of a page layout, using per-slot text statistics across the host's pages.

Slots with recurring text are treated as template regardless of markup. Among the varying slots, the article is located
by its headline and concentration of prose. Names such as ``sidebar`` are only a boilerplate hint, which either signal
can override.
"""

from functools import cached_property
from itertools import accumulate
from operator import sub
from typing import NamedTuple

from shelfmargin.llm.dom import (
    COMMENT_WORDS,
    PROSE_TAGS,
    BoilerplateLevel,
    Node,
    build_child_lists,
    inherited,
    subtree_sums,
)

# Text ratios above which a slot is classified as template or as a link list, respectively.
MAX_RECURRING_RATIO = 0.8
MAX_LINK_DENSITY = 0.6
# Share of the varying text a child needs for the search to descend into it, with and without a headline, respectively.
HEADED_SHARE, DOMINANT_SHARE = 0.1, 0.6
# A headline with fewer text blocks than this is treated as a lead, with the article body still to follow.
BODY_BLOCKS = 2

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class SlotStats(NamedTuple):
    """A node's total and linked character counts across pages, blocks per page, and its slot's recurring text ratio."""

    chars: int
    linked: int
    blocks: float
    recurring: float

    @property
    def is_links(self) -> bool:
        return self.linked > MAX_LINK_DENSITY * self.chars

    @property
    def recurs(self) -> bool:
        return self.recurring > MAX_RECURRING_RATIO


def article_nodes(nodes: list[Node], slots: list[SlotStats]) -> list[bool]:
    return _Layout(nodes, slots).content()


class _Layout:
    """Per-node features of a page layout. All lists are indexed by node."""

    def __init__(self, nodes: list[Node], slots: list[SlotStats]):
        self.nodes = nodes
        self.slots = slots
        self.children = build_child_lists(nodes)
        self.numbers = range(len(nodes))
        self.in_main, self.in_article = (
            inherited(nodes, (n.tag == tag for n in nodes))
            for tag in ("main", "article")
        )

    def content(self) -> list[bool]:
        roots = self._roots()
        articles = [root for root in roots if self.nodes[root].tag == "article"]
        if self.headline and not any(self.titled[article] for article in articles):
            lead = range(self.headline + 1, min(articles, default=0))
            roots.update([self.headline], (idx for idx in lead if self.own_mass[idx]))
        selected = inherited(self.nodes, (idx in roots for idx in self.numbers))
        # Any <article> elements that are not the main content are comments or teasers.
        if self.mass[0] and not articles:
            selected = [
                is_selected and not in_article
                for is_selected, in_article in zip(selected, self.in_article)
            ]
        return [
            selected[idx] and self.candidates[idx] and self._belongs(idx)
            for idx in self.numbers
        ]

    @cached_property
    def named(self) -> list[bool]:
        """Whether the node or an ancestor has an explicit boilerplate name."""
        return inherited(
            self.nodes, (node.mark == BoilerplateLevel.NAMED for node in self.nodes)
        )

    @cached_property
    def varying(self) -> list[bool]:
        """Whether the node's text varies across pages.

        Plain prose in an ``article`` element counts even if it recurs, as on a host with many near-duplicate pages.
        """
        landmarks = subtree_sums(
            self.nodes, (node.tag in ("h1", "main") for node in self.nodes)
        )
        # Some sites wrap the entire page in a form.
        wrappers = (
            node.tag == "form" and count for node, count in zip(self.nodes, landmarks)
        )
        declared = (
            node.mark == BoilerplateLevel.DECLARED and not is_wrapper
            for node, is_wrapper in zip(self.nodes, wrappers)
        )
        visible = [
            bool(slot.chars) and not hidden
            for slot, hidden in zip(self.slots, inherited(self.nodes, declared))
        ]
        varying = [
            is_visible
            and (
                not slot.recurs
                or in_article
                and node.tag in PROSE_TAGS
                and not (node.name or slot.is_links)
            )
            for node, slot, is_visible, in_article in zip(
                self.nodes, self.slots, visible, self.in_article
            )
        ]
        flagged = inherited(
            self.nodes,
            (
                node.mark == BoilerplateLevel.NAMED and not count
                for node, count in zip(self.nodes, landmarks)
            ),
        )
        return (
            varying
            if any(
                varies and not is_flagged
                for varies, is_flagged in zip(varying, flagged)
            )
            else visible
        )

    @cached_property
    def headline(self) -> int | None:
        """Index of the most likely headline ``h1``. A linked ``h1`` inside boilerplate is skipped as the site name."""
        varying_h1s = (
            idx
            for idx in self.numbers
            if self.varying[idx] and self.nodes[idx].tag == "h1"
        )
        headlines = (
            idx
            for idx in varying_h1s
            if not (self.named[idx] and self.slots[idx].is_links)
        )
        return min(
            headlines,
            key=lambda i: (self.named[i], not self.in_main[i], not self.in_article[i]),
            default=None,
        )

    @cached_property
    def headed(self) -> list[float]:
        """Whether the node is or contains the headline."""
        return subtree_sums(self.nodes, (idx == self.headline for idx in self.numbers))

    @cached_property
    def candidates(self) -> list[bool]:
        """Whether the node has varying text and is not excluded by a boilerplate name."""
        chars = [slot.chars * varies for slot, varies in zip(self.slots, self.varying)]
        unlinked = [
            count and count - slot.linked for count, slot in zip(chars, self.slots)
        ]
        total_prose = sum(
            chars[i]
            for i in self.numbers
            if self.nodes[i].tag in PROSE_TAGS or not self.named[i]
        )
        body_chars = subtree_sums(
            self.nodes,
            (count * _is_body(node) for count, node in zip(unlinked, self.nodes)),
        )
        text_chars = subtree_sums(self.nodes, unlinked)
        contains_main = subtree_sums(
            self.nodes, (node.tag == "main" for node in self.nodes)
        )
        in_headline_parent = inherited(
            self.nodes, (self.headline in children for children in self.children)
        )

        def is_boilerplate(idx: int) -> bool:
            node = self.nodes[idx]
            if not node.mark or self.headed[idx] or contains_main[idx]:
                return False
            is_dominant = (
                2 * body_chars[idx] > total_prose
                or body_chars[idx] == body_chars[0] > text_chars[0] / 2
            )
            if node.mark == BoilerplateLevel.FAINT:
                in_content_area = (
                    self.in_article[idx] or self.in_main[idx] or in_headline_parent[idx]
                )
                in_flow = in_content_area and (body_chars[idx] or node.tag in _HEADINGS)
                return not (
                    in_flow or is_dominant or 2 * text_chars[idx] > text_chars[0]
                )
            # Comments are often longer than the article, so they count as content only if there is no other text.
            is_comment = not COMMENT_WORDS.isdisjoint(node.name.split())
            return not is_dominant or is_comment and text_chars[idx] < text_chars[0]

        boilerplate = inherited(self.nodes, map(is_boilerplate, self.numbers))
        return [
            varies and not excluded
            for varies, excluded in zip(self.varying, boilerplate)
        ]

    @cached_property
    def own_mass(self) -> list[int]:
        return [
            slot.chars * (eligible and not slot.is_links)
            for slot, eligible in zip(self.slots, self.candidates)
        ]

    @cached_property
    def mass(self) -> list[float]:
        """Number of content characters in the node's subtree."""
        return subtree_sums(self.nodes, self.own_mass)

    @cached_property
    def titled(self) -> list[float]:
        return self._mass_in(_HEADINGS)

    @cached_property
    def with_prose(self) -> list[float]:
        return self._mass_in(PROSE_TAGS)

    @cached_property
    def before(self) -> list[tuple[float, float]]:
        """Prefix sums of non-heading blocks and content characters over the preceding nodes."""
        counts = (
            (slot.blocks * (chars > 0 and node.tag not in _HEADINGS), chars)
            for node, slot, chars in zip(self.nodes, self.slots, self.own_mass)
        )
        return list(
            accumulate(
                counts, lambda acc, x: (acc[0] + x[0], acc[1] + x[1]), initial=(0, 0)
            )
        )

    @cached_property
    def among_paragraphs(self) -> list[bool]:
        """Whether the node is a container with paragraphs, or a prose element inside one."""
        mask = [self._has_paragraphs(idx, 0) for idx in self.numbers]
        for idx, node in enumerate(self.nodes):
            if node.tag in PROSE_TAGS:
                mask[idx] = mask[node.parent]
        return mask

    def _mass_in(self, tags: frozenset[str]) -> list[float]:
        return subtree_sums(
            self.nodes,
            (
                chars * (node.tag in tags)
                for chars, node in zip(self.own_mass, self.nodes)
            ),
        )

    def _belongs(self, idx: int) -> bool:
        """Accept a link-heavy node only if it is the headline, is in an ``article`` or follows body paragraphs."""
        if not self.slots[idx].is_links or self.in_article[idx] or idx == self.headline:
            return True
        return (
            self.nodes[idx].tag in PROSE_TAGS
            and self.among_paragraphs[idx]
            and self.before[idx][1] > 0
        )

    def _roots(self) -> set[int]:
        """Return the ``article`` elements, falling back to the main container of varying text and its continuations.

        Comments can be longer than the article, so a container with the headline and some text outranks a larger one.
        """
        nodes, chars = self.nodes, self.mass
        root = max(
            (i for i in self.numbers if nodes[i].tag == "main" and chars[i]),
            key=chars.__getitem__,
            default=0,
        )
        if articles := self._articles(root):
            return articles
        continuations = set()
        while not self._has_paragraphs(root, HEADED_SHARE):
            containers = [
                child
                for child in self.children[root]
                if nodes[child].tag not in PROSE_TAGS
            ]
            dominant = [
                child
                for child in containers
                if chars[child] > DOMINANT_SHARE * chars[root]
            ]
            # Double the threshold next to a paragraph container: a headline plus byline or summary is not the article.
            share = HEADED_SHARE * (
                1
                + any(self._has_paragraphs(child, DOMINANT_SHARE) for child in dominant)
            )
            headed = [
                i
                for i in containers
                if self.headed[i]
                and chars[i] - chars[self.headline] > share * chars[root]
            ]
            if not (headed or dominant):
                break
            siblings, root = self.children[root], (headed or dominant)[0]
            continuations.update(
                idx
                for idx in siblings
                if idx != root and chars[idx] and self._continues(idx, root)
            )
        return {root, *continuations}

    def _articles(self, root: int) -> set[int]:
        """Return the primary ``article`` element, its sibling articles and those with headings in the same ``main``.

        Multiple articles without headings that follow a headline and its body are ignored as comments or teasers.
        """
        in_root = inherited(self.nodes, (idx == root for idx in self.numbers))
        articles = [
            idx
            for idx in self.numbers
            if self.nodes[idx].tag == "article" and self.mass[idx]
        ]
        if not (
            articles := [
                idx for idx in articles if in_root[idx] or self.in_article[root]
            ]
        ):
            return set()
        primary = max(articles, key=lambda idx: (self.headed[idx], self.mass[idx]))
        if self.headline and len(articles) > 1 and not self.titled[primary]:
            blocks, chars = map(
                sub, self.before[articles[0]], self.before[self.headline]
            )
            if blocks >= BODY_BLOCKS and 2 * chars > self.mass[primary]:
                return set()
        return {
            i
            for i in articles
            if self.nodes[i].parent == self.nodes[primary].parent
            or root
            and self.titled[i]
        }

    def _has_paragraphs(self, idx: int, min_share: float) -> bool:
        paragraphs = (
            child for child in self.children[idx] if self.nodes[child].tag == "p"
        )
        return any(
            self.mass[child] > min_share * self.mass[idx] for child in paragraphs
        )

    def _continues(self, sibling: int, root: int) -> bool:
        if self.nodes[sibling].tag == self.nodes[root].tag == "section":
            return True
        if sibling < root:
            return self.with_prose[sibling] > 0 or not self.headed[root]
        # Repeated containers are the body if only a lead precedes them, and comments if they follow a full article.
        blocks, chars = self.before[sibling]
        follows_lead = (
            blocks < BODY_BLOCKS or self.in_main[sibling] and self.mass[sibling] > chars
        )
        return follows_lead or not self._is_boxes(sibling)

    def _is_boxes(self, idx: int) -> bool:
        """Return whether the node wraps two or more matching containers, with no headings or surrounding text."""
        while not (self.own_mass[idx] or self.titled[idx]):
            entries = [child for child in self.children[idx] if self.mass[child]]
            if len(entries) > 1:
                distinct_nodes = {self.nodes[entry] for entry in entries}
                return len(distinct_nodes) == 1 and distinct_nodes.pop().tag in (
                    "div",
                    "article",
                )
            (idx,) = entries
        return False


def _is_body(node: Node) -> bool:
    return node.tag in PROSE_TAGS and node.tag not in _HEADINGS
