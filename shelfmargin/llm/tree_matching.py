"""Simple tree matching: the maximum-weight mapping between two trees that preserves parents and sibling order.

See Yang, "Identifying syntactic differences between two programs", 1991. To handle trees of any shape, identical
subtrees are scored once, traversal is iterative, and siblings are aligned in linear memory with Hirschberg's algorithm.
"""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np

from shelfmargin.llm.dom import Node, build_child_lists

# Only elements with the same tag and mark can match. A match has weight 1, or this weight if the names are also equal.
SAME_NAME_WEIGHT = 4

WeightFn = Callable[[int, int], int]


def align(nodes: list[Node], template: list[Node]) -> dict[int, int]:
    """Map the index of each matched node to the index of its template node."""
    subtree_index = _SubtreeIndex()
    children = build_child_lists(nodes)
    template_children = build_child_lists(template)
    subtree_ids = subtree_index.number(nodes, children)
    template_subtree_ids = subtree_index.number(template, template_children)
    alignments = subtree_index.pair_children(subtree_ids[0], template_subtree_ids[0])
    matched = [(0, 0)]
    for node_idx, template_idx in matched:
        child_pairs = alignments[
            subtree_ids[node_idx], template_subtree_ids[template_idx]
        ]
        matched += [
            (children[node_idx][left], template_children[template_idx][right])
            for left, right in child_pairs
        ]
    return dict(matched)


class _SubtreeIndex:
    """Index of distinct subtrees, with IDs assigned bottom-up so that children precede their parents."""

    def __init__(self):
        self._numbers: dict[tuple[Node, tuple[int, ...]], int] = {}

    def number(self, nodes: list[Node], children: list[list[int]]) -> list[int]:
        subtree_ids = [0] * len(nodes)
        for idx in reversed(range(len(nodes))):
            subtree_key = nodes[idx]._replace(parent=0), tuple(
                subtree_ids[child] for child in children[idx]
            )
            subtree_ids[idx] = self._numbers.setdefault(subtree_key, len(self._numbers))
        return subtree_ids

    def pair_children(
        self, *roots: int
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return the matched child indices for each pair of compatible subtrees reachable from the roots."""
        nodes, children = zip(*self._numbers)
        reachable, pending = {roots}, [roots]
        while pending:
            left, right = pending.pop()
            candidates = (
                zip(children[left], children[right])
                if left == right
                else product(set(children[left]), set(children[right]))
            )
            compatible = {
                (a, b)
                for a, b in candidates
                if (nodes[a].tag, nodes[a].mark) == (nodes[b].tag, nodes[b].mark)
            }
            pending += compatible - reachable
            reachable |= compatible
        weights, alignments = {}, {}
        for left, right in sorted(reachable):
            child_pairs = alignments[left, right] = _align_subtrees(
                children[left], children[right], lambda *pair: weights.get(pair, 0)
            )
            root_weight = (
                SAME_NAME_WEIGHT if nodes[left].name == nodes[right].name else 1
            )
            weights[left, right] = root_weight + sum(
                weights[children[left][a], children[right][b]] for a, b in child_pairs
            )
        return alignments


def _align_subtrees(
    left: Sequence[int], right: Sequence[int], weight_fn: WeightFn
) -> list[tuple[int, int]]:
    """Return the index pairs of the maximum-weight order-preserving alignment.

    Assumes that a subtree scores highest against an identical subtree.
    """
    if left == right:
        return [(idx, idx) for idx in range(len(left))]
    if not (left and right):
        return []
    if len(left) == 1:
        weights = [weight_fn(left[0], subtree_id) for subtree_id in right]
        return [(0, weights.index(max(weights)))] if any(weights) else []
    mid = len(left) // 2
    forward = _alignment_scores(left[:mid], right, weight_fn)
    backward = _alignment_scores(left[mid:][::-1], right[::-1], weight_fn)
    split = int((forward + backward[::-1]).argmax())
    suffix_pairs = _align_subtrees(left[mid:], right[split:], weight_fn)
    return _align_subtrees(left[:mid], right[:split], weight_fn) + [
        (mid + a, split + b) for a, b in suffix_pairs
    ]


def _alignment_scores(
    left: Sequence[int], right: Sequence[int], weight_fn: WeightFn
) -> np.ndarray:
    """Return the best alignment score of ``left`` against each prefix of ``right``."""
    (unique_ids, inverse), scores = np.unique(right, return_inverse=True), np.zeros(
        len(right) + 1, np.int64
    )
    for left_id in left:
        weights = np.array(
            [weight_fn(left_id, right_id) for right_id in unique_ids.tolist()]
        )[inverse]
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weights)
        )
    return scores
