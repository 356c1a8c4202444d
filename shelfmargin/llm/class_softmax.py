"""A maximum-entropy next-word model with hashed features and a hierarchical softmax over word classes.

A word is predicted as a path of classes and subclasses, with a softmax over ``FANOUT`` branches at each node.
A node's weight rows are selected by hashing the context features together with the node, so each word accesses only
a few rows regardless of vocabulary size. See Goodman, "Classes for fast maximum entropy training", 2001, and
Mikolov et al., "Strategies for training large scale neural network language models", 2011.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np

from shelfmargin.llm import ragged

FANOUT = 8
# A word's class combines its group, such as a language, with its frequency band.
NUM_GROUPS, NUM_BANDS = 8, 64
NUM_CLASSES = NUM_GROUPS * NUM_BANDS

BATCH_SIZE = 2048
# The per-row learning rate is GAIN / (INERTIA + the row's accumulated squared gradients).
GAIN, INERTIA = 1.5, 40.0
MAX_LOG_ODDS = 20
# Tree levels are assigned round-robin to this many sections of the weight table, so active rows fit in the CPU cache.
SECTIONS = 4
# Classes with at least this many words use a uniform prior over their branches.
EVEN_SIZE = 64

_FANOUT_BITS = FANOUT.bit_length() - 1
_WORD_FEATURES = 3
_ONES = np.ones(FANOUT, np.float32)


@dataclass(frozen=True)
class WordClasses:
    """The tree path to every word, stored in a few kilobytes regardless of vocabulary size.

    A word's ID is ``member * NUM_CLASSES + class``. ``choices`` stores each class's path, level by level, as
    ``node * FANOUT + branch``, padded with -1. The path then follows the base-``FANOUT`` digits of ``member``, which is
    less than the class's entry in ``sizes``. ``shares`` holds each node's branch priors (relative frequencies),
    followed by the priors for classes of 1 to ``EVEN_SIZE`` members.
    """

    sizes: np.ndarray
    choices: np.ndarray
    shares: np.ndarray

    @classmethod
    def build(cls, sizes: np.ndarray, frequencies: np.ndarray) -> Self:
        """Build a Huffman tree within each group and then across groups, so frequent classes get short paths."""
        priors, paths = [], [[] for _ in sizes]

        def merge(subtrees: list[tuple[int, list[int]]]) -> list[tuple[int, list[int]]]:
            heap = sorted(subtrees)
            while len(heap) > 1:
                branches = [
                    heapq.heappop(heap)
                    for _ in range((len(heap) - 2) % (FANOUT - 1) + 2)
                ]
                for branch, (_, classes) in enumerate(branches):
                    for class_id in classes:
                        paths[class_id].insert(0, len(priors) * FANOUT + branch)
                total = sum(freq for freq, _ in branches)
                priors.append(
                    [freq / total for freq, _ in branches]
                    + [0] * (FANOUT - len(branches))
                )
                heapq.heappush(
                    heap,
                    (
                        total,
                        [class_id for _, classes in branches for class_id in classes],
                    ),
                )
            return heap

        leaves = [
            (int(frequencies[class_id]), [class_id])
            for class_id in np.flatnonzero(sizes).tolist()
        ]
        groups = (
            merge([leaf for leaf in leaves if leaf[1][0] // NUM_BANDS == group])
            for group in range(NUM_GROUPS)
        )
        merge([root for group in groups for root in group])
        depth = max(map(len, paths))
        choices = np.array(
            [path + [-1] * (depth - len(path)) for path in paths], np.intp
        ).T.copy()
        member_priors = [
            _branch_sizes(size, np.arange(FANOUT)) / size
            for size in range(1, EVEN_SIZE + 1)
        ]
        return cls(sizes, choices, np.array(priors + member_priors, np.float32))

    def levels(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indices, nodes, ``shares`` rows and branches of the words active at each level, top down."""
        members, classes = np.divmod(words, NUM_CLASSES)
        for choices in self.choices:
            codes = choices.take(classes)
            indices = np.flatnonzero(codes >= 0)
            codes = codes.take(indices)
            yield indices, codes >> _FANOUT_BITS, codes >> _FANOUT_BITS, codes & FANOUT - 1
        indices, nodes, sizes = (
            np.arange(len(words)),
            classes + NUM_CLASSES,
            self.sizes.take(classes),
        )
        while len(active := np.flatnonzero(sizes > 1)):
            indices, nodes, sizes, members = (
                column.take(active) for column in (indices, nodes, sizes, members)
            )
            branches = members & FANOUT - 1
            yield indices, nodes, np.minimum(sizes, EVEN_SIZE) + (
                len(self.shares) - EVEN_SIZE - 1
            ), branches
            nodes, sizes, members = (
                nodes * FANOUT + branches,
                _branch_sizes(sizes, branches),
                members >> _FANOUT_BITS,
            )


@dataclass(frozen=True)
class Events:
    """Target words and their contexts: short hashes of the previous two words and the ``groups`` of the last four."""

    word: np.ndarray
    last: np.ndarray
    second_last: np.ndarray
    groups: np.ndarray

    def take(self, index: np.ndarray) -> Self:
        return Events(*(column.take(index) for column in vars(self).values()))

    def keys(self) -> np.ndarray:
        context = (
            self.groups.astype(np.uint64) << 32
            | self.second_last.astype(np.uint32) << 16
            | self.last
        )
        return ragged.mix64(self.word) + context

    def features(self) -> np.ndarray:
        """Return hashed bigram, trigram, skip-bigram and group 5-gram features. Only the top level uses the 5-gram."""
        contexts = (
            self.last,
            self.second_last.astype(np.uint32) << 16 | self.last,
            self.second_last,
            self.groups,
        )
        return np.stack(
            [
                _hash(context.astype(np.int64) + (idx << 32))
                for idx, context in enumerate(contexts, 1)
            ]
        )


@dataclass(frozen=True)
class _Batch:
    """A minibatch at one tree level: event indices, weight rows per feature, branch priors and flat target indices."""

    events: np.ndarray
    rows: np.ndarray
    shares: np.ndarray
    taken: np.ndarray

    def odds(self, weights: np.ndarray) -> np.ndarray:
        odds = reduce(np.add, weights.take(self.rows, axis=0))
        np.exp(odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=odds), out=odds)
        return np.multiply(odds, self.shares, out=odds)


@dataclass(frozen=True)
class Softmax:
    """A hierarchical softmax. ``weights`` has a power-of-two row count. Zero weights predict the class frequencies."""

    classes: WordClasses
    weights: np.ndarray

    def log_probabilities(self, events: Events) -> np.ndarray:
        """Return the log10 probability of each word given its context."""
        order, offsets = _sort_and_group(events.keys())
        distinct = events.take(order.take(offsets[:-1]))
        probs = np.ones(len(distinct.word))
        for batch in self._batches(distinct):
            odds = batch.odds(self.weights)
            probs[batch.events] *= odds.take(batch.taken) / (odds @ _ONES)
        scores = np.empty(len(order))
        scores[order] = np.log10(probs).repeat(np.diff(offsets))
        return scores

    def learn(self, events: Events) -> np.ndarray:
        """Run one epoch of minibatch gradient descent in place and return each row's accumulated squared gradients."""
        shuffled, sample_weights = _shuffle_and_downsample(events)
        squared_grads = np.zeros(len(self.weights), np.float32)
        for batch in self._batches(shuffled):
            gradient = batch.odds(self.weights)
            weight = sample_weights.take(batch.events)
            gradient /= (gradient @ _ONES)[:, None]
            gradient.ravel()[batch.taken] -= 1

            rows = batch.rows.ravel()
            np.add.at(
                squared_grads,
                rows,
                np.tile(weight * (gradient * gradient @ _ONES), len(batch.rows)),
            )
            rates = -GAIN * weight / (INERTIA + squared_grads.take(batch.rows))
            _scatter_add_rows(
                self.weights,
                rows,
                (rates.repeat(FANOUT, axis=1) * gradient.ravel()).reshape(-1, FANOUT),
            )
        return squared_grads

    def _batches(self, events: Events) -> Iterator[_Batch]:
        features = events.features()
        row_starts = np.arange(0, FANOUT * BATCH_SIZE, FANOUT)
        section_size = len(self.weights) // SECTIONS
        for level, (indices, nodes, prior_rows, branches) in enumerate(
            self.classes.levels(events.word)
        ):
            for start in range(0, len(indices), BATCH_SIZE):
                batch = slice(start, start + BATCH_SIZE)
                hashes = features.take(indices[batch], axis=1) + _hash(nodes[batch])
                rows = (
                    (hashes & section_size - 1) + level % SECTIONS * section_size
                ).astype(np.intp)
                targets = row_starts[: rows.shape[1]] + branches[batch]
                yield _Batch(
                    indices[batch],
                    rows,
                    self.classes.shares.take(prior_rows[batch], axis=0),
                    targets,
                )
            features = features[:_WORD_FEATURES]


def _shuffle_and_downsample(events: Events) -> tuple[Events, np.ndarray]:
    """Shuffle events deterministically by hash, downsampling n duplicates to floor(sqrt(n)) weighted copies."""
    keys = events.keys()
    order, offsets = _sort_and_group(keys)
    counts = np.diff(offsets)
    copies = np.sqrt(counts).astype(np.int64)
    sources = order.take(offsets[:-1]).repeat(copies)
    copy_indices = ragged.concat_ranges(np.zeros_like(copies), copies).view(np.uint64)
    order = np.argsort(
        ragged.mix64(keys.take(sources) + copy_indices * ragged.HASH_MULTIPLIER)
    )
    return events.take(sources.take(order)), (counts / copies).astype(
        np.float32
    ).repeat(copies).take(order)


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the offsets of each run of equal keys in sorted order."""
    order = np.argsort(keys)
    return order, ragged.run_offsets(keys.take(order))


def _branch_sizes(sizes: np.ndarray | int, branches: np.ndarray) -> np.ndarray:
    return (sizes - branches + FANOUT - 1) >> _FANOUT_BITS


def _hash(values: np.ndarray) -> np.ndarray:
    """Reduce 64-bit integers to 24 bits with Fibonacci hashing."""
    return (values.view(np.uint64) * ragged.HASH_MULTIPLIER >> 40).astype(np.int32)


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to the given rows in place. Viewing float pairs as complex numbers halves the scatter cost."""
    for column, pairs in zip(matrix.view(np.complex64).T, updates.view(np.complex64).T):
        np.add.at(column, rows, pairs)
