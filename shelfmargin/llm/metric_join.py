"""Exact set similarity self-join by recursive partitioning of the Jaccard metric space.

Pivots partition a *region* into Voronoi cells. By the triangle inequality, a set can have a match in another cell only
if that cell's pivot is at most twice the join radius farther from it than its own. Such sets are replicated into the
*window* between the two cells, a region with a left and a right side. Cells and windows are joined recursively, first
by Spark and then within a task, and each pair is evaluated in at most one region. See Jacox and Samet, "Metric space
similarity joins", 2008, and Silva and Reed, "Exploiting MapReduce-based similarity joins", 2012.

Pivots cannot separate a cluster of near-duplicates. Sets within half the radius of the pivots' consensus set are all
linked, again by the triangle inequality, and are never compared. When link counts are not needed, a dense region is
instead swept from its centre outwards, skipping sets that are already connected. Any other region that pivots fail to
shrink is randomly partitioned into sufficiently small cells.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from fractions import Fraction
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from shelfmargin.llm import ragged
from shelfmargin.llm.corpus import Workspace
from shelfmargin.llm.texts import Texts
from shelfmargin.operators.joins import lookup

REGION_ITEMS = 1 << 20
LEAF_PAIRS = 256 * 256
NUM_PIVOTS = 8
MAX_CELLS = 64

# A member's join side. _ANY pairs with every other member, and _LEFT and _RIGHT with the opposite side. _LINKED needs
# no comparisons, as it is known to be connected to all members. _CROWD is a left side that is known to be connected.
_ANY, _LEFT, _RIGHT, _LINKED, _CROWD = range(5)
# Number of sets in a dense region that are compared against the rest per batch.
_STRIP_SIZE = 32
# Fixed overhead per member, measured in items, so that regions of tiny sets are also bounded.
_MEMBER_ITEMS = 64
_MEMBER_SCHEMA = (
    "region string, side byte, parent_size long, node long, weight long, items binary"
)
_LINK_SCHEMA = "node long, label long, links long"
_MATRIX_CELLS = 1 << 22
_NO_PARENT = 1 << 60


@dataclass(frozen=True)
class Sets:
    """Sets of 64-bit items, stored as a flat array with offsets."""

    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        packed = Texts.of(column)
        return cls(packed.data.view(np.uint64), packed.offsets // 8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        return Texts(self.items.view(np.uint8), 8 * self.offsets).to_arrow()

    def take(self, index: np.ndarray) -> Self:
        sizes = self.sizes[index]
        return Sets(
            self.items[ragged.concat_ranges(self.offsets[index], sizes)],
            ragged.lengths_to_offsets(sizes),
        )

    def overlap(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and ``other``."""
        self_ids, other_ids = np.split(
            ragged.dense_ids(np.concatenate((self.items, other.items))),
            [len(self.items)],
        )
        shared = np.bincount(other_ids, minlength=len(self_ids) + 1) > 0
        shared[self_ids.max(initial=-1) + 1 :] = False
        columns = np.where(shared, np.cumsum(shared) - 1, -1)
        num_columns = int(shared.sum())
        intersection = np.zeros((len(self), len(other)), np.int64)
        chunk_size = max(_MATRIX_CELLS // (len(self) + len(other)), 1)
        for start in range(0, num_columns, chunk_size):
            chunk = range(start, min(start + chunk_size, num_columns))
            product = (
                self._incidence(columns[self_ids], chunk)
                @ other._incidence(columns[other_ids], chunk).T
            )
            intersection += product.astype(np.int64)
        return intersection, self.sizes[:, None] + other.sizes - intersection

    def _incidence(self, columns: np.ndarray, chunk: range) -> np.ndarray:
        in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
        matrix = np.zeros((len(self), len(chunk)), np.float32)
        matrix[
            ragged.parent_indices(self.offsets)[in_chunk],
            columns[in_chunk] - chunk.start,
        ] = 1
        return matrix


@dataclass(frozen=True)
class _RegionStats:
    """A region's total and per-side member counts. ``few_enough`` is the target number of members per side."""

    size: int
    lefts: int
    rights: int
    parent_size: int
    few_enough: float

    @property
    def resists_pivots(self) -> bool:
        """Whether the previous split barely shrank the region, or its sides are heavily imbalanced."""
        smaller, larger = sorted((self.lefts, self.rights))
        return 4 * self.size > 3 * self.parent_size or larger > NUM_PIVOTS * smaller

    def deal(
        self, sides: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign members to random cells, with headroom for variance, and mark all opposite cells as candidates."""
        cell_counts = (
            math.ceil(1.15 * count / self.few_enough)
            for count in (self.lefts, self.rights)
        )
        left, right = (min(count, MAX_CELLS) for count in cell_counts)
        num_cells = np.where(sides == _RIGHT, right, left)
        num_opposite = np.where(sides == _RIGHT, left, right)
        return (uniforms[:, 0] * num_cells).astype(np.int64), np.arange(
            MAX_CELLS
        ) < num_opposite[:, None]


def join_regions(
    members: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
    count_links: bool = True,
    region_items: int = REGION_ITEMS,
    leaf_pairs: int = LEAF_PAIRS,
) -> DataFrame:
    """Link the members of each ``region`` whose non-empty ``items`` sets have a similarity of at least ``threshold``.

    Each member has a unique ``node`` id and a ``weight`` that it contributes to its neighbours' link counts. Pairs are
    not returned, as their number can be quadratic. Each linked node gets one or more rows whose ``links`` sum to the
    total weight of its neighbours. Nodes are connected by links if and only if they are connected through shared
    ``label`` values. Without ``count_links``, only the labels are valid.

    Each task joins at most about ``region_items`` items and compares at most ``leaf_pairs`` pairs at once.
    """
    join = _Join(threshold, count_links, leaf_pairs)
    results = []
    initial_cols = {"side": lit(_ANY).cast("byte"), "parent_size": lit(_NO_PARENT)}
    regions = workspace.keep(
        members.withColumns({"region": col("region").cast("string"), **initial_cols})
    )
    for depth in itertools.count():
        large = workspace.keep(
            _compute_region_stats(regions).filter(
                (col("load") > region_items) & (col("size") > NUM_PIVOTS)
            )
        )
        finished = large.isEmpty()
        small = regions if finished else lookup(regions, large, "region", "left_anti")
        results.append(
            small.groupBy("region").applyInArrow(
                lambda region: join.within_task(region), _LINK_SCHEMA
            )
        )
        if finished:
            return reduce(DataFrame.unionByName, results)
        children = workspace.keep(
            _split_regions(regions, large, join, region_items, seed=depth)
        )
        results.append(_link_all_pairs(children.filter(col("side") == _LINKED)))
        regions = children.filter(col("side") != _LINKED)


def _compute_region_stats(regions: DataFrame) -> DataFrame:
    return regions.groupBy("region").agg(
        F.count("*").alias("size"),
        count_if(col("side") != _RIGHT).alias("lefts"),
        count_if(col("side").isin(_ANY, _RIGHT)).alias("rights"),
        F.sum(length("items") / 8 + _MEMBER_ITEMS).alias("load"),
    )


def _split_regions(
    regions: DataFrame, large: DataFrame, join: "_Join", region_items: int, seed: int
) -> DataFrame:
    """Split each large region across tasks with the same pivots. Skip windows with an empty side, which have no pairs."""
    joinable = large.filter((col("lefts") > 0) & (col("rights") > 0))
    load_factor = col("load") / region_items
    # Partitions are sized below task capacity, because each member is written once for every window it belongs to.
    # Partitions in which a connected cluster may grow are larger, since each member then has more chances to join it.
    may_grow = expr(
        f"{not join.count_links} AND lefts + rights = 2 * size AND 4 * size <= 3 * parent_size"
    )
    num_partitions = ceil(load_factor * when(may_grow, 1).otherwise(NUM_PIVOTS))
    sizing_cols = {"parts": num_partitions, "few_enough": col("size") / load_factor / 2}
    members = lookup(regions, joinable, "region", "inner").withColumns(sizing_cols)
    member_hash = xxhash64("region", "node")
    rank = row_number().over(Window.partitionBy("region").orderBy(member_hash, "node"))
    pivots = (
        members.withColumn("rank", rank).filter(col("rank") <= NUM_PIVOTS).drop("rank")
    )
    partitioned = members.withColumns(
        {"is_pivot": lit(False), "part": pmod(member_hash, "parts")}
    ).unionByName(
        pivots.withColumns(
            {"is_pivot": lit(True), "part": explode(sequence(lit(0), col("parts") - 1))}
        )
    )
    return partitioned.groupBy("region", "part").applyInArrow(
        lambda part: join.split_part(part, seed), _MEMBER_SCHEMA
    )


def _link_all_pairs(members: DataFrame) -> DataFrame:
    clusters = members.groupBy("region").agg(
        F.min("node").alias("label"), F.sum("weight").alias("total")
    )
    linked = lookup(
        members.select("region", "node", "weight"), clusters, "region", "inner"
    )
    return linked.select("node", "label", (col("total") - col("weight")).alias("links"))


@dataclass(frozen=True)
class _Join:
    threshold: Fraction
    count_links: bool
    leaf_pairs: int

    def within_task(self, region: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same labels regardless of input row order.
        region = region.sort_by("node")
        sets = Sets.of(region["items"])
        nodes = region["node"].to_numpy()
        weights = region["weight"].to_numpy()
        labels = np.arange(len(sets))
        links = np.zeros(len(sets), np.int64)
        cluster = np.flatnonzero(region["side"].to_numpy() == _CROWD)
        _union_pairs(labels, cluster, cluster[:1].repeat(len(cluster)))
        pending = [(np.arange(len(sets)), region["side"].to_numpy(), _NO_PARENT, -1)]
        while pending:
            members, sides, parent_size, seed = pending.pop()
            left = members[sides != _RIGHT]
            right = members[(sides == _ANY) | (sides == _RIGHT)]
            if sides[0] == _LINKED:
                links[members] += weights[members].sum() - weights[members]
                _union_pairs(labels, members, np.full(len(members), members[0]))
            elif len(left) * len(right) <= self.leaf_pairs:
                similar = self._compare(sets, left, right, labels)
                similar = np.triu(similar, 1) if sides[0] == _ANY else similar
                links[left] += similar @ weights[right]
                links[right] += weights[left] @ similar
            else:
                uniforms = _deterministic_uniforms(nodes[members], seed)
                member_sets = sets.take(members)
                pivots = member_sets.take(np.argsort(uniforms[:, 1])[:NUM_PIVOTS])
                stats = _RegionStats(
                    len(members),
                    len(left),
                    len(right),
                    parent_size,
                    math.sqrt(self.leaf_pairs),
                )
                if not self.count_links and (
                    stats.resists_pivots or self._is_dense(pivots)
                ):
                    self._sweep(sets, left, right, pivots, labels)
                    continue
                for _, index, new_sides in self._split(
                    member_sets, sides, pivots, stats, uniforms
                ):
                    pending.append((members[index], new_sides, len(members), seed - 1))
        linked = np.bincount(labels)[labels] > 1
        return pa.table(
            {
                "node": nodes[linked],
                "label": nodes[labels[linked]],
                "links": links[linked],
            }
        )

    def split_part(self, part: pa.Table, seed: int) -> pa.Table:
        is_pivot = part["is_pivot"].to_numpy()
        members = part.filter(~is_pivot)
        pivots = Sets.of(part.filter(is_pivot).sort_by("node")["items"])
        region = part["region"][0].as_py()
        stats = _RegionStats(
            *(part[field.name][0].as_py() for field in fields(_RegionStats))
        )
        sides = members["side"].to_numpy()
        uniforms = _deterministic_uniforms(members["node"].to_numpy(), seed)
        region_ids, row_indices, new_sides = [], [], []
        for child, index, child_sides in self._split(
            Sets.of(members["items"]), sides, pivots, stats, uniforms
        ):
            region_ids += [f"{region}/{child}"] * len(index)
            row_indices += index.tolist()
            new_sides += child_sides.tolist()
        return (
            members.select(["node", "weight", "items"])
            .take(pa.array(row_indices, pa.int64()))
            .append_column("region", pa.array(region_ids, pa.string()))
            .append_column("side", pa.array(new_sides, pa.int8()))
            .append_column(
                "parent_size", pa.array(np.full(len(row_indices), stats.size))
            )
        )

    def _split(
        self,
        sets: Sets,
        sides: np.ndarray,
        pivots: Sets,
        stats: _RegionStats,
        uniforms: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the id, member indices and sides of each child region. ``sets`` may be any subset of the region."""
        if (sides == _ANY).all() and (
            in_cluster := self._crowd(sets, pivots, stats)
        ) is not None:
            member = np.tile(np.arange(len(sets)), 2)
            child = np.concatenate((in_cluster, np.full(len(sets), 2)))
            side = np.concatenate(
                (
                    np.where(in_cluster, _LINKED, _ANY),
                    np.where(in_cluster, _CROWD, _RIGHT),
                )
            )
        else:
            use_random_split = stats.resists_pivots or self._is_dense(pivots)
            cells, candidate_mask = (
                stats.deal(sides, uniforms)
                if use_random_split
                else self._cells(sets, pivots, uniforms)
            )
            member, other_cell = np.nonzero(candidate_mask)
            cell, side = cells[member], sides[member]
            side = np.where(
                side == _ANY,
                np.select(
                    [cell < other_cell, cell > other_cell], [_LEFT, _RIGHT], _ANY
                ),
                side,
            )
            child = np.where(
                side == _RIGHT,
                other_cell * MAX_CELLS + cell,
                cell * MAX_CELLS + other_cell,
            )
        order = np.argsort(child, kind="stable")
        for indices in np.split(order, ragged.run_offsets(child[order]))[1:-1]:
            yield child[indices[0]], member[indices], side[indices]

    def _cells(
        self, sets: Sets, pivots: Sets, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's nearest pivot, breaking ties randomly, and a mask of the cells that may hold matches."""
        distances = 1 - np.divide(*sets.overlap(pivots))
        max_distance = (
            distances.min(axis=1, keepdims=True) + 2 * float(1 - self.threshold) + 1e-9
        )
        return (
            np.argmin(distances + 1e-10 * uniforms[:, : len(pivots)], axis=1),
            distances <= max_distance,
        )

    def _is_dense(self, pivots: Sets) -> bool:
        """Check whether most pivots fall in each other's windows, which would put nearly every member in all windows."""
        return (
            _meets_threshold(2 * self.threshold - 1, *pivots.overlap(pivots)).mean()
            > 0.75
        )

    def _crowd(
        self, sets: Sets, pivots: Sets, stats: _RegionStats
    ) -> np.ndarray | None:
        """Return a mask of the sets that need no pairwise comparison, or None if the pivots suggest no large cluster."""
        centre = _consensus_set(pivots)
        clique_threshold = (1 + self.threshold) / 2
        if not self.count_links and self._is_dense(pivots) and not stats.resists_pivots:
            central_pivot = pivots.take(
                np.divide(*pivots.overlap(centre)).argmax(axis=0)
            )
            combined = Sets.of(
                pa.concat_arrays([central_pivot.to_arrow(), sets.to_arrow()])
            )
            indices = np.arange(len(combined))
            labels = np.arange(len(combined))
            self._sweep(combined, indices, indices, pivots, labels)
            return labels[1:] == 0
        if 2 * _meets_threshold(clique_threshold, *pivots.overlap(centre)).sum() <= len(
            pivots
        ):
            return None
        return _meets_threshold(clique_threshold, *sets.overlap(centre))[:, 0]

    def _sweep(
        self,
        sets: Sets,
        left: np.ndarray,
        right: np.ndarray,
        pivots: Sets,
        labels: np.ndarray,
    ) -> None:
        """Merge components linked across the two sides, skipping pairs within the largest component.

        Central sets have the most links, so processing them first quickly grows that component to nearly all sets.
        """
        is_self_join = np.array_equal(left, right)
        left = left[
            np.argsort(
                -np.divide(*sets.take(left).overlap(_consensus_set(pivots)))[:, 0],
                kind="stable",
            )
        ]
        chunk_size = max(self.leaf_pairs // _STRIP_SIZE, 1)
        for offset in range(0, len(left), _STRIP_SIZE):
            batch = left[offset : offset + _STRIP_SIZE]
            candidates = left[offset:] if is_self_join else right
            largest = np.bincount(labels[np.concatenate((left, right))]).argmax()
            inside = candidates[labels[candidates] == largest]
            outside = candidates[labels[candidates] != largest]
            for start in range(0, len(outside), chunk_size):
                self._compare(sets, batch, outside[start : start + chunk_size], labels)
            for start in range(0, len(inside), chunk_size):
                self._compare(
                    sets,
                    batch[labels[batch] != labels[largest]],
                    inside[start : start + chunk_size],
                    labels,
                )

    def _compare(
        self, sets: Sets, left: np.ndarray, right: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of linked pairs and merge their components in ``labels`` in place."""
        if not (len(left) and len(right)):
            return np.zeros((len(left), len(right)), bool)
        similar = _meets_threshold(
            self.threshold, *sets.take(left).overlap(sets.take(right))
        )
        rows, columns = np.nonzero(similar & (labels[left, None] != labels[right]))
        _union_pairs(labels, left[rows], right[columns])
        return similar


def _consensus_set(pivots: Sets) -> Sets:
    items, counts = np.unique(pivots.items, return_counts=True)
    majority_items = items[2 * counts > len(pivots)]
    return Sets(majority_items, np.array([0, len(majority_items)]))


def _deterministic_uniforms(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a pseudorandom value in [0, 1) for each node and pivot, deterministic across task retries."""
    salts = ragged.mix64(np.arange(NUM_PIVOTS) + seed * NUM_PIVOTS)
    return (ragged.mix64(ragged.mix64(nodes)[:, None] + salts) >> np.uint64(32)) / 2**32


def _meets_threshold(
    similarity: Fraction, intersection: np.ndarray, union: np.ndarray
) -> np.ndarray:
    return intersection * similarity.denominator >= union * similarity.numerator


def _union_pairs(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs in place with vectorized union-find. On return, each label is the smallest index in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
