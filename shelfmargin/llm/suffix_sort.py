"""Mergesort selected suffixes of a text, comparing them with polynomial prefix hashes."""

import itertools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmargin.llm.ragged import concat_ranges, run_offsets, mix64
from shelfmargin.llm.texts import Texts

_VERIFY_BATCH_SIZE = 1 << 16


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, for comparing the hashes of two byte ranges in constant time."""

    def __init__(self, data: np.ndarray, base: int):
        self._data = np.append(data, np.uint8(0))
        self._powers = np.full(len(data) + 1, base, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(self._powers[:-1], data, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Binary search for the longest common prefix length at each pair of positions, capped at ``limit``."""
        sums, left_scale, right_scale = (
            self._sums,
            self._powers[right],
            self._powers[left],
        )
        # Two ranges have equal hashes if and only if this difference is the same at their start and end.
        start_diff = sums[left] * left_scale - sums[right] * right_scale
        mismatch_idx = np.flatnonzero(
            sums[left + limit] * left_scale - sums[right + limit] * right_scale
            != start_diff
        )
        lengths = limit.copy()
        left, right, limit, left_scale, right_scale, start_diff = (
            column[mismatch_idx]
            for column in (left, right, limit, left_scale, right_scale, start_diff)
        )
        match_lengths = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe = np.minimum(match_lengths + (1 << bit), limit)
            is_match = (
                sums[left + probe] * left_scale - sums[right + probe] * right_scale
                == start_diff
            )
            match_lengths = np.maximum(match_lengths, probe * is_match)
        lengths[mismatch_idx] = match_lengths
        return lengths

    def precedes(
        self, left: np.ndarray, right: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Return whether the left suffix sorts strictly before the right one, comparing the first ``depth`` bytes."""
        lcp = self.common_extension(left, right, depth)
        return (lcp < depth) & (self._data[left + lcp] < self._data[right + lcp])


class SuffixSorter:
    def __init__(self, texts: Texts, bases: Iterable[int] = ()):
        """Use the given hash ``bases`` first, then generated ones. The base changes only after a collision."""
        fallback_bases = (
            int(mix64(np.array([seed]))[0]) | 1 for seed in itertools.count(1)
        )
        self._texts = texts
        self._bases = itertools.chain(bases, fallback_bases)
        self._hashes = PrefixHashes(texts.data, next(self._bases))

    def sort(
        self, starts: np.ndarray, depths: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by group, then by their first ``depths`` bytes. The depth must be constant within a group.

        Returns the sort order and the offsets of its runs of equal suffixes. Each adjacent pair is verified against
        the raw bytes, and the sort is retried with a new base if a hash collision produced the wrong order.
        """
        group_order = np.argsort(groups)
        group_offsets = run_offsets(groups[group_order])
        while True:
            order = self._mergesort(group_order.copy(), group_offsets, starts, depths)
            comparisons = self._compare_neighbours(starts[order], depths[order])
            comparisons[group_offsets] = 1
            if comparisons.min() >= 0:
                return order, np.flatnonzero(comparisons)
            self._hashes = PrefixHashes(self._texts.data, next(self._bases))

    def _mergesort(
        self,
        order: np.ndarray,
        group_offsets: np.ndarray,
        starts: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Mergesort bottom-up, vectorized per run width. Binary search ranks each left element in the right run."""
        group_starts = group_offsets[:-1]
        sizes = np.diff(group_offsets)
        width = 1
        while (unsorted := sizes > width).any():
            group_starts = group_starts[unsorted]
            sizes = sizes[unsorted]
            num_merges = (sizes + width - 1) // (2 * width)
            left_runs = np.repeat(group_starts, num_merges) + 2 * width * concat_ranges(
                np.zeros_like(num_merges), num_merges
            )
            right_runs = left_runs + width
            right_sizes = np.minimum(
                np.repeat(group_starts + sizes, num_merges) - right_runs, width
            )

            left_positions = (left_runs[:, None] + np.arange(width)).ravel()
            left_suffixes = order[left_positions]
            right_suffixes = order[concat_ranges(right_runs, right_sizes)]
            search_starts = np.repeat(right_runs, width)
            low = search_starts.copy()
            high = search_starts + np.repeat(right_sizes, width)
            active = np.arange(len(left_suffixes))
            while len(active):
                middle = (low[active] + high[active]) >> 1
                suffix = left_suffixes[active]
                is_less = self._hashes.precedes(
                    starts[order[middle]], starts[suffix], depths[suffix]
                )
                low[active[is_less]], high[active[~is_less]] = (
                    middle[is_less] + 1,
                    middle[~is_less],
                )
                active = active[low[active] < high[active]]

            merged_positions = concat_ranges(left_runs, width + right_sizes)
            order[merged_positions] = -1
            # Ranks only decrease after a hash collision. Keep them monotonic so verification gets a permutation to reject.
            order[left_positions + np.maximum.accumulate(low) - search_starts] = (
                left_suffixes
            )
            order[merged_positions[order[merged_positions] < 0]] = right_suffixes
            width *= 2
        return order

    def _compare_neighbours(self, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Compare each suffix with the previous one, returning 1 if greater, 0 if equal and -1 if less."""
        comparisons = np.ones(len(starts) + 1, np.int8)
        for batch_start in range(0, len(starts), _VERIFY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _VERIFY_BATCH_SIZE + 1)
            suffixes = self._texts.views(starts[batch], depths[batch]).cast(pa.binary())
            greater, less = (
                np.asarray(compare(suffixes[1:], suffixes[:-1]))
                for compare in (pc.greater, pc.less)
            )
            comparisons[batch_start + 1 : batch_start + len(suffixes)] = (
                greater.astype(np.int8) - less
            )
        return comparisons
