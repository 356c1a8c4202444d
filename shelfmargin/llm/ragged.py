"""NumPy helpers for ragged arrays: sequences concatenated into one flat array and delimited by ``offsets``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def locate(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def merge_spans_by_group(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``merge_spans``, but only merge spans within the same group."""
    stride = int(ends.max(initial=0)) + 1
    starts, ends = merge_spans(groups * stride + starts, groups * stride + ends)
    return starts // stride, starts % stride, ends % stride


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one span."""
    bounds = np.concatenate(
        ([0], np.column_stack(merge_spans(starts, ends)).ravel(), [size])
    )
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is less than ``limit``."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values as zero-based ids, in order of first appearance."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based dense rank in ascending order. Values must be non-negative integers."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)[1]
    # Sorting values with their index packed into the low bits is much faster than an argsort or a hash table.
    packed = np.sort(
        values.astype(np.int64, copy=False) << index_bits | np.arange(len(values))
    )
    sorted_values = packed >> index_bits
    ranks = np.zeros(len(values), np.int64)
    ranks[packed[1:] & (1 << index_bits) - 1] = np.cumsum(
        sorted_values[1:] != sorted_values[:-1]
    )
    return ranks


def first_occurrence_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each id produced by ``dense_ids``."""
    return run_offsets(np.maximum.accumulate(ids))[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` elements. The element hashes must already be well mixed."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return combined


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def span_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Return a list of merged spans per sequence, with positions relative to the start of that sequence."""
    sequence_idx, starts, ends = merge_spans_by_group(
        locate(offsets, starts), starts, ends
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[sequence_idx], ends - offsets[sequence_idx]], ["start", "end"]
    )
    return list_array(np.searchsorted(sequence_idx, np.arange(len(offsets))), spans)
