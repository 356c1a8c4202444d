"""Batches of texts stored as one contiguous byte array, with vectorized word splitting."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmargin.llm.ragged import (
    HASH_MULTIPLIER,
    slice_by_weight,
    concat_ranges,
    mix64,
)

BATCH_BYTES = 2 << 20
# Arrow stores binary view values inline up to this length.
_INLINE_BYTES = 12
_HASH_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class Words:
    """Start and end byte positions of the words in a batch. ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def vocabulary(self) -> pa.BinaryArray:
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in the batch's ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    def take(self, indices: np.ndarray) -> Self:
        """Select the words at ``indices``, which must be in ascending order."""
        return Words(
            self.data,
            self.starts[indices],
            self.ends[indices],
            np.searchsorted(indices, self.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, read eight bytes at a time. Unlike ids, hashes are stable across batches."""
        chunks = unaligned_view(np.append(self.data, np.zeros(8, np.uint8)), np.uint64)
        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), _HASH_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
            starts = self.starts[batch]
            lengths = self.ends[batch] - self.starts[batch]
            long_idx = np.flatnonzero(lengths > 8)
            extra_chunks = (lengths[long_idx] - 1) >> 3
            word_idx = long_idx.repeat(extra_chunks)
            shifts = concat_ranges(np.ones_like(extra_chunks), extra_chunks) << 3
            hashes[batch] = _hash_word_chunks(chunks[starts], lengths)
            np.add.at(
                hashes[batch],
                word_idx,
                _hash_word_chunks(
                    chunks[starts[word_idx] + shifts], lengths[word_idx] - shifts
                ),
            )
        return hashes

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        bounds = np.zeros(2 * len(self.starts) + 1, np.int32)
        bounds[1::2], bounds[2::2] = self.starts, self.ends
        gaps_and_words = Texts(self.data, bounds).to_arrow()
        return gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()


@dataclass(frozen=True)
class Texts:
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from a string or binary column. Nulls are treated as empty texts."""
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        array = column.cast(pa.binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> Self:
        return self.of(self.to_arrow().take(indices))

    def lowered(self) -> Self:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(
            self.data + between(self.data, "A", "Z") * np.uint8(32), self.offsets
        )

    def views(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given byte ranges, which may overlap, as a zero-copy binary view array."""
        views = np.zeros((len(starts), 4), np.uint32)
        views[:, 0], views[:, 3] = lengths, starts
        if len(self.data) > _INLINE_BYTES:
            views[:, 1] = unaligned_view(self.data, np.uint32)[
                np.minimum(starts, len(self.data) - 4)
            ]
        inline_idx = np.flatnonzero(lengths <= _INLINE_BYTES)
        byte_offsets = np.arange(_INLINE_BYTES)
        inline_data = self.data.take(
            starts[inline_idx, None] + byte_offsets, mode="clip"
        )
        views.view(np.uint8)[inline_idx, 4:] = inline_data * (
            byte_offsets < lengths[inline_idx, None]
        )
        buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers)

    def split(self, word_mask: np.ndarray | None = None) -> Words:
        """Split into maximal runs of the bytes selected by ``word_mask``. By default, split on ASCII whitespace."""
        word_mask = ~is_space(self.data) if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return between(data | np.uint8(32), "a", "z") | between(data, "0", "9")


def unaligned_view(data: np.ndarray, dtype: type) -> np.ndarray:
    """View ``data`` as overlapping ``dtype`` integers, one starting at each byte offset."""
    return np.ndarray(
        (len(data) - np.dtype(dtype).itemsize + 1,), dtype, data, strides=(1,)
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of the ``text`` column each, since Spark sizes them by row count."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def _hash_word_chunks(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each eight-byte chunk together with the word's remaining length, ignoring bytes past the end of the word."""
    excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    return mix64(
        (chunks << excess_bits) + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER
    )
