"""Numeric features of writing style that are independent of language and topic."""

import numpy as np
import pyarrow as pa

from shelfmargin.llm import ragged
from shelfmargin.llm.texts import Texts, Words

# Each byte class yields one feature: the fraction of a text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>{}[]=_~^@\\/+",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "repeated_triples",
    "log_words_per_line",
    "repeated_lines",
    "finished_lines",
)
# Inclusive length thresholds in bytes. Short words are mostly function words; long ones are rarely real words.
SHORT_WORD, LONG_WORD = 3, 20

_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(BYTE_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def measure(column: pa.Array) -> np.ndarray:
    """Compute one float16 row of ``FEATURES`` per text, without truncation. Null or empty text yields all zeros."""
    texts = Texts.of(column)
    words = texts.split()
    lines = texts.split(texts.data != ord("\n"))
    class_ids = _BYTE_TO_CLASS[texts.data]
    lengths = words.ends - words.starts
    hashes = words.hashes()
    distinct_counts, max_counts = _distinct_and_max_counts(hashes, words.offsets)
    columns = [
        *(
            _true_fraction(class_ids == class_id, texts.offsets)
            for class_id in range(1, len(BYTE_CLASSES) + 1)
        ),
        np.log2(1 + words.counts),
        np.log2(
            1
            + np.diff(ragged.lengths_to_offsets(lengths)[words.offsets])
            / np.maximum(words.counts, 1)
        ),
        _true_fraction(lengths <= SHORT_WORD, words.offsets),
        _true_fraction(lengths >= LONG_WORD, words.offsets),
        distinct_counts / np.maximum(words.counts, 1),
        max_counts / np.maximum(words.counts, 1),
        _duplicate_fraction(*_trigram_hashes(words, hashes)),
        np.log2(1 + words.counts / np.maximum(lines.counts, 1)),
        _duplicate_fraction(lines.ids, lines.offsets),
        _true_fraction(
            np.isin(texts.data[lines.ends - 1], list(b'.!?"')), lines.offsets
        ),
    ]
    return np.column_stack(columns).astype(np.float16)


def _true_fraction(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return ragged.count_true(mask, offsets) / np.maximum(np.diff(offsets), 1)


def _trigram_hashes(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(words.counts - 2, 0)
    return ragged.ngram_hashes(hashes, 3)[
        ragged.concat_ranges(words.offsets[:-1], counts)
    ], ragged.lengths_to_offsets(counts)


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of values in each sequence that duplicate an earlier value."""
    return (
        np.diff(offsets) - _distinct_and_max_counts(values, offsets)[0]
    ) / np.maximum(np.diff(offsets), 1)


def _distinct_and_max_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's distinct count and highest value frequency, comparing values by their low 40 bits."""
    keys = np.sort(
        ragged.parent_indices(offsets) << 40 | values.astype(np.int64) & (1 << 40) - 1
    )
    runs = ragged.run_offsets(keys)
    sequence_idx = keys[runs[:-1]] >> 40
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, sequence_idx, np.diff(runs))
    return np.bincount(sequence_idx, minlength=len(max_counts)), max_counts
