"""Exact substring deduplication: remove byte strings found in an earlier document, using a bucketed suffix array.

Suffixes that may share their first ``min_bytes`` are shuffled to the same bucket (see ``anchors``). Within a bucket, a
mergesort with hash-based comparisons groups equal ones into runs, and each run identifies the earliest document that
contains the substring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, size, when

from shelfmargin.llm import ragged
from shelfmargin.llm.anchors import HOT_ANCHOR_THRESHOLD, Anchors, Segments
from shelfmargin.llm.corpus import (
    BLOCK_BYTES,
    SPANS_TYPE,
    Blocks,
    documents,
    restore_columns,
)
from shelfmargin.llm.parcels import (
    RecordCodec,
    ShuffleExchange,
    Records,
    HashedCounter,
    hash_to_bucket,
    count_keys,
)
from shelfmargin.llm.suffix_sort import SuffixSorter
from shelfmargin.llm.texts import Texts, unaligned_view

MIN_BYTES = 50
_MAX_DOC_ID = np.iinfo(np.int64).max
_SEGMENT_CODEC = RecordCodec(
    segment=Texts, doc_id=np.int64, anchor=np.uint32, lead=np.uint16
)
_REPEAT_CODEC = RecordCodec(start=np.uint16, end=np.uint16)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Mark every byte in a substring of length ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal marked ``spans`` of the UTF-8 text, and the
    remaining bytes in ``kept``. The result is exact, and substrings are matched against the input before any removal.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last. Rows with the same id, such as
    duplicate rows, are not deduplicated against each other. Other columns are ignored, and empty input returns an
    empty result.
    """
    return _mark_repeats(
        documents(docs), min_bytes, block_bytes, hot_anchor, whole_characters=False
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the bytes marked by ``find_repeats`` from each document, preserving all columns.

    Partially marked characters are kept so the text remains valid UTF-8. A document is dropped if the removal leaves
    it empty or whitespace-only. All other rows are kept, and null text stays null.
    """
    df = documents(docs, carry=True).withColumn("has_text", isnotnull("text"))
    marked = _mark_repeats(
        df, min_bytes, block_bytes, HOT_ANCHOR_THRESHOLD, whole_characters=True
    )
    deduplicated = marked.withColumn(
        "text", when(col("has_text"), col("kept").cast("string"))
    )
    return restore_columns(
        deduplicated.filter((size("spans") == 0) | col("text").rlike(r"\S")), docs
    )


def _mark_repeats(
    df: DataFrame,
    min_bytes: int,
    block_bytes: int,
    hot_anchor: int,
    whole_characters: bool,
) -> DataFrame:
    anchors = Anchors(min_bytes, (min_bytes + 1) // 2, hot_anchor)
    blocks = Blocks.of(df, block_bytes)
    finder = _RepeatFinder(
        anchors,
        HashedCounter.sized(blocks.count, blocks.num_bytes * anchors.density, 256),
        whole_characters,
    )
    exchange = ShuffleExchange.among(blocks.count)
    anchor_counts = count_keys(blocks, finder.anchor_keys, finder.tally)
    segments = exchange.from_blocks(
        blocks, finder.send_segments, _SEGMENT_CODEC, anchor_counts
    )
    repeats = exchange.from_buckets(segments, finder.sort_bucket, _REPEAT_CODEC)
    schema = f"{df.drop('text').schema.toDDL()}, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return blocks.map_with(
        anchor_counts.unionByName(repeats, allowMissingColumns=True), finder.cut, schema
    )


@dataclass(frozen=True)
class _CandidateSegments:
    """A block's segments that may contain a repeat. Identical ones share an id in ``kinds`` and are shuffled once."""

    segments: Segments
    lengths: np.ndarray
    doc_ids: np.ndarray
    kinds: np.ndarray
    samples: np.ndarray


@dataclass(frozen=True)
class _RepeatFinder:
    anchors: Anchors
    tally: HashedCounter
    whole_characters: bool

    def anchor_keys(self, block: pa.Table) -> np.ndarray:
        texts = Texts.of(block["text"])
        return self.anchors.segments(self._grams(texts), texts.offsets).keys

    def send_segments(self, block: pa.Table, messages: pa.Table) -> Records:
        texts = Texts.of(block["text"])
        candidates = self._suspects(block, texts, messages)
        segments = candidates.segments
        unique_idx = candidates.samples
        return Records(
            to=hash_to_bucket(segments.keys[unique_idx], self.tally.num_buckets),
            segment=Texts.of(
                texts.views(segments.starts[unique_idx], candidates.lengths[unique_idx])
            ),
            doc_id=candidates.doc_ids[unique_idx],
            anchor=segments.keys[unique_idx] >> np.uint64(40),
            lead=segments.leads[unique_idx],
        )

    def sort_bucket(self, messages: pa.Table) -> Records:
        """For each segment, return the span from the first to the last window that occurs in an earlier document."""
        records = _SEGMENT_CODEC.unpack(messages)
        window = self.anchors.window
        segment_starts = records.segment.offsets[:-1]
        lengths = records.segment.lengths
        # Equal suffixes have the same anchor at the same offset, so only suffixes that share both are compared.
        alignment_keys = records.anchor.astype(np.int64) << 16 | records.lead
        sorter = SuffixSorter(records.segment)

        # Sort whole segments to group identical ones, which resolves all but the earliest in each group.
        order, runs = sorter.sort(
            segment_starts, lengths, alignment_keys << 16 | lengths
        )
        group_ids = _ranks(order, runs)
        min_doc_ids = np.minimum.reduceat(records.doc_id[order], runs[:-1])
        unique_idx = order[runs[:-1]]

        # Distinct segments that share an anchor may still have windows in common.
        per_anchor = np.diff(ragged.run_offsets(records.anchor[unique_idx]))
        counts = np.where(
            np.repeat(per_anchor > 1, per_anchor), lengths[unique_idx] - window + 1, 0
        )
        window_groups = np.repeat(np.arange(len(unique_idx)), counts)
        shift = ragged.concat_ranges(np.zeros_like(counts), counts)
        segment_idx = unique_idx[window_groups]
        order, runs = sorter.sort(
            segment_starts[segment_idx] + shift,
            np.full(len(window_groups), window),
            alignment_keys[segment_idx] - shift,
        )
        is_repeat = (
            np.minimum.reduceat(min_doc_ids[window_groups[order]], runs[:-1])[
                _ranks(order, runs)
            ]
            < min_doc_ids[window_groups]
        )

        starts = lengths[unique_idx]
        ends = np.zeros(len(unique_idx), np.int64)
        np.minimum.at(starts, window_groups[is_repeat], shift[is_repeat])
        np.maximum.at(ends, window_groups[is_repeat], shift[is_repeat] + window)
        in_later_doc = records.doc_id > min_doc_ids[group_ids]
        starts = np.where(in_later_doc, 0, starts[group_ids])
        ends = np.where(in_later_doc, lengths, ends[group_ids])
        return Records(to=records.sender, start=starts, end=ends)

    def cut(self, block_id: int, block: pa.Table, messages: pa.Table) -> pa.Table:
        texts = Texts.of(block["text"])
        candidates = self._suspects(block, texts, messages)
        segments = candidates.segments
        group_ids = candidates.kinds
        repeats = _REPEAT_CODEC.answers(
            messages,
            hash_to_bucket(segments.keys[candidates.samples], self.tally.num_buckets),
        )
        in_later_doc = (
            candidates.doc_ids > candidates.doc_ids[candidates.samples][group_ids]
        )
        starts = segments.starts + np.where(in_later_doc, 0, repeats.start[group_ids])
        ends = segments.starts + np.where(
            in_later_doc, candidates.lengths, repeats.end[group_ids]
        )
        starts, ends = starts[starts < ends], ends[starts < ends]
        _, starts, ends = ragged.merge_spans_by_group(
            ragged.locate(texts.offsets, starts), starts, ends
        )
        if self.whole_characters:
            starts, ends = _trim_to_char_boundaries(texts, starts, ends)

        removed_before = ragged.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, texts.offsets)
        ]
        deduplicated = Texts(
            texts.data[~ragged.coverage_mask(len(texts.data), starts, ends)],
            texts.offsets - removed_before,
        )
        return (
            block.drop_columns("text")
            .append_column("n_bytes", pa.array(texts.lengths))
            .append_column("spans", ragged.span_lists(texts.offsets, starts, ends))
            .append_column("kept", deduplicated.to_arrow())
        )

    def _suspects(
        self, block: pa.Table, texts: Texts, messages: pa.Table
    ) -> _CandidateSegments:
        ngram_hashes = self._grams(texts)
        segments = self.anchors.segments(ngram_hashes, texts.offsets)
        segments = self.anchors.suspects(
            ngram_hashes, segments, self.tally.totals(segments.keys, messages)
        )
        lengths = segments.counts + self.anchors.window - 1
        doc_ids = (
            block["doc_id"]
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[ragged.locate(texts.offsets, segments.starts)]
        )
        group_ids = ragged.dense_ids(texts.views(segments.starts, lengths))
        # Each block is sorted by doc_id, so a segment's first occurrence is in the earliest document that contains it.
        return _CandidateSegments(
            segments,
            lengths,
            doc_ids,
            group_ids,
            ragged.first_occurrence_indices(group_ids),
        )

    def _grams(self, texts: Texts) -> np.ndarray:
        """Hash the n-gram at each byte offset, reading eight bytes at a time in cache-sized chunks."""
        width = self.anchors.gram
        hashes = np.zeros(max(len(texts.data) - width + 1, 0), np.uint64)
        dtype, step = (np.uint64, 8) if width >= 8 else (np.uint8, 1)
        for start in range(0, len(hashes), 1 << 15):
            chunk = hashes[start : start + (1 << 15)]
            mixed = (
                unaligned_view(
                    texts.data[start : start + len(chunk) + width - 1], dtype
                )
                * ragged.HASH_MULTIPLIER
            )
            mixed ^= mixed >> np.uint64(32)
            for shift in (*range(0, width - step, step), width - step):
                chunk += mixed[shift : shift + len(chunk)]
                chunk *= ragged.HASH_MULTIPLIER
        return hashes


def _ranks(order: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return the index of each element's sorted run (its dense rank), in the original element order."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = ragged.parent_indices(runs)
    return ranks


def _trim_to_char_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = np.append(texts.data >> 6 == 0b10, False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts[starts < ends], ends[starts < ends]
