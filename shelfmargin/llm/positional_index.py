"""Build a positional inverted index of a corpus and run phrase and proximity searches against it.

The index is a document-partitioned Parquet table. A *segment* covers a few megabytes of documents, with one row of
``positions`` per ``term`` and one null-term row that lists its ``docs``. This keeps each segment's posting lists short,
even for the most frequent terms, and lets segments be searched independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    ceil,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfmargin.llm import ragged
from shelfmargin.llm.corpus import (
    Workspace,
    broadcast_if_small,
    documents,
    prefiltered_join,
    select_aliased,
    row_key,
    materialize,
)
from shelfmargin.llm.texts import Texts, Words, split_batches_by_bytes, is_alphanumeric
from shelfmargin.operators.joins import lookup
from shelfmargin.sources.scratch import new_folder

WINDOW = 10
SEGMENT_BYTES = 8 << 20
WINDOWS_PER_TASK = 200_000
MAX_FILTER_CELLS = 1 << 21
_FILTER_BATCH_SIZE = 1 << 14
_INDEX_SCHEMA = (
    "segment long, term string, frequency long, positions array<int>, "
    "docs array<struct<doc_id: long, digest: long, n_words: long>>"
)
_MATCH_SCHEMA = (
    "segment long, place int, doc_id long, item_id string, start long, end long"
)
_DISTANCE_SENTINEL = 1 << 30


@dataclass(frozen=True)
class IndexPrefilter:
    """Selects the words a given search could match, so that an index built only for that search can omit the rest.

    Even a window's rarest term occurs in nearly every segment, so searching a full index costs O(windows * segments).
    ``cells`` is a Bloom filter of the n-grams that make up a match, and ``widths`` holds their lengths. The filter's
    size is bounded: saturation increases false positives, but there are never false negatives.
    """

    cells: np.ndarray
    widths: frozenset[int]

    @classmethod
    def of(
        cls,
        items: DataFrame,
        window: int = WINDOW,
        slop: int = 0,
        max_cells: int = MAX_FILTER_CELLS,
    ) -> Self:
        """Build a filter for a ``search`` with these arguments. With slop it uses unigrams, as words need not be adjacent."""
        _validate_window(window, slop)
        texts = select_aliased(items, text="text").selectExpr("string(text) text")
        (num_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
        num_cells = min(num_bytes or 1, max_cells)
        max_width = 1 if slop else window

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(num_cells, np.uint64)
            widths = set()
            for batch in split_batches_by_bytes(batches):
                words = _tokenize(batch["text"])
                hashes = words.hashes()
                item_widths = np.minimum(words.counts, max_width)
                for width in set(item_widths.tolist()) - {0}:
                    starts = ragged.concat_ranges(
                        words.offsets[:-1],
                        (words.counts - width + 1) * (item_widths == width),
                    )
                    np.bitwise_or.at(
                        cells,
                        *_cells_and_bits(
                            ragged.ngram_hashes(hashes, width)[starts], num_cells
                        ),
                    )
                    widths.add(width)
            yield pa.record_batch(
                {
                    "cells": [cells.tobytes()],
                    "widths": pa.array([[*widths]], pa.list_(pa.int64())),
                }
            )

        filter_rdd = texts.mapInArrow(
            build_partial_filter, "cells binary, widths array<long>"
        ).rdd
        partial_filters = filter_rdd.map(
            lambda row: (np.frombuffer(row[0], np.uint64), frozenset(row[1]))
        )
        return cls(
            *partial_filters.treeAggregate(
                (np.zeros(1, np.uint64), frozenset()),
                _merge_bitmaps,
                _merge_bitmaps,
                depth=3,
            )
        )

    def passing(self, words: Words) -> np.ndarray:
        """Return the positions of words covered by any n-gram that passes the Bloom filter."""
        hashes = words.hashes()
        keep_mask = np.zeros(len(words.starts), bool)
        for width in self.widths:
            for offset in range(0, len(hashes), _FILTER_BATCH_SIZE):
                ngrams = ragged.ngram_hashes(
                    hashes[offset : offset + _FILTER_BATCH_SIZE + width - 1], width
                )
                cells, bits = _cells_and_bits(ngrams, len(self.cells))
                starts = offset + np.flatnonzero(self.cells[cells] & bits == bits)
                for shift in range(width):
                    keep_mask[starts + shift] = True
        return np.flatnonzero(keep_mask)


def build_index(
    docs: DataFrame,
    location: str,
    segment_bytes: int = SEGMENT_BYTES,
    sieve: IndexPrefilter | None = None,
) -> DataFrame:
    """Index the documents without a shuffle, write the index to a new directory, and return the stored table.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. If ``sieve`` is given,
    only positions that pass that prefilter are stored. Results are unchanged for the search it was built for.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            split_batches_by_bytes(batches, segment_bytes), first_segment
        ):
            words = _tokenize(batch["text"])
            positions = sieve.passing(words) if sieve else np.arange(len(words.starts))
            indexed_words = words.take(positions) if sieve else words
            num_terms = len(indexed_words.vocabulary)
            postings = np.sort(indexed_words.ids.astype(np.int64) << 32 | positions)
            offsets = ragged.lengths_to_offsets(
                np.bincount(indexed_words.ids, minlength=num_terms + 1)
            )
            doc_metadata = pa.StructArray.from_arrays(
                [batch["doc_id"], batch["digest"], words.counts],
                ["doc_id", "digest", "n_words"],
            )
            yield pa.record_batch(
                {
                    "segment": np.full(num_terms + 1, segment),
                    "term": pa.concat_arrays(
                        [indexed_words.vocabulary, pa.nulls(1, pa.binary())]
                    ).view(pa.string()),
                    "frequency": np.diff(offsets),
                    "positions": ragged.list_array(offsets, postings.astype(np.int32)),
                    "docs": ragged.list_array(
                        np.append(np.zeros(num_terms + 1), len(batch)), doc_metadata
                    ),
                }
            )

    keyed_df = (
        documents(docs)
        .select("text", row_key("text").alias("key"))
        .select("text", "key.*")
    )
    return materialize(keyed_df.mapInArrow(build_segments, _INDEX_SCHEMA), location)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``segment``, ``place`` (index in the segment), ``doc_id``, text ``digest`` and ``n_words``."""
    exploded_df = index.filter(isnull("term")).select(
        "segment", posexplode("docs").alias("place", "doc")
    )
    return exploded_df.select("segment", "place", "doc.*")


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    windows_per_task: int = WINDOWS_PER_TASK,
    location: str | None = None,
) -> DataFrame:
    """Find every match of any ``window`` consecutive words of the items' ``text``. A shorter item is a single window.

    With ``slop``, the words must appear in order with at most that many intervening words in total, and only minimal
    spans (containing no shorter match) count. Returns the merged word spans (``start``, ``end``) that an item's
    matches cover in a document, with ``item_id`` as a string, ``doc_id``, ``segment`` and ``place``.

    The index is scanned three times regardless of item count: for term frequencies, for the posting lists of each
    window's two rarest terms, and for its remaining posting lists in only the segments where those two align. Matches
    are written to ``location``, which defaults to a new shared directory.
    """
    _validate_window(window, slop)
    postings = index.withColumn("key", xxhash64("term"))
    with Workspace(index.sparkSession) as workspace:
        windows = workspace.keep(_extract_windows(items, window))
        probes = workspace.keep(_find_rarest_terms(postings, windows, workspace))
        candidates = workspace.keep(
            _find_candidate_segments(postings, probes, slop, workspace).join(
                windows, "phrase"
            )
        )

        # Partition each segment's windows by item so that one task can merge all of an item's spans.
        partition_counts = candidates.groupBy("segment").agg(
            ceil(count("*") / windows_per_task).alias("parts")
        )
        tasks = lookup(candidates, partition_counts, "segment").withColumn(
            "part", pmod(xxhash64("item_id"), "parts")
        )
        terms = tasks.select(
            "segment", "part", explode(array_append("terms", None)).alias("term")
        )
        join_keys = workspace.keep(
            terms.select("segment", "part", xxhash64("term").alias("key")).distinct()
        )
        task_postings = prefiltered_join(postings, join_keys, "segment", "key")
        cogrouped = task_postings.groupBy("segment", "part").cogroup(
            tasks.groupBy("segment", "part")
        )
        matches = cogrouped.applyInArrow(
            lambda rows, queries: _search_segment(
                rows, _Phrases.of(queries, window), slop
            ),
            _MATCH_SCHEMA,
        )
        return materialize(
            matches, location or new_folder(index.sparkSession, "matches")
        )


def _extract_windows(items: DataFrame, width: int) -> DataFrame:
    """Return the distinct windows per ``item_id`` as ``terms``, with their hash as ``phrase``."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = _tokenize(batch["text"])
            counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
            item_idx = np.repeat(np.arange(len(batch)), counts)
            starts = ragged.concat_ranges(words.offsets[:-1], counts)
            lengths = np.minimum(words.counts, width)[item_idx]
            for chunk in ragged.slice_by_weight(lengths, 1 << 20):
                terms = words.vocabulary.take(
                    words.ids[ragged.concat_ranges(starts[chunk], lengths[chunk])]
                ).view(pa.string())
                term_lists = ragged.list_array(
                    ragged.lengths_to_offsets(lengths[chunk]), terms
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_idx[chunk]),
                        "terms": term_lists,
                    }
                )

    text_df = select_aliased(items, item_id="item_id", text="text").selectExpr(
        "string(item_id) item_id", "string(text) text"
    )
    windows = text_df.mapInArrow(
        generate_windows, "item_id string, terms array<string>"
    ).distinct()
    return windows.withColumn("phrase", xxhash64("terms"))


def _find_rarest_terms(
    postings: DataFrame, windows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the ``first`` and ``second`` rarest term keys and their ``gap`` for each ``phrase`` with all terms indexed."""
    slots = (
        windows.select("terms", "phrase")
        .distinct()
        .select("*", posexplode("terms").alias("slot", "term"))
    )
    slots = slots.withColumn("key", xxhash64("term"))
    query_postings = postings.join(
        broadcast_if_small(workspace.keep(slots.select("key").distinct())),
        "key",
        "left_semi",
    )
    frequencies = lookup(
        slots,
        query_postings.groupBy("key").agg(F.sum("frequency").alias("frequency")),
        "key",
        "inner",
    )
    by_frequency = sort_array(collect_list(struct("frequency", "slot", "key"))).alias(
        "slots"
    )
    complete_phrases = (
        frequencies.groupBy("terms", "phrase")
        .agg(by_frequency)
        .filter(size("slots") == size("terms"))
    )
    pairs = complete_phrases.selectExpr(
        "phrase", "slots[0] AS first", "coalesce(get(slots, 1), slots[0]) AS second"
    )
    return pairs.selectExpr(
        "phrase",
        "first.key AS first",
        "second.key AS second",
        "second.slot - first.slot AS gap",
    )


def _find_candidate_segments(
    postings: DataFrame, probes: DataFrame, slop: int, workspace: Workspace
) -> DataFrame:
    """Return (``segment``, ``phrase``) pairs where the two rarest terms occur at the expected gap, within ``slop``."""
    keys = workspace.keep(
        probes.select(explode(array("first", "second")).alias("key")).distinct()
    )
    rare_postings = workspace.keep(
        postings.join(broadcast_if_small(keys), "key", "left_semi").select(
            "segment", "key", "positions"
        )
    )
    anchored_df = probes.join(
        rare_postings.toDF("segment", "first", "anchors"), "first"
    )
    paired_df = anchored_df.join(
        rare_postings.toDF("segment", "second", "positions"), ["segment", "second"]
    )
    expected = expr(
        f"flatten(transform(anchors, anchor -> sequence(anchor + gap - {slop}, anchor + gap + {slop})))"
    )
    return paired_df.filter(arrays_overlap(expected, "positions")).select(
        "segment", "phrase"
    )


def _validate_window(window: int, slop: int) -> None:
    if window < 1 or slop < 0:
        raise ValueError("A window needs a word, and the slop cannot be negative")


def _cells_and_bits(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to an ``IndexPrefilter`` cell index and a mask of up to four bits."""
    bits = np.zeros_like(hashes)
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes % np.uint64(num_cells)).view(np.int64), bits


def _merge_bitmaps(one: tuple, other: tuple) -> tuple:
    return one[0] | other[0], one[1] | other[1]


def _tokenize(column: pa.Array | pa.ChunkedArray) -> Words:
    texts = Texts.of(column).lowered()
    return texts.split(is_alphanumeric(texts.data) | (texts.data >= 0x80))


@dataclass(frozen=True)
class _Phrases:
    """Distinct query windows as rows of term IDs padded with -1, and the items that contain each window."""

    terms: pa.StringArray
    windows: np.ndarray
    holders: np.ndarray
    holder_offsets: np.ndarray
    item_ids: pa.StringArray

    @classmethod
    def of(cls, windows: pa.Table, width: int) -> Self:
        term_lists = windows["terms"].combine_chunks()
        items = windows["item_id"].combine_chunks().dictionary_encode("encode")
        terms = term_lists.flatten().dictionary_encode()
        rows = np.full((len(windows), width), -1)
        rows[np.arange(width) < term_lists.value_lengths().to_numpy()[:, None]] = (
            terms.indices.to_numpy()
        )
        pairs = np.unique(np.column_stack((rows, items.indices.to_numpy())), axis=0)
        offsets = ragged.run_offsets(*pairs.T[:-1])
        return cls(
            terms.dictionary,
            pairs[offsets[:-1], :-1],
            pairs[:, -1],
            offsets,
            items.dictionary,
        )


class _Postings:
    """A segment's posting lists for the query terms, stored as one sorted array of packed (term, position) keys."""

    def __init__(self, rows: pa.Table, terms: pa.StringArray):
        postings = (
            rows["positions"]
            .combine_chunks()
            .take(pc.index_in(terms, value_set=rows["term"].combine_chunks()))
        )
        self.counts = postings.value_lengths().fill_null(0).to_numpy()
        self._offsets = ragged.lengths_to_offsets(self.counts)
        self._positions = postings.flatten().to_numpy()
        self._keys = np.concatenate(
            (
                [-1 << 62],
                ragged.parent_indices(self._offsets) << 32 | self._positions,
                [1 << 62],
            )
        )

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return self._positions[
            ragged.concat_ranges(self._offsets[terms], self.counts[terms])
        ].astype(np.int64)

    def nearest(
        self, terms: np.ndarray, positions: np.ndarray, before: bool = False
    ) -> np.ndarray:
        """Return each term's first occurrence at or after the position, or its last ``before`` it; a sentinel if none."""
        base = terms.astype(np.int64) << 32
        return np.clip(
            self._keys[np.searchsorted(self._keys, base + positions) - before] - base,
            -_DISTANCE_SENTINEL,
            _DISTANCE_SENTINEL,
        )


def _search_segment(rows: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    docs = rows["docs"].combine_chunks().flatten()
    doc_offsets = ragged.lengths_to_offsets(docs.field("n_words").to_numpy())
    postings = _Postings(rows, phrases.terms)
    frequencies = np.append(postings.counts, _DISTANCE_SENTINEL)[phrases.windows]
    min_frequencies = frequencies.min(axis=1)
    candidates = np.flatnonzero(min_frequencies)

    matches = np.zeros((3, 0), np.int64)
    for chunk in ragged.slice_by_weight(min_frequencies[candidates], 1 << 20):
        batch = candidates[chunk]
        phrase_idx, starts, ends = _find_occurrences(
            postings, phrases.windows[batch], frequencies[batch], slop
        )
        doc_idx = ragged.locate(doc_offsets, starts)
        in_doc = ends <= doc_offsets[doc_idx + 1]
        group_keys, starts, ends = ragged.merge_spans_by_group(
            (phrase_idx * len(docs) + doc_idx)[in_doc], starts[in_doc], ends[in_doc]
        )
        phrase_idx = batch[group_keys // len(docs)]
        doc_idx = group_keys % len(docs)
        item_counts = np.diff(phrases.holder_offsets)[phrase_idx]
        item_idx = phrases.holders[
            ragged.concat_ranges(phrases.holder_offsets[phrase_idx], item_counts)
        ]
        doc_idx, starts, ends = np.repeat([doc_idx, starts, ends], item_counts, axis=1)
        matches = np.array(
            ragged.merge_spans_by_group(
                *np.hstack((matches, [item_idx * len(docs) + doc_idx, starts, ends]))
            )
        )

    item_idx, doc_idx = np.divmod(matches[0], len(docs))
    return pa.table(
        {
            "segment": np.full(len(doc_idx), rows["segment"][0].as_py()),
            "place": doc_idx.astype(np.int32),
            "doc_id": docs.field("doc_id").take(doc_idx),
            "item_id": phrases.item_ids.take(item_idx),
            "start": matches[1] - doc_offsets[doc_idx],
            "end": matches[2] - doc_offsets[doc_idx],
        }
    )


def _find_occurrences(
    postings: _Postings, windows: np.ndarray, frequencies: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each window's matches by intersecting its position-shifted posting lists, rarest term first."""
    by_frequency = np.argsort(frequencies, axis=1)
    lengths = (windows >= 0).sum(axis=1)
    anchors = by_frequency[:, 0]
    rarest_terms = windows[np.arange(len(windows)), anchors]
    phrase_idx = np.repeat(np.arange(len(windows)), postings.counts[rarest_terms])
    starts = postings.positions(rarest_terms) - anchors[phrase_idx]
    for slots in by_frequency.T[1:]:
        terms = windows[phrase_idx, slots[phrase_idx]]
        expected = starts + slots[phrase_idx]
        is_match = (terms < 0) | (
            postings.nearest(terms, expected - slop) <= expected + slop
        )
        phrase_idx = phrase_idx[is_match]
        starts = starts[is_match]
    if not slop:
        return phrase_idx, starts, starts + lengths[phrase_idx]

    # Extend each match outwards from the rarest term to the nearest occurrence of each adjacent term.
    first_pos = last_pos = starts + anchors[phrase_idx]
    for slot, terms in enumerate(windows.T):
        after_anchor = ((slot > anchors) & (terms >= 0))[phrase_idx]
        last_pos = np.where(
            after_anchor, postings.nearest(terms[phrase_idx], last_pos + 1), last_pos
        )
    for slot, terms in reversed(list(enumerate(windows.T))):
        first_pos = np.where(
            slot < anchors[phrase_idx],
            postings.nearest(terms[phrase_idx], first_pos, before=True),
            first_pos,
        )
    unique_idx = ragged.run_offsets(phrase_idx, first_pos, last_pos)[:-1]
    phrase_idx = phrase_idx[unique_idx]
    first_pos = first_pos[unique_idx]
    last_pos = last_pos[unique_idx]
    keep_mask = last_pos - first_pos < lengths[phrase_idx] + slop
    same_phrase = phrase_idx[1:] == phrase_idx[:-1]
    keep_mask[1:] &= ~(same_phrase & (first_pos[1:] == first_pos[:-1]))
    keep_mask[:-1] &= ~(same_phrase & (last_pos[1:] == last_pos[:-1]))
    return phrase_idx[keep_mask], first_pos[keep_mask], last_pos[keep_mask] + 1
