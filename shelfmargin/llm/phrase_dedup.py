"""Remove duplicate passages, located with Aho-Corasick automata.

Candidate segments are shuffled to buckets (see ``anchors``), where an exact text comparison drops false positives.
Each confirmed passage is sent to the shards of the blocks that may contain it, so a block builds only the automata it
needs and scans its documents with them. Cost scales with corpus size, not with corpus size times passage count.
"""

import itertools
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmargin.llm import ragged
from shelfmargin.llm.anchors import HOT_ANCHOR_THRESHOLD, Anchors
from shelfmargin.llm.corpus import BLOCK_BYTES, SPANS_TYPE, Blocks, documents
from shelfmargin.llm.parcels import (
    RecordCodec,
    ShuffleExchange,
    Records,
    HashedCounter,
    hash_to_bucket,
    count_keys,
)
from shelfmargin.llm.texts import Texts, Words

MIN_WORDS = 35
AUTOMATON_BYTES = 2 << 20
_BYTES_PER_WORD = 5
_SEGMENT_CODEC = RecordCodec(segment=Texts, count=np.uint8, anchor=np.uint32)
_PASSAGE_CODEC = RecordCodec(passage=Texts)


def remove_repeated_phrases(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
    automaton_bytes: int = AUTOMATON_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once, even within a single document.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed. Returns one
    row per input row: ``doc_id``, ``n_words``, the maximal removed ``spans`` as word offsets, and the remaining words
    joined by single spaces as ``text``. The result is exact, and duplicates are detected in the original input only.
    Each automaton is built from at most about ``automaton_bytes`` of passages.

    Null text is treated as empty, and long texts are searched in full. IDs do not affect matching and may be null or
    duplicated, so duplicate rows match each other. Other columns are ignored, and empty input produces an empty result.
    """
    anchors = Anchors(min_words, (min_words + 4) // 5, hot_anchor)
    blocks = Blocks.of(documents(docs), block_bytes)
    counter = HashedCounter.sized(
        blocks.count, blocks.num_bytes / _BYTES_PER_WORD * anchors.density, 256
    )
    finder = _DuplicatePhraseFinder(anchors, counter, automaton_bytes)
    exchange = ShuffleExchange.among(blocks.count)
    totals = count_keys(blocks, finder.anchor_keys, counter)
    segments = exchange.from_blocks(
        blocks, finder.send_segments, _SEGMENT_CODEC, totals
    )
    passages = exchange.from_buckets(segments, finder.confirm, _PASSAGE_CODEC)
    return blocks.map_with(
        passages,
        finder.stream,
        f"doc_id long, n_words long, spans {SPANS_TYPE}, text string",
    )


@dataclass(frozen=True)
class _DuplicatePhraseFinder:
    anchors: Anchors
    tally: HashedCounter
    automaton_bytes: int

    def anchor_keys(self, block: pa.Table) -> np.ndarray:
        words = Texts.of(block["text"]).split()
        ngrams = ragged.ngram_hashes(words.hashes(), self.anchors.gram)
        return self.anchors.segments(ngrams, words.offsets).keys

    def send_segments(self, block: pa.Table, parcels: pa.Table) -> Records:
        words = Texts.of(block["text"]).split()
        ngrams = ragged.ngram_hashes(words.hashes(), self.anchors.gram)
        segments = self.anchors.segments(ngrams, words.offsets)
        segments = self.anchors.suspects(
            ngrams, segments, self.tally.totals(segments.keys, parcels)
        )

        joined_text = Texts.of(
            _join_words(words, words.ids, np.array([0, len(words.ids)]))
        )
        byte_offsets = ragged.lengths_to_offsets(words.ends - words.starts + 1)
        starts = byte_offsets[segments.starts]
        stops = byte_offsets[
            segments.starts + segments.counts + self.anchors.window - 1
        ]
        lengths = stops - starts - 1
        segment_ids = ragged.dense_ids(joined_text.views(starts, lengths))
        unique_idx = ragged.first_occurrence_indices(segment_ids)
        return Records(
            to=hash_to_bucket(segments.keys[unique_idx], self.tally.num_buckets),
            segment=Texts.of(
                joined_text.views(starts[unique_idx], lengths[unique_idx])
            ),
            count=np.minimum(np.bincount(segment_ids), 2),
            anchor=segments.keys[unique_idx] >> np.uint64(32),
        )

    def confirm(self, parcels: pa.Table) -> Records:
        """Return each segment's text from its first to its last duplicate window, omitting segments with none."""
        candidates = _SEGMENT_CODEC.unpack(parcels)
        window = self.anchors.window
        segment_ids = ragged.dense_ids(candidates.segment.to_arrow())
        unique_idx = ragged.first_occurrence_indices(segment_ids)
        counts = np.bincount(segment_ids, candidates.count)
        starts = np.zeros(len(unique_idx), np.int64)
        ends = np.where(counts > 1, candidates.segment.lengths[unique_idx], 0)

        # Distinct segments that share an anchor may still contain identical windows.
        anchor_ids = ragged.dense_ids(candidates.anchor[unique_idx])
        colliding = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
        texts = candidates.segment.take(unique_idx[colliding])
        words = texts.split()
        word_idx = ragged.concat_ranges(words.offsets[:-1], words.counts - window + 1)
        text_idx = ragged.locate(words.offsets, word_idx)
        lo = words.starts[word_idx]
        hi = words.ends[word_idx + window - 1]
        phrase_ids = ragged.dense_ids(texts.views(lo, hi - lo))
        is_duplicate = (
            np.bincount(phrase_ids, counts[colliding[text_idx]])[phrase_ids] > 1
        )
        text_idx, lo, hi = ragged.merge_spans_by_group(
            text_idx[is_duplicate], lo[is_duplicate], hi[is_duplicate]
        )
        starts[colliding[text_idx]], ends[colliding[text_idx]] = (
            lo - texts.offsets[text_idx],
            hi - texts.offsets[text_idx],
        )

        matched = np.flatnonzero(ends[segment_ids] > 0)
        passages = candidates.segment.views(
            candidates.segment.offsets[matched] + starts[segment_ids[matched]],
            (ends - starts)[segment_ids[matched]],
        )
        return Records(to=candidates.sender[matched], passage=Texts.of(passages))

    def stream(self, block_id: int, block: pa.Table, parcels: pa.Table) -> pa.Table:
        words = Texts.of(block["text"]).split()
        passages = _PASSAGE_CODEC.unpack(parcels).passage
        matches = [np.zeros((2, 0), np.int64)]
        for shard in ragged.slice_by_weight(passages.lengths, self.automaton_bytes):
            matches.append(
                _find_occurrences(words, Texts.of(passages.to_arrow()[shard]).split())
            )
        starts, ends = np.concatenate(matches, axis=1)
        keep_mask = ~ragged.coverage_mask(len(words.ids), starts, ends)
        text = _join_words(
            words,
            words.ids[keep_mask],
            ragged.lengths_to_offsets(ragged.count_true(keep_mask, words.offsets)),
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "spans": ragged.span_lists(words.offsets, starts, ends),
                "text": text.view(pa.string()),
            }
        )


def _find_occurrences(words: Words, passages: Words) -> np.ndarray:
    """Return the start and end word offsets of every passage match that lies within a single document."""
    ids = pc.index_in(passages.vocabulary, value_set=words.vocabulary).to_numpy()[
        passages.ids
    ]
    encoded = _encode_word_ids(ids)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start, end in itertools.pairwise((2 * passages.offsets).tolist()):
        automaton.add_word(encoded[start:end])
    automaton.make_automaton()
    matches = np.fromiter(
        itertools.chain.from_iterable(automaton.iter(_encode_word_ids(words.ids))),
        np.int64,
    )
    ends = (matches[::2] + 1) // 2
    starts = ends - matches[1::2] // 2
    return np.stack((starts, ends))[
        :, ends <= words.offsets[ragged.locate(words.offsets, starts) + 1]
    ]


def _encode_word_ids(ids: np.ndarray) -> str:
    """Encode each word ID as two characters from disjoint ranges, so that matches align with word boundaries.

    The automaton scans a state's transitions linearly, which would be slow with one character per word.
    """
    pairs = np.column_stack((1 + ids % 128, 256 + ids // 128))
    return pairs.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _join_words(words: Words, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return pc.binary_join(ragged.list_array(offsets, words.vocabulary.take(ids)), b" ")
