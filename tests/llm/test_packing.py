import itertools
import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmargin.llm.pack_patterns import (
    fit_repeat_counts,
    enumerate_patterns,
    plan_packing,
)
from shelfmargin.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks,
)
from shelfmargin.llm.token_ids import BatchEncoder
from tests.llm.corpora import bag, make_edge_case_corpus, table

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000'.,!é語🙂²17aZ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def assert_contiguous(chunks: list, capacity: int) -> None:
    end_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert max(end_offsets.values()) <= capacity


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    encoder = BatchEncoder(tokenizer_file(name).read_text())
    tokenizer = load_reference_tokenizer(name)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected

    assert_ids_match()


def test_special_token_literal_encodes_to_its_id(spark):
    (chunk,) = tokenize_and_chunk(table(spark, [(1, "a <|endoftext|> b")])).collect()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [64, 220, 50256, 275, 0]


def test_enumerates_all_exact_fit_patterns_of_up_to_three_lengths():
    histogram = np.array([0] + [length != 5 for length in range(1, 18)], int)
    candidates = itertools.combinations_with_replacement(
        [*range(17, 5, -1), *range(4, -1, -1)], 3
    )
    assert bag(enumerate_patterns(histogram).T.tolist()) == bag(
        [lengths for lengths in candidates if sum(lengths) == 17]
    )


def test_repeat_counts_satisfy_non_negative_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 1000, 64))
    patterns = enumerate_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    matrix = (patterns[:, None, :] == np.arange(1, 65)[:, None]).sum(axis=0)
    gradient = matrix.T @ (matrix @ repeats - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -0.01
        and np.abs(gradient[repeats > 0]).max() < 0.01
    )


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_has_one_slot_per_chunk(counts):
    slot_counts = Counter()
    for lengths, repeats in plan_packing(np.array([0, *counts])):
        assert 0 < sum(lengths.elements()) <= len(counts)
        slot_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert slot_counts == Counter(dict(enumerate(counts, 1)))


@pytest.mark.parametrize("typical_length", [150, 600, 1500])
def test_plan_sequence_count_is_near_optimal(typical_length):
    lengths = (
        np.random.default_rng(0)
        .lognormal(math.log(typical_length), 1, 200_000)
        .astype(int)
        % 2048
        + 1
    )
    plan = plan_packing(np.bincount(lengths, minlength=2049))
    assert sum(repeats for _, repeats in plan) <= 1.002 * lengths.sum() / 2048


@pytest.mark.parametrize("capacity", [128, 5000])
def test_documents_round_trip_through_packed_sequences(spark, capacity):
    rows = make_edge_case_corpus()
    tokenizer = load_reference_tokenizer()
    assigned_df = assign_chunks(
        tokenize_and_chunk(table(spark, rows), capacity=capacity), capacity
    )
    assert_contiguous(assigned_df.collect(), capacity)

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        expected += [
            (doc_id, i, start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(itertools.pairwise(boundaries))
        ]
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(assigned_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in assigned_df.collect()
    ]
    assert bag(actual) == bag(expected)


def test_empty_input_returns_no_rows_and_oversized_chunk_raises(spark):
    assert assign_chunks(tokenize_and_chunk(table(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="1 pieces"):
        assign_chunks(
            table(spark, [(1, 0, 9), (2, 0, 8)], "doc_id long, piece int, length long"),
            capacity=8,
        )
