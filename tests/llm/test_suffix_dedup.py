import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmargin.llm.suffix_dedup import find_repeats, remove_repeats
from shelfmargin.llm.suffix_sort import PrefixHashes, SuffixSorter
from shelfmargin.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    bag,
    make_edge_case_corpus,
    generate_text,
    table,
)


@settings(deadline=None)
@given(
    st.text("ab", min_size=20, max_size=200),
    st.integers(1, 20),
    st.sampled_from([(), (1, 0)]),
)
def test_sorts_suffixes_despite_hash_collisions(text, depth, bases):
    starts = np.arange(len(text) - depth + 1)
    order, runs = SuffixSorter(Texts.of(pa.array([text])), bases).sort(
        starts, np.full(len(starts), depth), starts % 2
    )
    suffixes = [(start % 2, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
    assert [suffixes[run_start] for run_start in runs[:-1]] == sorted(set(suffixes))


def test_common_extension_stops_at_first_mismatch_or_limit():
    hashes = PrefixHashes(np.frombuffer(b"abracadabra", np.uint8), 1_000_003)
    assert list(
        hashes.common_extension(*np.array([[0, 0, 0, 1], [7, 3, 7, 2], [4, 8, 2, 9]]))
    ) == [4, 1, 2, 0]


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (50, {}),
        (50, {"block_bytes": 8000}),
        (50, {"block_bytes": 20_000, "hot_anchor": 3}),
        (9, {"hot_anchor": 40}),
    ],
)
def test_duplicate_spans_match_brute_force(spark, width, options):
    rows = make_edge_case_corpus()
    assert bag(find_repeats(table(spark, rows), width, **options)) == bag(
        brute_force.repeated_bytes(rows, width)
    )


def test_text_is_shuffled_once_across_all_three_passes(spark):
    repeats = find_repeats(table(spark, [(1, generate_text(1, 30))]))
    repeats.collect()
    plan = (
        repeats._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"- Exchange .*\(block#", plan)) == 1


def test_matches_respect_document_boundaries_and_min_length(spark):
    text = "".join(map(str, range(100, 140)))
    rows = [(1, text[:40]), (2, text[40:89]), (3, text), (4, "!" + text[10:60] + "?")]
    actual = find_repeats(table(spark, rows)).select("doc_id", "spans")
    assert bag(actual) == bag([(1, []), (2, []), (3, []), (4, [(1, 51)])])


def test_removal_preserves_multibyte_characters_extra_columns_and_unaffected_rows(
    spark,
):
    shared = generate_text("shared", 30)
    # On each side of the shared text, the two accented letters differ in only one of their two UTF-8 bytes.
    rows = [
        (1, f"é{shared}é"),
        (2, f"ĩ{shared}è"),
        (3, f" {shared} "),
        (4, None),
        (5, " "),
        (5, " "),
    ]
    docs = table(spark, rows)
    deduped = remove_repeats(docs)
    assert deduped.columns == docs.columns
    assert bag(deduped) == bag(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in (rows[0], (2, "ĩè"), *rows[3:])]
    )


def test_empty_input_returns_no_rows_and_zero_min_bytes_raises(spark):
    assert (
        find_repeats(table(spark, [])).isEmpty()
        and remove_repeats(table(spark, [])).isEmpty()
    )
    with pytest.raises(ValueError):
        find_repeats(table(spark, []), min_bytes=0)
