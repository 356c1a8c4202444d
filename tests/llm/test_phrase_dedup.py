import pytest

from shelfmargin.llm.phrase_dedup import remove_repeated_phrases
from tests.llm import brute_force
from tests.llm.corpora import bag, make_edge_case_corpus, generate_text, table


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (35, {}),
        (35, {"block_bytes": 8000, "automaton_bytes": 900}),
        (35, {"hot_anchor": 3}),
        (2, {}),
        (1, {}),
    ],
)
def test_removed_phrases_match_brute_force(spark, width, options):
    rows = make_edge_case_corpus()
    result_df = remove_repeated_phrases(table(spark, rows), width, **options)
    assert bag(result_df) == bag(brute_force.repeated_phrases(rows, width))


def test_finds_all_random_repeats_with_small_vocabulary(spark):
    rows = [(i, generate_text(i, 150, vocabulary=2)) for i in range(40)]
    result_df = remove_repeated_phrases(
        table(spark, rows), 16, block_bytes=3000, hot_anchor=300
    )
    assert bag(result_df) == bag(brute_force.repeated_phrases(rows, 16))


def test_phrases_do_not_match_across_document_boundaries(spark):
    words = [f"w{i}" for i in range(35)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (3, " ".join(words[:20])),
        (4, " ".join(words[20:])),
    ]
    result_df = remove_repeated_phrases(table(spark, rows)).select("doc_id", "spans")
    assert bag(result_df) == bag([(1, [(0, 35)]), (2, [(0, 35)]), (3, []), (4, [])])


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert bag(remove_repeated_phrases(table(spark, rows))) == bag(
        brute_force.repeated_phrases(rows)
    )
