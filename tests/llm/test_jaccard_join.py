import random
from fractions import Fraction

import pytest

from shelfmargin.llm import metric_join, queries
from shelfmargin.llm.jaccard_join import drop_near_duplicates, similar_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    bag,
    edited,
    make_edge_case_corpus,
    generate_text,
    table,
)


def make_near_duplicate_chain(count: int, length: int = 60) -> list[str]:
    """Generate sliding-window texts similar only to their neighbours, so one component spans many Voronoi cells."""
    words = generate_text("drift", length + 4 * count).split()
    return [" ".join(words[4 * i : 4 * i + length]) for i in range(count) if i % 50]


def crowd(count: int, max_base_edits: int) -> list[str]:
    original = generate_text(f"crowd{max_base_edits}", 150)
    return [
        edited(original, i, 1 + (i % 7 == 0) * 2 + i % max_base_edits)
        for i in range(count)
    ]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 8000, "leaf_pairs": 4}])
def test_components_and_edges_match_brute_force(spark, options):
    rows = make_edge_case_corpus()
    assert bag(similar_documents(table(spark, rows), **options)) == bag(
        brute_force.similar_documents(rows)
    )


@pytest.mark.parametrize("options", [{"leaf_pairs": 64}, {"region_items": 6000}])
def test_edges_are_counted_exactly_once_when_regions_are_split(spark, options):
    texts = [*make_near_duplicate_chain(200), *crowd(90, 1), *crowd(90, 5)]
    rows = list(enumerate(texts + texts[::9]))
    assert bag(similar_documents(table(spark, rows), **options)) == bag(
        brute_force.similar_documents(rows)
    )


def test_components_are_unchanged_without_edge_counting(spark):
    rows = list(
        enumerate([*make_near_duplicate_chain(60), *crowd(150, 3), *crowd(140, 5)])
    )
    deduped_df = drop_near_duplicates(table(spark, rows), region_items=30_000).select(
        "doc_id"
    )
    assert bag(deduped_df) == bag(
        list({row[2:3] for row in brute_force.similar_documents(rows)})
    )


def test_heavily_edited_duplicates_are_clustered_with_few_comparisons(
    spark, monkeypatch
):
    original = generate_text("crowd", 300).replace("\n", " ").replace("\t", " ")
    comparisons = []
    rows = [(i, edited(original, i, 3 + i % 3)) for i in range(4000)]
    expected = bag(similar_documents(table(spark, rows)).drop("n_links"))
    pair_count = spark.sparkContext.accumulator(0)
    original_overlap = metric_join.Sets.overlap
    monkeypatch.setattr(
        metric_join.Sets,
        "overlap",
        lambda a, b: pair_count.add(len(a) * len(b)) or original_overlap(a, b),
    )
    for num_rows in (2000, 4000):
        actual = bag(
            similar_documents(table(spark, rows[:num_rows]), count_links=False)
        )
        comparisons.append(pair_count.value - sum(comparisons))
    assert actual == expected
    assert comparisons[1] < min(2.5 * comparisons[0], 4000 * 3999 / 2 / 10)


def test_documents_with_too_many_unique_shingles_are_not_compared(spark, monkeypatch):
    original = " ".join(generate_text("crowd", 300).split())
    rows = [(i, edited(original, i, 9)) for i in range(300)]
    pair_count = spark.sparkContext.accumulator(0)
    original_overlap = metric_join.Sets.overlap
    monkeypatch.setattr(
        metric_join.Sets,
        "overlap",
        lambda a, b: pair_count.add(len(a) * len(b)) or original_overlap(a, b),
    )
    assert bag(similar_documents(table(spark, rows))) == bag(
        brute_force.similar_documents(rows)
    )
    assert pair_count.value < len(rows)


def test_query_partitions_near_duplicate_chain_into_voronoi_cells(
    spark, tmp_path, monkeypatch
):
    rows = list(enumerate(make_near_duplicate_chain(400, length=90)))
    split_count = spark.sparkContext.accumulator(0)
    original_cells = metric_join._Join._cells
    monkeypatch.setattr(
        metric_join._Join,
        "_cells",
        lambda *args: split_count.add(1) or original_cells(*args),
    )
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.similarity_components(spark, str(tmp_path))
    assert (
        bag(result_df) == bag([row[:3] for row in brute_force.similar_documents(rows)])
        and split_count.value
    )


def test_random_sets_match_brute_force_with_custom_threshold(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))))
        for i in range(200)
    ]
    result_df = similar_documents(
        table(spark, rows), threshold=0.7, shingle_words=1, leaf_pairs=100
    )
    assert bag(result_df) == bag(
        brute_force.similar_documents(rows, Fraction(7, 10), 1)
    )


def test_keeps_one_row_per_component_and_threshold_is_inclusive(spark):
    rows = [
        (7, "a b c d e f g h i"),
        (3, "A b c d e f g h"),
        (1, "a b c d e f g"),
        (None, "a b c d e f g h"),
    ]
    rows += [(8, "twice"), (8, "twice"), (9, None), (9, None)]
    docs = table(spark, rows)
    deduped_df = drop_near_duplicates(docs, block_bytes=200)
    assert deduped_df.columns == docs.columns
    assert bag(deduped_df) == bag(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in (rows[1], rows[2], *rows[5:])]
    )


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(table(spark, [])).isEmpty()
