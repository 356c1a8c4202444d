import pytest

from shelfmargin.llm.corpus import prefiltered_join
from shelfmargin.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    overlap,
)
from shelfmargin.llm.positional_index import IndexPrefilter, build_index, search
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    bag,
    make_edge_case_corpus,
    generate_text,
    table,
)
from tests.tables import count_shuffled_rows

ITEM_SCHEMA = "item_id long, text string"


def test_contamination_matches_brute_force(spark):
    passage = generate_text("passage", 70)
    rows = make_edge_case_corpus()
    items = [
        (10, passage),
        (9, passage.upper().replace(" ", ", ")[100:]),
        (9, "One!"),
        (None, generate_text("original", 12)),
    ]
    items += [(1, None), (2, "?!"), (3, "ha " * 300), (3, "ha " * 300)]
    items += [(4, generate_text("unseen", 40)), (5, generate_text("long", 9000))]
    result_df = measure_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA)
    )
    assert bag(result_df) == bag(brute_force.contamination(rows, items))


@pytest.mark.parametrize("slop", [0, 1, 4])
def test_phrase_and_proximity_search_over_many_segments_and_tasks(
    spark, tmp_path, slop
):
    rows = [(i, generate_text(i, i, vocabulary=7)) for i in range(70)]
    items = [(i, generate_text(-i, 2 + i, vocabulary=7)) for i in range(1, 7)]
    index = build_index(table(spark, rows), str(tmp_path / "index"), segment_bytes=900)
    matches_df = search(
        index, table(spark, items, ITEM_SCHEMA), window=5, slop=slop, windows_per_task=3
    )
    assert bag(overlap(index, matches_df)) == bag(
        brute_force.contamination(rows, items, 5, slop)
    )


def test_index_stores_all_positions_and_search_returns_spans(spark, tmp_path):
    build_index(table(spark, [(1, "To be, or not to BE")]), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    postings_df = index.where("term is not null").select("term", "positions")
    assert bag(postings_df) == bag(
        [("to", [0, 4]), ("be", [1, 5]), ("or", [2]), ("not", [3])]
    )
    matches_df = search(index, table(spark, [(7, "to be"), (8, "be to")], ITEM_SCHEMA))
    assert bag(matches_df.select("doc_id", "item_id", "start", "end")) == bag(
        [(1, "7", 0, 2), (1, "7", 4, 6)]
    )


@pytest.mark.parametrize(("num_items", "max_broadcast_keys"), [(2, 1000), (3000, 0)])
def test_search_scans_index_three_times_regardless_of_item_count(
    spark, tmp_path, monkeypatch, num_items, max_broadcast_keys
):
    rows = [(i, f"item number {i}") for i in range(3000)]
    index = build_index(table(spark, rows), str(tmp_path / "index"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with monkeypatch.context() as patch:
        patch.setattr("shelfmargin.llm.corpus.MAX_BROADCAST_KEYS", max_broadcast_keys)
        for collect_method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(index), collect_method, None)
        items_df = table(spark, rows[:num_items], ITEM_SCHEMA)
        matches_df = search(
            index.mapInArrow(count_rows, index.schema), items_df, windows_per_task=100
        )
    assert rows_read.value == 3 * index.count()
    assert bag(matches_df.select("doc_id", "item_id")) == bag(
        [(i, str(i)) for i in range(num_items)]
    )


def test_filter_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "a leak? no"), (None, None), (2, "fine"), (2, "fine")]
    docs = table(spark, [*clean_rows, (1, "this is the leak"), (None, "The leak.")])
    filtered_df = drop_contaminated(docs, table(spark, [(1, "the leak")], ITEM_SCHEMA))
    assert bag(filtered_df) == bag(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a b")], []), ([(1, None)], [(1, "a")])]
)
def test_handles_empty_input_and_null_text(spark, rows, items):
    result_df = measure_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA)
    )
    assert bag(result_df) == bag(brute_force.contamination(rows, items))


def test_filter_indexes_only_candidate_matches(spark, monkeypatch):
    position_counts = []

    def count_and_search(index, *args, **kwargs):
        position_counts.append(index.selectExpr("sum(size(positions))").first()[0])
        return search(index, *args, **kwargs)

    monkeypatch.setattr("shelfmargin.llm.decontamination.search", count_and_search)
    clean_rows = [(i, generate_text(i, 200, vocabulary=50)) for i in range(50)]
    items = [(i, generate_text(f"item {i}", 30, vocabulary=50)) for i in range(20)]
    filtered_df = drop_contaminated(
        table(spark, [*clean_rows, (50, f"{clean_rows[0][1]} {items[3][1]}")]),
        table(spark, items, ITEM_SCHEMA),
    )
    assert bag(filtered_df) == bag(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows]
    )
    assert 30 <= position_counts[0] < 100


@pytest.mark.parametrize(("slop", "max_cells"), [(0, 1000), (0, 1), (2, 1000)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, tmp_path, slop, max_cells
):
    rows = [(i, generate_text(i, i, vocabulary=5)) for i in range(70)]
    items = [(i, generate_text(-i, 1 + i, vocabulary=4)) for i in range(1, 7)]
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    index = build_index(
        table(spark, rows),
        str(tmp_path / "index"),
        900,
        IndexPrefilter.of(benchmark_df, 5, slop, max_cells),
    )
    result_df = overlap(index, search(index, benchmark_df, 5, slop))
    assert bag(result_df) == bag(brute_force.contamination(rows, items, 5, slop))


def test_prefilter_keeps_matches_anywhere_in_long_text(spark, tmp_path):
    phrase = generate_text("quote", 10)
    prefilter = IndexPrefilter.of(table(spark, [(1, phrase)], ITEM_SCHEMA))
    index = build_index(
        table(spark, [(1, f"{phrase} between " * 5000)]),
        str(tmp_path / "index"),
        sieve=prefilter,
    )
    assert index.selectExpr("sum(size(positions))").first()[0] == 50_000


def test_prefiltered_join_avoids_shuffling_unmatched_rows_above_broadcast_limit(
    spark, monkeypatch, settings
):
    monkeypatch.setattr("shelfmargin.llm.corpus.MAX_BROADCAST_KEYS", 10)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(20_000).selectExpr(
        "id div 100 AS segment", "id % 100 AS key", "id"
    )
    joined_df = prefiltered_join(
        df, df.where("id % 400 = 7").drop("id"), "segment", "key"
    )
    assert sorted(row["id"] for row in joined_df.collect()) == list(
        range(7, 20_000, 400)
    )
    assert max(count_shuffled_rows(joined_df)) < 100
