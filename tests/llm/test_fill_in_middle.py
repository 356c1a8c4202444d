import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfmargin.llm.fill_in_middle import FimConfig, fill_in_middle, restore_texts
from tests.llm import brute_force
from tests.llm.corpora import bag, make_edge_case_corpus, table


def make_sentinel_corpus() -> list[tuple]:
    """Return the edge-case corpus plus random texts containing full and partial sentinel tokens."""
    rng = random.Random(0)
    fragments = [*"<<<>>PSM a1é🙂\n", "<P", "S>", "word", "é"]
    return [
        *make_edge_case_corpus(),
        *((i, "".join(rng.choices(fragments, k=i % 20))) for i in range(2000, 2400)),
    ]


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    *metadata, output = brute_force.fill_in_middle(doc_id, text)
    return (
        doc_id,
        *metadata,
        sha256(output.encode()).hexdigest(),
        output,
        sha256((text or "").encode()).hexdigest(),
    )


@pytest.mark.parametrize("chunk_units", [1, 7, 2048])
def test_outputs_and_digests_match_brute_force_for_any_chunk_size(spark, chunk_units):
    rows = make_sentinel_corpus()
    actual = fill_in_middle(
        table(spark, rows), FimConfig(chunk_units=chunk_units), partition_bytes=80_000
    ).collect()
    assert bag(actual) == bag([expected_row(*row) for row in rows])
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_restore_texts_round_trips(spark):
    rows = make_sentinel_corpus()
    restored_df = restore_texts(
        fill_in_middle(table(spark, rows), FimConfig(seed=5, suffix_first_percent=50))
    )
    assert bag(restored_df) == bag([(doc_id, text or "") for doc_id, text in rows])


def test_restore_sort_does_not_add_second_shuffle(spark):
    lineage = fill_in_middle(table(spark, [(1, "a b")])).rdd.toDebugString().decode()
    assert lineage.count("ShuffledRDD") == 1


def test_duplicate_rows_are_spread_across_partitions(spark):
    result_df = fill_in_middle(
        table(spark, [(None, "the same text")] * 3000), keep_text=False
    )
    partition_sizes = [
        size for _, size in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1200


def test_partitioning_is_independent_of_input_row_order(spark):
    def collect_partition_assignments(rows: list[tuple]) -> list[tuple]:
        result_df = fill_in_middle(table(spark, rows).coalesce(1), keep_text=False)
        return result_df.select(
            spark_partition_id(), "doc_id", "output_sha256"
        ).collect()

    rows = [(i % 7 or None, f"text {i % 11}") for i in range(200)]
    assert bag(collect_partition_assignments(rows)) == bag(
        collect_partition_assignments(rows[::-1])
    )


def test_empty_input_returns_no_rows(spark):
    assert restore_texts(fill_in_middle(table(spark, []))).isEmpty()
