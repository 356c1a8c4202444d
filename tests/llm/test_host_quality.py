import numpy as np
import pytest

from shelfmargin.llm.host_quality import (
    METRIC_COLUMNS,
    estimate_beta_prior,
    evaluate_documents,
    filter_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    bag,
    make_edge_case_corpus,
    generate_text,
    table,
)

SCHEMA = "doc_id long, text string, source string"


def make_host_documents(**counts_by_host: tuple[int, int]) -> list[tuple]:
    """Generate document rows from each host's (clean, failing) document counts."""
    rows = [
        (generate_text((host, i), 60) if i < num_clean else "too short", host)
        for host, (num_clean, num_failing) in counts_by_host.items()
        for i in range(num_clean + num_failing)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_quality_metrics_match_brute_force(spark):
    rows = make_edge_case_corpus()
    evaluated_df = evaluate_documents(
        table(spark, [(*row, None) for row in rows], SCHEMA)
    )
    expected = [(doc_id, *brute_force.quality_metrics(text)) for doc_id, text in rows]
    assert bag(evaluated_df.select("doc_id", *METRIC_COLUMNS, "base_failed")) == bag(
        expected
    )
    assert evaluated_df.filter("kept = base_failed").isEmpty()


def test_failing_host_is_rejected_only_with_enough_samples(spark):
    rows = make_host_documents(
        **{f"good{i}": (19, 1) for i in range(30)}, spam=(6, 24), small=(1, 2)
    )
    evaluated_df = evaluate_documents(table(spark, rows, SCHEMA)).filter(
        "not base_failed"
    )
    results_by_host = {row.host: row for row in evaluated_df.collect()}
    assert {host for host, row in results_by_host.items() if not row.kept} == {"spam"}
    assert (
        1 / 20
        < results_by_host["good0"].host_failure_rate
        < results_by_host["small"].host_failure_rate
        < 2 / 3
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(9, 1), (18, 2), (27, 3)],
        [(9, 0), (0, 9), (0, 1)],
        [(9 - n % 9, n % 3 + 9 * (n % 7 == 0)) for n in range(40)],
    ],
    ids=["alike", "opposite", "mixed"],
)
def test_keep_flags_and_failure_rates_match_brute_force(spark, counts):
    rows = make_host_documents(
        **{f"host{i}": host_counts for i, host_counts in enumerate(counts)}
    )
    actual = evaluate_documents(table(spark, rows, SCHEMA)).sort("doc_id").collect()
    expected_flags, expected_rates = zip(
        *brute_force.quality_verdicts([row[1:] for row in rows])
    )
    assert tuple(row.kept for row in actual) == expected_flags
    assert [row.host_failure_rate for row in actual] == pytest.approx(expected_rates)


def test_beta_prior_estimate_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    counts = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    )
    assert estimate_beta_prior(
        spark.createDataFrame(counts, "documents long, failures long")
    ) == pytest.approx((0.2, 10), 0.1)
    assert estimate_beta_prior(
        spark.createDataFrame([(8, 2)], "documents long, failures long")
    ) == (0.25, np.inf)


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_filter_preserves_clean_rows_and_columns_with_duplicate_or_null_ids(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr("shelfmargin.llm.corpus.MAX_BROADCAST_KEYS", max_broadcast_keys)
    clean_rows = [
        (1, generate_text(1, 60), "a"),
        (1, generate_text(1, 60), "a"),
        (None, generate_text(2, 60), None),
    ]
    docs = table(
        spark,
        [*clean_rows, (1, "short", "a"), (None, None, None), (2, "again " * 99, "a")],
        SCHEMA,
    )
    assert bag(filter_documents(docs)) == bag(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(table(spark, [], SCHEMA)).isEmpty()
