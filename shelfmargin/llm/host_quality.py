"""Document-level quality rules and host-level quality filtering.

A host's raw failure rate is unreliable when it has few documents. The rates of all hosts are therefore modeled as
draws from one beta prior fitted to the data (empirical Bayes), and each host is scored by its posterior mean.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from shelfmargin.llm import ragged
from shelfmargin.llm.corpus import documents, restore_columns, row_key, anti_join_keys
from shelfmargin.llm.texts import Texts, Words, split_batches_by_bytes, is_space
from shelfmargin.operators.joins import small_table_lookup
from shelfmargin.sources.scratch import checkpoint

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The two base rules reject a document; all four count toward its host's failure rate.

    A host is rejected if its pass rate is below ``min_relative_pass_rate`` times the corpus pass rate.
    The prior strength is at least ``min_prior_documents``, so a single document never fully determines a host's score.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_lines_per_1000_words: int = 20
    min_relative_pass_rate: float = 0.5
    min_prior_documents: float = 2.0

    def base_failed(self) -> Column:
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | too_repetitive

    def any_failed(self) -> Column:
        too_many_symbols = 100 * col("n_symbols") > self.max_symbol_percent * col(
            "word_chars"
        )
        too_many_dup_lines = 1000 * col(
            "n_dup_lines"
        ) > self.max_dup_lines_per_1000_words * col("n_words")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for every document, evaluate the hosts in ``host_col``, and join the results back.

    Returns one row per input row: ``doc_id``, ``host``, ``base_failed``, the host's smoothed ``host_failure_rate``,
    ``kept`` (no base rule fails and the host is not rejected) and these metrics, with words split on ASCII whitespace:
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once in the text).

    A null text is treated as empty and fails, and texts are never truncated. A document with a null host is evaluated
    on the base rules only. IDs may be null or duplicated, and duplicate rows are each counted. Other columns are
    ignored, and an empty table gives an empty result.
    """
    return _apply_rules(documents(docs, host=host_col), rules).drop("key")


def filter_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all their columns."""
    rejected_df = (
        _apply_rules(documents(docs, host=host_col), rules)
        .filter(~col("kept"))
        .select("key")
    )
    return restore_columns(
        anti_join_keys(
            documents(docs, carry=True, host=host_col),
            row_key("text", "host"),
            rejected_df,
        ),
        docs,
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, the smoothed ``host_failure_rate`` and ``host_rejected`` per ``host``."""
    hosts_df = checkpoint(
        metrics_df.filter(isnotnull("host"))
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(rules.any_failed()).alias("failures"),
        )
    )
    mean, fitted_strength = estimate_beta_prior(hosts_df)
    strength = max(fitted_strength, rules.min_prior_documents)
    failure_rate = mean + (col("failures") - mean * col("documents")) / (
        col("documents") + strength
    )
    is_rejected = 1 - failure_rate < rules.min_relative_pass_rate * (1 - mean)
    return hosts_df.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def estimate_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha plus beta) of the prior on host failure rates by the method of moments.

    The variance expected from sampling alone is subtracted. If no excess variance remains, the strength is infinite
    and every host gets the mean. See Kleinman, "Proportions with extraneous variance: single and independent
    samples", 1973.
    """
    num_docs = col("documents").cast("double")
    failures = col("failures").cast("double")
    num_hosts, total_docs, total_failures, sum_sq_docs, weighted_sq_rates = (
        hosts_df.agg(
            count("*"),
            F.sum(num_docs),
            F.sum(failures),
            F.sum(num_docs * num_docs),
            F.sum(failures * failures / num_docs),
        ).first()
    )
    if not num_hosts:
        return 0.0, math.inf
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    excess = weighted_sq_rates - total_failures * mean - (num_hosts - 1) * variance
    max_excess = variance * (total_docs - sum_sq_docs / total_docs - (num_hosts - 1))
    if excess <= 0 or max_excess <= 0:
        return mean, math.inf
    return mean, max(max_excess / excess - 1, 0.0)


def _apply_rules(df: DataFrame, rules: QualityRules) -> DataFrame:
    keyed_df = df.withColumns(
        {"key": row_key("text", "host"), "host": col("host").cast("string")}
    )
    schema = ", ".join(
        [
            keyed_df.drop("text").schema.toDDL(),
            *(f"{name} long" for name in METRIC_COLUMNS),
        ]
    )
    metrics_df = checkpoint(keyed_df.mapInArrow(_compute_metrics, schema))
    joined_df = small_table_lookup(evaluate_hosts(metrics_df, rules), "host")(
        metrics_df
    )
    is_accepted = ~rules.base_failed() & ~coalesce("host_rejected", lit(False))
    flag_cols = rules.base_failed().alias("base_failed"), is_accepted.alias("kept")
    return joined_df.select(
        "doc_id", *METRIC_COLUMNS, *flag_cols, "host", "host_failure_rate", "key"
    )


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        texts = Texts.of(batch["text"])
        spaces = is_space(texts.data)
        continuation_bytes = texts.data >> 6 == 0b10
        words = texts.split(~spaces)
        metrics = (
            words.counts,
            texts.lengths
            - ragged.count_true(spaces | continuation_bytes, texts.offsets),
            ragged.count_true(
                np.any([texts.data == symbol for symbol in SYMBOLS], axis=0),
                texts.offsets,
            ),
            _count_duplicate_lines(texts, words),
            _count_repeated_words(words),
        )
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *metrics],
            names=[*passthrough.column_names, *METRIC_COLUMNS],
        )


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.split(texts.data != ord("\n"))
    is_duplicate = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    doc_line_ids = ragged.dense_ids(
        ragged.parent_indices(lines.offsets) * len(lines.vocabulary) + lines.ids
    )
    is_duplicate[ragged.first_occurrence_indices(doc_line_ids)] = False
    return ragged.count_true(is_duplicate, lines.offsets)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    N-grams are extended one word at a time, keeping only those that still occur more than once in their text.
    """
    counts = np.maximum(words.counts - 2, 0)
    starts = ragged.concat_ranges(words.offsets[:-1], counts)
    ngram_ids = np.repeat(np.arange(len(counts)), counts)
    for offset in range(3):
        ngram_ids = ragged.dense_ids(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return ragged.count_true(
        ragged.coverage_mask(len(words.ids), starts, starts + 3), words.offsets
    )
