"""Test that operators process a million-word text, twice the block size, without truncating it."""

import pytest
from pyspark.sql.functions import col, expr, lit, sha2, when

from shelfmargin.llm.decontamination import measure_contamination
from shelfmargin.llm.fill_in_middle import fill_in_middle
from shelfmargin.llm.host_quality import evaluate_documents
from shelfmargin.llm.jaccard_join import similar_documents
from shelfmargin.llm.phrase_dedup import remove_repeated_phrases
from shelfmargin.llm.suffix_dedup import find_repeats
from tests.llm.corpora import bag, table

NUM_WORDS = 1_000_000
ENDING = " ".join(f"w{i}" for i in range(NUM_WORDS - 40, NUM_WORDS))


@pytest.fixture
def docs(spark):
    long_text = expr(
        f"array_join(transform(sequence(0, {NUM_WORDS - 2} + id), n -> concat('w', n)), ' ')"
    )
    text = when(col("id") == 0, ENDING).otherwise(long_text)
    return spark.range(2).select(
        col("id").alias("doc_id"), text.alias("text"), lit("web").alias("source")
    )


def test_quality_metrics(docs):
    assert bag(evaluate_documents(docs).select("n_words", "n_repeat_words")) == bag(
        [(40, 0), (NUM_WORDS, 0)]
    )


def test_shingles(docs):
    assert bag(similar_documents(docs)) == bag(
        [(0, 36, 0, 0), (1, NUM_WORDS - 4, 1, 0)]
    )


def test_repeated_bytes(docs):
    num_bytes, spans = (
        find_repeats(docs).filter("doc_id = 1").select("n_bytes", "spans").first()
    )
    assert spans == [(num_bytes - len(ENDING), num_bytes)]


def test_repeated_phrases(docs):
    assert bag(remove_repeated_phrases(docs).select("spans")) == bag(
        [([(0, 40)],), ([(NUM_WORDS - 40, NUM_WORDS)],)]
    )


def test_benchmark_contamination(spark, docs):
    result_df = measure_contamination(
        docs, table(spark, [(1, ENDING)], "item_id long, text string")
    )
    assert bag(result_df.select("n_words", "n_hit")) == bag([(40, 40), (NUM_WORDS, 40)])


def test_fill_in_middle(docs):
    assert bag(fill_in_middle(docs).select("restored_sha256")) == bag(
        docs.select(sha2("text", 256))
    )
