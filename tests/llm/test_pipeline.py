import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import bag, edited, make_edge_case_corpus, generate_text, table
from tests.llm.test_packing import assert_contiguous, load_reference_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 14)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(rows: list[tuple]) -> str:
        doc_rows = [
            (key, text, None, "web" if key else None, len(text) if text else None)
            for key, text in rows
        ]
        table(spark, doc_rows, SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder_of):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(1, 6)}
    passage = generate_text("licence", 60)
    clean[6] = f"{generate_text(6, 90)}[{passage}]"
    dirty = {
        10: "too short",
        11: clean[1],
        12: edited(clean[2], 0, 1),
        13: f"{generate_text(13, 90)}({passage})",
    }
    dirty[14] = f"{generate_text(14, 90)} {QUESTION}"
    pieces = corpus_pipeline.run(
        spark, folder_of([*clean.items(), *dirty.items()])
    ).collect()

    assert_contiguous(pieces, 2048)
    tokenizer = load_reference_tokenizer()
    texts = {
        piece.doc_id: tokenizer.decode(np.frombuffer(piece.ids, "<u4").tolist())
        for piece in pieces
    }
    eos = tokenizer.decode([0])
    assert texts == {
        doc_id: text + eos
        for doc_id, text in (clean | {13: f"{generate_text(13, 90)}()"}).items()
    }


@pytest.mark.parametrize(
    ("name", "num_without_text", "num_repeated"),
    [
        ("quality_rules", 0, 2),
        ("ngram_jaccard_join", 2, 1),
        ("suffix_array_dedup", 2, 2),
        ("benchmark_decontamination", 2, 2),
    ],
)
def test_filter_handles_edge_cases_and_keeps_schema(
    spark, settings, folder_of, name, num_without_text, num_repeated
):
    data_dir = folder_of(make_edge_case_corpus())
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    extra_cols = (
        "map('at', array(timestamp_seconds(n_chars))) AS times",
        "decimal(n_chars) AS amount",
        "null AS nothing",
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", *extra_cols
    )
    filtered = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert filtered.dtypes == docs.dtypes
    rows = filtered.collect()
    text_counts = bag([row.text for row in rows])
    assert (text_counts[None], text_counts[generate_text("repeated", 80)]) == (
        num_without_text,
        num_repeated,
    )
    assert (
        text_counts[generate_text("no id", 60)]
        == text_counts[generate_text("long", 30_000)]
        == 1
    )
    assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, folder_of):
    data_dir, tokenizer = (
        folder_of(rows := make_edge_case_corpus()),
        load_reference_tokenizer(),
    )
    pieces = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    ).collect()
    assert_contiguous(pieces, 2048)
    packed = [
        (piece.doc_id, token)
        for piece in pieces
        for token in np.frombuffer(piece.ids, "<u4").tolist()
    ]
    encoded = (
        (key, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for key, text in rows
    )
    assert bag(packed) == bag(
        [(key, token) for key, ids in encoded for token in (*ids, 0)]
    )


def test_empty_corpus_returns_no_sequences(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).isEmpty()
