"""Run each query on the generated tables, check its schema and compare its rows with a brute-force reference."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfmargin.llm import queries
from shelfmargin.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.corpora import bag, table
from tests.llm.test_packing import assert_contiguous, load_reference_tokenizer


@pytest.fixture
def tables(request, data_root):
    return data_root / (request.config.getoption("tables", None) or "sf0.001")


@pytest.fixture
def read(tables):
    def read_rows(name: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(tables / f"{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture
def docs(read):
    return read("documents", "doc_id", "text")


@pytest.fixture
def run(spark, tables):
    def run_query(query, schema: str) -> list:
        """Assert that the query's leading columns match `schema`, then collect those columns."""
        result = query(spark, str(tables))
        expected = [tuple(column.split()) for column in schema.split(",")]
        assert result.dtypes[: len(expected)] == expected
        return result.select(*(name for name, _ in expected)).collect()

    return run_query


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def total(spans: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)


def test_language_model_scores(run, docs):
    actual = run(
        queries.language_model_scores,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double",
    )
    train_docs = [row for row in docs if crc32(str(row[0]).encode()) % 7 != 2]
    expected = sorted(brute_force.unigram_scores(train_docs, docs))
    unigram_scores = sorted(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    )
    assert np.allclose(unigram_scores, expected, rtol=1e-9)
    assert {row.doc_id for row in actual if not row.held_out} == {
        doc_id for doc_id, _ in train_docs
    }
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_url_verdicts(run, read):
    actual = run(
        queries.url_verdicts,
        "page_id bigint, host string, path string, rule string, verdict string",
    )
    rules = [("allow", "org", "/"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    rules += [("block", "example.org", "/es/"), ("block", "example.org", "/en/1")]
    pages = read("pages", "page_id", "url")
    assert bag(actual) == bag(
        [(page_id, *brute_force.classify_url(url, rules)) for page_id, url in pages]
    )


def test_quality_verdicts(run, read, docs):
    actual = run(
        queries.quality_verdicts,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )
    expected = [(doc_id, *brute_force.quality_metrics(text)) for doc_id, text in docs]
    verdicts = brute_force.quality_verdicts(read("documents", "text", "source"))
    assert bag(actual) == bag(
        [(*row, is_kept) for row, (is_kept, _) in zip(expected, verdicts)]
    )


def test_shard_assignment(run, docs):
    actual = run(
        queries.shard_assignment,
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert bag([row[:4] for row in actual]) == bag(
        [(key, len(text) + 8, crc32(text), "rows") for key, text in texts]
    )
    sizes = Counter(row.shard for row in actual)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(24)) <= 1
    assert {row[4:] for row in actual} == {
        (shard, slot, None) for shard in range(24) for slot in range(sizes[shard])
    }


def test_packed_pieces(run, docs):
    actual = run(
        queries.packed_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )
    tokenizer = load_reference_tokenizer()
    ids = {
        key: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for key, text in docs
    }
    assert_contiguous(actual, 2048)
    assert all(
        row.ids_crc32 == crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in actual
    )
    num_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in actual) == num_tokens
    assert len({row.sequence_id for row in actual}) <= 1.005 * num_tokens / 2048 + 1


def test_similarity_components(run, docs):
    actual = run(
        queries.similarity_components,
        "doc_id bigint, n_shingles bigint, component_id bigint",
    )
    assert bag(actual) == bag([row[:3] for row in brute_force.similar_documents(docs)])


def test_repeated_bytes(run, docs):
    actual = run(
        queries.repeated_bytes,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    )
    expected = brute_force.repeated_bytes(docs)
    assert bag(actual) == bag(
        [
            (*row, total(spans), len(spans), digest(deduped))
            for *row, spans, deduped in expected
        ]
    )


def test_repeated_phrases(run, docs):
    actual = run(
        queries.repeated_phrases,
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    )
    expected = brute_force.repeated_phrases(docs)
    assert bag(actual) == bag(
        [
            (key, size, total(spans), digest(deduped))
            for key, size, spans, deduped in expected
        ]
    )


def test_main_texts(run, read):
    def extract_article(page: str | None) -> str:
        inner_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(brute_force.split_words(html.unescape(block)))
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    actual = run(
        queries.main_texts, "page_id bigint, url string, text string, n_chars bigint"
    )
    pages = read("pages", "page_id", "url", "html")
    assert bag(actual) == bag(
        [
            (key, url, extract_article(page), len(extract_article(page)))
            for key, url, page in pages
        ]
    )


def test_benchmark_overlap(run, read, docs):
    actual = run(
        queries.benchmark_overlap,
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    )
    expected = brute_force.contamination(docs, read("benchmark", "item_id", "text"))
    assert bag(actual) == bag(
        [
            (*row[:3], len(row[3]), digest(",".join(row[3])), row[2] > 0)
            for row in expected
        ]
    )
    assert any(row.contaminated for row in actual)


def test_quality_scores(run, read, docs):
    actual = run(
        queries.quality_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert bag([row[:2] for row in actual]) == bag(
        [(key, crc32(str(key).encode()) % 5 == 0) for key, _ in docs]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    labels = dict(read("labels", "doc_id", "quality"))
    neg_scores, pos_scores = (
        [row.score for row in actual if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(np.subtract.outer(pos_scores, neg_scores) > 0) > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tables, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(tables / "documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    labels = queries.read_table(spark, str(tables), "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert bag(queries.quality_scores(spark, str(tmp_path))) == bag(
        queries.quality_scores(spark, str(tables))
    )


def test_whitened_embeddings(run, read):
    actual = run(
        queries.whitened_embeddings,
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
        "identity_error double",
    )
    rows = read("embeddings", "vec_id", "embedding")
    ids, vectors = zip(
        *sorted(
            row for row in rows if row[1] and np.isfinite(np.array(row[1], float)).all()
        )
    )
    quantized = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    deviations = ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    expected = [
        (key, k, len(quantized), deviation)
        for key, deviation in zip(ids, deviations)
        for k in range(1, 9)
    ]
    assert sorted(row[:4] for row in actual) == expected

    eigenvalues, components = np.linalg.eigh(np.cov(quantized.T, bias=True))
    reference = (
        (quantized - quantized.mean(axis=0)) @ components / np.sqrt(eigenvalues)
    )[:, :-9:-1]
    whitened, explained, errors = np.array(
        [row[4:] for row in sorted(actual)]
    ).T.reshape(3, -1, 8)
    assert np.allclose(
        whitened * np.sign(whitened[0] * reference[0]), reference, rtol=0, atol=1e-9
    )
    assert (
        np.allclose(explained, eigenvalues[:-9:-1] / eigenvalues.sum(), rtol=1e-12)
        and errors.max() < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        (
            [[0.5], None, [float("nan")], [None], [1e30], [1.0, 2.0], [0.5]],
            [(2, 0, 0.0, 0.0)] * 2,
        ),
        ([[0.0], [2.0**30]], [(2, None, -1.0, 1.0), (2, None, 1.0, 1.0)]),
    ],
)
def test_whitening_handles_edge_case_embeddings(spark, tmp_path, vectors, expected):
    embeddings = table(
        spark,
        [(None, vector) for vector in vectors],
        "vec_id long, embedding array<float>",
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.whitened_embeddings(spark, str(tmp_path))
    assert bag(actual) == bag([(None, 1, *row, 0.0) for row in expected])


def test_infilling_examples(run, docs):
    actual = run(
        queries.infilling_examples,
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, "
        "restored_sha256 string",
    )
    expected = [
        (key, *brute_force.fill_in_middle(key, text), text or "") for key, text in docs
    ]
    assert bag(actual) == bag(
        [(*row, digest(output), digest(text)) for *row, output, text in expected]
    )


def test_cli_writes_query_output(spark, tables, tmp_path, docs):
    main(["quality_verdicts", str(tables), str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(docs)
