"""Tests for the quality classifier. All low-quality sample texts are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfmargin.llm import additive_model
from shelfmargin.llm.additive_model import BoostingConfig, grow_tree
from shelfmargin.llm.quality_classifier import load, save, score, train
from shelfmargin.llm.text_features import BYTE_CLASSES, measure
from tests.llm import brute_force
from tests.llm.corpora import bag, make_edge_case_corpus, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"


def compute_reference_features(text: str | None) -> list[float]:
    def mean_by(items, func) -> float:
        return sum(map(func, items)) / max(len(items), 1)

    def duplicate_ratio(items) -> float:
        return (len(items) - len(set(items))) / max(len(items), 1)

    data = (text or "").encode()
    words = [word.encode() for word in brute_force.split_words(text)]
    lines = [line for line in data.split(b"\n") if line]
    return [
        *(
            mean_by(data, byte_class.__contains__)
            for byte_class in BYTE_CLASSES.values()
        ),
        math.log2(1 + len(words)),
        math.log2(1 + mean_by(words, len)),
        mean_by(words, lambda word: len(word) <= 3),
        mean_by(words, lambda word: len(word) >= 20),
        len(set(words)) / max(len(words), 1),
        max(Counter(words).values(), default=0) / max(len(words), 1),
        duplicate_ratio(brute_force.windows(words, 3)),
        math.log2(1 + len(words) / max(len(lines), 1)),
        duplicate_ratio(lines),
        mean_by(lines, lambda line: line[-1] in b'.!?"'),
    ]


def labelled_text(number: int) -> tuple[str, int]:
    text = generate_text(number, 30 + number % 90)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        generate_text(number, 8) * 9,
    ]
    return (low_quality_texts[number % 9], 0) if number % 9 < 3 else (text, 1)


def test_features_match_brute_force():
    texts = [text for _, text in make_edge_case_corpus()] + [
        'Done.\n\n"Quite!"\n#1, 2; 3?'
    ]
    assert np.allclose(
        measure(pa.array(texts)),
        [compute_reference_features(text) for text in texts],
        rtol=1e-3,
        atol=1e-7,
    )


def test_pairwise_tree_selects_splits_with_max_gain():
    histogram = np.random.default_rng(0).normal(size=(2, 5, 4)) ** np.reshape(
        [1, 2], (2, 1, 1)
    )

    def compute_gain(row: int, column: int) -> float:
        leaves = product(
            (slice(row), slice(row, None)), (slice(column), slice(column, None))
        )
        return sum(
            histogram[0][leaf].sum() ** 2 / (histogram[1][leaf].sum() + 1)
            for leaf in leaves
        )

    tree, gain = grow_tree(histogram, smoothing=1)
    assert gain == pytest.approx(
        max(compute_gain(*splits) for splits in product(range(6), range(5)))
    )
    assert len(np.unique(tree)) <= 4


def test_bagged_model_learns_xor_only_with_pairwise_interaction(spark):
    features = np.random.default_rng(0).random((4000, 5)).astype(np.float16)
    targets = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)
    rows = list(zip(features[:3000].tolist(), targets.astype(float).tolist()))
    examples = spark.createDataFrame(rows, "features array<float>, target double")

    def compute_accuracy(model: additive_model.AdditiveModel) -> float:
        return np.mean((model.probabilities(features[3000:]) > 0.5) == targets[3000:])

    model = additive_model.fit(
        examples, 5, BoostingConfig(num_pairs=1, pair_cycles=60, bag_rows=800)
    )
    assert list(model.tables)[5:] == [(1, 3)] and compute_accuracy(model) > 0.95
    assert (
        compute_accuracy(additive_model.fit(examples, 5, BoostingConfig(num_pairs=0)))
        < 0.6
    )


def test_classifies_held_out_texts_despite_noisy_and_invalid_labels(spark, tmp_path):
    texts, true_labels = zip(*map(labelled_text, range(600)))
    rng = random.Random(0)
    labels = [
        (doc_id, label ^ (rng.random() < 0.05))
        for doc_id, label in enumerate(true_labels[:400])
    ]
    labels += [(None, 0), (5, None), (6, 7), labels[7], (8, 0), (9999, 1)]
    docs = table(spark, list(enumerate(texts)))
    save(
        spark,
        model := train(docs, table(spark, labels, LABEL_SCHEMA)),
        str(tmp_path / "model"),
    )
    scored = score(docs, load(spark, str(tmp_path / "model"))).sort("doc_id").collect()
    assert (
        np.mean(
            [
                (row.score > 0.5) == label
                for row, label in zip(scored[400:], true_labels[400:])
            ]
        )
        > 0.97
    )
    assert [row.score for row in scored] == model.probabilities(
        measure(pa.array(texts))
    ).tolist()
    assert all(row.weakest for row, label in zip(scored, true_labels) if not label)

    rows = make_edge_case_corpus()
    actual = score(table(spark, rows), model).collect()
    assert bag([row[:1] for row in actual]) == bag([row[:1] for row in rows])
    assert all(0 < row.score < 1 for row in actual)


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1)], 0.7, 1), ([(1, 0), (2, 0)], 0, 0.3)],
)
def test_predicts_smoothed_base_rate_with_too_few_labels(spark, labels, low, high):
    docs = table(spark, [(1, "a"), (2, None)])
    model = train(docs, table(spark, labels, LABEL_SCHEMA))
    assert all(low <= row.score <= high for row in score(docs, model).collect())
    assert score(table(spark, []), model).isEmpty()


def test_prefilter_skips_unlabelled_texts_and_saturation_does_not_change_model(
    spark, monkeypatch
):
    featurized_count = spark.sparkContext.accumulator(0)

    def count_and_measure(texts: pa.Array) -> np.ndarray:
        featurized_count.add(len(texts))
        return measure(texts)

    def run_training() -> tuple[int, list]:
        featurized_count.value = 0
        model = train(docs, labels, boosting=BoostingConfig(cycles=3, num_pairs=0))
        return featurized_count.value, [
            scores.tolist() for scores in model.tables.values()
        ]

    rows = [(doc_id, *labelled_text(doc_id)) for doc_id in range(600)]
    docs = table(spark, [row[:2] for row in rows])
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in rows[:200]], "doc_id int, quality int"
    )
    monkeypatch.setattr("shelfmargin.llm.quality_classifier.measure", count_and_measure)
    count, tables = run_training()
    monkeypatch.setattr("shelfmargin.llm.quality_classifier.MAX_BROADCAST_KEYS", 1)
    assert count == 200 and run_training() == (600, tables)
