import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from shelfmargin.llm.class_softmax import (
    BATCH_SIZE,
    FANOUT,
    GAIN,
    INERTIA,
    NUM_CLASSES,
    SECTIONS,
    Events,
    Softmax,
    WordClasses,
)
from shelfmargin.llm.language_model import TOKENS_PER_ROW, load, save, score, train
from shelfmargin.llm.ragged import HASH_MULTIPLIER, mix64
from shelfmargin.llm.texts import Texts
from shelfmargin.llm.vocabulary import END_TOKEN, MIN_COUNT
from tests.llm import brute_force
from tests.llm.corpora import bag, make_edge_case_corpus, generate_text, table

# This quantization step avoids rounding ties, which single and double precision might resolve differently.
WEIGHT_STEP = math.pi / 50


def patterned(seed: int) -> str:
    """Generate text where each ``b`` token is determined by the previous token, and each ``c`` by the one two back."""
    rng = random.Random(seed)
    numbers = (rng.randrange(12) for _ in range(60))
    return " ".join(
        f"a{number} b{number} noise{rng.randrange(200)} c{number}" for number in numbers
    )


def round_scores(rows: list) -> list[tuple]:
    return [(*row[:3], round(row[3], 4)) for row in rows]


@cache
def hashed(value: int) -> int:
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


class ReferenceModel:
    """Reference implementation of the language model using dicts and loops, without class hints."""

    def __init__(self, texts: list[str | None], shard_tokens: int):
        self.counts = Counter(token for text in texts for token in self.tokens(text))
        self.shard_tokens, self.num_shards = shard_tokens, math.ceil(
            self.counts.total() / shard_tokens
        )
        sizes = [1] + [0] * 63
        self.masses = [1] + [0] * 63
        self.words = {}
        for token, count in sorted(self.counts.items()):
            class_id = (count + 1).bit_length() if count >= MIN_COUNT else 0
            self.masses[class_id] += count + 1
            if class_id:
                self.words[token] = sizes[class_id] * NUM_CLASSES + class_id
                sizes[class_id] += 1
        self.classes = WordClasses.build(np.array(sizes), np.array(self.masses))
        self.weights = defaultdict(lambda: np.zeros(FANOUT))
        self.evidence = Counter()
        events = Counter(event for text in texts for event in self.events(text))
        for shard in range(self.num_shards):
            self.learn(
                {event: count for event, count in events.items() if event[0] == shard}
            )
        self.weights.update(
            {
                row: np.rint(weights / WEIGHT_STEP) * WEIGHT_STEP
                for row, weights in self.weights.items()
            }
        )

    @staticmethod
    def tokens(text: str | None) -> list[int]:
        return [
            *Texts.of(pa.array([brute_force.lowered(text)])).split().hashes().tolist(),
            int(END_TOKEN),
        ]

    def events(self, text: str | None):
        tokens = [0, 0, *self.tokens(text)]
        for position, (prev2, prev1, token) in enumerate(
            zip(tokens, tokens[1:], tokens[2:])
        ):
            salt = prev2 % 2**32 % (8 * self.counts[prev1] // self.shard_tokens + 1)
            context = (
                prev1 % 2**32 >> 16,
                prev2 % 2**32 >> 16,
                int("0" + "1" * min(position, 4), 16),
            )
            yield (prev1 + salt) % 2**32 % self.num_shards, self.words.get(
                token, 0
            ), *context

    def choices(self, event: tuple) -> dict[int, tuple]:
        """Return the weight rows, branch priors and target branch for each tree level."""
        shard, word, prev1, prev2, groups = event
        member, class_id = divmod(word, NUM_CLASSES)
        path = [
            divmod(choice, FANOUT)
            for choice in self.classes.choices[:, class_id].tolist()
            if choice >= 0
        ]
        steps = {
            level: (node, self.classes.shares[node], branch)
            for level, (node, branch) in enumerate(path)
        }
        level, node, members = (
            len(self.classes.choices),
            NUM_CLASSES + class_id,
            range(self.classes.sizes[class_id]),
        )
        while len(members) > 1:
            subtrees = [members[branch::FANOUT] for branch in range(FANOUT)]
            (branch,) = (
                branch for branch, subtree in enumerate(subtrees) if member in subtree
            )
            steps[level] = (
                node,
                np.array(
                    [len(subtree) if len(members) < 64 else 1 for subtree in subtrees]
                ),
                branch,
            )
            level, node, members = level + 1, node * FANOUT + branch, subtrees[branch]
        features = [
            value + (kind << 32)
            for kind, value in enumerate((prev1, prev2 << 16 | prev1, prev2, groups), 1)
        ]
        return {
            level: (
                [
                    (shard, self.row(level, feature, node))
                    for feature in features[: 3 if level else 4]
                ],
                *rest,
            )
            for level, (node, *rest) in steps.items()
        }

    def row(self, level: int, *keys: int) -> tuple[int, int]:
        section_size = self.shard_tokens // TOKENS_PER_ROW // SECTIONS
        return (
            level % SECTIONS,
            sum(key * int(HASH_MULTIPLIER) % 2**64 >> 40 for key in keys)
            % section_size,
        )

    def chances(self, rows: list[tuple], priors: np.ndarray) -> np.ndarray:
        unnormalized = priors * np.exp(sum(self.weights[row] for row in rows))
        return unnormalized / unnormalized.sum()

    def learn(self, counts: dict[tuple, int]) -> None:
        def sort_key(event: tuple, repeat: int) -> int:
            _, word, prev1, prev2, groups = event
            return hashed(
                hashed(word)
                + (groups << 32 | prev2 << 16 | prev1)
                + repeat * int(HASH_MULTIPLIER)
            )

        schedule = sorted(
            (sort_key(event, repeat), event)
            for event in counts
            for repeat in range(math.isqrt(counts[event]))
        )
        samples = [
            (self.choices(event), counts[event] / math.isqrt(counts[event]))
            for _, event in schedule
        ]
        for level in sorted({level for path, _ in samples for level in path}):
            for batch in batched(
                ((*path[level], weight) for path, weight in samples if level in path),
                BATCH_SIZE,
            ):
                gradients = [
                    self.chances(rows, priors) - np.eye(FANOUT)[branch]
                    for rows, priors, branch, _ in batch
                ]
                updates = [
                    (row, weight, gradient)
                    for (rows, *_, weight), gradient in zip(batch, gradients)
                    for row in rows
                ]
                for row, weight, gradient in updates:
                    self.evidence[row] += weight * gradient @ gradient
                for row, weight, gradient in updates:
                    self.weights[row] -= (
                        GAIN * weight * gradient / (INERTIA + self.evidence[row])
                    )

    def score(self, text: str | None) -> float:
        steps = [
            step for event in self.events(text) for step in self.choices(event).values()
        ]
        rare_probs = [
            (self.counts[token] + 1) / self.masses[0]
            for token in self.tokens(text)
            if token not in self.words
        ]
        return sum(
            map(
                math.log10,
                [
                    *(
                        self.chances(rows, priors)[branch]
                        for rows, priors, branch in steps
                    ),
                    *rare_probs,
                ],
            )
        )


@pytest.mark.parametrize("num_classes", [1, 2, 9, 200])
def test_next_word_probabilities_sum_to_one_for_any_weights(num_classes):
    rng = np.random.default_rng(0)
    sizes = np.zeros(NUM_CLASSES, np.int64)
    sizes[rng.choice(NUM_CLASSES, num_classes, replace=False)] = rng.choice(
        [1, 2, 9, 63, 700], num_classes
    )
    masses = sizes * rng.integers(1, 1000, NUM_CLASSES)
    words = np.array(
        [
            member * NUM_CLASSES + class_id
            for class_id, size in enumerate(sizes)
            for member in range(size)
        ]
    )
    classes = WordClasses.build(sizes, masses)
    events = Events(words, *np.full((3, len(words)), 7, np.uint16))
    weights = rng.normal(size=(64, FANOUT)).astype(np.float32)
    assert (
        10 ** Softmax(classes, weights).log_probabilities(events)
    ).sum() == pytest.approx(1, 1e-5)
    untrained_probs = 10 ** Softmax(classes, 0 * weights).log_probabilities(events)
    assert np.bincount(
        words % NUM_CLASSES, untrained_probs, NUM_CLASSES
    ) == pytest.approx(masses / masses.sum(), 1e-5)


def test_counts_match_brute_force_and_untrained_model_is_near_unigram_baseline(spark):
    rows = make_edge_case_corpus()
    model = train(table(spark, rows[::2]), block_bytes=5000)
    scored = score(
        table(spark, rows),
        replace(model, weights=model.weights.limit(0)),
        block_bytes=20_000,
    ).collect()
    assert bag(round_scores(scored)) == bag(
        round_scores(brute_force.unigram_scores(rows[::2], rows))
    )
    # The counts within a class differ by less than a factor of two.
    assert all(
        abs(row.score - row.base_score) <= math.log10(2) * row.n_tokens
        for row in scored
    )


def test_trained_scores_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr("shelfmargin.llm.language_model.WEIGHT_STEP", WEIGHT_STEP)
    texts = [generate_text(i, 5 * i, vocabulary=50 + 30 * i) for i in range(30)]
    texts += [None, "", "ha ho " * 30, *map(patterned, [1, 1, 2, 3])]
    rows = list(enumerate(texts))
    reference = ReferenceModel(texts[7:], shard_tokens=1024)
    model = train(
        table(spark, rows[7:]), score_too=True, shard_tokens=1024, block_bytes=700
    )
    scored = (
        score(table(spark, rows), model, waves=2, block_bytes=4000)
        .sort("doc_id")
        .collect()
    )
    assert model.weights.count() == reference.num_shards > 2
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference.score, texts)), 1e-5
    )
    assert model.own_scores.sort("doc_id").collect() == scored[7:]


def test_sharded_model_generalizes_bigrams_and_skip_grams_to_held_out_text(
    spark, tmp_path
):
    rows = [(i, patterned(i), i % 2 or None) for i in range(2500)]
    docs = table(spark, rows, "doc_id long, text string, lang int")
    save(
        train(docs, class_hint="lang", shard_tokens=1 << 17, block_bytes=300_000),
        str(tmp_path),
    )
    model = load(spark, str(tmp_path))
    shuffled_text = " ".join(random.Random(0).sample(patterned(-1).split(), 240))
    held_out, shuffled = (
        score(table(spark, [(1, patterned(9999)), (2, shuffled_text)]), model)
        .sort("doc_id")
        .collect()
    )
    # In each group of four tokens, only the number and the noise token are random.
    optimal_score = -60 * np.log10(12 * 200)
    assert 1.1 * optimal_score < held_out.score < 0.99 * optimal_score
    assert (
        shuffled.score < shuffled.base_score and held_out.base_score < 2 * optimal_score
    )

    retrained = train(
        docs.repartition(5),
        class_hint="lang",
        shard_tokens=1 << 17,
        block_bytes=500_000,
    )
    assert sorted(retrained.weights.collect()) == sorted(model.weights.collect())


def test_vocabulary_includes_words_seen_three_times_and_weights_scale_with_corpus(
    spark,
):
    texts = [
        " ".join(f"w{i}" for i in range(start, 270_000, 90)) for start in range(90)
    ]
    model = train(
        table(spark, list(enumerate(texts * 3))),
        shard_tokens=1 << 16,
        block_bytes=1 << 20,
    )
    assert model.vocabulary.table.select("word").distinct().count() == 270_000 + 1
    assert model.weights.count() == math.ceil(model.num_tokens / 2**16)


def test_rare_words_are_distinguished_as_context(spark):
    rows = [(i, f"rare{i // 2} {'left' if i % 4 < 2 else 'right'}") for i in range(200)]
    eval_df = table(
        spark,
        list(enumerate(["rare0 left", "rare1 left", "rare1 right", "rare0 right"])),
    )
    scores = [
        row.score
        for row in score(eval_df, train(table(spark, rows))).sort("doc_id").collect()
    ]
    assert scores[0] > scores[1] + 0.01 and scores[2] > scores[3] + 0.01


def test_hot_phrase_is_spread_across_replicas(spark, monkeypatch):
    original_learn = Softmax.learn

    def learn_with_event_limit(self, events):
        if len(events.word) > 3 * 128:
            raise MemoryError
        return original_learn(self, events)

    monkeypatch.setattr(Softmax, "learn", learn_with_event_limit)
    rows = [(None, "ha " * 100)] * 100 + [(i, generate_text(i, 50)) for i in range(5)]
    model = train(
        table(spark, rows), score_too=True, shard_tokens=128, block_bytes=5000
    )
    scored = score(table(spark, rows), model).union(model.own_scores).collect()
    assert bag(round_scores(scored)) == bag(
        round_scores(brute_force.unigram_scores(rows, rows * 2))
    )
    hot_scores = [row.score for row in scored if row.doc_id is None]
    assert max(hot_scores) - min(hot_scores) < 1e-4 and min(hot_scores) > -10


def test_trains_and_scores_30_mb_text_without_truncation(spark):
    docs = spark.range(1).selectExpr(
        "id doc_id", f"repeat('{patterned(0)} ', 30000) text"
    )
    (row,) = score(docs, train(docs)).collect()
    assert (
        row.n_tokens == row.n_known == 240 * 30_000 + 1
        and row.base_score / 3 < row.score < 0
    )


def test_handles_empty_input(spark):
    model = train(table(spark, []), class_hint="hint")
    assert score(table(spark, []), model).isEmpty()
    assert bag(score(table(spark, [(1, "never seen"), (2, None)]), model)) == bag(
        [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    )
