"""Train the ``class_softmax`` model on a corpus and score documents with it.

Each token accesses hundreds of bytes of weights but serializes to only a few bytes, so tokens are shuffled to the
weights rather than the reverse. The model is partitioned into *shards*, one per fixed number of training tokens, and
each token is routed by its preceding words. All occurrences of a trigram are therefore co-located. Features that use
less context than the shard key, such as the skip bigram, have weights in every shard where they occur.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from shelfmargin.llm import ragged
from shelfmargin.llm.class_softmax import (
    FANOUT,
    NUM_BANDS,
    NUM_CLASSES,
    NUM_GROUPS,
    Events,
    Softmax,
    WordClasses,
)
from shelfmargin.llm.corpus import Workspace, documents, materialize
from shelfmargin.llm.parcels import (
    RecordCodec,
    ShuffleExchange,
    Records,
    iter_single_rows,
)
from shelfmargin.llm.vocabulary import ENCODED_BLOCKS, TokenBlocks, Vocabulary
from shelfmargin.operators.joins import lookup
from shelfmargin.sources.scratch import checkpoint, new_folder

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1 << 19
# Number of tokens in a shard per row of ``FANOUT`` weights.
TOKENS_PER_ROW = 4
# Quantization step for weights, which are stored as int8.
WEIGHT_STEP = 1 / 16

_EVENT_DTYPES = {
    "word": np.int64,
    "last": np.uint16,
    "second_last": np.uint16,
    "groups": np.uint16,
}
_EXAMPLES = RecordCodec(**_EVENT_DTYPES)
_QUESTIONS = RecordCodec(**_EVENT_DTYPES, doc=np.uint32)
_SCORE_CODEC = RecordCodec(doc=np.uint32, score=np.float32)
_WEIGHTS_SCHEMA = "shard long, replica long, weights binary, evidence binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_CONTEXT_GROUPS = 4
_MERGE_FAN_IN = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its vocabulary table, per-shard ``weights`` and any ``own_scores`` are in shared storage."""

    vocabulary: Vocabulary
    weights: DataFrame
    shard_tokens: int
    own_scores: DataFrame | None = None

    @property
    def num_tokens(self) -> int:
        return self.vocabulary.num_tokens


def train(
    docs: DataFrame,
    class_hint: str | None = None,
    score_too: bool = False,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Train on every token of the documents, running one epoch of gradient descent on all shards in parallel.

    A shard skewed by a very frequent phrase is trained as several replicas, whose weight rows are then averaged in
    proportion to their training evidence. See Mann et al., "Efficient large-scale distributed training of conditional
    maximum entropy models", 2009.

    ``class_hint`` optionally names a column such as the language. Its seven most frequent values, which may include
    null, each define a top-level word class, and all other values share the eighth. Nulls and other edge cases are
    handled as in ``score``. A model trained on empty input assigns probability 1 to every text.

    With ``score_too``, the model's ``own_scores`` hold what ``score`` would return for these documents. Each shard
    computes them while it still has the tokens, which avoids a second scan and shuffle.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        with Workspace(spark) as temp_workspace:
            blocks = TokenBlocks.of(
                _assign_groups(docs, class_hint), block_bytes, temp_workspace
            )
            vocabulary = Vocabulary.count(blocks, new_folder(spark, "vocabulary"))
            encoded = workspace.keep(vocabulary.encode(blocks))
        routes = _ShardRouter.over(encoded, vocabulary.num_tokens, shard_tokens)
        exchange = ShuffleExchange.among(max(blocks.count, routes.num_replicas))
        codec = _QUESTIONS if score_too else _EXAMPLES
        classes = vocabulary.classes()
        train_fn = partial(
            _train_replica,
            classes,
            routes,
            codec,
            exchange.sending(partial(_score_replica, classes, routes), _SCORE_CODEC),
        )
        examples = exchange.from_rows(encoded, routes.events, codec)
        trained = workspace.keep(
            exchange.deliver(
                examples, train_fn, f"{_WEIGHTS_SCHEMA}, {_SCORE_CODEC.schema}"
            )
        )
        weights = trained.filter(isnotnull("weights") & isnull("evidence")).select(
            "shard", "weights"
        )
        scores = exchange.relayed(trained.filter(isnull("weights")), _SCORE_CODEC)
        if len(routes.heavy):
            averaged = workspace.keep(
                _average_replicas(
                    trained.filter(isnotnull("evidence")), int(routes.spares.max()) + 1
                )
            )
            hot_shard_scores = _score_requests(
                exchange.from_rows(encoded, routes.heavy_events, _QUESTIONS),
                averaged,
                classes,
                routes,
                exchange,
            )
            weights, scores = weights.union(averaged), scores.unionByName(
                hot_shard_scores, allowMissingColumns=True
            )
        own_scores = (
            checkpoint(_aggregate_scores(scores, encoded, exchange))
            if score_too
            else None
        )
        return LanguageModel(
            vocabulary,
            materialize(weights, new_folder(spark, "weights")),
            shard_tokens,
            own_scores,
        )


def score(
    docs: DataFrame,
    model: LanguageModel,
    waves: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the text under the model. ``base_score`` is the same under a unigram model
    with add-one smoothing, over the same outcomes: each known token plus one out-of-vocabulary token. ``waves`` splits
    the work into sequential batches, which reduces peak shuffle storage and does not affect the result.

    A null text is treated as empty and has only the end token, and long texts are never truncated. Ids may be null or
    duplicated, and duplicate rows are each scored. Other columns are ignored, and empty input produces an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        blocks = TokenBlocks.of(_assign_groups(docs, None), block_bytes, workspace)
        batches = (
            blocks.rows.filter(col("to") % waves == wave) for wave in range(waves)
        )
        scored = [
            _score_blocks(replace(blocks, rows=rows), model, workspace.new_folder())
            for rows in batches
        ]
        return checkpoint(reduce(DataFrame.union, scored))


def save(model: LanguageModel, location: str) -> None:
    """Write the model to a new directory so that later jobs can score other corpora with it."""
    materialize(model.vocabulary.table, f"{location}/vocabulary")
    materialize(model.weights, f"{location}/weights")
    materialize(
        model.weights.sparkSession.range(1).select(
            lit(model.shard_tokens).alias("tokens")
        ),
        f"{location}/shards",
    )


def load(spark: SparkSession, location: str) -> LanguageModel:
    table, weights, shards = (
        spark.read.parquet(f"{location}/{name}")
        for name in ("vocabulary", "weights", "shards")
    )
    return LanguageModel(Vocabulary.of(table), weights, shards.first().tokens)


def _assign_groups(docs: DataFrame, class_hint: str | None) -> DataFrame:
    if class_hint is None:
        return documents(docs).withColumn("group", lit(0))
    rows = documents(docs, hint=class_hint).withColumn(
        "hint", xxhash64(col("hint").cast("string"))
    )
    top_hints = [
        hint
        for hint, _ in rows.groupBy("hint")
        .count()
        .sort(desc("count"), "hint")
        .take(NUM_GROUPS - 1)
    ]
    rank = array_position(lit(top_hints).cast("array<long>"), col("hint"))
    return rows.select("doc_id", "text", pmod(rank - 1, lit(NUM_GROUPS)).alias("group"))


def _score_blocks(
    blocks: TokenBlocks, model: LanguageModel, location: str
) -> DataFrame:
    with Workspace(blocks.rows.sparkSession) as workspace:
        encoded = workspace.keep(model.vocabulary.encode(blocks))
        routes = _ShardRouter.over(encoded, model.num_tokens, model.shard_tokens)
        exchange = ShuffleExchange.among(max(blocks.count, routes.num_replicas))
        requests = exchange.from_rows(encoded, routes.events, _QUESTIONS)
        scores = _score_requests(
            requests, model.weights, model.vocabulary.classes(), routes, exchange
        )
        return materialize(_aggregate_scores(scores, encoded, exchange), location)


@dataclass(frozen=True)
class _ShardRouter:
    """Routes tokens to shard replicas. ``heavy`` lists the hot shards and ``spares`` their extra replica counts.

    A shard's first replica uses the shard id as its replica id. Extra replicas are numbered after all shards.
    """

    num_shards: int
    shard_tokens: int
    heavy: np.ndarray
    spares: np.ndarray

    @classmethod
    def over(cls, encoded: DataFrame, train_tokens: int, shard_tokens: int) -> Self:
        """Build a router from per-shard token counts. The driver collects only shards at least twice the target size."""
        routes = cls(
            max(math.ceil(train_tokens / shard_tokens), 1),
            shard_tokens,
            *np.zeros((2, 0), np.int64),
        )

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_single_rows(batches):
                shards, token_counts = np.unique(
                    routes.shards(ENCODED_BLOCKS.read(row)), return_counts=True
                )
                yield pa.record_batch(
                    {"shard": shards.astype(np.int64), "tokens": token_counts}
                )

        shard_counts = encoded.select("lengths", "ids", "symbols", "counts").mapInArrow(
            count_tokens, "shard long, tokens long"
        )
        extra_replicas = shard_counts.groupBy("shard").agg(
            expr(f"sum(tokens) div {2 * shard_tokens} AS spares")
        )
        hot_shards = extra_replicas.filter(col("spares") > 0).toArrow().sort_by("shard")
        return replace(
            routes,
            heavy=hot_shards["shard"].to_numpy(),
            spares=hot_shards["spares"].to_numpy(),
        )

    @property
    def num_replicas(self) -> int:
        return self.num_shards + int(self.spares.sum())

    def zeros(self) -> np.ndarray:
        """Return zero-initialized weights for an untrained shard."""
        return np.zeros(
            (1 << (self.shard_tokens // TOKENS_PER_ROW - 1).bit_length(), FANOUT),
            np.float32,
        )

    def shards(self, block: Records) -> np.ndarray:
        """Shard tokens by their previous word. A frequent word is spread over a shard range by the word before it."""
        spans = (8 * block.counts // self.shard_tokens + 1).astype(np.uint32)
        symbols = block.symbols.take(block.ids)
        shard_offsets = _lag(symbols, block.lengths, 2) % _lag(
            spans.take(block.ids), block.lengths, 1, at_start=1
        )
        return (_lag(symbols, block.lengths, 1) + shard_offsets) % np.uint32(
            self.num_shards
        )

    def events(self, row: pa.RecordBatch) -> Records:
        block = ENCODED_BLOCKS.read(row)
        targets = self.shards(block)
        hot_positions = np.flatnonzero(np.isin(targets, self.heavy))
        hot_index = np.searchsorted(self.heavy, targets[hot_positions])
        salts = (ragged.mix64(hot_positions + (row["to"][0].as_py() << 32)) >> 1).view(
            np.int64
        ) % (self.spares[hot_index] + 1)
        targets[hot_positions] = np.where(
            salts,
            self.num_shards
            + ragged.lengths_to_offsets(self.spares)[hot_index]
            + salts
            - 1,
            targets[hot_positions],
        )

        short_symbols = (block.symbols >> 16).astype(np.uint16).take(block.ids)
        groups = (
            (block.words % NUM_CLASSES // NUM_BANDS + 1)
            .astype(np.uint16)
            .take(block.ids)
        )
        return Records(
            to=targets,
            word=block.words.take(block.ids),
            last=_lag(short_symbols, block.lengths, 1),
            second_last=_lag(short_symbols, block.lengths, 2),
            groups=sum(
                _lag(groups, block.lengths, i + 1) << 4 * i
                for i in range(_CONTEXT_GROUPS)
            ),
            doc=np.arange(len(block.lengths), dtype=np.uint32).repeat(block.lengths),
        )

    def heavy_events(self, row: pa.RecordBatch) -> Records:
        events = self.events(row)
        is_hot = np.isin(events.to, self.heavy) | (events.to >= self.num_shards)
        return Records(
            **{name: column[is_hot] for name, column in vars(events).items()}
        )

    def locate(self, number: int) -> tuple[int, int]:
        """Map a global replica id to its shard id and its replica index within that shard."""
        if (extra_index := number - self.num_shards) < 0:
            return number, 0
        hot_index = ragged.locate(
            offsets := ragged.lengths_to_offsets(self.spares), extra_index
        )
        return int(self.heavy[hot_index]), int(extra_index - offsets[hot_index]) + 1


def _lag(
    values: np.ndarray, lengths: np.ndarray, distance: int, at_start: int = 0
) -> np.ndarray:
    """Return the value ``distance`` tokens earlier in the same text, or ``at_start`` where there is none."""
    shifted = np.roll(values, distance)
    shifted[
        ragged.concat_ranges(
            ragged.lengths_to_offsets(lengths)[:-1], np.minimum(lengths, distance)
        )
    ] = at_start
    return shifted


def _to_events(records: Records) -> Events:
    return Events(**{name: getattr(records, name) for name in _EVENT_DTYPES})


def _train_replica(
    classes: WordClasses,
    routes: _ShardRouter,
    kind: RecordCodec,
    answer: Callable,
    number: int,
    parcels: pa.Table,
) -> pa.Table:
    """Train a replica and return its weights, plus packed scores if requested and it is its shard's only replica."""
    weights, (shard, replica) = routes.zeros(), routes.locate(number)
    evidence = Softmax(classes, weights).learn(_to_events(kind.unpack(parcels)))
    is_replicated = shard in routes.heavy
    weights_row = _to_weights_row(
        shard, replica, weights, evidence if is_replicated else None
    )
    scores = (
        answer(number, parcels, weights_row)
        if "doc" in parcels.column_names and not is_replicated
        else _SCORE_CODEC.none()
    )
    return pa.concat_tables([weights_row, scores], promote_options="default")


def _average_replicas(replicas: DataFrame, max_replicas: int) -> DataFrame:
    """Average the replicas of each shard using a tree aggregation with bounded fan-in."""

    def average_weights(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        weighted_sum, total_evidence = 0, 0
        for replica in group.sort_by("replica").to_pylist():
            evidence = np.frombuffer(replica["evidence"], np.float32)
            weighted_sum = weighted_sum + evidence[:, None] * _decode_weights(
                replica["weights"]
            )
            total_evidence = total_evidence + evidence
        return _to_weights_row(
            key[0].as_py(),
            key[1].as_py(),
            weighted_sum / np.maximum(total_evidence, 1e-30)[:, None],
            total_evidence,
        )

    while max_replicas > 1:
        grouped = replicas.withColumn(
            "team", expr(f"replica div {_MERGE_FAN_IN}")
        ).groupBy("shard", "team")
        replicas = grouped.applyInArrow(average_weights, _WEIGHTS_SCHEMA)
        max_replicas = math.ceil(max_replicas / _MERGE_FAN_IN)
    return replicas.select("shard", "weights")


def _to_weights_row(
    shard: int, replica: int, weights: np.ndarray, evidence: np.ndarray | None
) -> pa.Table:
    packed_weights = zstandard.compress(
        np.rint(weights / WEIGHT_STEP).clip(-127, 127).astype(np.int8).tobytes(), 1
    )
    packed_evidence = pa.array(
        [None if evidence is None else evidence.tobytes()], pa.binary()
    )
    return pa.table(
        {
            "shard": [shard],
            "replica": [replica],
            "weights": [packed_weights],
            "evidence": packed_evidence,
        }
    )


def _decode_weights(weights: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(weights), np.int8).reshape(
        -1, FANOUT
    ) * np.float32(WEIGHT_STEP)


def _score_requests(
    requests: DataFrame,
    weights: DataFrame,
    classes: WordClasses,
    routes: _ShardRouter,
    exchange: ShuffleExchange,
) -> DataFrame:
    """Co-locate each replica's scoring requests with its shard's weights and return the partial scores."""
    routed_weights = weights.withColumn("to", col("shard"))
    if len(routes.heavy):
        extra_replicas = {
            "shard": routes.heavy.repeat(routes.spares),
            "to": np.arange(routes.num_shards, routes.num_replicas),
        }
        replica_weights = lookup(
            weights.sparkSession.createDataFrame(pa.table(extra_replicas)),
            weights,
            "shard",
            "inner",
        )
        routed_weights = routed_weights.unionByName(replica_weights)
    return exchange.from_buckets(
        requests, partial(_score_replica, classes, routes), _SCORE_CODEC, routed_weights
    )


def _score_replica(
    classes: WordClasses, routes: _ShardRouter, parcels: pa.Table, stored: pa.Table
) -> Records:
    """Score the tokens routed to one replica and sum their log probabilities by document."""
    softmax = Softmax(
        classes,
        (
            _decode_weights(stored["weights"][0].as_py())
            if len(stored)
            else routes.zeros()
        ),
    )
    requests = _QUESTIONS.unpack(parcels)
    doc_starts = ragged.run_offsets(requests.sender, requests.doc)[:-1]
    scores = np.add.reduceat(
        softmax.log_probabilities(_to_events(requests)), doc_starts
    )
    return Records(
        to=requests.sender[doc_starts], doc=requests.doc[doc_starts], score=scores
    )


def _aggregate_scores(
    scores: DataFrame, encoded: DataFrame, exchange: ShuffleExchange
) -> DataFrame:
    def sum_scores(block_id: int, parcels: pa.Table, row: pa.Table) -> pa.Table:
        block = ENCODED_BLOCKS.read(row)
        partial_scores = _SCORE_CODEC.unpack(parcels)
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "n_tokens": block.lengths,
                "n_known": block.n_known,
                "base_score": block.base_score,
                "score": block.rare_score
                + np.bincount(partial_scores.doc, partial_scores.score),
            }
        )

    return exchange.deliver(
        scores,
        sum_scores,
        _SCORE_SCHEMA,
        encoded.drop("ids", "words", "symbols", "counts"),
    )
