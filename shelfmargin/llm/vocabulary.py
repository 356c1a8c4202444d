"""Tokenize a corpus into compact blocks and build a vocabulary of token counts and classes.

Text is split on ASCII whitespace, with ASCII letters lowercased and one end token appended. Tokens are identified by
64-bit hashes and counted in a distributed table. Each token with at least ``MIN_COUNT`` occurrences is a word in the
model. Rarer tokens map to one shared word per group and split its probability in proportion to their add-one smoothed
counts. Out-of-vocabulary tokens map to the shared word of the first group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, shiftleft, shiftright

from shelfmargin.llm import ragged
from shelfmargin.llm.class_softmax import (
    NUM_BANDS,
    NUM_CLASSES,
    NUM_GROUPS,
    WordClasses,
)
from shelfmargin.llm.corpus import Workspace, materialize
from shelfmargin.llm.parcels import (
    RecordCodec,
    ShuffleExchange,
    Records,
    hash_to_bucket,
)
from shelfmargin.llm.texts import Texts, split_batches_by_bytes

MIN_COUNT = 3
END_TOKEN = np.uint64(1)

# Approximate number of vocabulary entries per lookup bucket.
_BUCKET_WORDS = 1 << 20
_TOKEN_COUNTS_SCHEMA = "token long, count long, bucket long, class long, member long"
_COUNTS = RecordCodec(token=np.uint64, group=np.uint8, count=np.uint32)
_LOOKUP_REQUESTS = RecordCodec(token=np.uint64)
_LOOKUP_RESPONSES = RecordCodec(count=np.int64, word=np.int64)


class BlockArrays:
    """Codec for tables with one row per block, storing the block ID in ``to`` and each array in a compressed column."""

    def __init__(self, **dtypes: type):
        self._arrays = dtypes
        self.schema = ", ".join(
            ["to long", "doc_ids array<long>", *(f"{name} binary" for name in dtypes)]
        )

    def row(
        self, block_id: int, doc_ids: pa.Array, **arrays: np.ndarray
    ) -> pa.RecordBatch:
        compressed = {
            name: [zstandard.compress(arrays[name].astype(dtype).data, 1)]
            for name, dtype in self._arrays.items()
        }
        doc_id_list = ragged.list_array(np.array([0, len(doc_ids)]), doc_ids)
        return pa.record_batch({"to": [block_id], "doc_ids": doc_id_list} | compressed)

    def read(self, row: pa.Table | pa.RecordBatch) -> Records:
        """Decompress the array columns present in ``row``."""
        buffers = {
            name: zstandard.decompress(row[name][0].as_py())
            for name in row.column_names
            if name in self._arrays
        }
        return Records(
            **{
                name: np.frombuffer(buffer, self._arrays[name])
                for name, buffer in buffers.items()
            }
        )


# Per document: ``lengths`` and ``groups``. Per token: ``ids``, which index into the block's distinct ``hashes``.
_TOKENS = BlockArrays(lengths=np.int64, groups=np.uint8, ids=np.int32, hashes=np.uint64)
# ``lengths`` and ``ids`` are as above. Per distinct token: model word ID (``words``), hash (``symbols``) and
# ``counts``. The remaining arrays are per-document sums.
ENCODED_BLOCKS = BlockArrays(
    lengths=np.int64,
    ids=np.int32,
    words=np.int64,
    symbols=np.uint32,
    counts=np.int64,
    n_known=np.int64,
    base_score=np.float64,
    rare_score=np.float64,
)


@dataclass(frozen=True)
class TokenBlocks:
    """A materialized table of ``count`` blocks. Texts are read once, in their input partitions, and never shuffled."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int, workspace: Workspace) -> Self:
        """Tokenize ``docs_df``, which has ``doc_id``, ``text`` and the ``group`` its tokens are counted under."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, batch in enumerate(
                split_batches_by_bytes(batches, block_bytes), first_block_id
            ):
                yield _TOKENS.row(
                    block_id,
                    batch["doc_id"],
                    groups=batch["group"].to_numpy(),
                    **_tokenize_column(batch["text"]),
                )

        blocks_df = workspace.keep(
            docs_df.mapInArrow(tokenize, _TOKENS.schema)
        ).withColumn("task", shiftright("to", 32))
        offset = F.sum("count").over(Window.orderBy("task")) - col("count")
        # One row per input partition.
        shifts_df = (
            blocks_df.groupBy("task")
            .count()
            .select("task", (offset - shiftleft("task", 32)).alias("shift"))
        )
        indexed_df = blocks_df.join(broadcast(shifts_df), "task").withColumn(
            "to", col("to") + col("shift")
        )
        return cls(indexed_df.drop("task", "shift"), max(blocks_df.count(), 1))


@dataclass(frozen=True)
class Vocabulary:
    """Token counts and word IDs, with per-class totals.

    ``table`` maps each ``token`` to its ``count`` and ``word``. ``tokens`` and ``counts`` hold the number of distinct
    tokens and total occurrences in each class.
    """

    table: DataFrame
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocab_df: DataFrame) -> Self:
        totals = np.zeros((2, NUM_CLASSES), np.int64)
        for class_id, *class_totals in (
            vocab_df.groupBy(col("word") % NUM_CLASSES)
            .agg(F.count("*"), F.sum("count"))
            .collect()
        ):
            totals[:, class_id] = class_totals
        return cls(vocab_df, *totals)

    @classmethod
    def count(cls, blocks: TokenBlocks, path: str) -> Self:
        """Count each token and assign it a class based on its most frequent group and its log-frequency band."""
        exchange = ShuffleExchange.among(blocks.count)
        partial_counts_df = exchange.from_rows(
            blocks.rows.drop("doc_ids"),
            partial(_partition_token_counts, blocks.count),
            _COUNTS,
        )
        with Workspace(blocks.rows.sparkSession) as workspace:
            counts_df = workspace.keep(
                exchange.deliver(
                    partial_counts_df, _sum_bucket_counts, _TOKEN_COUNTS_SCHEMA
                )
            )
            frequent_df = counts_df.filter(col("count") >= MIN_COUNT)
            rare_df = counts_df.filter(col("count") < MIN_COUNT)
            # Class member indices start at 0 in each bucket, so offset them by the counts of the preceding buckets.
            offset = F.sum("count").over(
                Window.partitionBy("class").orderBy("bucket")
            ) - col("count")
            offsets_df = (
                frequent_df.groupBy("bucket", "class")
                .count()
                .select("bucket", "class", offset.alias("earlier"))
            )
            word_id = (col("earlier") + col("member")) * NUM_CLASSES + col("class")
            indexed_df = frequent_df.join(offsets_df, ["bucket", "class"]).select(
                "token", "count", word_id.alias("word")
            )
            return cls.of(
                materialize(
                    indexed_df.union(rare_df.select("token", "count", "class")), path
                )
            )

    @property
    def num_tokens(self) -> int:
        return int(self.counts.sum())

    @property
    def masses(self) -> np.ndarray:
        """Add-one smoothed counts per class. The first class gets one extra count for all out-of-vocabulary tokens."""
        return self.counts + self.tokens + (np.arange(NUM_CLASSES) == 0)

    def classes(self) -> WordClasses:
        is_rare = np.arange(NUM_CLASSES) % NUM_BANDS == 0
        return WordClasses.build(
            np.where(is_rare, self.masses > 0, self.tokens), self.masses
        )

    def encode(self, blocks: TokenBlocks) -> DataFrame:
        """Encode the blocks in the ``ENCODED_BLOCKS`` format, looking up each distinct token once per block."""
        exchange = ShuffleExchange.among(
            max(blocks.count, int(self.tokens.sum()) // _BUCKET_WORDS)
        )
        masses = self.masses

        def build_requests(row: pa.RecordBatch) -> Records:
            hashes = _TOKENS.read(row).hashes
            return Records(to=hash_to_bucket(hashes, exchange.size), token=hashes)

        def encode_block(block_id: int, responses: pa.Table, row: pa.Table) -> pa.Table:
            block = _TOKENS.read(row)
            entries = _LOOKUP_RESPONSES.answers(
                responses, hash_to_bucket(block.hashes, exchange.size)
            )
            rare_probs = np.where(
                entries.count < MIN_COUNT,
                (entries.count + 1) / masses[entries.word % NUM_CLASSES],
                1,
            )
            token_stats = {
                "n_known": np.sign(entries.count),
                "base_score": np.log10((entries.count + 1) / masses.sum()),
                "rare_score": np.log10(rare_probs),
            }
            ids = block.ids.astype(np.intp)
            starts = ragged.lengths_to_offsets(block.lengths)[:-1]
            doc_sums = {
                name: np.add.reduceat(values.take(ids), starts)
                for name, values in token_stats.items()
            }
            block_vocab = {
                "words": entries.word,
                "symbols": block.hashes,
                "counts": entries.count,
            }
            return pa.table(
                ENCODED_BLOCKS.row(
                    block_id,
                    row["doc_ids"][0].values,
                    **vars(block),
                    **block_vocab,
                    **doc_sums,
                )
            )

        vocab_df = self.table.withColumn("to", pmod("token", lit(exchange.size)))
        requests_df = exchange.from_rows(
            blocks.rows.select("to", "hashes"), build_requests, _LOOKUP_REQUESTS
        )
        return exchange.deliver(
            exchange.from_buckets(
                requests_df, _look_up_tokens, _LOOKUP_RESPONSES, vocab_df
            ),
            encode_block,
            ENCODED_BLOCKS.schema,
            blocks.rows,
        )


def _tokenize_column(column: pa.Array) -> dict[str, np.ndarray]:
    words = Texts.of(column).lowered().split()
    encoded = pa.array(
        np.insert(words.hashes(), words.offsets[1:], END_TOKEN)
    ).dictionary_encode()
    return {
        "lengths": words.counts + 1,
        "ids": encoded.indices.to_numpy(),
        "hashes": encoded.dictionary.to_numpy(),
    }


def _partition_token_counts(num_buckets: int, row: pa.RecordBatch) -> Records:
    """Range-partition a block's token counts by hash, so that word IDs do not depend on the number of buckets."""
    block = _TOKENS.read(row)
    counts = np.bincount(
        block.ids.astype(np.int64) * NUM_GROUPS + block.groups.repeat(block.lengths)
    )
    ids, groups = np.divmod(np.flatnonzero(counts), NUM_GROUPS)
    tokens = block.hashes[ids]
    return Records(
        to=(tokens >> 32) * num_buckets >> 32,
        token=tokens,
        group=groups,
        count=counts[counts > 0],
    )


def _sum_bucket_counts(bucket: int, parcels: pa.Table) -> pa.Table:
    records = _COUNTS.unpack(parcels)
    tokens, ids = np.unique(records.token, return_inverse=True)
    group_counts = np.bincount(
        ids * NUM_GROUPS + records.group, records.count, len(tokens) * NUM_GROUPS
    ).reshape(-1, NUM_GROUPS)
    counts = group_counts.sum(axis=1).astype(np.int64)
    classes = group_counts.argmax(axis=1) * NUM_BANDS + np.where(
        counts < MIN_COUNT, 0, np.frexp(counts + 1)[1]
    )
    order = np.argsort(classes, kind="stable")
    class_sizes = np.bincount(classes)
    member_ids = ragged.concat_ranges(np.zeros_like(class_sizes), class_sizes)
    columns = (
        tokens[order].view(np.int64),
        counts[order],
        np.full(len(order), bucket),
        classes[order],
        member_ids,
    )
    return pa.table(columns, names=["token", "count", "bucket", "class", "member"])


def _look_up_tokens(parcels: pa.Table, known: pa.Table) -> Records:
    requests = _LOOKUP_REQUESTS.unpack(parcels)
    matches = known.take(
        pc.index_in(
            requests.token.view(np.int64), value_set=known["token"].combine_chunks()
        )
    )
    return Records(
        to=requests.sender,
        **{name: matches[name].fill_null(0).to_numpy() for name in ("count", "word")},
    )
