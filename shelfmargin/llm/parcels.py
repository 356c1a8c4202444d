"""Shuffle many small records as a few compressed batches, one per Spark row, called *parcels*.

One Spark row per n-gram would be several times larger than the text. Instead, each block of documents does a map-side
combine and sends its records as compressed columns to *buckets* partitioned by key. A bucket therefore receives even
a hot key at most once per block, and its responses are shuffled back the same way.

With very many blocks, each would have only a record or two per bucket. Parcels then go through an extra shuffle stage,
in which a *relay* rebatches records from a group of senders to a group of recipients, keeping parcels large at any scale.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmargin.llm.corpus import Blocks, group_round_robin
from shelfmargin.llm.ragged import dense_ranks, lengths_to_offsets, run_offsets
from shelfmargin.llm.texts import Texts

# Maximum number of buckets a block sends to without a relay stage.
MAX_DIRECT = 512

# Equal-length columns. Outgoing records include ``to``; incoming records include ``sender``.
Records = SimpleNamespace


class RecordCodec:
    """Serializes and deserializes one record type. Each field is a NumPy dtype, or ``Texts`` for variable-length bytes."""

    def __init__(self, **fields: type):
        self._fields = fields
        binary_cols = [
            *fields,
            *(f"{name}_lengths" for name, dtype in fields.items() if dtype is Texts),
            "peer",
        ]
        self.schema = "to long, sender long, size long, " + ", ".join(
            f"{name} binary" for name in binary_cols
        )

    def pack(
        self,
        sender: int,
        to: np.ndarray,
        records: Records,
        peer: np.ndarray | None = None,
    ) -> pa.Table:
        """Serialize one parcel per ``to`` value. ``peer`` is each record's recipient (to a relay) or sender (from one)."""
        # Downcast so that NumPy can use radix sort.
        order = np.argsort(
            to.astype(np.min_scalar_type(to.max(initial=0))), kind="stable"
        )
        recipients = to[order].astype(np.int64)
        bounds = run_offsets(recipients)
        parcels = {
            "to": recipients[bounds[:-1]],
            "sender": np.full(len(bounds) - 1, sender),
            "size": np.diff(bounds),
        }
        for name, dtype in self._fields.items():
            column = getattr(records, name).take(order)
            if dtype is Texts:
                parcels[name] = _compress(column.data, column.offsets[bounds])
                parcels[f"{name}_lengths"] = _compress(
                    column.lengths.astype(np.int32), bounds
                )
            else:
                parcels[name] = _compress(column.astype(dtype), bounds)
        if peer is None:
            return pa.table(parcels | {"peer": pa.nulls(len(bounds) - 1, pa.binary())})
        return pa.table(
            parcels | {"peer": _compress(peer[order].astype(np.int32), bounds)}
        )

    def none(self) -> pa.Table:
        """Return an empty parcel table. Supports fixed-width records only."""
        empty = np.zeros(0, np.int64)
        return self.pack(0, empty, Records(**dict.fromkeys(self._fields, empty)))

    def unpack(self, parcels: pa.Table) -> Records:
        """Deserialize the parcels of this record type, ordering records by ``sender`` and then by send order."""
        records, peer = self._open(parcels)
        return Records(**vars(records) | {"sender": peer}) if len(peer) else records

    def answers(self, parcels: pa.Table, request_buckets: np.ndarray) -> Records:
        """Return one response for each record sent to ``request_buckets``, in request order."""
        indices = np.empty(len(request_buckets), np.int64)
        indices[np.argsort(request_buckets, kind="stable")] = np.arange(
            len(request_buckets)
        )
        return Records(
            **{
                name: column.take(indices)
                for name, column in vars(self.unpack(parcels)).items()
            }
        )

    def forward(self, sender_group: int, parcels: pa.Table) -> pa.Table:
        """Rebatch a relay's incoming records into one parcel per recipient."""
        records, recipients = self._open(parcels)
        return self.pack(sender_group, recipients, records, peer=records.sender)

    def _open(self, parcels: pa.Table) -> tuple[Records, np.ndarray]:
        parcels = parcels.filter(parcels[next(iter(self._fields))].is_valid()).sort_by(
            "sender"
        )
        columns = {
            "sender": np.repeat(
                parcels["sender"].to_numpy(), parcels["size"].to_numpy()
            )
        }
        for name, dtype in self._fields.items():
            if dtype is Texts:
                offsets = lengths_to_offsets(
                    _decompress(parcels[f"{name}_lengths"], np.int32)
                )
                columns[name] = Texts(_decompress(parcels[name], np.uint8), offsets)
            else:
                columns[name] = _decompress(parcels[name], dtype)
        return Records(**columns), _decompress(parcels["peer"], np.int32)


@dataclass(frozen=True)
class ShuffleExchange:
    """Shuffles records between blocks and buckets, both numbered from 0 to ``size - 1``."""

    size: int
    # Number of senders, and of recipients, per relay. A value of 1 disables relays.
    group: int

    @classmethod
    def among(cls, size: int) -> Self:
        return cls(size, 1 if size <= MAX_DIRECT else math.isqrt(size - 1) + 1)

    def from_blocks(
        self,
        blocks: Blocks,
        func: Callable[..., Records],
        codec: RecordCodec,
        parcels_df: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle each block's output of ``func(block)``, or ``func(block, parcels)`` with its rows of ``parcels_df``."""
        send = self.sending(func, codec)
        outgoing_df = (
            blocks.map(send, codec.schema)
            if parcels_df is None
            else blocks.map_with(parcels_df, send, codec.schema)
        )
        return self.relayed(outgoing_df, codec)

    def from_rows(
        self,
        blocks_df: DataFrame,
        func: Callable[[pa.RecordBatch], Records],
        codec: RecordCodec,
    ) -> DataFrame:
        """Shuffle the output of ``func(row)`` for each row of ``blocks_df``, whose ``to`` column is the block ID."""
        send = self.sending(func, codec)

        def send_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_single_rows(batches):
                yield from send(row["to"][0].as_py(), row).to_batches()

        return self.relayed(blocks_df.mapInArrow(send_rows, codec.schema), codec)

    def from_buckets(
        self,
        parcels_df: DataFrame,
        func: Callable[..., Records],
        codec: RecordCodec,
        cogroup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle each bucket's output of ``func(parcels)``, or ``func(parcels, rows)`` with its rows of ``cogroup_df``."""
        return self.relayed(
            self.deliver(
                parcels_df, self.sending(func, codec), codec.schema, cogroup_df
            ),
            codec,
        )

    def deliver(
        self,
        parcels_df: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
        cogroup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func(bucket_id, parcels)`` to each bucket, also passing the ``cogroup_df`` rows that match on ``to``."""
        buckets = group_round_robin(parcels_df, "to", self.size)
        if cogroup_df is None:
            return buckets.applyInArrow(
                lambda key, parcels: func(key[0].as_py(), parcels), schema
            )
        cogrouped = buckets.cogroup(group_round_robin(cogroup_df, "to", self.size))
        return cogrouped.applyInArrow(
            lambda key, parcels, rows: func(key[0].as_py(), parcels, rows), schema
        )

    def sending(
        self, func: Callable[..., Records], codec: RecordCodec
    ) -> Callable[..., pa.Table]:
        """Wrap ``func`` to take a sender ID first and return parcels, which must still be passed to ``relayed``."""
        group_size = self.group

        def send(sender: int, *tables: pa.Table) -> pa.Table:
            records = func(*tables)
            return codec.pack(
                sender,
                records.to // group_size,
                records,
                peer=records.to if group_size > 1 else None,
            )

        return send

    def relayed(self, outgoing_df: DataFrame, codec: RecordCodec) -> DataFrame:
        if (group_size := self.group) == 1:
            return outgoing_df
        relay_df = outgoing_df.withColumn(
            "to", expr(f"sender div {group_size} * {group_size} + to")
        )
        return self.deliver(
            relay_df,
            lambda relay_id, parcels: codec.forward(relay_id // group_size, parcels),
            codec.schema,
        )


def iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to bucket IDs, matching Spark's ``pmod`` on the signed hash."""
    return hashes.view(np.int64) % num_buckets


def _compress(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return pa.array(
        map(
            zstandard.ZstdCompressor(level=1).compress, np.split(values, offsets)[1:-1]
        ),
        pa.binary(),
    )


def _decompress(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            map(zstandard.ZstdDecompressor().decompress, column.drop_null().to_pylist())
        ),
        dtype,
    )


_COUNT_CODEC = RecordCodec(gap=np.uint32, count=np.uint32)
_TOTAL_CODEC = RecordCodec(total=np.uint32)


@dataclass(frozen=True)
class HashedCounter:
    """Provides each block with approximate corpus-wide counts of its keys.

    Keys are hashed to counters, which are range-partitioned across buckets. Colliding keys are summed, so a total
    may be overestimated but is never underestimated, and a key has the same total in every block.
    """

    num_buckets: int
    counters_per_bucket: int

    @classmethod
    def sized(cls, num_buckets: int, num_keys: float, counters_per_key: int) -> Self:
        return cls(
            num_buckets,
            min(math.ceil((num_keys + 1) * counters_per_key / num_buckets), 1 << 32),
        )

    def report(self, hashes: np.ndarray) -> Records:
        """Return a block's partial counts. Counter indices are delta-encoded for better compression."""
        counters, counts = np.unique(self._counters(hashes), return_counts=True)
        buckets, indices = np.divmod(counters, self.counters_per_bucket)
        deltas = np.diff(indices, prepend=0)
        bucket_starts = run_offsets(buckets)[:-1]
        deltas[bucket_starts] = indices[bucket_starts]
        return Records(to=buckets, gap=deltas, count=counts)

    def totals(self, hashes: np.ndarray, parcels: pa.Table) -> np.ndarray:
        """Return the total for each of a block's keys, read from the parcels that ``count_keys`` sent to it."""
        return _TOTAL_CODEC.unpack(parcels).total[dense_ranks(self._counters(hashes))]

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        return hash_to_bucket(hashes, self.num_buckets * self.counters_per_bucket)


def count_keys(
    blocks: Blocks, key_func: Callable[[pa.Table], np.ndarray], counter: HashedCounter
) -> DataFrame:
    """Count hashed keys across all blocks and return the parcels that each block passes to ``HashedCounter.totals``."""
    exchange = ShuffleExchange.among(counter.num_buckets)
    partial_counts = exchange.from_blocks(
        blocks, lambda block: counter.report(key_func(block)), _COUNT_CODEC
    )
    return exchange.from_buckets(partial_counts, _sum_counts, _TOTAL_CODEC)


def _sum_counts(parcels: pa.Table) -> Records:
    partial_counts = _COUNT_CODEC.unpack(parcels)
    prefix_sums = lengths_to_offsets(partial_counts.gap.astype(np.int64))
    bounds = run_offsets(partial_counts.sender)
    counter_ids = dense_ranks(
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    )
    totals = np.minimum(
        np.bincount(counter_ids, partial_counts.count), np.iinfo(np.uint32).max
    )
    return Records(to=partial_counts.sender, total=totals[counter_ids])
