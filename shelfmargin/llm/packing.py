"""Tokenize documents and pack them into fixed-length training sequences, splitting only those that do not fit."""

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfmargin.llm import ragged
from shelfmargin.llm.corpus import (
    documents,
    select_aliased,
    restore_columns,
    materialize,
)
from shelfmargin.llm.pack_patterns import PackingPlan, plan_packing
from shelfmargin.llm.texts import Texts, split_batches_by_bytes
from shelfmargin.llm.token_ids import BatchEncoder
from shelfmargin.operators.ordering import with_row_number
from shelfmargin.sources.scratch import new_folder

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
# The pattern count is quadratic in the number of lengths, so longer sequences are planned at a coarser granularity.
MAX_PLANNED_LENGTHS = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter. Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). The tokenizer file
    is read on the driver, by default from the ``TOKENIZER_DIR`` directory.

    Null text is treated as empty and yields only the EOS token. Document IDs may be null or duplicated; each row is
    chunked independently. Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_json.value)
        for batch in split_batches_by_bytes(batches, 4 << 20):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            lengths = np.diff(offsets) + 1
            counts = -(-lengths // capacity)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            chunk_idx = ragged.concat_ranges(np.zeros_like(counts), counts)
            ends = lengths[doc_idx] - (counts[doc_idx] - 1 - chunk_idx) * capacity
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": Texts(
                        ids.view(np.uint8), 4 * ragged.lengths_to_offsets(ends - starts)
                    ).to_arrow(),
                }
            )

    text_df = documents(docs).withColumn("text", make_valid_utf8("text"))
    return text_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, following the packing plan.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises an error. Only the
    length histogram is collected to the driver. Chunks are ranked by length and assigned to the plan's slots in order,
    so a skewed length, even with duplicate rows, is spread across tasks. Other columns are preserved unless they clash
    with the two new names. The result is backed by a materialized copy of the chunks in the shared directory.
    """
    input_df = select_aliased(
        chunks, carry=True, doc_id="doc_id", piece="piece", length="length"
    )
    staged_df = materialize(
        input_df.withColumn("row", monotonically_increasing_id()),
        new_folder(chunks.sparkSession, "pieces"),
    )
    step = math.ceil(capacity / MAX_PLANNED_LENGTHS)
    steps = least(ceil(col("length") / step), lit(capacity // step))
    binned_df = staged_df.drop("rest").withColumn(
        "steps", when(col("length").between(1, capacity), steps).otherwise(0)
    )

    histogram = np.zeros(capacity // step + 1, np.int64)
    for length, count in binned_df.groupBy("steps").count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces are not 1 to {capacity} tokens long")

    ranked_df = with_row_number(
        binned_df, ["steps", xxhash64("doc_id", "piece"), "row"]
    )
    preceding = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("position"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = ranked_df.withColumn(
        "sequence_id",
        _sequence_id_for_rank(col("position") - 1, plan_packing(histogram)),
    ).select(
        "row",
        "sequence_id",
        coalesce(F.sum("length").over(preceding), lit(0)).alias("offset"),
    )
    return restore_columns(
        staged_df.select("row", "rest").join(assignments, "row"),
        chunks,
        "sequence_id",
        "offset",
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and its chunks' ``doc_ids`` and ``lengths`` for masking."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _sequence_id_for_rank(rank: Column, plan: PackingPlan) -> Column:
    """Map a chunk's rank by length to its sequence ID. The plan's slots are also ordered by length."""
    sequence_offsets = ragged.lengths_to_offsets(
        np.array([count for _, count in plan], np.int64)
    ).tolist()
    runs = sorted(
        (length, first_id, copies, copies * count)
        for (lengths, count), first_id in zip(plan, sequence_offsets)
        for length, copies in lengths.items()
    )
    _, first_ids, per_sequence, run_sizes = np.array(runs, np.int64).reshape(-1, 4).T
    offsets = ragged.lengths_to_offsets(run_sizes)

    @arrow_udf("long")
    def lookup_sequence_id(ranks: pa.Array) -> pa.Array:
        run_idx = ragged.locate(offsets, ranks.to_numpy())
        return pa.array(
            first_ids[run_idx]
            + (ranks.to_numpy() - offsets[run_idx]) // per_sequence[run_idx]
        )

    return lookup_sequence_id(rank)
