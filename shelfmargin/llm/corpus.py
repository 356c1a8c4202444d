"""Shared Spark helpers for corpus operators: column projection, joins, block partitioning and temporary tables."""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmargin.operators.bloom import BloomFilter
from shelfmargin.operators.joins import exclude_keys
from shelfmargin.sources.scratch import ScratchTables

BLOCK_BYTES = 4 << 20
GROUPS_PER_TASK = 64
MAX_BROADCAST_KEYS = 500_000
ARRAY_ROW_SCHEMA = "values binary"
SPANS_TYPE = "array<struct<start: long, end: long>>"
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 64
_FILTER_WORDS = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_aliased(table: DataFrame, carry: bool = False, **columns: str) -> DataFrame:
    """Select the named columns under the given aliases, without conflicts with the table's other column names.

    With ``carry``, also pack every column except the one aliased ``text`` into the struct ``rest``, for use by
    ``restore_columns``.
    """
    names = table.columns
    selected = [
        col(f"c{names.index(name)}").alias(alias) for alias, name in columns.items()
    ]
    if carry:
        text_index = names.index(columns["text"]) if "text" in columns else None
        selected.append(
            struct(*(f"c{i}" for i in range(len(names)) if i != text_index)).alias(
                "rest"
            )
        )
    return table.toDF(*(f"c{i}" for i in range(len(names)))).select(*selected)


def documents(docs: DataFrame, carry: bool = False, **extra_columns: str) -> DataFrame:
    selected_df = select_aliased(
        docs, carry, doc_id="doc_id", text="text", **extra_columns
    )
    return selected_df.withColumns(
        {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Unpack ``rest`` into the columns of ``original_df``.

    ``added_columns`` are appended and replace any original columns of the same name.
    """
    packed_fields = df.schema["rest"].dataType.names
    columns = [
        col(f"rest.c{i}" if f"c{i}" in packed_fields else "text").alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in added_columns
    ]
    return df.select(*columns, *added_columns)


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_url_part(url: Column, part: str) -> Column:
    """Extract the lowercased ``host`` or the ``path`` after the first ``://``, or an empty string if there is none."""
    value = regexp_extract(
        coalesce(url.cast("string"), lit("")),
        "://([^/?#]*)([^?#]*)",
        1 + (part == "path"),
    )
    return lower_ascii(value) if part == "host" else value


def row_key(*content_columns: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, to distinguish rows whose ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64(*content_columns).alias("digest"))


def anti_join_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the materialized ``excluded_df.key``.

    A small key table is broadcast to avoid a shuffle.
    """
    keyed_df = df.withColumn("key", key)
    if excluded_df.count() <= MAX_BROADCAST_KEYS:
        return keyed_df.join(broadcast(excluded_df), "key", "left_anti")
    return exclude_keys(keyed_df, excluded_df, "key")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few numeric columns if its row count is small enough."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def prefiltered_join(df: DataFrame, keys_df: DataFrame, *on: str) -> DataFrame:
    """Join to a materialized key table that matches few rows.

    Uses a broadcast join, or a Bloom filter if the key table is large, to avoid shuffling the unmatched rows.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(keys_df), list(on))
    key_hash = xxhash64(*on).alias("_hash")
    flagged_df = BloomFilter(keys_df.select(key_hash), "_hash", _FILTER_WORDS).flag(
        df.select("*", key_hash), "_sought"
    )
    return flagged_df.where("_sought").select(df.columns).join(keys_df, list(on))


def estimate_row_bytes() -> Column:
    """Estimate a row's in-memory size in bytes."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into numbered blocks that fit in a task's memory.

    The hash covers the whole row, so a skewed source or a large group of duplicate texts is spread across all blocks.
    Fully identical rows are shuffled as one row with a count, which is split across the blocks. A block's rows and
    their order are deterministic, so a later pass or a retried task can reproduce earlier results. Passes in the same
    query plan reuse one shuffle of the text.
    """

    dealt: DataFrame
    count: int
    num_bytes: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        hashed_df = df.withColumn(
            "digest", xxhash64(*(col(name).cast("string") for name in df.columns))
        )
        stats_df = hashed_df.groupBy("digest").agg(
            F.sum(estimate_row_bytes()).alias("bytes"), F.count("*").alias("copies")
        )
        num_bytes, max_dup_bytes = (
            stats_df.selectExpr("sum(bytes)", "max(if(copies > 1, bytes, 0))")
            .fillna(0)
            .first()
        )
        num_blocks = math.ceil((num_bytes or 1) / block_bytes)
        if max_dup_bytes > block_bytes:
            salted_df = _salt_duplicates(hashed_df, num_blocks)
        else:
            salted_df = hashed_df.withColumns({"share": lit(0), "copies": lit(1)})
        block_id = (pmod("digest", lit(num_blocks)) + col("share")) % num_blocks
        return cls(
            salted_df.withColumn("block", block_id).drop("share"), num_blocks, num_bytes
        )

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call ``func(block_id, block)`` for every non-empty block."""
        return self._grouped().applyInArrow(
            lambda key, block: func(key[0].as_py(), _sort_and_expand_block(block)),
            schema,
        )

    def map_with(
        self,
        other: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other`` on the block ID in ``other.to``, and call ``func(block_id, block, rows)``."""
        # Passthrough timestamps arrive in the session time zone, but Spark only accepts them back in UTC.
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply(key: tuple[pa.Scalar], block: pa.Table, rows: pa.Table) -> pa.Table:
            return (
                func(key[0].as_py(), _sort_and_expand_block(block), rows)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        return (
            self._grouped()
            .cogroup(group_round_robin(other, "to", self.count))
            .applyInArrow(apply, schema)
        )

    def _grouped(self) -> GroupedData:
        return group_round_robin(self.dealt, "block", self.count)


def _salt_duplicates(df: DataFrame, max_salts: int) -> DataFrame:
    """Emit each distinct row once per salt value (``share``), with the number of ``copies`` assigned to that salt."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("total"))
    salted_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, least(total, {max_salts}) - 1)) AS share"
    )
    return salted_df.selectExpr(
        "* EXCEPT (total)", f"(total - share - 1) div {max_salts} + 1 AS copies"
    )


def group_round_robin(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by an integer ID below ``num_groups``, assigning the groups to tasks round-robin.

    Hash partitioning would give some tasks several times as many groups as others. The task count is at least the
    session's shuffle partition count, and grows to keep each task within ``GROUPS_PER_TASK`` groups.
    """
    num_tasks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_groups / GROUPS_PER_TASK),
    )
    return (
        df.withColumn(id_col, col(id_col).cast("int"))
        .repartitionById(num_tasks, id_col)
        .groupBy(id_col)
    )


def _sort_and_expand_block(block: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        block, [(name, "ascending") for name in ("doc_id", "text", "digest")]
    ).to_numpy()
    return block.drop_columns(["block", "digest", "copies"]).take(
        order.repeat(block["copies"].to_numpy()[order])
    )


def to_array_row(values: np.ndarray) -> pa.RecordBatch:
    """Serialize an array of doubles as a single row with schema ``ARRAY_ROW_SCHEMA``."""
    return pa.record_batch({"values": [values.astype(np.float64).tobytes()]})


def sum_arrays(
    df: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add
) -> np.ndarray:
    """Sum one or more ``to_array_row`` rows with a tree reduction, so that no machine receives every task's array."""
    return df.rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(add, depth=3)


def materialize(df: DataFrame, location: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    df.write.options(
        **{"compression": "zstd", "parquet.enable.dictionary": "false"}
    ).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


class Workspace(ScratchTables):
    """Temporary tables for a multi-step job. Each step's shuffle files are cleaned up as soon as it finishes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._cleanup_before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)

    def keep(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.new_folder())

    def __enter__(self) -> Self:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._cleanup_before)
        self.clear()
