"""Shard a table along a Hilbert curve over several of its columns.

Rows that are close on the curve are close in every dimension. Each shard therefore has a small bounding box, and a
filter on any of the dimensions can skip many files.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from shelfmargin.llm.corpus import select_aliased, restore_columns
from shelfmargin.operators.ordering import with_row_number, with_exclusive_running_sum

BITS = 8


def assign_shards(
    table: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = BITS,
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), its ``shard`` and its zero-based row number in that shard (``slot``).

    Each dimension, of any orderable type, is quantized by rank into ``2**bits`` buckets, so a skewed dimension gets
    finer resolution where its rows are dense. Rows are sorted by Hilbert index and ``tie_break``, then split into
    contiguous shards whose row counts differ by at most one. If ``weight`` names a column of row sizes, each shard's
    total size is instead within one row's size of the mean.

    Nulls sort first, and a null or negative size counts as 0. Ties and duplicate rows get consecutive slots and
    overflow into the next shard, so a hot key causes no skew. With fewer rows than shards, some shards stay empty.
    Other columns are preserved unless they have one of the three new names, and an empty table gives an empty result.
    """
    if num_shards < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "Give at least one shard, and dimensions that take 1 to 63 bits together"
        )
    axes = {f"axis{i}": name for i, name in enumerate(dimensions)}
    tie_breakers = {f"tie{i}": name for i, name in enumerate(tie_break)}
    df = select_aliased(
        table,
        carry=True,
        **axes,
        **tie_breakers,
        **({"weight": weight} if weight else {}),
    )
    row_weight = greatest(col("weight").cast("long"), lit(0)) if weight else lit(1)
    num_rows, total = (
        value or 1 for value in df.agg(count("*"), F.sum(row_weight)).first()
    )

    @arrow_udf("long")
    def hilbert_udf(coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                coordinates.flatten().to_numpy().reshape(-1, len(axes)).T, bits
            )
        )

    indexed_df = df.withColumn(
        "curve",
        hilbert_udf(
            array(*(_quantile_bucket(df, axis, num_rows, bits) for axis in axes))
        ),
    ).drop(*axes)
    sort_cols = ["curve", *tie_breakers]
    shard = expr(
        f"int(least(cast(before AS decimal(20)) * {num_shards} div {total}, {num_shards - 1}))"
    )
    if weight:
        sharded_df = with_exclusive_running_sum(
            indexed_df, row_weight, sort_cols, "before"
        ).withColumn("shard", shard)
        numbered_df = with_exclusive_running_sum(
            sharded_df, lit(1), sort_cols, "slot", within=["shard"]
        )
    else:
        sharded_df = (
            with_row_number(indexed_df, sort_cols)
            .withColumn("before", col("position") - 1)
            .withColumn("shard", shard)
        )
        numbered_df = sharded_df.withColumn(
            "slot",
            expr(f"before - (shard * {total}L + {num_shards - 1}) div {num_shards}"),
        )
    return restore_columns(numbered_df, table, "curve", "shard", "slot")


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], location: str
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot.

    Returns each shard's row count (``rows``) and its per-dimension ``low`` and ``high`` bounds, for pruning.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        location
    )
    bounds = (
        struct(*(agg_func(name).alias(name) for name in dimensions)).alias(bound_name)
        for bound_name, agg_func in (("low", F.min), ("high", F.max))
    )
    return written_df.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of coordinates. See Skilling, "Programming the Hilbert curve", 2004."""
    axes = coordinates.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _quantile_bucket(df: DataFrame, axis: str, num_rows: int, bits: int) -> Column:
    """Return the quantile bucket that contains each value's midrank. Collects one bound per bucket to the driver."""
    counts_df = df.groupBy(col(axis).alias("value")).count()
    ranked_df = with_exclusive_running_sum(
        counts_df, col("count"), ["value"], "before"
    ).filter(isnotnull("value"))
    bucket = expr(
        f"cast(2 * before + count AS decimal(20)) * {1 << bits} div {2 * num_rows}"
    )
    bucket_minimums = sorted(ranked_df.groupBy(bucket).agg(F.min("value")).collect())
    bounds = lit([low for _, low in bucket_minimums]).cast(
        ArrayType(df.schema[axis].dataType)
    )
    # Binary search for the number of lower bounds that are less than or equal to the value.
    insertion_point = aggregate(
        lit([1 << level for level in range(bits, -1, -1)]),
        lit(0),
        lambda acc, step: acc
        + when(col(axis) >= get(bounds, acc + step - 1), step).otherwise(0),
    )
    return lit([0, *(bucket_id for bucket_id, _ in bucket_minimums)])[insertion_point]
