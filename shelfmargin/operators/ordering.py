"""Compute row numbers, running totals and previous values without a single-partition window.

A window processes each group, or the whole table, in one task. These operators instead split rows into sorted range
partitions of similar size, so a large group spans several. Each partition is processed independently and then adjusted
by the carry-over from preceding partitions, which is at most one value per partition.

``order`` must be unique within each group.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shelfmargin.sources.scratch import checkpoint

Order = Sequence[str | Column]


def with_row_number(
    df: DataFrame, order: Order, output_col: str = "position"
) -> DataFrame:
    """Sort rows and number them consecutively from 1. Only one summary row per partition is collected."""
    partitioned = _sort_into_partitions(df, order)
    stats = partitioned.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_ordinal").alias("first")
    )
    partitions = sorted(stats.collect())
    offsets = [0] * (partitions[-1]["_slice"] + 1 if partitions else 1)
    for part, start in zip(
        partitions, accumulate((part["size"] for part in partitions), initial=1)
    ):
        offsets[part["_slice"]] = start - part["first"]
    row_number = F.expr(f"_ordinal + array({', '.join(map(str, offsets))})[_slice]")
    return partitioned.select(*df.columns, row_number.alias(output_col))


def with_unordered_index(df: DataFrame, within: str, output_col: str) -> DataFrame:
    """Index each group's rows consecutively from 0, in arbitrary order, without shuffling them. Assumes few groups."""
    partitioned = _checkpoint_with_partition_ids(df.sortWithinPartitions(within))
    stats = partitioned.groupBy("_slice", within).agg(
        count("*").alias("size"), F.max("_ordinal").alias("last")
    )
    last_index = F.sum("size").over(Window.partitionBy(within).orderBy("_slice")) - 1
    offsets = stats.select("_slice", within, (last_index - col("last")).alias("_shift"))
    joined = partitioned.join(broadcast(offsets), ["_slice", within])
    return joined.select(
        *df.columns, (col("_ordinal") + col("_shift")).alias(output_col)
    )


def with_exclusive_running_sum(
    df: DataFrame,
    amount: Column,
    order: Order,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in the group, or 0 for the first row."""
    scanned = _prefix_scan(df, [amount], order, within, of_slice=F.sum, running=F.sum)
    total = coalesce("_handed_on_0", lit(0)) + coalesce("_before_0", lit(0))
    return scanned.select(*df.columns, total.alias(output_col))


def with_previous(
    df: DataFrame, exprs: Mapping[str, Column], order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a column for each named expression, holding its last non-null value in the group's preceding rows."""
    scanned = _prefix_scan(
        df,
        list(exprs.values()),
        order,
        within,
        of_slice=lambda column: max_by(
            column, when(isnotnull(column), col("_ordinal"))
        ),
        running=lambda column: last(column, ignorenulls=True),
    )
    previous = (
        coalesce(f"_before_{n}", f"_handed_on_{n}").alias(name)
        for n, name in enumerate(exprs)
    )
    return scanned.select(*df.columns, *previous)


def _sort_into_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Range partition, sort and checkpoint. Bounds are sampled, so the checkpoint keeps them stable across reads."""
    return _checkpoint_with_partition_ids(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
    )


def _checkpoint_with_partition_ids(df: DataFrame) -> DataFrame:
    return checkpoint(
        df.withColumns(
            {"_slice": spark_partition_id(), "_ordinal": monotonically_increasing_id()}
        )
    )


def _prefix_scan(
    df: DataFrame,
    exprs: Sequence[Column],
    order: Order,
    within: Sequence[str],
    of_slice: Callable[[str], Column],
    running: Callable[[str], Column],
) -> DataFrame:
    """Aggregate ``exprs[n]`` per group over prior local rows (``_before_n``) and prior partitions (``_handed_on_n``)."""
    group = struct(*within) if within else lit(0)
    inputs = {f"_value_{n}": expr for n, expr in enumerate(exprs)}
    partitioned = _sort_into_partitions(
        df.withColumns({"_group": group, **inputs}), [*within, *order]
    )
    prior_partitions = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy("_slice", "_group")
        .orderBy("_ordinal")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {
        f"_handed_on_{n}": running(name).over(prior_partitions)
        for n, name in enumerate(inputs)
    }
    # Only a partition's first group can continue from an earlier partition, so this has at most one row per partition.
    carry_over = (
        partitioned.groupBy("_slice", "_group")
        .agg(*(of_slice(name).alias(name) for name in inputs))
        .withColumns(carry_cols)
        .drop(*inputs)
        .dropna("all", subset=list(carry_cols))
    )
    local = partitioned.withColumns(
        {
            f"_before_{n}": running(name).over(prior_rows)
            for n, name in enumerate(inputs)
        }
    )
    return local.join(broadcast(carry_over), ["_slice", "_group"], "left")
